"""Blend matrix factorization and neighbourhood predictions without leaking the test set.

Each user's latest training rating is held out as a validation set. The blend weight that minimizes
the validation error is then applied to the test pairs.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import RATING_KEY, is_valid_rating
from tastemill.operators import holdout
from tastemill.operators.factorization import RatingMatrix
from tastemill.operators.fans import fit_predictor
from tastemill.plans.stages import materialize, union_all
from tastemill.plans.tasks import run_concurrently

# Differences between predictions below this tolerance are floating-point rounding error.
_NOISE_TOLERANCE = 1e-12


def tuning_pairs(ratings: DataFrame, test_pairs: DataFrame) -> DataFrame:
    """Return the latest training pair of each user with at least two distinct training movies.

    Null timestamps sort as oldest, and ties go to the smallest movie id.
    """
    train = ratings.filter(is_valid_rating()).join(
        test_pairs.select(*RATING_KEY), RATING_KEY, "left_anti"
    )
    latest_movie_id = F.max(
        F.struct("rated_at", F.bitwise_not("movie_id"), "movie_id")
    ).movie_id
    has_multiple_movies = (F.min("movie_id") < F.max("movie_id")).alias("has_others")
    latest_by_user = train.groupBy("user_id").agg(
        latest_movie_id.alias("movie_id"), has_multiple_movies
    )
    return latest_by_user.filter("has_others").select(*RATING_KEY)


def fit_blend_weight(predictions: DataFrame) -> float:
    """Fit the least-squares weight of `als_prediction`, clipped to [0, 1]; 0.5 if the models agree."""
    diff = F.col("als_prediction") - F.col("cf_prediction")
    slope = F.try_divide(
        F.sum(diff * (F.col("truth") - F.col("cf_prediction"))), F.sum(diff * diff)
    )
    [weight] = predictions.agg(
        F.when(F.max(F.abs(diff)) > _NOISE_TOLERANCE, slope)
    ).first()
    return 0.5 if weight is None else min(max(weight, 0.0), 1.0)


def blend(ratings: DataFrame, test_pairs: DataFrame) -> DataFrame:
    """Return both models' predictions and their blend, with `part` set to 'tune' or 'test'."""
    spark = ratings.sparkSession
    validation_pairs, (train, targets) = run_concurrently(
        spark,
        lambda: materialize(tuning_pairs(ratings, test_pairs)),
        partial(holdout.split, ratings, test_pairs),
    )
    tune_predictions, test_predictions = run_concurrently(
        spark,
        lambda: _predict_with_both_models(*holdout.split(train, validation_pairs)),
        partial(_predict_with_both_models, train, targets),
    )
    als_weight = F.lit(fit_blend_weight(tune_predictions))
    blended = als_weight * F.col("als_prediction") + (1 - als_weight) * F.col(
        "cf_prediction"
    )
    splits = {"tune": tune_predictions, "test": test_predictions}
    return union_all(
        df.withColumn("part", F.lit(name)) for name, df in splits.items()
    ).select(
        *RATING_KEY,
        "part",
        "truth",
        "cf_prediction",
        "als_prediction",
        als_weight.alias("als_weight"),
        blended.alias("prediction"),
    )


def _predict_with_both_models(train: DataFrame, targets: DataFrame) -> DataFrame:
    def predict_with_als() -> DataFrame:
        model = RatingMatrix.of(train, is_stored=True).factorize()
        return materialize(model.predict(targets, train))

    cf_predictions, als_predictions = run_concurrently(
        train.sparkSession,
        lambda: materialize(fit_predictor(train, targets).predict(targets)),
        predict_with_als,
    )
    cf_predictions = cf_predictions.select(
        *RATING_KEY, F.col("prediction").alias("cf_prediction")
    )
    return als_predictions.withColumnRenamed("prediction", "als_prediction").join(
        cf_predictions, RATING_KEY
    )
