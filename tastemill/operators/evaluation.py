"""Evaluation metrics for rows with a `prediction` and a `truth`. Unlabeled rows are ignored."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numbers import round_for_comparison
from tastemill.functions.ratings import RATING_KEY
from tastemill.plans.stages import with_global_aggregates

# Column name and report label of each error bucket, in ascending order.
ERROR_BUCKETS = {
    "err_0_1": ">=0 and <1",
    "err_1_2": ">=1 and <2",
    "err_2_3": ">=2 and <3",
    "err_3_4": ">=3 and <4",
    "err_4_up": ">=4",
}
# Minimum number of training rows for a user's history to count as medium or heavy.
_MEDIUM_HISTORY_THRESHOLD = 10
_HEAVY_HISTORY_THRESHOLD = 25


def prediction_error(prediction_col: str = "prediction") -> Column:
    """Return the signed error, `truth` minus the prediction."""
    return F.col("truth") - F.col(prediction_col)


def rmse(errors: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(F.avg(errors * errors))


def summarize_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with `n_scored`, the count per absolute error bucket, `mse` and `rmse`."""
    labeled = _filter_labeled(predictions).withColumn(
        "bucket", _error_bucket(F.abs(prediction_error()))
    )
    return labeled.agg(
        F.count("*").alias("n_scored"),
        *(
            F.count_if(F.col("bucket") == i).alias(name)
            for i, name in enumerate(ERROR_BUCKETS)
        ),
        F.avg(prediction_error() * prediction_error()).alias("mse"),
        rmse(prediction_error()).alias("rmse"),
    )


def compute_signed_error_histogram(predictions: DataFrame) -> DataFrame:
    """Count `n_pairs` per non-empty signed error `bucket`; over-predictions fall into the first."""
    label = F.get(
        F.lit(list(ERROR_BUCKETS.values())), _error_bucket(prediction_error())
    )
    return (
        _filter_labeled(predictions)
        .groupBy(label.alias("bucket"))
        .agg(F.count("*").alias("n_pairs"))
    )


def compute_errors_by_group(predictions: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute `n_scored`, `mae` and `rmse` per group. Supports streaming DataFrames."""
    labeled = _filter_labeled(predictions).withColumn(
        "miss", round_for_comparison(F.abs(prediction_error()))
    )
    return labeled.groupBy(*keys).agg(
        F.count("*").alias("n_scored"),
        F.avg("miss").alias("mae"),
        rmse(F.col("miss")).alias("rmse"),
    )


def compute_error_quantiles(
    predictions: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of the absolute error, within 0.01% of their true rank."""
    quantiles = F.percentile_approx(
        F.abs(prediction_error()), [pct / 100 for pct in percentiles], 10_000
    )
    return (
        _filter_labeled(predictions)
        .agg(F.count("*").alias("n_scored"), quantiles.alias("quantiles"))
        .select("n_scored", F.posexplode("quantiles").alias("position", "abs_error"))
        .select(
            F.get(F.lit(list(percentiles)), "position").alias("pct"),
            "n_scored",
            "abs_error",
        )
    )


def compare_rmse_by_history(
    baseline: DataFrame, predictions_by_method: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute baseline `mean_rmse` and each `<name>_rmse` on the same pairs, per history bucket."""
    labeled = _filter_labeled(baseline).withColumnRenamed("prediction", "mean")
    for name, predictions in predictions_by_method.items():
        labeled = labeled.join(
            predictions.select(*RATING_KEY, F.col("prediction").alias(name)), RATING_KEY
        )
    history_bucket = (
        F.when(F.col("n_train") < _MEDIUM_HISTORY_THRESHOLD, "light")
        .when(F.col("n_train") < _HEAVY_HISTORY_THRESHOLD, "medium")
        .otherwise("heavy")
    )
    return labeled.groupBy(history_bucket.alias("history")).agg(
        F.count("*").alias("n_scored"),
        *(
            rmse(prediction_error(name)).alias(f"{name}_rmse")
            for name in ["mean", *predictions_by_method]
        ),
    )


def compute_hit_rates(
    liked: DataFrame, recommendations: Mapping[str, DataFrame]
) -> DataFrame:
    """Count how many of each user's `n_liked` movies each recommender recommended to that user.

    Each recommender's `user_id, place, movie_id` rows produce the per-user columns
    `<name>_movie_ids` and `<name>_hits`, and a global `<name>_hit_rate`.
    """
    user_stats = liked.groupBy("user_id").agg(F.count("*").alias("n_liked"))
    for name, recommended in recommendations.items():
        labeled = recommended.join(
            liked.select(*RATING_KEY, F.lit(True).alias("hit")), RATING_KEY, "left"
        )
        movie_ids = F.sort_array(F.collect_list(F.struct("place", "movie_id"))).movie_id
        user_hits = labeled.groupBy("user_id").agg(
            movie_ids.alias("movies"), F.count("hit").alias("hits")
        )
        user_stats = user_stats.join(user_hits, "user_id", "left").select(
            *user_stats.columns,
            F.coalesce("movies", F.array()).alias(f"{name}_movie_ids"),
            F.coalesce("hits", F.lit(0)).alias(f"{name}_hits"),
        )
    columns = [
        f"{name}_{suffix}"
        for suffix in ("movie_ids", "hits")
        for name in recommendations
    ]
    hit_rates = {
        f"{n}_hit_rate": F.sum(f"{n}_hits") / F.sum("n_liked") for n in recommendations
    }
    return with_global_aggregates(
        user_stats.select("user_id", "n_liked", *columns), **hit_rates
    )


def _filter_labeled(predictions: DataFrame) -> DataFrame:
    return predictions.filter(F.col("truth").isNotNull())


def _error_bucket(errors: Column) -> Column:
    floored_error = F.floor(round_for_comparison(errors)).cast("int")
    return F.least(F.greatest(floored_error, F.lit(0)), F.lit(len(ERROR_BUCKETS) - 1))
