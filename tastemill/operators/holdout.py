"""Train/test splitting of ratings by a list of test pairs, and the user-mean baseline.

Only valid ratings are used: those with both ids and a value within the rating scale.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.ratings import RATING_KEY, has_ids, is_valid_rating
from tastemill.plans.skew import aggregate_for_join
from tastemill.plans.stages import materialize


def select_holdout_rows(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Inner join the ratings to the test pairs, without deduplicating either side."""
    return _filter_valid_ratings(ratings).join(pairs.select(*RATING_KEY), RATING_KEY)


def select_training_rows(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the ratings that match no test pair, including duplicates."""
    return _filter_valid_ratings(ratings).join(
        _deduplicate_pairs(pairs), RATING_KEY, "left_anti"
    )


def keep_highest_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate to the highest rating per pair, reusing the flag from `split` if present."""
    if "is_highest" in ratings.columns:
        return ratings.filter("is_highest").select(*RATING_KEY, "rating")
    return ratings.groupBy(*RATING_KEY).agg(F.max("rating").alias("rating"))


def build_targets(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the distinct test pairs with their `truth`: the highest rating, or null if unrated."""
    joined = _deduplicate_pairs(pairs).join(
        _filter_valid_ratings(ratings), RATING_KEY, "left"
    )
    return joined.groupBy(*RATING_KEY).agg(F.max("rating").alias("truth"))


def split(ratings: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize the results of `select_training_rows` and `build_targets` in a single shuffle.

    One training row per pair is flagged `is_highest`. The rows are stored in user order, so they
    compress well and per-user aggregations are nearly complete on the map side.
    """
    test_pairs = pairs.filter(has_ids()).select(*RATING_KEY)
    rows = _filter_valid_ratings(ratings).unionByName(
        test_pairs, allowMissingColumns=True
    )
    rank_window = Window.partitionBy(*RATING_KEY).orderBy(F.desc_nulls_last("rating"))
    pair_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flags = {
        "is_highest": F.row_number().over(rank_window) == 1,
        "is_listed": F.bool_or(F.col("rating").isNull()).over(pair_window),
    }
    rows = rows.repartitionByRange(*RATING_KEY).withColumns(flags)
    rows = materialize(rows.filter("is_highest OR NOT is_listed"))
    targets = rows.filter("is_listed").select(
        *RATING_KEY, F.col("rating").alias("truth")
    )
    return rows.filter("NOT is_listed").drop("is_listed"), targets


def with_user_means(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Add each user's `user_mean` and `n_train`, dropping pairs whose user has no training rows."""
    means = aggregate_for_join(
        train, ["user_id"], user_mean=F.avg("rating"), n_train=F.count("*")
    )
    return pairs.join(means, "user_id")


def predict_user_means(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Predict each test pair as its user's mean rating, the baseline for evaluating models."""
    return predict_baseline(
        select_training_rows(ratings, pairs), build_targets(ratings, pairs)
    )


def predict_baseline(train: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute `predict_user_means` for ratings that are already split."""
    with_means = with_user_means(targets, train)
    return with_means.select(
        *RATING_KEY, F.col("user_mean").alias("prediction"), "n_train", "truth"
    )


def profiles(train: DataFrame) -> DataFrame:
    """Build each user's sparse rating vector for export. Expects one rating per pair."""
    vectors = train.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("movie_id", "rating"))).alias("entries"),
        F.count("*").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
    )
    return vectors.select(
        "user_id",
        F.col("entries.movie_id").alias("movie_ids"),
        F.col("entries.rating").alias("movie_ratings"),
        "n_movies",
        "mean_rating",
    )


def compute_coverage(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the test rows and pairs by cold-start status and by whether they have ground truth."""
    train = select_training_rows(ratings, pairs)
    users = aggregate_for_join(train, ["user_id"], n_user_rows=F.count("*"))
    movies = aggregate_for_join(train, ["movie_id"], n_movie_rows=F.count("*"))
    test_pairs = pairs.select(*RATING_KEY, F.lit(True).alias("listed"))
    rated_pairs = _filter_valid_ratings(ratings).select(
        *RATING_KEY, F.lit(False).alias("listed")
    )
    is_cold_user = F.col("n_user_rows").isNull()
    is_cold_movie = F.col("n_movie_rows").isNull()
    status = (
        F.when(~has_ids(), "null_id")
        .when(is_cold_user & is_cold_movie, "cold_both")
        .when(is_cold_user, "cold_user")
        .when(is_cold_movie, "cold_movie")
        .otherwise("warm")
    )
    return (
        test_pairs.unionByName(rated_pairs)
        .groupBy(*RATING_KEY)
        .agg(
            F.count_if("listed").alias("n_rows"),
            F.bool_or(~F.col("listed")).alias("has_truth"),
        )
        .filter(F.col("n_rows") > 0)
        .join(users, "user_id", "left")
        .join(movies, "movie_id", "left")
        .groupBy(status.alias("status"), "has_truth")
        .agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_pairs"))
    )


def _filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.filter(is_valid_rating()).select(*RATING_KEY, "rating")


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return aggregate_for_join(
        pairs.filter(has_ids()), RATING_KEY, n_listed=F.count("*")
    ).select(*RATING_KEY)
