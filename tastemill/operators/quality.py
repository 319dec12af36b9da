"""Data quality checks to run on a rating log before downstream jobs."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import RATING_KEY, has_ids, is_rating_in_range

# The count error of a frequent-items sketch is below 3 * n_rows / n_counters.
_COUNTERS_PER_RESULT = 40


def audit_integrity(
    ratings: DataFrame, viewers: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return one row counting the integrity issues that would drop or duplicate rows downstream."""

    def sum_or_zero(column: str | Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("n_rows")))

    valid_rating = F.when(is_rating_in_range(), F.col("rating"))
    pair_stats = (
        ratings.groupBy(*RATING_KEY, "rating", "rated_at")
        .agg(F.count("*").alias("n_rows"))
        .groupBy(*RATING_KEY)
        .agg(
            sum_or_zero("n_rows").alias("n_rows"),
            F.count("*").alias("n_distinct"),
            count_rows_where(valid_rating.isNull()).alias("n_bad_rating"),
            (F.min(valid_rating) < F.max(valid_rating)).alias("conflicts"),
        )
        .join(viewers.select("user_id", F.lit(True).alias("viewer")), "user_id", "left")
        .join(movies.select("movie_id", F.lit(True).alias("movie")), "movie_id", "left")
    )
    is_unknown_user = F.col("user_id").isNotNull() & F.col("viewer").isNull()
    is_unknown_movie = F.col("movie_id").isNotNull() & F.col("movie").isNull()
    return pair_stats.agg(
        sum_or_zero("n_rows").alias("n_rows"),
        count_rows_where(~has_ids()).alias("n_null_id"),
        sum_or_zero("n_bad_rating").alias("n_bad_rating"),
        count_rows_where(is_unknown_user).alias("n_unknown_user"),
        count_rows_where(is_unknown_movie).alias("n_unknown_movie"),
        (sum_or_zero("n_rows") - sum_or_zero("n_distinct")).alias("n_exact_repeats"),
        F.count_if(has_ids() & F.col("conflicts")).alias("n_conflicting_pairs"),
    )


def find_popular_movies(ratings: DataFrame, share: float) -> DataFrame:
    """Find the movies with at least `share` of the rows, using a single-pass top-k sketch.

    The error in `approx_rows` is below 10% of the threshold, so every movie that reaches the
    threshold is returned, and none below 80% of it.
    """
    cutoff = 0.9 * share
    n_results = math.ceil(1 / cutoff)
    sketch = F.call_function(
        "approx_top_k",
        F.col("movie_id"),
        F.lit(n_results),
        F.lit(n_results * _COUNTERS_PER_RESULT),
    )
    return (
        ratings.filter(F.col("movie_id").isNotNull())
        .agg(F.count("*").alias("n_rows"), sketch.alias("top"))
        .select("n_rows", F.inline("top"))
        .filter(F.col("count") >= cutoff * F.col("n_rows"))
        .select(F.col("item").alias("movie_id"), F.col("count").alias("approx_rows"))
    )
