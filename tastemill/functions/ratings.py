"""Column expressions for the ratings schema: `user_id, movie_id, rating, rated_at`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RATING_KEY = ["user_id", "movie_id"]
MIN_RATING = 0.0
MAX_RATING = 5.0


def has_ids() -> Column:
    """Check that both `user_id` and `movie_id` are non-null."""
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()


def is_rating_in_range() -> Column:
    """Check that the rating is in the valid range. Returns false for NaN and null for null."""
    return F.col("rating").between(MIN_RATING, MAX_RATING)


def is_valid_rating() -> Column:
    """Check that the row has both ids and a rating in the valid range."""
    return has_ids() & is_rating_in_range()


def clamp(score: Column) -> Column:
    """Clamp a score to the rating range. Null and NaN are treated as missing and return null."""
    return F.when(
        score.isNotNull() & ~F.isnan(score),
        F.least(F.greatest(score, F.lit(MIN_RATING)), F.lit(MAX_RATING)),
    )


def month_start() -> Column:
    """Truncate `rated_at` to the first day of its month, without time zone conversion."""
    return F.trunc(F.col("rated_at").cast("date"), "month").alias("month_start")


def recency_sort_key() -> Column:
    """Order a user-movie pair's ratings by timestamp (nulls first), breaking ties by rating."""
    return F.struct("rated_at", "rating")
