"""Sequential pattern mining: find movie sequences that many users rated in the same order.

A user supports a sequence if their first ratings of its movies have strictly increasing timestamps.
They therefore support a longer sequence if and only if they support both its prefix (without the
last movie) and its suffix (without the first). Each length is counted by self-joining the
occurrences of the previous length (Zaki, 2001).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import RATING_KEY, has_ids
from tastemill.operators.overlap import crowded
from tastemill.plans.skew import TILE_MEMBERS, salted_join
from tastemill.plans.stages import materialize, union_all


def get_first_rating_times(ratings: DataFrame) -> DataFrame:
    """Return the earliest non-null `rated_at` per user and movie, regardless of rating value."""
    timestamped = ratings.filter(has_ids() & F.col("rated_at").isNotNull())
    return timestamped.groupBy(*RATING_KEY).agg(F.min("rated_at").alias("rated_at"))


def frequent_sequences(first_ratings: DataFrame, min_support: int) -> DataFrame:
    """Return every sequence `movie_ids`, of any length `n_movies`, with `support >= min_support`.

    `first_ratings` is the materialized output of `get_first_rating_times`. `confidence` is the
    sequence's support divided by the support of its prefix; it is null for a single movie.
    """
    occurrences = first_ratings.select(
        "user_id",
        F.array("movie_id").alias("movie_ids"),
        "rated_at",
        F.lit(None).cast("bigint").alias("earlier_support"),
    )
    levels = []
    while True:
        counts = occurrences.groupBy("movie_ids", "earlier_support").agg(
            F.count("*").alias("support")
        )
        levels.append(materialize(counts.filter(F.col("support") >= min_support)))
        if levels[-1].isEmpty():
            break
        supports = levels[-1].select("movie_ids", "support")
        occurrences = _extend_sequences(
            materialize(occurrences.join(supports, "movie_ids")), len(levels)
        )
    return union_all(levels).select(
        "movie_ids",
        F.size("movie_ids").alias("n_movies"),
        "support",
        (F.col("support") / F.col("earlier_support")).alias("confidence"),
    )


def _extend_sequences(occurrences: DataFrame, length: int) -> DataFrame:
    """Return each user's sequences of `length + 1` movies, with the last movie's timestamp."""
    prefixes = occurrences.select(
        "user_id",
        F.slice("movie_ids", 2, length - 1).alias("middle"),
        F.col("movie_ids")[0].alias("first"),
        F.col("rated_at").alias("reached_at"),
        F.col("support").alias("earlier_support"),
    )
    middle = F.slice("movie_ids", 1, length - 1).alias("middle")
    suffixes = occurrences.select("user_id", middle, "movie_ids", "rated_at")
    extended_ids = F.concat(F.array("first"), "movie_ids").alias("movie_ids")
    join_keys = ["user_id", "middle"]
    is_balanced = crowded(
        prefixes.select(*join_keys).union(suffixes.select(*join_keys)),
        join_keys,
        TILE_MEMBERS,
    ).isEmpty()
    joined = (
        prefixes.join(suffixes, join_keys)
        if is_balanced
        else salted_join(prefixes, suffixes, join_keys)
    )
    joined = joined.filter("reached_at < rated_at")
    return joined.select("user_id", extended_ids, "rated_at", "earlier_support")
