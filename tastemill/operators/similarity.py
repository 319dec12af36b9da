"""User-user and movie-movie similarity, computed over co-ratings.

All functions expect a materialized ratings table with one row per `user_id, movie_id`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numbers import round_for_comparison
from tastemill.functions.vectors import cosine_from_sums
from tastemill.kernels.neighbors import VARIANCE_NOISE
from tastemill.operators.overlap import overlaps
from tastemill.plans.ordering import top_n_per_group


def compute_correlations(
    ratings: DataFrame,
    member_col: str,
    token_col: str,
    min_shared: int = 2,
    involving: str | None = None,
) -> DataFrame:
    """Compute the Pearson correlation `weight` for each pair `member_a < member_b`.

    Also returns `n_shared` and both members' means over the shared tokens. The weight is 0 if
    either member's shared ratings have zero variance. If given, `involving` names a boolean column
    that must be true for at least one member of the pair.
    """
    pairs = sum_shared_terms(ratings, member_col, token_col, min_shared, involving)
    return pairs.select(
        "member_a",
        "member_b",
        "n_shared",
        (F.col("sum_a") / F.col("n_shared")).alias("mean_a"),
        (F.col("sum_b") / F.col("n_shared")).alias("mean_b"),
        pearson({name: F.col(name) for name in pairs.columns}).alias("weight"),
    )


def terms(a: Column, b: Column) -> dict[str, Column]:
    """Return one co-rating's contribution to each of the sums needed for a correlation."""
    return {
        "sum_a": a,
        "sum_b": b,
        "squares_a": a * a,
        "squares_b": b * b,
        "product": a * b,
    }


def pearson(sums: Mapping[str, Column]) -> Column:
    """Compute Pearson's r from `n_shared` and the summed `terms`, or 0 if either variance is 0."""
    n = sums["n_shared"]

    def scaled_variance_or_null(total: Column, sum_squares: Column) -> Column:
        scaled_variance = n * sum_squares - total * total
        return F.when(
            scaled_variance > VARIANCE_NOISE * n * sum_squares, scaled_variance
        )

    return cosine_from_sums(
        n * sums["product"] - sums["sum_a"] * sums["sum_b"],
        scaled_variance_or_null(sums["sum_a"], sums["squares_a"]),
        scaled_variance_or_null(sums["sum_b"], sums["squares_b"]),
    )


def find_correlated_neighbors(
    ratings: DataFrame, involving: str | None = None
) -> DataFrame:
    """Return `user_id, neighbor_id, weight, neighbor_mean` in both directions, if `weight != 0`."""
    correlations = compute_correlations(
        ratings, "user_id", "movie_id", involving=involving
    )
    correlations = correlations.filter(round_for_comparison("weight") != 0)
    return symmetrize_pairs(correlations, "user_id", "neighbor_id").select(
        "user_id",
        "neighbor_id",
        "weight",
        F.when(F.col("neighbor_id") == F.col("member_a"), F.col("mean_a"))
        .otherwise(F.col("mean_b"))
        .alias("neighbor_mean"),
    )


def find_cosine_neighbors(ratings: DataFrame, count: int, min_shared: int) -> DataFrame:
    """Return each user's `count` nearest neighbors by uncentered cosine over shared ratings."""
    cosine = cosine_from_sums(F.col("product"), F.col("squares_a"), F.col("squares_b"))
    pairs = sum_shared_terms(ratings, "user_id", "movie_id", min_shared).withColumn(
        "cosine", cosine
    )
    return _select_top_neighbors(pairs, "user_id", "neighbor_id", "cosine", count)


def find_similar_movies(ratings: DataFrame, count: int, min_shared: int) -> DataFrame:
    """Return each movie's `count` most positively correlated movies."""
    pairs = compute_correlations(ratings, "movie_id", "user_id", min_shared).filter(
        round_for_comparison("weight") > 0
    )
    return _select_top_neighbors(pairs, "movie_id", "similar_id", "weight", count)


def sum_shared_terms(
    ratings: DataFrame,
    member_col: str,
    token_col: str,
    min_shared: int,
    involving: str | None = None,
) -> DataFrame:
    """Return the pairs from `overlaps`, with the `terms` summed over their shared tokens."""
    sums = terms(F.col("value_a"), F.col("value_b"))
    return overlaps(
        ratings,
        member_col,
        token_col,
        min_shared,
        value="rating",
        sums=sums,
        involving=involving,
    )


def symmetrize_pairs(pairs: DataFrame, id_col: str, neighbor_col: str) -> DataFrame:
    """Emit each pair in both directions, adding its members as `id_col` and `neighbor_col`."""
    directions = [
        F.struct(F.col(first).alias(id_col), F.col(second).alias(neighbor_col))
        for first, second in [("member_a", "member_b"), ("member_b", "member_a")]
    ]
    return pairs.select("*", F.inline(F.array(*directions)))


def _select_top_neighbors(
    pairs: DataFrame, id_col: str, neighbor_col: str, score_col: str, count: int
) -> DataFrame:
    candidates = symmetrize_pairs(
        pairs.withColumn("rounded", round_for_comparison(score_col)),
        id_col,
        neighbor_col,
    )
    nearest = top_n_per_group(
        candidates, [id_col], [F.desc("rounded"), neighbor_col], count
    )
    return nearest.select(id_col, "place", neighbor_col, "n_shared", score_col)
