"""The co-rating graph, which links users who rated at least `min_shared` of the same movies.

`edges` returns the full edge list. When only counts or connectivity are needed, `graph` avoids
enumerating the edges between users who share only popular movies.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numbers import integer_divide
from tastemill.operators.baskets import rated_pairs
from tastemill.operators.class_graph import ClassGraph
from tastemill.operators.components import connected_components
from tastemill.operators.hits import PopularMovies
from tastemill.operators.overlap import overlaps
from tastemill.plans.skew import suffix_columns, aggregate_for_join
from tastemill.plans.stages import materialize, released_shuffles

MIN_SHARED = 3


def edges(ratings: DataFrame, min_shared: int = MIN_SHARED) -> DataFrame:
    """Return user pairs `src < dst` with their number of distinct shared movies, `n_shared`."""
    pairs = materialize(rated_pairs(ratings))
    return overlaps(pairs, "user_id", "movie_id", min_shared).toDF(
        "src", "dst", "n_shared"
    )


def approximate_edges(ratings: DataFrame, min_shared: int = MIN_SHARED) -> DataFrame:
    """Compute the edges from fewer candidate pairs, each with its exact `n_shared`.

    `edges` excludes only popular movies from candidate generation. Here, each user's
    `min_shared - 1` most popular movies are excluded, then looked up for the remaining candidates.
    This loses no edges, whereas excluding more would lose most low-overlap edges on some datasets.
    """
    pairs = materialize(rated_pairs(ratings))
    user_pairs = overlaps(pairs, "user_id", "movie_id", min_shared, hot_members=1)
    return user_pairs.toDF("src", "dst", "n_shared")


def user_overlaps(ratings: DataFrame, min_shared: int) -> DataFrame:
    """Return pairs `user_a < user_b` with `n_shared` and the number of movies each user rated."""
    pairs = materialize(rated_pairs(ratings))
    movie_counts = aggregate_for_join(
        pairs.withColumnRenamed("user_id", "user"), ["user"], n_movies=F.count("*")
    )
    return (
        overlaps(pairs, "user_id", "movie_id", min_shared)
        .toDF("user_a", "user_b", "n_shared")
        .join(suffix_columns(movie_counts, "a"), "user_a")
        .join(suffix_columns(movie_counts, "b"), "user_b")
        .select("user_a", "user_b", "n_shared", "n_movies_a", "n_movies_b")
    )


def graph(ratings: DataFrame, min_shared: int = MIN_SHARED) -> ClassGraph:
    """Build the co-rating graph as a `ClassGraph`, for computing degrees, components and counts."""
    with released_shuffles(ratings.sparkSession):
        return ClassGraph.of(materialize(rated_pairs(ratings)), min_shared)


def hit_classes(
    ratings: DataFrame, n_popular: int, min_shared: int = MIN_SHARED
) -> DataFrame:
    """Group users by the exact subset of the `n_popular` most rated movies that they rated."""
    pairs = materialize(rated_pairs(ratings))
    return ClassGraph.of(
        pairs, min_shared, PopularMovies.most_rated(pairs, n_popular)
    ).described_classes()


def partner_counts(ratings: DataFrame) -> DataFrame:
    """Count the other users (`n_partners`) per `user_id` and exact `n_shared`, including 0."""
    overlap_graph = graph(ratings, min_shared=1)
    baseline_counts = overlap_graph.users.select(
        "user_id", F.lit(0), F.lit(overlap_graph.users.count() - 1)
    )
    deltas_expr = (
        "stack(2, n_shared, n_partners, 0L, -n_partners) AS (n_shared, n_partners)"
    )
    counts = (
        overlap_graph.partner_counts()
        .selectExpr("user_id", deltas_expr)
        .union(baseline_counts)
    )
    totals = counts.groupBy("user_id", "n_shared").agg(
        F.sum("n_partners").alias("n_partners")
    )
    return totals.filter("n_partners > 0")


def overlap_histogram(ratings: DataFrame) -> DataFrame:
    """Count user pairs per `n_shared`, including 0 and 1, without self-joining on popular movies."""
    n_pairs = integer_divide(F.sum("n_partners"), 2).alias("n_pairs")
    return partner_counts(ratings).groupBy("n_shared").agg(n_pairs)


def threshold_sweep(ratings: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Compute graph and component sizes for every `min_shared` threshold in a single run."""
    threshold_col = F.explode(F.lit(list(thresholds))).alias("min_shared")
    base_graph = graph(ratings, min(thresholds)).stored()

    def explode_by_threshold(df: DataFrame) -> DataFrame:
        return df.select("*", threshold_col).filter("n_shared >= min_shared")

    spanning_edges = explode_by_threshold(
        materialize(base_graph.spanning_edges(thresholds))
    )
    edge_counts = aggregate_for_join(
        explode_by_threshold(base_graph.edge_counts()),
        ["min_shared"],
        n_edges=F.sum("n_pairs"),
    )
    component_stats = (
        connected_components(spanning_edges, ["min_shared"])
        .groupBy("min_shared", "root")
        .count()
        .groupBy("min_shared")
        .agg(
            F.sum("count").alias("n_vertices"),
            F.count("*").alias("n_components"),
            F.max("count").alias("largest_component"),
        )
    )
    return (
        ratings.sparkSession.range(1)
        .select(threshold_col)
        .join(edge_counts, "min_shared", "left")
        .join(component_stats, "min_shared", "left")
        .fillna(0)
        .select(
            "min_shared", "n_vertices", "n_edges", "n_components", "largest_component"
        )
    )
