"""Standard modularity of a given grouping of a graph's vertices (Newman and Girvan, 2004)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.averages import with_genres
from tastemill.operators.baskets import rated_pairs
from tastemill.operators.class_graph import ClassGraph
from tastemill.operators.components import to_directed_edges
from tastemill.plans.ordering import mode_per_group
from tastemill.plans.stages import (
    materialize,
    released_shuffles,
    with_global_aggregates,
)


def compute_modularity_terms(
    edges: DataFrame, membership: DataFrame, group_column: str
) -> DataFrame:
    """Compute each group's `n_members`, `inner_edges`, `degree_sum` and `modularity_term`.

    `edges` must be materialized and `membership` must have one row per `user_id`. Vertices missing
    from `membership` are assigned to the null group.
    """
    groups = membership.select("user_id", group_column)
    vertices = (
        to_directed_edges(edges)
        .join(groups.toDF("neighbor", "other_group"), "neighbor", "left")
        .join(groups.toDF("id", group_column), "id", "left")
        .groupBy("id", group_column)
        .agg(
            F.count("*").alias("degree"),
            F.count_if(F.col(group_column).eqNullSafe(F.col("other_group"))).alias(
                "inner_ends"
            ),
        )
    )
    return _aggregate_modularity_terms(vertices, group_column, n_ends=2 * edges.count())


def compute_modularity_terms_from_degrees(
    graph: ClassGraph, membership: DataFrame, group_column: str
) -> DataFrame:
    """Like `compute_modularity_terms`, but using only degrees, for graphs too large to enumerate.

    The explicit edges, internal degrees and total degrees are materialized in sequence, and each
    step releases its shuffle files.
    """
    groups = membership.select("user_id", F.col(group_column).alias("group"))
    with released_shuffles(membership.sparkSession):
        graph = graph.stored()
        internal_degrees = materialize(
            graph.degrees(groups).toDF("user_id", "inner_ends")
        )
        degrees = materialize(graph.degrees().filter("degree > 0"))
    vertices = degrees.join(internal_degrees, "user_id")
    [total_degree] = degrees.agg(F.sum("degree")).first()
    return _aggregate_modularity_terms(
        vertices.join(groups.toDF("user_id", group_column), "user_id", "left"),
        group_column,
        total_degree,
    )


def with_total_modularity(terms: DataFrame) -> DataFrame:
    """Add `modularity`, the sum of all groups' terms, to every row."""
    return with_global_aggregates(terms, modularity=F.sum("modularity_term"))


def build_community_profiles(
    edges: DataFrame, members: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return each community's size, edge counts, modularity term and most rated genre string."""
    member_ratings = with_genres(rated_pairs(ratings), movies).join(members, "user_id")
    top_genres = mode_per_group(
        member_ratings, ["community_id"], "genres", "top_genres"
    )
    return (
        compute_modularity_terms(edges, members, "community_id")
        .join(top_genres, "community_id", "left")
        .select(
            "community_id",
            "n_members",
            "inner_edges",
            (F.col("degree_sum") - 2 * F.col("inner_edges")).alias("outer_edges"),
            "modularity_term",
            "top_genres",
        )
    )


def _aggregate_modularity_terms(
    vertices: DataFrame, group_column: str, n_ends: int | None
) -> DataFrame:
    internal_degree_sum = F.sum("inner_ends")
    degree_sum = F.sum("degree")
    return vertices.groupBy(group_column).agg(
        F.count("*").alias("n_members"),
        F.shiftright(internal_degree_sum, 1).alias("inner_edges"),
        degree_sum.alias("degree_sum"),
        (internal_degree_sum / n_ends - F.pow(degree_sum / n_ends, 2)).alias(
            "modularity_term"
        ),
    )
