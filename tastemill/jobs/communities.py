"""Reports on the co-rating graph. The input is a CSV file with a header, or a table."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import communities, components, corating, louvain
from tastemill.operators.blocks import BlockDecomposition
from tastemill.plans.stages import materialize
from tastemill.plans.tasks import run_concurrently
from tastemill.sources import reports
from tastemill.sources.filesystem import validate_output_paths
from tastemill.sources.inputs import Source, load
from tastemill.sources.layouts import PAIRS_CSV
from tastemill.sources.tables import write_table


def betweenness_report(
    spark: SparkSession,
    ratings: Source,
    output: str,
    *,
    min_shared: int = corating.MIN_SHARED,
    by_float_division: bool = False,
) -> DataFrame:
    """Write the exact betweenness of every edge between users who rated the same movies."""
    validate_output_paths(spark, [ratings], [output])
    scored_edges_df = _load_and_score_edges(
        spark, ratings, min_shared, by_float_division
    )
    reports.write_betweenness(scored_edges_df, output)
    return scored_edges_df


def community_report(
    spark: SparkSession,
    ratings: Source,
    betweenness_output: str,
    communities_output: str,
    *,
    min_shared: int = corating.MIN_SHARED,
    min_edges: int = communities.MIN_EDGES,
    by_float_division: bool = False,
) -> DataFrame:
    """Write edge betweenness and the communities from the cut with the highest modularity."""
    validate_output_paths(spark, [ratings], [betweenness_output, communities_output])
    scored_edges_df = _load_and_score_edges(
        spark, ratings, min_shared, by_float_division
    )
    membership_df, _ = run_concurrently(
        spark,
        lambda: materialize(communities.best_communities(scored_edges_df, min_edges)),
        lambda: reports.write_betweenness(scored_edges_df, betweenness_output),
    )
    reports.write_communities(membership_df, communities_output)
    return membership_df


def circle_report(
    spark: SparkSession,
    ratings: Source,
    output: str,
    *,
    min_shared: int = corating.MIN_SHARED,
) -> DataFrame:
    """Write the Louvain communities of the full graph, without computing betweenness."""
    validate_output_paths(spark, [ratings], [output])
    edges_df = materialize(corating.edges(load(spark, ratings, PAIRS_CSV), min_shared))
    membership_df = materialize(
        louvain.detect_communities(components.with_component_stats(edges_df))
    )
    reports.write_communities(membership_df, output)
    return membership_df


def block_table(
    spark: SparkSession,
    ratings: Source,
    output: str,
    *,
    min_shared: int = corating.MIN_SHARED,
) -> DataFrame:
    """Write the biconnected components and how removing each user would disconnect the graph."""
    validate_output_paths(spark, [ratings], [output])
    edges_df = materialize(corating.edges(load(spark, ratings, PAIRS_CSV), min_shared))
    membership_df = BlockDecomposition.of(
        components.with_component_stats(edges_df)
    ).described()
    return write_table(membership_df.withColumnRenamed("id", "user_id"), output)


def link_table(
    spark: SparkSession,
    ratings: Source,
    output: str,
    *,
    min_shared: int = corating.MIN_SHARED,
) -> DataFrame:
    """Write each user's degree and connected component.

    Scales to dense graphs in which popular movies produce a very large number of edges.
    """
    validate_output_paths(spark, [ratings], [output])
    graph = corating.graph(load(spark, ratings, PAIRS_CSV), min_shared).stored()
    degrees_df, components_df = run_concurrently(
        spark, lambda: materialize(graph.degrees()), graph.components
    )
    return write_table(degrees_df.join(components_df, "user_id"), output)


def _load_and_score_edges(
    spark: SparkSession, ratings: Source, min_shared: int, by_float_division: bool
) -> DataFrame:
    """Build the co-rating graph and compute edge betweenness.

    The graph only needs ids, so the input is read as user-movie pairs and ratings are ignored.
    """
    edges_df = corating.edges(load(spark, ratings, PAIRS_CSV), min_shared)
    return communities.score_edges(edges_df, by_float_division)
