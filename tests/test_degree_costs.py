"""Tests for shuffle payloads and shuffle file cleanup in degree counting on synthetic ratings."""

from pathlib import Path

from pyspark import SparkFiles

from tastemill.operators import corating, modularity
from tastemill.operators.class_graph import ClassGraph
from tastemill.operators.hits import PopularMovies
from tastemill.plans.stages import materialize
from tests.comparing import assert_rows_equal
from tests.datasets import make_df
from tests.plans import get_executed_plan
from tests.test_hits import RATINGS_SCHEMA, make_panel_ratings


def list_shuffle_files():
    local_dir = Path(SparkFiles.getRootDirectory()).parents[1]
    return set(local_dir.glob("blockmgr-*/*/shuffle_*.data"))


def test_neighbor_lists_exclude_class_values(spark):
    graph = ClassGraph.of(
        materialize(make_df(spark, make_panel_ratings(100, 3), RATINGS_SCHEMA)),
        3,
        PopularMovies((-1, -2, -3)),
    )
    plan = get_executed_plan(graph.acquainted)
    assert "collect_list(member" in plan and "collect_list(value" not in plan


def test_degree_based_modularity_cleans_up_shuffles_and_matches_edge_based(spark):
    ratings = materialize(make_df(spark, make_panel_ratings(300, 4), RATINGS_SCHEMA))
    groups = spark.range(290).selectExpr("id AS user_id", "id % 3 AS team")
    files_before = list_shuffle_files()
    terms = modularity.compute_modularity_terms_from_degrees(
        corating.graph(ratings), groups, "team"
    )
    assert (
        len({path.name.split("_")[1] for path in list_shuffle_files() - files_before})
        < 10
    )
    edges = materialize(corating.edges(ratings))
    assert_rows_equal(
        terms, modularity.compute_modularity_terms(edges, groups, "team").collect()
    )
