"""Tests for biconnected components (blocks) and per-block betweenness computation."""

import random
from itertools import combinations
from statistics import fmean

import pytest

from tastemill.operators import components, paths
from tastemill.operators.blocks import TASK_EDGES, BlockDecomposition
from tastemill.queries import graph as queries
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.datasets import make_df
from tests.plans import get_max_shuffle_rows

SCHEMA = "src long, dst long"


@pytest.fixture(scope="module")
def edges():
    """Return edges of sparse random graphs with bridges, cut vertices and cycles of all lengths."""
    rng = random.Random(3)
    edge_set = {(-(2**63), 2**63 - 1)}
    for start, n_edges in [(0, 22), (100, 28), (200, 30), (300, 36), (400, 45)]:
        edge_set.update(
            rng.sample(list(combinations(range(start, start + 24), 2)), n_edges)
        )
    cliques = ([500, *range(start, start + 3)] for start in (490, 510, 520))
    return sorted(
        edge_set.union(*(combinations(sorted(clique), 2) for clique in cliques))
    )


@pytest.fixture(scope="module")
def graph(spark, edges):
    return components.with_component_stats(make_df(spark, edges, SCHEMA))


@pytest.mark.parametrize("task_edges", [TASK_EDGES, 0])
def test_task_local_and_join_based_blocks_match_brute_force(graph, edges, task_edges):
    assert_rows_equal(
        BlockDecomposition.of(graph, task_edges).described(), brute_force.blocks(edges)
    )


def test_corating_blocks_match_brute_force(spark, rough_dir):
    edges = [edge[:2] for edge in queries.corating_edges(spark, rough_dir).collect()]
    assert_rows_equal(
        queries.corating_blocks(spark, rough_dir), brute_force.blocks(edges)
    )


def test_per_block_betweenness_matches_brute_force(graph, edges, monkeypatch):
    monkeypatch.setattr(paths, "SPLIT_VISITS", 100)
    actual = paths.compute_edge_betweenness(graph).select("src", "dst", "betweenness")
    assert_rows_equal(
        actual, [(*e, float(b)) for e, b in brute_force.betweenness(edges).items()]
    )


def test_join_based_bfs_shuffles_far_fewer_rows_than_sources_times_edges(
    spark, written_plans
):
    edges = random.Random(4).sample(list(combinations(range(256), 2)), 1500)
    graph = components.with_component_stats(make_df(spark, edges, SCHEMA))
    join_based_df = paths.count_shortest_paths(graph, task_edges=0)
    assert get_max_shuffle_rows(written_plans) < 256 * len(edges) / 15
    assert_rows_equal(join_based_df, paths.count_shortest_paths(graph).collect())


@pytest.mark.parametrize("task_edges", [TASK_EDGES, 40])
def test_task_local_and_join_based_closeness_match_brute_force(
    graph, edges, task_edges
):
    expected = []
    for source, reachable in brute_force.find_shortest_paths(edges).items():
        distances = [distance for distance, _ in reachable.values() if distance]
        expected.append(
            (
                source,
                len(distances),
                fmean(distances),
                max(distances),
                sum(1 / n for n in distances),
            )
        )
    assert_rows_equal(paths.compute_closeness(graph, task_edges), expected)
