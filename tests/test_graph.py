import math
import random
from collections import Counter
from itertools import combinations

import pytest

from tastemill.operators import (
    communities,
    components,
    louvain,
    modularity,
    paths,
    splitting,
)
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.datasets import make_df

SCHEMA = "src long, dst long"
BRIDGED_TRIANGLES = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)]


@pytest.fixture(scope="module")
def edges():
    """A random component, a 4-cycle with negative ids, an isolated edge and two bridged triangles."""
    rng = random.Random(5)
    vertices = range(2**40, 2**40 + 18)
    random_edges = [pair for pair in combinations(vertices, 2) if rng.random() < 0.25]
    cycle_edges = [(-4, -3), (-3, -2), (-2, -1), (-4, -1)]
    return [*random_edges, *cycle_edges, (0, 2**62), *BRIDGED_TRIANGLES]


@pytest.fixture(scope="module")
def graph(spark, edges):
    return components.with_component_stats(make_df(spark, edges, SCHEMA))


@pytest.fixture(scope="module")
def scored(spark, edges):
    return communities.score_edges(make_df(spark, edges, SCHEMA))


@pytest.fixture(scope="module")
def scores(edges):
    return {
        edge: math.floor(b * 10) / 10
        for edge, b in brute_force.betweenness(edges).items()
    }


def test_connected_components_handles_long_paths_and_hubs_per_graph_key(spark, edges):
    path = random.Random(6).sample(range(100, 300), 200)
    graphs = {
        1: list(zip(path, path[1:])) + edges,
        2: [(150, leaf) for leaf in range(100, 150)],
    }
    rows = [(key, *edge) for key, graph_edges in graphs.items() for edge in graph_edges]
    actual = components.connected_components(
        make_df(spark, rows, f"key int, {SCHEMA}"), ["key"], 40
    )
    expected = [
        (key, *row)
        for key, g in graphs.items()
        for row in brute_force.find_connected_components(g).items()
    ]
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("task_edges", [paths.TASK_EDGES, 5])
def test_task_local_and_join_based_path_counts_match_brute_force(
    graph, edges, task_edges
):
    expected = [
        (source, target, hops, float(n_paths))
        for source, reachable in brute_force.find_shortest_paths(edges).items()
        for target, (hops, n_paths) in reachable.items()
        if source < target
    ]
    assert_rows_equal(paths.count_shortest_paths(graph, task_edges), expected)


@pytest.mark.parametrize("task_edges", [paths.TASK_EDGES, 5])
def test_betweenness_with_batched_sources_matches_brute_force(
    graph, edges, task_edges, monkeypatch
):
    monkeypatch.setattr(paths, "SOURCES_PER_TASK", 4)
    monkeypatch.setattr(
        paths, "VISITS_PER_TASK", 400 / paths.get_task_count(graph.sparkSession)
    )
    actual = paths.compute_edge_betweenness(graph, task_edges=task_edges).select(
        "src", "dst", "betweenness"
    )
    assert_rows_equal(
        actual, [(*e, float(b)) for e, b in brute_force.betweenness(edges).items()]
    )


@pytest.mark.parametrize("task_edges", [paths.TASK_EDGES, 5])
def test_sampled_betweenness_is_within_error_bounds(spark, task_edges):
    rng = random.Random(7)
    clusters = [range(0, 200), range(200, 800)]
    cluster_edges = {
        tuple(sorted(rng.sample(cluster, 2)))
        for cluster in clusters
        for _ in range(4000)
    }
    graph = components.with_component_stats(
        make_df(spark, [*cluster_edges, (0, 200)], SCHEMA)
    )
    exact, estimate = (
        {(row.src, row.dst): row.betweenness for row in result.collect()}
        for result in (
            paths.compute_edge_betweenness(graph),
            paths.compute_edge_betweenness(
                graph, max_sources=200, task_edges=task_edges
            ),
        )
    )
    errors = sorted(
        abs(estimate[edge] - exact[edge]) / math.comb(800, 2) for edge in exact
    )
    assert 0 < errors[-1] < 0.1
    assert errors[len(errors) * 99 // 100] < 0.02
    assert sum(estimate.values()) == pytest.approx(sum(exact.values()), rel=0.05)


@pytest.mark.parametrize(("min_edges", "task_edges"), [(12, paths.TASK_EDGES), (0, 6)])
def test_modularity_sweep_matches_rebuilding_graph_at_each_step(
    scored, scores, min_edges, task_edges
):
    actual = communities.modularity_sweep(scored, min_edges, task_edges).drop("squares")
    assert_rows_equal(
        actual, [(*s[:4], float(s[4])) for s in brute_force.sweep(scores, min_edges)]
    )


def test_best_communities_uses_max_modularity_step(scored, scores):
    *_, membership = max(brute_force.sweep(scores, 5), key=lambda step: step[4])
    sizes = Counter(membership.values())
    expected = [(user, root, sizes[root]) for user, root in membership.items()]
    assert_rows_equal(communities.best_communities(scored, 5), expected)


def test_best_communities_picks_earliest_tied_step_and_falls_back_to_uncut_graph(spark):
    scored = communities.score_edges(make_df(spark, BRIDGED_TRIANGLES, SCHEMA))
    expected_split = [(user, 1 if user <= 3 else 4, 3) for user in range(1, 7)]
    assert_rows_equal(communities.best_communities(scored, min_edges=0), expected_split)
    assert_rows_equal(
        communities.best_communities(scored), [(user, 1, 6) for user in range(1, 7)]
    )


def test_vertex_betweenness_is_nonzero_only_for_bridge_endpoints(scored):
    actual = paths.compute_vertex_betweenness(scored).filter("component = 1")
    assert_rows_equal(
        actual,
        [(n, 1, 3, 2.0 * 3) if n in (3, 4) else (n, 1, 2, 0.0) for n in range(1, 7)],
    )


def test_standard_modularity_includes_cut_edge(spark):
    labels_df = make_df(
        spark, [(1, 9), (2, 9), (3, 9), (4, None), (77, 9)], "user_id long, team int"
    )
    terms = modularity.compute_modularity_terms(
        make_df(spark, BRIDGED_TRIANGLES, SCHEMA), labels_df, "team"
    )
    expected = [(team, 3, 3, 7, 5 / 28, 5 / 14) for team in (9, None)]
    assert_rows_equal(modularity.with_total_modularity(terms), expected)


@pytest.mark.parametrize("task_edges", [8, 2])
def test_betweenness_with_pendant_trees_matches_brute_force(spark, task_edges):
    pendant_edges = [(1, 10), (10, 11), (10, 12), (12, 13), (5, 14), (5, 15)]
    edges = [*BRIDGED_TRIANGLES, *pendant_edges, (20, 21), (21, 22), (22, 23)]
    graph = components.with_component_stats(make_df(spark, edges, SCHEMA))
    actual = paths.compute_edge_betweenness(graph, task_edges=task_edges).select(
        "src", "dst", "betweenness"
    )
    assert_rows_equal(
        actual, [(*e, float(b)) for e, b in brute_force.betweenness(edges).items()]
    )


@pytest.mark.parametrize("task_edges", [louvain.MAX_EDGES_PER_TASK, 40])
def test_louvain_communities_are_connected_and_comparable_to_greedy_merging(
    spark, edges, task_edges
):
    rng = random.Random(8)
    pairs = combinations(range(100, 150), 2)
    planted_edges = [
        (a, b) for a, b in pairs if rng.random() < (0.5 if a % 5 == b % 5 else 0.04)
    ]
    graph = components.with_component_stats(
        make_df(spark, [*edges, *planted_edges], SCHEMA)
    )
    rows = louvain.detect_communities(graph, task_edges).collect()
    assert_rows_equal(louvain.detect_communities(graph), rows)
    weighted_gain = 0
    for members in brute_force.group_by_key(
        (row.component_id, row) for row in rows
    ).values():
        community = {row.user_id: row.community_id for row in members}
        component_edges = [
            edge for edge in [*edges, *planted_edges] if edge[0] in community
        ]
        internal_edges = [
            (a, b) for a, b in component_edges if community[a] == community[b]
        ]
        assert (
            brute_force.find_connected_components(internal_edges, community)
            == community
        )
        score, sizes = brute_force.modularity(component_edges, community), Counter(
            community.values()
        )
        assert all(
            row[3:] == pytest.approx((sizes[row[2]], float(score))) for row in members
        )
        assert brute_force.find_best_merge(component_edges, community)[0] == score

        greedy = {vertex: vertex for vertex in community}
        while (
            merged := brute_force.find_best_merge(component_edges, greedy)[1]
        ) is not greedy:
            greedy = merged
        weighted_gain += len(component_edges) * (
            score - brute_force.modularity(component_edges, greedy)
        )
    assert weighted_gain / (len(edges) + len(planted_edges)) > -0.01


def test_split_components_recomputes_betweenness_after_each_removal(graph, edges):
    assert_rows_equal(splitting.split_components(graph), brute_force.split(edges))


@pytest.mark.parametrize(
    "limit", [{"task_visits": 10}, {"pass_visits": 1}, {"pass_visits": 200}]
)
def test_expensive_components_are_split_independently_over_multiple_passes(
    spark, limit
):
    cliques = [*combinations(range(10, 14), 2), *combinations(range(20, 25), 2)]
    edges = [*cliques, (10, 20), (10, 21), (11, 22), *BRIDGED_TRIANGLES, (30, 31)]
    expected = brute_force.split(edges)
    assert len({row[3] for row in expected}) > 1
    graph = components.with_component_stats(make_df(spark, edges, SCHEMA))
    assert_rows_equal(splitting.split_components(graph, **limit), expected)
