"""Property-based tests comparing the NumPy kernels with brute force on small inputs with many ties."""

from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.kernels import graphs, itemsets
from tests import brute_force

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
pairs = st.tuples(st.integers(0, 9), st.integers(0, 9))
edge_lists = st.lists(
    pairs.filter(lambda edge: edge[0] < edge[1]), min_size=1, unique=True
)
coordinates = st.integers(0, 3).map(float)
lattice_points = st.lists(st.tuples(coordinates, coordinates), min_size=1)


def batches_to_rows(batches):
    return list(chain.from_iterable(zip(*columns) for columns in batches))


@deterministic_settings
@given(edge_lists)
def test_components(edges):
    assert dict(
        batches_to_rows(graphs.components(*np.array(edges).T))
    ) == brute_force.find_connected_components(edges)


@deterministic_settings
@given(edge_lists)
def test_betweenness(edges):
    actual = {
        (src, dst): score
        for src, dst, score in batches_to_rows(
            graphs.betweenness(0, 1, 10, *np.array(edges).T)
        )
    }
    assert actual == pytest.approx(brute_force.betweenness(edges))


@deterministic_settings
@given(edge_lists)
def test_split(edges):
    roots = brute_force.find_connected_components(edges)
    component_edges = [edge for edge in edges if roots[edge[0]] == roots[edges[0][0]]]
    expected = [
        (vertex, subcomponent, n)
        for vertex, _, subcomponent, n in brute_force.split(component_edges)
    ]
    single_pass = batches_to_rows(
        graphs.thin(0, len(component_edges), *np.array(component_edges).T)
    )
    assert [(vertex, root, n) for n, _, vertex, root in single_pass] == sorted(expected)

    incremental = [(0, False, *edge) for edge in component_edges]
    while not incremental[0][1]:
        incremental = batches_to_rows(
            graphs.thin(incremental[0][0], 1, *np.array(incremental).T[2:])
        )
    assert incremental == single_pass


def test_path_counts_support_more_than_64_bits_and_64_sources():
    diamond = [(0, 1), (0, 2), (1, 3), (2, 3)]
    diamond_chain = [(3 * n + a, 3 * n + b) for n in range(70) for a, b in diamond]
    actual = batches_to_rows(graphs.path_counts(0, 1, *np.array(diamond_chain).T))
    assert len(actual) == 211 * 210 // 2
    assert (0, 210, 140, 2.0**70) in actual


@deterministic_settings
@given(st.lists(pairs, min_size=1, unique=True), st.integers(1, 3))
def test_itemsets(rows, min_support):
    baskets, items = np.array(rows).T
    actual = [
        (sorted(s), n)
        for s, n in batches_to_rows(itemsets.combinations(min_support, items, baskets))
    ]
    expected = [
        (s, n)
        for s, n in brute_force.find_frequent_itemsets(rows, min_support)
        if len(s) > 1
    ]
    assert sorted(actual) == sorted(expected)


def extract_merges(history, n_points, stop=b"\xff"):
    merge_nodes = sorted(
        node for node in history if node[4] is not None and node[6] and node[0] < stop
    )
    cluster_ids = {x[0]: x[5] for x in history} | {
        x[0]: n for n, x in enumerate(merge_nodes, n_points)
    }
    return [
        (cluster_ids[x[6]], cluster_ids[x[7]], cluster_ids[x[0]], x[3], x[8])
        for x in merge_nodes
    ]
