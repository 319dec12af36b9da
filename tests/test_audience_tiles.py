"""Tests for ClassGraph on synthetic ratings with widely rated movies that PopularMovies omits."""

from collections import Counter

from tastemill.operators import class_graph
from tastemill.operators.class_graph import ClassGraph
from tastemill.operators.hits import PopularMovies
from tastemill.plans.stages import materialize
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.datasets import make_df
from tests.test_hits import RATINGS_SCHEMA, count_pairwise_overlaps, make_panel_ratings


def test_user_pairs_sharing_one_non_popular_movie_are_not_enumerated(spark):
    rows = [(user, movie, 3.0) for user in range(1000) for movie in (1, 2, 3)]
    graph = ClassGraph.of(
        materialize(make_df(spark, rows, RATINGS_SCHEMA)), 3, PopularMovies((1, 2))
    )
    assert graph.acquainted.isEmpty()
    assert graph.spanning_edges([3]).count() == 999
    assert_rows_equal(graph.degrees(), [(user, 999) for user in range(1000)])


def test_splitting_audience_into_tiles_preserves_graph(spark, monkeypatch):
    monkeypatch.setattr(class_graph, "TILE_USERS", 9)
    rows = make_panel_ratings(100, 6, reach=0.4)
    graph = ClassGraph.of(
        materialize(make_df(spark, rows, RATINGS_SCHEMA)),
        3,
        PopularMovies((-1, -2, -3)),
    ).stored()
    edges = {
        pair: n_shared
        for pair, n_shared in count_pairwise_overlaps(rows).items()
        if n_shared >= 3
    }
    expected = Counter((a, n_shared) for (a, _), n_shared in edges.items())
    assert_rows_equal(
        graph.partner_counts(), [(*key, n) for key, n in expected.items()]
    )
    spanning_edges = [edge[:2] for edge in graph.spanning_edges([3]).collect()]
    assert set(spanning_edges) <= edges.keys()
    assert brute_force.find_connected_components(
        spanning_edges
    ) == brute_force.find_connected_components(list(edges))
