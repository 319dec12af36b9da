"""Tests that approximate queries stay within their documented error bounds."""

import pytest

from tastemill.queries import averages, graph, holdout, itemsets
from tests.comparing import connect_duckdb


def test_approx_audience_sizes(spark, large_dir):
    exact = connect_duckdb(large_dir).sql("""
        SELECT genres, gender, count(*), count(DISTINCT user_id)
        FROM ratings JOIN viewers USING (user_id) JOIN movies USING (movie_id)
        WHERE genres IS NOT NULL AND gender IS NOT NULL GROUP BY ALL
    """)
    approx = {
        row[:2]: row[2:]
        for row in averages.approx_audience_sizes(spark, large_dir).collect()
    }
    assert approx == {
        r[:2]: (r[2], pytest.approx(r[3], rel=0.05, abs=2)) for r in exact.fetchall()
    }


def test_approx_popular_movies(spark, large_dir):
    query = (
        "SELECT movie_id, count(*) FROM ratings WHERE movie_id IS NOT NULL GROUP BY ALL"
    )
    exact = dict(connect_duckdb(large_dir).sql(query).fetchall())
    n_rows = sum(exact.values())
    approx = dict(averages.approx_popular_movies(spark, large_dir).collect())
    assert approx.keys() >= {movie for movie, n in exact.items() if n >= 0.005 * n_rows}
    for movie, estimate in approx.items():
        assert exact[movie] >= 0.004 * n_rows
        assert abs(estimate - exact[movie]) <= 0.0005 * n_rows


def test_approx_frequent_movie_sets(spark, large_dir):
    connection = connect_duckdb(large_dir)
    male_ratings_sql = "ratings JOIN viewers USING (user_id) WHERE gender LIKE '%M%' AND movie_id IS NOT NULL"
    audiences = connection.sql(
        f"SELECT movie_id, list(user_id) FROM {male_ratings_sql} GROUP BY ALL"
    ).fetchall()
    audiences = {movie: set(users) for movie, users in audiences}
    min_support = -(-len(set().union(*audiences.values())) // 100)

    approx = itemsets.approx_frequent_movie_sets(spark, large_dir).collect()
    errors = []
    for movies, estimate in approx:
        support = len(set.intersection(*(audiences[movie] for movie in movies)))
        errors.append(abs(estimate - support) / max(min_support / 2, support / 4))
        assert support >= min_support / 2
    assert 0 < max(errors) <= 1
    for movies, _, support in connection.sql(
        itemsets.FREQUENT_MOVIE_SETS_SQL
    ).fetchall():
        assert support < 1.5 * min_support or movies in [
            row.movie_ids for row in approx
        ]


def test_approx_corating_edges(spark, medium_dir):
    exact = set(connect_duckdb(medium_dir).sql(graph.CORATING_EDGES_SQL).fetchall())
    approx = set(graph.approx_corating_edges(spark, medium_dir).collect())
    assert {edge for edge in exact if edge[2] >= 8} <= approx <= exact
    assert len(approx) >= 0.9 * len(exact)


def test_approx_betweenness_is_exact_for_small_components(spark, rough_dir):
    connection = connect_duckdb(rough_dir)
    component_sizes = {
        row[0]: row[2]
        for row in connection.sql(graph.CORATING_COMPONENTS_SQL).fetchall()
    }
    exact = connection.sql(graph.CORATING_EDGE_BETWEENNESS_SQL).fetchall()
    approx = {
        row[:2]: row[2:]
        for row in graph.approx_edge_betweenness(spark, rough_dir).collect()
    }
    assert approx == {
        row[:2]: (component_sizes[row[0]], pytest.approx(row[2])) for row in exact
    }


def test_approx_error_quantiles(spark, large_dir):
    baseline = (
        connect_duckdb(large_dir).sql(holdout.USER_MEAN_BASELINE_SQL).df().dropna()
    )
    errors = (baseline.truth - baseline.prediction).abs()
    rows = holdout.approx_error_quantiles(spark, large_dir).collect()
    assert [row[:2] for row in rows] == [
        (pct, len(errors)) for pct in (25, 50, 75, 90, 99)
    ]
    for pct, _, estimate in rows:
        assert 100 * (errors < estimate - 1e-6).mean() <= pct + 0.1
        assert 100 * (errors <= estimate + 1e-6).mean() >= pct - 0.1
