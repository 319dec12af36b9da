"""Test overlaps and predictions on synthetic panels where many users rate the same popular movies."""

import math
import random
import statistics
from collections import Counter
from datetime import datetime
from itertools import permutations

import pytest

from tastemill.operators import backtest, class_graph, corating, fan_similarity, hits
from tastemill.operators.class_graph import ClassGraph
from tastemill.plans.stages import materialize
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.datasets import make_df
from tests.plans import get_executed_plan, get_max_shuffle_rows

RATINGS_SCHEMA = "user_id long, movie_id long, rating double"


def make_panel_ratings(n_users, n_hits, rating_values=(1.0, 3.3, 4.0, 5.0), reach=0.7):
    """Generate ratings of popular movies (negative ids) and a few movies specific to each user cluster."""
    rng, rows = random.Random(n_hits), []
    for user in range(n_users):
        movies = [-hit for hit in range(1, n_hits + 1) if rng.random() < reach]
        movies += rng.sample(range(user % (n_users // 20) * 8, 10**6)[:8], user % 5)
        rows += [(user, movie, rng.choice(rating_values)) for movie in movies]
    return rows


def count_pairwise_overlaps(rows):
    movies_by_user = brute_force.group_by_key(row[:2] for row in rows)
    return {
        (a, b): len(movies_by_user[a] & movies_by_user[b])
        for a, b in permutations(movies_by_user, 2)
    }


@pytest.mark.parametrize("n_hits", [3, 12])
def test_partner_counts_include_pairs_with_zero_overlap(spark, n_hits):
    rows = make_panel_ratings(220, n_hits)
    ratings = make_df(spark, rows, RATINGS_SCHEMA)
    assert len(corating.graph(ratings, 1).hits.movie_ids) == n_hits
    expected = Counter(
        (a, n_shared) for (a, _), n_shared in count_pairwise_overlaps(rows).items()
    )
    assert_rows_equal(
        corating.partner_counts(ratings), [(*key, n) for key, n in expected.items()]
    )


@pytest.mark.parametrize(
    ("n_taken", "narrow_hits"), [(2, 16), (9, 16), (9, 4), (63, 5)]
)
def test_class_graph_is_independent_of_popular_movie_selection(
    spark, monkeypatch, n_taken, narrow_hits
):
    monkeypatch.setattr(class_graph, "NARROW_HITS", narrow_hits)
    rows = make_panel_ratings(120, 9, reach=0.35)
    pairs = materialize(make_df(spark, rows, RATINGS_SCHEMA))
    graph = ClassGraph.of(
        pairs, 4, hits.PopularMovies.most_rated(pairs, n_taken)
    ).stored()
    edges = {
        pair: n_shared
        for pair, n_shared in count_pairwise_overlaps(rows).items()
        if n_shared >= 4
    }

    # Users missing from the group table are treated as members of the null group.
    groups = [(user, user % 3 or None) for user in range(60)]
    get_group = dict(groups).get
    intra_group_counts = Counter(
        (a, n) for (a, b), n in edges.items() if get_group(a) == get_group(b)
    )
    actual = graph.partner_counts(make_df(spark, groups, "user_id long, group int"))
    assert_rows_equal(actual, [(*key, n) for key, n in intra_group_counts.items()])
    assert_rows_equal(
        graph.edge_counts(), Counter(n for (a, b), n in edges.items() if a < b).items()
    )

    spanning = graph.spanning_edges([4, 6]).collect()
    assert all(edges[src, dst] >= n_shared for src, dst, n_shared in spanning)
    for min_shared in (4, 6):
        roots = brute_force.find_connected_components(
            [pair for pair, n_shared in edges.items() if n_shared >= min_shared]
        )
        assert (
            brute_force.find_connected_components(
                [edge[:2] for edge in spanning if edge.n_shared >= min_shared]
            )
            == roots
        )


def get_shared_ratings(rows, min_shared):
    """Yield both users' ratings of shared movies for each ordered pair sharing at least `min_shared`."""
    by_user = brute_force.group_by_key(
        (user, (movie, rating)) for user, movie, rating in rows
    )
    by_user = {user: dict(ratings) for user, ratings in by_user.items()}
    for a, b in permutations(by_user, 2):
        shared = by_user[a].keys() & by_user[b].keys()
        if len(shared) >= min_shared:
            yield a, b, [by_user[a][movie] for movie in shared], [
                by_user[b][movie] for movie in shared
            ]


@pytest.mark.parametrize(
    ("n_users", "n_hits", "stars", "min_shared"),
    [
        (300, 3, (0.0, 2.0, 4.0), 3),
        (200, 4, (1.0, 3.3, 5.0), 2),
        (60, 30, (1.0, 3.3, 5.0), 3),
    ],
)
def test_class_based_similarity_matches_pairwise_similarity(
    spark, monkeypatch, n_users, n_hits, stars, min_shared
):
    monkeypatch.setattr(hits, "PAIRS_PER_ROW", 0.5)
    rows = make_panel_ratings(n_users, n_hits, stars) + [
        (-1, movie, movie % 5 + 0.5) for movie in range(-3, 99)
    ]
    ratings = materialize(make_df(spark, rows, RATINGS_SCHEMA))
    assert len(hits.PopularMovies.of(ratings).movie_ids) == n_hits

    candidates, bins = {}, Counter()
    for a, b, ratings_a, ratings_b in get_shared_ratings(rows, min_shared):
        dot_product = math.sumprod(ratings_a, ratings_b)
        cosine = dot_product and dot_product / (
            math.hypot(*ratings_a) * math.hypot(*ratings_b)
        )
        candidates.setdefault(a, []).append(
            (-round(cosine, 9), b, len(ratings_a), cosine)
        )
        has_variance = len(set(ratings_a)) > 1 and len(set(ratings_b)) > 1
        correlation = (
            statistics.correlation(ratings_a, ratings_b) if has_variance else 0
        )
        bins[len(ratings_a), math.floor(round(correlation * 10, 9))] += a < b
    expected_neighbors = [
        (user, rank, *candidate[1:])
        for user, user_candidates in candidates.items()
        for rank, candidate in enumerate(sorted(user_candidates)[:4], start=1)
    ]
    assert_rows_equal(
        fan_similarity.find_nearest_users(ratings, 4, min_shared), expected_neighbors
    )
    histogram = fan_similarity.compute_correlation_histogram(ratings, min_shared)
    assert_rows_equal(histogram, [(*key, n_pairs) for key, n_pairs in bins.items()])


def test_user_similarity_does_not_shuffle_all_user_pairs(spark, written_plans):
    rows = make_panel_ratings(6000, 3)
    ratings = materialize(make_df(spark, rows, RATINGS_SCHEMA))
    nearest = materialize(fan_similarity.find_nearest_users(ratings, 3, 2))
    histogram = materialize(fan_similarity.compute_correlation_histogram(ratings))
    assert nearest.count() > 3 * 4000
    assert sum(row.n_pairs for row in histogram.collect()) > 200 * len(rows)
    assert get_max_shuffle_rows(written_plans) < 4 * len(rows)


def test_class_based_backtest_matches_running_sum_backtest(spark, monkeypatch):
    timestamps = [datetime(2024, month, 1) for month in (1, 2, 3, 5)]
    rows = [
        (*row, random.Random(i).choice(timestamps))
        for i, row in enumerate(make_panel_ratings(200, 4))
    ]
    ratings = make_df(spark, rows, f"{RATINGS_SCHEMA}, rated_at timestamp_ntz")
    monkeypatch.setattr(hits, "PAIRS_PER_ROW", len(rows))
    running_sum_rows = backtest.backtest_by_quarter(ratings).collect()
    assert max(row.n_scored - row.n_fallback for row in running_sum_rows) > 50
    monkeypatch.setattr(hits, "PAIRS_PER_ROW", 4)
    assert_rows_equal(backtest.backtest_by_quarter(ratings), running_sum_rows)


def test_class_subsets_are_not_broadcast(spark):
    pairs = materialize(make_df(spark, make_panel_ratings(300, 7), RATINGS_SCHEMA))
    graph = ClassGraph.of(pairs, 1, hits.PopularMovies.most_rated(pairs, 7))
    large_df = spark.range(5_000_000).selectExpr("id AS class")
    assert "Broadcast" not in get_executed_plan(large_df.join(graph.subsets, "class"))
