"""Operator tests on small synthetic inputs, with expected results computed by hand."""

from datetime import datetime
from math import nan

import pytest

from tastemill.operators import (
    averages,
    baskets,
    corating,
    evaluation,
    holdout,
    modularity,
    patterns,
    quality,
    similarity,
)
from tests.comparing import assert_rows_equal
from tests.datasets import make_df

PAIRS_SCHEMA = "user_id long, movie_id long"
RATINGS_SCHEMA = f"{PAIRS_SCHEMA}, rating double"
EDGES_SCHEMA = "src long, dst long"


@pytest.fixture(scope="module")
def catalog(spark):
    """Return the viewer and movie dimension tables."""
    viewers = [(1, "M"), (2, "F"), (3, "Male"), (4, None)]
    movies = [(10, "A", "Drama|Crime|Drama|"), (11, None, "Crime"), (12, "C", None)]
    return (
        make_df(spark, viewers, "user_id long, gender string"),
        make_df(spark, movies, "movie_id long, title string, genres string"),
    )


@pytest.fixture(scope="module")
def mined(spark):
    """Return the itemsets with support >= 2 in baskets {1,2,3}, {1,2,3}, {1,2}, {1}, {1}, {4}."""
    supports = {
        (1,): 5,
        (2,): 3,
        (3,): 2,
        (1, 2): 3,
        (1, 3): 2,
        (2, 3): 2,
        (1, 2, 3): 2,
    }
    return make_df(spark, list(supports.items()), "items array<long>, support long")


def test_gender_gaps_require_min_ratings_and_break_ties_by_id(spark, catalog):
    scores = {
        10: ([5, 4], [3, 2]),
        9: ([1, 1], [3, 3]),
        11: ([5, 5], [1, 99]),
        12: ([3, 3], [3, 2]),
    }
    rows = [
        (u, m, r)
        for m, by_user in scores.items()
        for u, values in enumerate(by_user, 1)
        for r in values
    ]
    ratings = make_df(spark, [*rows, (3, 10, 0), (2, 11, None)], RATINGS_SCHEMA)
    expected = [(1, 9, None, 2, 2, 1.0, 3.0), (2, 10, "A", 2, 2, 4.5, 2.5)]
    assert_rows_equal(
        averages.top_gender_gaps(ratings, *catalog, count=2, min_ratings=2), expected
    )


def test_genre_means_count_each_rating_once_per_genre(spark, catalog):
    ratings = make_df(
        spark,
        [(1, 10, 5), (2, 10, 0), (1, 11, 1), (4, 11, 5), (1, 12, 5)],
        RATINGS_SCHEMA,
    )
    assert_rows_equal(
        averages.mean_by_single_genre(ratings, *catalog),
        [
            *[("Drama", "M", 1, 5.0), ("Drama", "F", 1, 0.0), ("Drama", None, 2, 2.5)],
            *[("Crime", "M", 2, 3.0), ("Crime", "F", 1, 0.0), ("Crime", None, 3, 2.0)],
        ],
    )


def test_enrichment_keeps_duplicates_and_nulls_but_drops_unmatched_keys(spark, catalog):
    rows = [
        (4, 11, None),
        (1, 12, 99),
        (1, 12, 99),
        (7, 10, 1),
        (1, 7, 1),
        (None, 10, 1),
    ]
    expected = [
        (4, 11, None, None, None, "Crime"),
        *[(1, 12, 99.0, "M", "C", None)] * 2,
    ]
    assert_rows_equal(
        averages.enrich_ratings(make_df(spark, rows, RATINGS_SCHEMA), *catalog),
        expected,
    )


def test_integrity_audit_counts_each_violation_type(spark, catalog):
    day = datetime(2024, 1, 1)
    rows = [
        (1, 10, 5, day),
        (1, 10, 5, day),
        (1, 10, 0, None),
        (2, 10, 3, day),
        (2, 10, 9, day),
    ]
    rows += [(None, 7, None, None), (None, 7, None, None), (8, 11, nan, day)]
    ratings = make_df(spark, rows, f"{RATINGS_SCHEMA}, rated_at timestamp_ntz")
    assert_rows_equal(
        quality.audit_integrity(ratings, *catalog), [(8, 2, 4, 1, 2, 2, 1)]
    )


def test_closed_itemsets_and_support_threshold_sweep(mined):
    expected_closed = [([1], 5, False), ([1, 2], 3, False), ([1, 2, 3], 2, True)]
    assert_rows_equal(patterns.find_closed_itemsets(mined), expected_closed)
    sweep = patterns.sweep_support_thresholds(mined, [3, 5, 6])
    assert_rows_equal(sweep, [(3, 1, 2, 2), (3, 2, 1, 2), (5, 1, 1, 1)])


def test_association_rule_min_confidence_is_inclusive(mined):
    assert_rows_equal(
        patterns.generate_association_rules(mined, n_baskets=6, min_confidence=0.6),
        [
            *[([1], 2, 3, 0.6, 1.2), ([2], 1, 3, 1.0, 1.2), ([2], 3, 2, 2 / 3, 2.0)],
            *[([3], 1, 2, 1.0, 1.2), ([3], 2, 2, 1.0, 2.0), ([1, 2], 3, 2, 2 / 3, 2.0)],
            *[([1, 3], 2, 2, 1.0, 2.0), ([2, 3], 1, 2, 1.0, 1.2)],
        ],
    )


def test_apply_rules_prefers_highest_confidence_then_shortest_antecedent(spark, mined):
    basket_items = [(7, 2), (7, 3), (8, 2), (9, 3), (5, 1), (5, 2), (5, 3), (6, 4)]
    rules = patterns.generate_association_rules(mined, n_baskets=6, min_confidence=0.6)
    assert_rows_equal(
        patterns.apply_rules(
            rules, make_df(spark, basket_items, "basket long, item long")
        ),
        [
            (7, 1, 1, 3, [2], 1.0, 1.2),
            *[(8, 1, 1, 1, [2], 1.0, 1.2), (8, 3, 2, 1, [2], 2 / 3, 2.0)],
            *[(9, 1, 1, 1, [3], 1.0, 1.2), (9, 2, 2, 1, [3], 1.0, 2.0)],
        ],
    )


def test_compare_audiences_uses_min_support_of_twenty(spark):
    genders = ["M"] * 19 + ["FEMALE"] + ["F"] * 19 + ["m", None]
    raters = {1: range(41), 2: range(22), 3: range(1, 20), 4: range(19, 39)}
    basket_items = make_df(
        spark, [(u, m) for m in raters for u in raters[m]], "basket long, item long"
    )
    viewers = make_df(spark, list(enumerate(genders)), "user_id long, gender string")
    assert_rows_equal(
        patterns.compare_audiences(basket_items, viewers, {"male": "M", "female": "F"}),
        [
            *[([1], 20, 20, "both"), ([2], 20, 3, "male"), ([1, 2], 20, 3, "male")],
            *[([4], 1, 20, "female"), ([1, 4], 1, 20, "female")],
        ],
    )


def test_basket_items_are_deduplicated_sorted_and_counted(spark):
    df = make_df(
        spark, [(1, 10), (1, 9), (1, 10), (1, None), (2, None), (None, 9)], PAIRS_SCHEMA
    )
    assert_rows_equal(
        baskets.collect_item_lists(df, "user_id", "movie_id"), [(1, [9, 10], 2)]
    )
    pairs = [(user, 1) for user in range(20)] + [(user, 2) for user in range(6, 25)]
    supports = baskets.item_support(
        baskets.movies_by_user(make_df(spark, pairs * 2, PAIRS_SCHEMA))
    )
    assert_rows_equal(supports, [(1, 20, 25, 0.8, True), (2, 19, 25, 0.76, False)])


def test_holdout_split_profiles_and_coverage(spark):
    rows = [
        (1, 10, 2),
        (1, 10, 3),
        (1, 12, 5),
        (1, 11, 0),
        (2, 10, 4),
        (2, 11, 9),
        (3, 13, 1),
    ]
    pair_rows = [
        (1, 10),
        (1, 10),
        (2, 11),
        (3, 13),
        (3, 10),
        (1, 13),
        (None, 10),
        (None, 10),
    ]
    ratings = make_df(spark, rows, RATINGS_SCHEMA)
    pairs = make_df(spark, pair_rows, PAIRS_SCHEMA)
    expected_holdout = [(1, 10, 2.0), (1, 10, 3.0)] * 2 + [(3, 13, 1.0)]
    assert_rows_equal(holdout.select_holdout_rows(ratings, pairs), expected_holdout)
    assert_rows_equal(
        holdout.profiles(holdout.select_training_rows(ratings, pairs)),
        [(1, [11, 12], [0.0, 5.0], 2, 2.5), (2, [10], [4.0], 1, 4.0)],
    )
    assert_rows_equal(
        holdout.compute_coverage(ratings, pairs),
        [
            *[("warm", True, 2, 1), ("warm", False, 1, 1), ("cold_both", True, 1, 1)],
            *[
                ("cold_user", False, 1, 1),
                ("cold_movie", False, 1, 1),
                ("null_id", False, 2, 1),
            ],
        ],
    )


def test_cosine_neighbors_break_ties_by_lowest_user_id(spark):
    vectors = {1: [3, 4], 2: [4, 3], 3: [2, 1.5], 4: [0, 0], 5: [5]}
    rows = [
        (user, *movie_rating)
        for user, vector in vectors.items()
        for movie_rating in enumerate(vector)
    ]
    assert_rows_equal(
        similarity.find_cosine_neighbors(
            make_df(spark, rows, RATINGS_SCHEMA), count=1, min_shared=2
        ),
        [(1, 1, 2, 2, 0.96), (2, 1, 3, 2, 1.0), (3, 1, 2, 2, 1.0), (4, 1, 1, 2, 0.0)],
    )


def test_similar_movies_require_positive_correlation(spark):
    vectors = {1: [1, 2, 3], 2: [1, 3, 2], 3: [3, 2, 1], 4: [4, 4, 4], 5: [1, 2]}
    rows = [
        (user, movie, r)
        for movie, vector in vectors.items()
        for user, r in enumerate(vector)
    ]
    actual = similarity.find_similar_movies(
        make_df(spark, rows, RATINGS_SCHEMA), count=5, min_shared=3
    )
    assert_rows_equal(actual, [(1, 1, 2, 3, 0.5), (2, 1, 1, 3, 0.5)])


def test_hit_rates_are_micro_averaged_across_users(spark):
    liked = make_df(spark, [(1, 10), (1, 11), (1, 12), (2, 10)], PAIRS_SCHEMA)
    recommendations = make_df(
        spark, [(1, 11, 1), (1, 9, 2), (3, 10, 1)], f"{PAIRS_SCHEMA}, place int"
    )
    expected = [(1, 3, [11, 9], 1, 0.25), (2, 1, [], 0, 0.25)]
    assert_rows_equal(
        evaluation.compute_hit_rates(liked, {"own": recommendations}), expected
    )


def test_corating_degrees_and_threshold_sweep(spark):
    movies_by_user = {
        1: [1, 2, 3],
        2: [1, 2, 3, 4, 5],
        3: [4, 5],
        4: [6, 7, 7],
        5: [6, 7],
        6: [1],
    }
    ratings = make_df(
        spark,
        [(u, m) for u, movies in movies_by_user.items() for m in movies],
        PAIRS_SCHEMA,
    )
    degrees = corating.graph(ratings, min_shared=2).degrees()
    assert_rows_equal(degrees, [(1, 1), (2, 2), (3, 1), (4, 1), (5, 1), (6, 0)])
    expected = [(2, 5, 3, 2, 3), (3, 2, 1, 1, 2), (4, 0, 0, 0, 0)]
    assert_rows_equal(corating.threshold_sweep(ratings, [2, 3, 4]), expected)


def test_community_profiles(spark, catalog):
    edges = make_df(spark, [(1, 2), (1, 3), (2, 3), (3, 4)], EDGES_SCHEMA)
    members = make_df(
        spark, [(1, 1), (2, 1), (3, 1), (4, 4)], "user_id long, community_id long"
    )
    ratings = make_df(
        spark, [(1, 10), (1, 10), (2, 11), (3, 12), (4, 12)], PAIRS_SCHEMA
    )
    assert_rows_equal(
        modularity.build_community_profiles(edges, members, ratings, catalog[1]),
        [(1, 3, 3, 1, 3 / 4 - 49 / 64, "Crime"), (4, 1, 0, 1, -1 / 64, None)],
    )
