import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tastemill.operators import corating, overlap
from tastemill.sources.tables import read_table
from tests.comparing import assert_rows_equal
from tests.datasets import make_df

SCHEMA = "user_id long, movie_id long, rating double"


def make_skewed_ratings(seed):
    """Generate ratings where about 1/sqrt(n) of users rate movie n and one user rates every movie."""
    rng = random.Random(seed)
    return {
        user
        * 2
        ** 33: {
            movie: rng.randint(1, 10) / 2
            for movie in range(1, 25)
            if user == 0 or rng.random() < 0.8 * movie**-0.5
        }
        for user in range(-20, 20)
    }


def make_ratings_df(spark, ratings):
    rows = [
        (user, *movie_rating)
        for user, movies in ratings.items()
        for movie_rating in movies.items()
    ]
    return make_df(spark, rows, SCHEMA)


def find_shared_movies(ratings, min_shared):
    for a, b in combinations(sorted(ratings), 2):
        if len(shared := ratings[a].keys() & ratings[b].keys()) >= min_shared:
            yield a, b, shared


@pytest.mark.parametrize(
    ("min_shared", "limits"),
    [
        (2, {}),
        (1, {"hot_members": 10, "tile_members": 4}),
        (3, {"hot_members": 10, "tile_members": 4}),
        (5, {"hot_members": 1, "tile_members": 3, "task_tokens": 20}),
    ],
)
def test_overlaps_are_exact_regardless_of_hot_key_threshold(spark, min_shared, limits):
    ratings = make_skewed_ratings(min_shared)
    asymmetric_sums = {"total": F.col("value_a") + 100 * F.col("value_b")}
    actual = overlap.overlaps(
        make_ratings_df(spark, ratings),
        "user_id",
        "movie_id",
        min_shared,
        value="rating",
        sums=asymmetric_sums,
        **limits,
    )
    expected = [
        (a, b, len(shared), sum(ratings[a][m] + 100 * ratings[b][m] for m in shared))
        for a, b, shared in find_shared_movies(ratings, min_shared)
    ]
    assert_rows_equal(actual, expected)


def test_overlaps_returns_only_pairs_with_a_flagged_member(spark):
    ratings = make_skewed_ratings(7)
    flagged_df = make_ratings_df(spark, ratings).withColumn(
        "flag", F.col("user_id") % 3 == 0
    )
    actual = overlap.overlaps(
        flagged_df,
        "user_id",
        "movie_id",
        3,
        involving="flag",
        hot_members=10,
        tile_members=4,
    )
    expected = [
        (a, b, len(shared)) if a % 3 == 0 else (b, a, len(shared))
        for a, b, shared in find_shared_movies(ratings, 3)
        if a % 3 == 0 or b % 3 == 0
    ]
    assert_rows_equal(actual, expected)


def test_overlap_histogram_counts_hot_key_pairs_without_enumerating_them(spark):
    n_users = 200_000
    movies = F.array(F.lit(-1), F.floor(F.col("id") / 2))
    pairs = spark.range(n_users).select(F.col("id").alias("user_id"), F.explode(movies))
    histogram = corating.overlap_histogram(pairs.toDF("user_id", "movie_id"))
    assert_rows_equal(histogram, [(1, n_users * (n_users - 2) // 2), (2, n_users // 2)])


def make_clustered_ratings_with_hot_keys(n_fans):
    """Generate ten-user clusters with their own movies, plus users who rate only three popular movies."""
    ratings = {
        user: {100 + user // 10 * 4 + n: 3.0 for n in range(4)} for user in range(100)
    }
    for user, movies in ratings.items():
        movies[user % 3] = 3.0
    return ratings | {
        -fan: dict.fromkeys(range(3), 3.0) for fan in range(1, n_fans + 1)
    }


@pytest.mark.parametrize("n_fans", [None, 5, 300])
def test_approximate_edges_match_exact_edges_with_fewer_candidate_pairs(
    spark, medium_dir, monkeypatch, n_fans
):
    original_partner_lists = overlap._partner_lists
    pair_counts = []

    def spy_partner_lists(*args):
        partners_df = original_partner_lists(*args)
        pair_counts.append(partners_df.agg(F.sum(F.size("members"))).first()[0])
        return partners_df

    monkeypatch.setattr(overlap, "_partner_lists", spy_partner_lists)
    if n_fans is None:
        ratings = read_table(spark, medium_dir, "panel_ratings")
    else:
        ratings = make_ratings_df(spark, make_clustered_ratings_with_hot_keys(n_fans))
    assert_rows_equal(
        corating.approximate_edges(ratings), corating.edges(ratings).collect()
    )
    assert pair_counts[0] < pair_counts[1]


def test_pairs_that_cannot_share_a_hot_token_are_pruned_before_lookup(
    spark, monkeypatch
):
    ratings = {user: {-1 - user % 8: 3.0, user // 16: 3.0} for user in range(320)}
    original_add_aside = overlap._add_aside
    lookup_counts = []

    def spy_add_aside(pairs, *args):
        lookup_counts.append(pairs.count())
        return original_add_aside(pairs, *args)

    monkeypatch.setattr(overlap, "_add_aside", spy_add_aside)
    actual = overlap.overlaps(
        make_ratings_df(spark, ratings), "user_id", "movie_id", 2, hot_members=20
    )
    expected = [(a, b, len(shared)) for a, b, shared in find_shared_movies(ratings, 2)]
    assert_rows_equal(actual, expected)
    assert lookup_counts[0] <= 3 * len(expected)


def test_partition_count_scales_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr(overlap, "TASK_MEETINGS", 50)
    ratings = {user: {user // 16: 3.0} for user in range(320)}
    actual = overlap.overlaps(make_ratings_df(spark, ratings), "user_id", "movie_id", 1)
    partition_sizes = [
        n for _, n in actual.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20 * 16 * 15 // 2
    assert max(partition_sizes) < 4 * 50


@pytest.mark.parametrize("least", [2, 4])
def test_overlaps_are_exact_when_hot_tokens_exceed_rank_limit(spark, least):
    rng = random.Random(5)
    ratings = {
        user: dict.fromkeys(rng.sample(range(70), user), 3.0) for user in range(1, 60)
    }
    actual = overlap.overlaps(
        make_ratings_df(spark, ratings), "user_id", "movie_id", least, hot_members=1
    )
    assert_rows_equal(
        actual,
        [(a, b, len(shared)) for a, b, shared in find_shared_movies(ratings, least)],
    )
