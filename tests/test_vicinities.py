"""Compare neighborhood predictions with those from stored weights. All ratings are synthetic."""

import random
from datetime import datetime

import pytest

from tastemill.operators import backtest, fans, hits, vicinities
from tastemill.operators.fans import fit_predictor
from tastemill.plans.stages import materialize
from tests.comparing import assert_rows_equal
from tests.datasets import make_df
from tests.plans import get_max_shuffle_rows

RATINGS_SCHEMA = "user_id long, movie_id long, rating double"
PAIRS_SCHEMA = "user_id long, movie_id long"


def circles(n_users, n_popular_movies):
    """Generate ratings for clusters of 40 users, each cluster with 20 movies exclusive to it.

    Each popular movie is rated by about half of all users, across clusters.
    """
    rng = random.Random(n_users + n_popular_movies)
    return [
        (user * 2**33, movie, rng.randint(1, 15) / 3)
        for user in range(n_users)
        for movie in [
            *(user // 40 * 20 + n for n in rng.sample(range(20), 8)),
            *(
                popular_movie
                for popular_movie in range(-n_popular_movies, 0)
                if rng.random() < 0.5
            ),
        ]
    ]


def split(spark, rows):
    train = [row for index, row in enumerate(rows) if index % 7]
    return make_df(spark, train, RATINGS_SCHEMA), make_df(
        spark, [row[:2] for row in rows[::7]], PAIRS_SCHEMA
    )


def shifts(model, pairs):
    return model.shifts(pairs, [20, 100]).dropna(thresh=3)


def test_predictions_do_not_shuffle_user_pairs(spark, written_plans):
    rows = circles(1200, 1)
    train, pairs = split(spark, rows)
    assert (
        materialize(shifts(fit_predictor(train, pairs), pairs)).count()
        > len(rows) // 10
    )
    assert get_max_shuffle_rows(written_plans) < 1.5 * len(rows)
    assert not any("member_b" in plan for plan in written_plans)


def test_backtest_does_not_shuffle_user_pairs(spark, monkeypatch, written_plans):
    rng = random.Random(5)
    rows = [(*row, datetime(2023, rng.randint(1, 12), 15)) for row in circles(1200, 2)]
    ratings = make_df(spark, rows, f"{RATINGS_SCHEMA}, rated_at timestamp_ntz")
    result = materialize(backtest.backtest_by_quarter(ratings)).collect()
    assert any(row.n_fallback < row.n_scored for row in result)
    assert get_max_shuffle_rows(written_plans) < 1.5 * len(rows)
    assert not any("member_b" in plan for plan in written_plans)

    monkeypatch.setattr(vicinities, "USER_LOAD", 1)
    assert_rows_equal(backtest.backtest_by_quarter(ratings), result)
