"""Tests for shuffle behavior in matrix factorization, using synthetic ratings."""

import numpy as np
import pytest
from tastemill.operators import holdout
from tastemill.plans import tasks
from tests.comparing import assert_rows_equal
from tests.datasets import make_df


def test_holdout_split_uses_single_shuffle(spark, written_plans):
    rows = [
        (1, 1, 2.0),
        (1, 1, 4.0),
        (1, 2, 3.0),
        (1, 2, 3.0),
        (1, 2, 1.0),
        (2, 1, 9.0),
    ]
    rows += [(2, 2, None), (None, 1, 3.0), (2**40, 1, 0.0), (3, 3, float("nan"))]
    ratings = make_df(spark, rows, "user_id long, movie_id long, rating double")
    holdout_rows = [(1, 1), (1, 1), (2, 1), (7, 7), (None, 1), (1, None)]
    pairs = make_df(spark, holdout_rows, "user_id long, movie_id long")
    train, targets = holdout.split(ratings, pairs)
    [plan] = written_plans
    assert plan.split("== Initial Plan")[0].count("Exchange") == 1
    assert_rows_equal(
        train.drop("is_highest"), holdout.select_training_rows(ratings, pairs).collect()
    )
    assert_rows_equal(targets, holdout.build_targets(ratings, pairs).collect())
    assert_rows_equal(
        holdout.keep_highest_ratings(train), [(1, 2, 3.0), (2**40, 1, 0.0)]
    )


@pytest.mark.parametrize("bundled_blocks", [2, 3])
def test_each_block_receives_all_rows_with_or_without_batching(
    spark, monkeypatch, bundled_blocks
):
    def aggregate_block(block, ids):
        yield [block], [len(ids)], [ids.sum()]

    monkeypatch.setattr(tasks, "BUNDLED_BLOCKS", bundled_blocks)
    df = spark.range(3000).selectExpr("id", "int(id % 3) AS block")
    actual = tasks.apply_per_block(
        df, 3, aggregate_block, ["block", "id"], "seen int, n long, total long"
    )
    assert_rows_equal(actual, [(n, n, 1000, sum(range(n, 3000, 3))) for n in range(3)])
