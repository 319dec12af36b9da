"""Tests for selecting the candidate baskets that a micro-batch of ratings is compared with."""

from tastemill.streaming import baskets
from tests.comparing import assert_rows_equal
from tests.datasets import make_df


def test_candidate_pairs_are_pruned_only_for_small_batches(spark, written_plans):
    rows = [(user, user // 2 * 3 + n, user < 8) for user in range(20) for n in range(3)]
    pairs = make_df(spark, rows, "user_id long, movie_id long, is_new boolean")
    large_batch_candidates = baskets._filter_candidate_pairs(
        pairs, pairs.filter("user_id < 8"), 3
    )
    assert not written_plans
    assert_rows_equal(large_batch_candidates, [(*row, row[0] < 8) for row in rows])

    small_batch_candidates = baskets._filter_candidate_pairs(
        pairs, pairs.filter("user_id = 0"), 3
    )
    expected = [(*row, row[0] == 0) for row in rows[:6]]
    assert_rows_equal(
        small_batch_candidates.select(*pairs.columns, "is_active"), expected
    )
