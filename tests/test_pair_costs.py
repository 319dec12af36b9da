"""Tests for pruning in frequent pair mining."""

from tastemill.operators import itemsets
from tests.comparing import assert_rows_equal
from tests.datasets import make_df


def test_infrequent_items_are_pruned_before_pairing(spark, monkeypatch):
    original_overlaps = itemsets.overlaps
    row_counts = []

    def spy_overlaps(df, *args):
        row_counts.append(df.count())
        return original_overlaps(df, *args)

    monkeypatch.setattr(itemsets, "overlaps", spy_overlaps)
    rows = [(basket, item) for basket in range(3) for item in (-1, -2)]
    rows += [(basket, item) for basket in range(2) for item in range(100)]
    actual = itemsets.mine_frequent_pairs(
        make_df(spark, rows, "basket long, item long"), 3
    )
    assert_rows_equal(actual, [([-2, -1], 3)])
    assert row_counts == [6]
