"""Tests for shuffle pruning in the containment join, using synthetic baskets."""

import random
from collections import Counter
from itertools import combinations

from tastemill.operators import containment
from tastemill.plans.stages import materialize
from tests.comparing import assert_rows_equal
from tests.datasets import make_df
from tests.plans import get_max_shuffle_rows


def test_skips_basket_lookups_for_items_missing_from_signature(spark, written_plans):
    rng = random.Random(2)
    basket_items = [sorted(rng.sample(range(24), 3)) for _ in range(3000)]
    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    triples = [(list(triple),) for triple in combinations(range(24), 3)]
    # Force a sort-merge join: lookups only shuffle when the baskets are too large to broadcast.
    baskets = make_df(spark, rows, "basket long, item long").hint("merge")
    support_df = containment.count_support(
        make_df(spark, triples, "items array<int>"), baskets
    )
    expected_support = Counter(map(tuple, basket_items))
    assert_rows_equal(
        materialize(support_df),
        [(items, expected_support[tuple(items)]) for [items] in triples],
    )
    assert get_max_shuffle_rows(written_plans) < 2.5 * len(rows)
