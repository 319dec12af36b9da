import random
from collections import Counter
from itertools import combinations

import pytest

from tastemill.operators import containment, itemsets, sequences
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.datasets import make_df

SCHEMA = "basket long, item long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [
        (basket, (item - 2) * 2**40)
        for basket in range(-30, 30)
        for item in range(1, 11)
        if rng.random() < 0.95 * item**-0.6
    ]


@pytest.mark.parametrize(
    "limits",
    [{}, {"task_rows": 40}, {"task_rows": 0}, {"narrow_items": 4}, {"narrow_items": 0}],
)
def test_mining_is_exact_regardless_of_search_partitioning(spark, rows, limits):
    expected = brute_force.find_frequent_itemsets(rows, 7)
    assert max(len(items) for items, _ in expected) >= 4
    assert_rows_equal(
        itemsets.mine_frequent_itemsets(make_df(spark, rows, SCHEMA), 7, **limits),
        expected,
    )


@pytest.mark.parametrize("n_chunks", [2, 1000])
def test_two_pass_mining_matches_brute_force(spark, rows, n_chunks):
    actual = itemsets.mine_itemsets_two_pass(make_df(spark, rows, SCHEMA), 7, n_chunks)
    assert_rows_equal(actual, brute_force.find_frequent_itemsets(rows, 7))


def test_returns_no_itemsets_when_min_support_is_not_met(spark, rows):
    assert_rows_equal(
        itemsets.mine_frequent_itemsets(make_df(spark, rows, SCHEMA), 61), []
    )


def test_rejects_min_support_below_one(spark, rows):
    with pytest.raises(ValueError, match="support"):
        itemsets.mine_frequent_itemsets(make_df(spark, rows, SCHEMA), 0)


@pytest.mark.parametrize("size", [1, 3])
def test_candidates_have_only_frequent_subsets(spark, rows, size):
    frequent = {
        tuple(items)
        for items, _ in brute_force.find_frequent_itemsets(rows, 6)
        if len(items) == size
    }
    expected = [
        (list(candidate),)
        for candidate in combinations(sorted({item for _, item in rows}), size + 1)
        if frequent.issuperset(combinations(candidate, size))
    ]
    frequent_df = make_df(spark, [(items,) for items in frequent], "items array<long>")
    assert expected
    assert_rows_equal(itemsets.generate_candidates(frequent_df), expected)


def test_count_support_handles_any_itemset_size_and_unknown_items(spark, rows):
    rng = random.Random(4)
    items = [*sorted({item for _, item in rows}), 12345]
    candidates = [rng.sample(items, size) for size in range(1, 8) for _ in range(8)]
    baskets = brute_force.group_by_key(rows).values()
    actual = containment.count_support(
        make_df(spark, [(s,) for s in candidates], "items array<long>"),
        make_df(spark, rows, SCHEMA),
    )
    assert_rows_equal(
        actual,
        [(s, sum(basket.issuperset(s) for basket in baskets)) for s in candidates],
    )


def test_only_equal_sets_share_a_canonical_id(spark):
    sets = {5: [1, 2], 3: [2, 1], 4: [1], 6: range(30), 7: [*range(29), 99]}
    rows = [(set_id, item) for set_id, items in sets.items() for item in items]
    actual = containment.canonical_set_ids(
        make_df(spark, rows, "set_id long, item long")
    )
    assert_rows_equal(actual, [(5, 3), (3, 3), (4, 4), (6, 6), (7, 7)])


def test_frequent_sequences_are_exact_when_long_histories_are_tiled(spark, monkeypatch):
    monkeypatch.setattr(sequences, "TILE_MEMBERS", 3)
    histories = {
        user: random.Random(user).sample(range(6), 2 + user % 5) for user in range(40)
    }
    rows = [
        (user, movie, rated_at)
        for user in histories
        for rated_at, movie in enumerate(histories[user])
    ]
    events_df = make_df(spark, rows, "user_id long, movie_id long, rated_at long")
    counts = Counter()
    for history in histories.values():
        counts.update(
            subsequence
            for size in range(1, 7)
            for subsequence in combinations(history, size)
        )
    actual = sequences.frequent_sequences(events_df, 4).select("movie_ids", "support")
    assert_rows_equal(
        actual, [(list(movies), n) for movies, n in counts.items() if n >= 4]
    )
