"""Depth-first frequent itemset mining on basket bitsets (Eclat; Zaki, 2000)."""

from collections.abc import Iterator
from itertools import islice

import numpy as np

_SETS_PER_BATCH = 50_000


def combinations(
    min_support: int, items: np.ndarray, baskets: np.ndarray
) -> Iterator[tuple]:
    """Yield `(items, support)` columns for the frequent itemsets of two or more items."""
    basket_ids, basket_indices = np.unique(baskets, return_inverse=True)
    item_bitsets = []
    for item in np.unique(items).tolist():
        contains_item = np.zeros(len(basket_ids), dtype=bool)
        contains_item[basket_indices[items == item]] = True
        item_bitsets.append(
            (item, int.from_bytes(np.packbits(contains_item).tobytes(), "little"))
        )
    item_bitsets.sort(key=lambda entry: entry[1].bit_count())

    frequent_itemsets = _extend_itemsets([], item_bitsets, min_support)
    while batch := list(islice(frequent_itemsets, _SETS_PER_BATCH)):
        yield tuple(zip(*batch))


def _extend_itemsets(
    prefix: list, item_bitsets: list[tuple], min_support: int
) -> Iterator[tuple]:
    for position, (item, baskets) in enumerate(item_bitsets):
        itemset = [*prefix, item]
        extensions = []
        for other_item, other_baskets in item_bitsets[position + 1 :]:
            common_baskets = baskets & other_baskets
            if (support := common_baskets.bit_count()) >= min_support:
                extensions.append((other_item, common_baskets))
                yield [*itemset, other_item], support
        yield from _extend_itemsets(itemset, extensions, min_support)
