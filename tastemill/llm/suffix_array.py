"""Suffix arrays and maximal repeats for integer sequences that end in a unique sentinel."""

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling, re-sorting only suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    suffix_array = np.argsort(symbols)
    ranks = np.empty(len(symbols), np.int64)
    tied_indices = np.arange(len(symbols))
    keys = symbols[suffix_array]
    prefix_length = 1
    while len(tied_indices):
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffix_array[tied_indices]] = np.maximum.accumulate(
            tied_indices * is_boundary[:-1]
        )
        tied_indices = tied_indices[~(is_boundary[:-1] & is_boundary[1:])]
        tied_suffixes = suffix_array[tied_indices]
        keys = (
            ranks[tied_suffixes] * len(symbols) + ranks[tied_suffixes + prefix_length]
        )
        order = np.argsort(keys)
        suffix_array[tied_indices], keys, prefix_length = (
            tied_suffixes[order],
            keys[order],
            2 * prefix_length,
        )
    return suffix_array


def find_maximal_repeats(
    symbols: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both start positions and the length of repeats covering every repeated substring.

    Suffixes that share a prefix form an interval of the suffix array, so every repeat appears in
    the longest common prefix (LCP) of two adjacent suffixes. Most of these pairs just continue the
    pair that starts one symbol earlier. The rest are the maximal repeats, whose lengths sum to at
    most 2 n log n (Kärkkäinen, Manzini and Puglisi, 2009), so they are computed directly.
    """
    suffix_array = build_suffix_array(symbols)
    predecessor = np.zeros_like(suffix_array)
    predecessor[suffix_array[1:]] = suffix_array[:-1]
    is_repeat_start = symbols == symbols[predecessor]
    is_repeat_start[suffix_array[:1]] = False
    is_repeat_start[1:] &= ~(
        is_repeat_start[:-1] & (predecessor[1:] == predecessor[:-1] + 1)
    )
    starts = np.flatnonzero(is_repeat_start)
    return (
        starts,
        predecessor[starts],
        _common_prefix_lengths(symbols, starts, predecessor[starts]),
    )


def _common_prefix_lengths(
    symbols: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    lengths = np.ones(len(left_starts), np.int64)
    active = np.flatnonzero(symbols[left_starts + 1] == symbols[right_starts + 1])
    width = 2
    while len(active):
        offsets = lengths[active, None] + np.arange(width)
        left, right = (
            symbols.take(s[active, None] + offsets, mode="clip")
            for s in (left_starts, right_starts)
        )
        n_equal = np.logical_and.accumulate(left == right, axis=1).sum(axis=1)
        lengths[active] += n_equal
        active, width = active[n_equal == width], 2 * width
    return lengths
