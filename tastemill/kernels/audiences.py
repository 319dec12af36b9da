"""Bitset kernels that compare users within a bounded-size tile of one movie's raters.

`classes` holds one bitset per user, marking the popular movies ("hits") that the user rated.
"""

from collections.abc import Iterator, Sequence

import numpy as np

# Number of users compared against a tile per batch, small enough to fit in the CPU cache.
_COMPARISON_BATCH_SIZE = 64
_LEVELS = 64


def shared_hit_counts(
    min_hits: int, users: np.ndarray, classes: np.ndarray, sides: np.ndarray
) -> Iterator[tuple]:
    """Yield `(user, shared hit count, number of other users sharing exactly that many hits)`.

    Users on side `s` are compared with those on side `-s`, so side 0 is compared with itself.
    """
    is_eligible = np.bitwise_count(classes) >= min_hits
    for side in set(sides[is_eligible].tolist()):
        side_indices = np.flatnonzero(is_eligible & (sides == side))
        opposite_bitsets = classes[is_eligible & (sides == -side)]
        for start in range(0, len(side_indices), _COMPARISON_BATCH_SIZE):
            batch_indices = side_indices[start : start + _COMPARISON_BATCH_SIZE]
            row_offsets = np.arange(len(batch_indices)) * _LEVELS
            bin_indices = (
                np.bitwise_count(classes[batch_indices, None] & opposite_bitsets)
                + row_offsets[:, None]
            )
            counts = np.bincount(
                bin_indices.ravel(), minlength=len(batch_indices) * _LEVELS
            )
            if side == 0:
                counts[row_offsets + np.bitwise_count(classes[batch_indices])] -= 1
            counts = counts.reshape(-1, _LEVELS)[:, min_hits:]
            rows, cols = counts.nonzero()
            yield users[batch_indices[rows]], cols + min_hits, counts[rows, cols]


def spanning_links(
    thresholds: Sequence[int], users: np.ndarray, classes: np.ndarray, _: np.ndarray
) -> Iterator[tuple]:
    """Yield the `(user, parent, threshold)` edges of a BFS spanning forest for each threshold.

    All users in the tile already share its movie, so an edge needs `threshold - 1` shared hits.
    """
    for threshold in thresholds:
        unvisited = np.flatnonzero(np.bitwise_count(classes) >= threshold - 1)
        while len(unvisited) > 1:
            frontier, unvisited = unvisited[:1], unvisited[1:]
            while len(frontier) and len(unvisited):
                n_shared_hits = np.bitwise_count(
                    classes[unvisited, None] & classes[frontier]
                )
                is_adjacent = n_shared_hits.max(axis=1) >= threshold - 1
                parents = frontier[n_shared_hits[is_adjacent].argmax(axis=1)]
                frontier = unvisited[is_adjacent]
                unvisited = unvisited[~is_adjacent]
                if len(frontier):
                    yield users[frontier], users[parents], np.full(
                        len(frontier), threshold
                    )
