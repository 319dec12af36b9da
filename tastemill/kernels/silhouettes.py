"""Silhouette scores (Rousseeuw, 1987) for a partition of a batch's points, along its dendrogram.

A batch has one row per point: its zero-based index, its features, and the two clusters joined by
the merge step with the same index.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np

# Points are processed in blocks, each with at most this many distances to the whole batch.
_DISTANCES_PER_BLOCK = 8_000_000


def totals(share: int, n_shares: int, *batch: np.ndarray) -> Iterator[tuple]:
    """Yield `(k, sum of silhouettes)` columns for every number of clusters."""
    features, left, right = _sort_columns(*batch)
    score_sums = np.zeros(len(features))
    for rows in _iter_row_blocks(share, n_shares, len(features)):
        score_sums += [
            scores.sum()
            for scores in _iter_silhouettes_by_merge(rows, features, left, right)
        ]
    yield np.arange(len(features), 0, -1), score_sums


def at_count(k: int, share: int, n_shares: int, *batch: np.ndarray) -> Iterator[tuple]:
    """Yield `(point, cluster, index in cluster, cluster size, score)` columns for `k` clusters."""
    features, left, right = _sort_columns(*batch)
    n = len(features)
    sizes = [1] * n
    for step in range(n - k):
        sizes.append(sizes[left[step]] + sizes[right[step]])
    root = np.arange(len(sizes))
    position = np.zeros(len(sizes), np.int64)
    for step in reversed(range(n - k)):
        root[left[step]] = root[right[step]] = root[n + step]
        position[left[step]], position[right[step]] = (
            position[n + step],
            position[n + step] + sizes[left[step]],
        )
    for rows in _iter_row_blocks(share, n_shares, n):
        scores = next(
            islice(_iter_silhouettes_by_merge(rows, features, left, right), n - k, None)
        )
        yield rows, root[rows], position[rows], np.take(sizes, root[rows]), scores


def _sort_columns(sort_keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(sort_keys)
    return [column[order] for column in columns]


def _iter_row_blocks(share: int, n_shares: int, n_points: int) -> Iterator[np.ndarray]:
    rows = np.arange(share, n_points, n_shares)
    block_size = max(1, _DISTANCES_PER_BLOCK // n_points)
    return (
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    )


def _iter_silhouettes_by_merge(
    rows: np.ndarray, features: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the silhouette scores of `rows` before any merge and then after each merge.

    A merged cluster is never closer than the closer of its two children, so a point's nearest
    neighboring cluster is only recomputed when that cluster is involved in a merge.
    """
    dist_sums = np.sqrt(
        sum(np.square(feature[:, None] - feature[rows]) for feature in features.T)
    )
    sizes = np.ones(len(features))
    slots = list(range(len(features)))
    labels = rows.copy()
    nearest = np.zeros_like(rows)
    inter_dist = np.zeros(len(rows))
    stale = all_points = np.arange(len(rows))
    for left_child, right_child in zip(left, right):
        active = np.flatnonzero(sizes)[:, None]
        means = np.where(
            active == labels[stale], np.inf, dist_sums[active, stale] / sizes[active]
        )
        nearest[stale], inter_dist[stale] = active[means.argmin(axis=0), 0], means.min(
            axis=0
        )
        intra_dist = dist_sums[labels, all_points] / np.maximum(sizes[labels] - 1, 1)
        max_dist = np.maximum(intra_dist, inter_dist)
        is_defined = (sizes[labels] > 1) & (max_dist > 0) & (max_dist < np.inf)
        yield np.divide(
            inter_dist - intra_dist, max_dist, out=np.zeros(len(rows)), where=is_defined
        )

        dst_slot = slots[left_child]
        src_slot = slots[right_child]
        dist_sums[dst_slot] += dist_sums[src_slot]
        sizes[dst_slot], sizes[src_slot] = sizes[dst_slot] + sizes[src_slot], 0
        labels[labels == src_slot] = dst_slot
        slots.append(dst_slot)
        stale = np.flatnonzero((nearest == dst_slot) | (nearest == src_slot))
