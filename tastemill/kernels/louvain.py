"""Louvain community detection (Blondel et al., 2008) on a bounded list of weighted edges.

Vertices are updated synchronously, half of them per sweep, so that the distributed implementation
can reproduce exactly the same steps.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np

from tastemill.kernels.graphs import components

# Local moving stops on convergence or after this many sweeps, and the graph is then contracted.
MAX_SWEEPS = 20


def schedule_bit_index(level: int, sweep: int) -> int:
    """Return the index of the random bit that assigns a vertex to the even or the odd sweep."""
    return (11 * level + sweep // 2) % 64


def communities(first_level: int, *edges: np.ndarray) -> Iterator[tuple]:
    """Yield `(vertex, minimum vertex id in its community)` columns for one connected graph.

    `edges` holds the two endpoint columns, the random bits of each endpoint, and the weights.
    Communities are split into connected components before each contraction. The algorithm stops
    when no merge of two communities increases modularity.
    """
    ids, first_indices, endpoints = np.unique(
        np.append(*edges[:2]), return_index=True, return_inverse=True
    )
    (u, v), random_bits, weight = (
        endpoints.reshape(2, -1),
        np.append(*edges[2:4])[first_indices],
        edges[4],
    )
    community_ids = ids
    membership = np.arange(len(ids))
    for level in count(first_level):
        u, v, weight = _sum_weights_by_pair(np.minimum(u, v), np.maximum(u, v), weight)
        degrees = np.bincount(np.append(u, v), np.tile(weight, 2))
        if not ((u != v) & (degrees.sum() * weight > degrees[u] * degrees[v])).any():
            break
        labels = _run_local_moves(
            level, random_bits, degrees, u[u != v], v[u != v], weight[u != v]
        )
        nodes = np.arange(len(random_bits))
        is_internal = labels[u] == labels[v]
        [(_, labels)] = components(
            np.append(nodes, u[is_internal]), np.append(nodes, v[is_internal])
        )
        roots, supernodes = np.unique(labels, return_inverse=True)
        u = supernodes[u]
        v = supernodes[v]
        membership = supernodes[membership]
        random_bits = random_bits[roots]
        community_ids = community_ids[roots]
    yield ids, community_ids[membership]


def _run_local_moves(
    level: int, random_bits: np.ndarray, degrees: np.ndarray, *edges: np.ndarray
) -> np.ndarray:
    """Return each node's community label after greedy moves that maximize modularity gain.

    A node can stay, join a neighbor's community, or return to its initial community.
    """
    labels = nodes = np.arange(len(degrees))
    u, v, weight = edges
    tails = np.concatenate([u, v, nodes, nodes])
    weights = np.concatenate([weight, weight, np.zeros(2 * len(nodes))])
    for sweep in range(MAX_SWEEPS):
        candidates = np.concatenate([labels[v], labels[u], labels, nodes])
        node, candidate, link_weight = _sum_weights_by_pair(tails, candidates, weights)
        is_current = candidate == labels[node]
        other_degrees = (
            np.bincount(labels, degrees, len(nodes))[candidate]
            - is_current * degrees[node]
        )
        ranking = np.lexsort(
            (
                candidate,
                is_current,
                degrees.sum() * link_weight - other_degrees * degrees[node],
                node,
            )
        )
        best_labels = candidate[ranking[np.cumsum(np.bincount(node)) - 1]]
        if (best_labels == labels).all():
            break
        labels = np.where(
            random_bits >> schedule_bit_index(level, sweep) & 1 == sweep % 2,
            best_labels,
            labels,
        )
    return labels


def _sum_weights_by_pair(
    first: np.ndarray, second: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group by `(first, second)` and return the distinct pairs with their total weights."""
    pairs, pair_indices = np.unique(first << 32 | second, return_inverse=True)
    return *np.divmod(pairs, 1 << 32), np.bincount(pair_indices, weight)
