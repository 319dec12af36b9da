"""Graph algorithms on a bounded, in-memory list of undirected edges."""

from collections.abc import Iterator

import numpy as np

# Multi-source BFS runs up to 64 sources at once, one per bit of a machine word (Then et al., 2014).
_LANES = 64
# Large graphs use fewer lanes, so that a BFS stores at most this many edge traversals.
_STEP_BUDGET = 32_000_000
_SAMPLE_SEED = 7


def components(src: np.ndarray, dst: np.ndarray) -> Iterator[tuple]:
    """Yield `(vertex, minimum vertex id in its connected component)` columns."""
    ids, u, v = _reindex_vertices(src, dst)
    yield ids, ids[_find_component_roots(u, v, len(ids))]


def block_tree(src: np.ndarray, dst: np.ndarray) -> Iterator[tuple]:
    """Yield `(vertex, parent, depth, subtree size, block of the parent edge)` columns.

    Builds the DFS tree of a connected graph (Hopcroft and Tarjan, 1973). A vertex starts a block
    (biconnected component), and is its id, if its subtree has no back edge above its parent.
    """
    ids, u, v = _reindex_vertices(src, dst)
    tails, n = np.concatenate([u, v]), len(ids)
    adjacency = np.split(
        np.concatenate([v, u])[np.argsort(tails)], np.cumsum(np.bincount(tails))
    )
    parent, depth, size, preorder = [0] * n, [0] + [-1] * (n - 1), [1] * n, []
    stack = [(0, iter(adjacency[0].tolist()))]
    while stack:
        vertex, neighbors = stack[-1]
        child = next((neighbor for neighbor in neighbors if depth[neighbor] < 0), None)
        if child is None:
            stack.pop()
            continue
        parent[child], depth[child] = vertex, len(stack)
        preorder.append(child)
        stack.append((child, iter(adjacency[child].tolist())))

    lowpoint = np.array(depth)
    np.minimum.at(lowpoint, tails, lowpoint[np.concatenate([v, u])])
    lowpoint = lowpoint.tolist()
    block = list(range(n))
    for vertex in reversed(preorder):
        size[parent[vertex]] += size[vertex]
        lowpoint[parent[vertex]] = min(lowpoint[parent[vertex]], lowpoint[vertex])
    for vertex in preorder:
        if lowpoint[vertex] < depth[vertex] - 1:
            block[vertex] = block[parent[vertex]]
    parent, depth, size, block = np.array([parent, depth, size, block])[:, preorder]
    yield ids[preorder], ids[parent], depth, size, ids[block]


def path_counts(
    share: int, n_shares: int, src: np.ndarray, dst: np.ndarray
) -> Iterator[tuple]:
    """Yield `(source, target, hops, shortest path count)` columns for one partition of the sources.

    Only pairs with `source < target` are included.
    """
    ids, u, v = _reindex_vertices(src, dst)
    for sources, n_paths, levels in _multi_source_bfs(
        u, v, len(ids), np.arange(share, len(ids), n_shares)
    ):
        hops = _slot_depths(levels, len(n_paths))
        reached = np.flatnonzero(hops)
        reached = reached[sources[reached % _LANES] < reached // _LANES]
        yield ids[sources[reached % _LANES]], ids[reached // _LANES], hops[
            reached
        ], n_paths[reached]


def hop_counts(
    share: int, n_shares: int, src: np.ndarray, dst: np.ndarray
) -> Iterator[tuple]:
    """Yield `(source, hops, vertex count at that distance)` columns for one source partition."""
    ids, u, v = _reindex_vertices(src, dst)
    for sources, n_paths, levels in _multi_source_bfs(
        u, v, len(ids), np.arange(share, len(ids), n_shares)
    ):
        slots = np.arange(len(n_paths))
        counts = np.bincount(
            _slot_depths(levels, len(n_paths)) * _LANES + slots % _LANES
        )
        nonzero_bins = _LANES + np.flatnonzero(counts[_LANES:])
        yield ids[sources[nonzero_bins % _LANES]], nonzero_bins // _LANES, counts[
            nonzero_bins
        ]


def betweenness(
    share: int,
    n_shares: int,
    n_sources: int,
    src: np.ndarray,
    dst: np.ndarray,
    *loads: np.ndarray,
) -> Iterator[tuple]:
    """Yield `(src, dst, partial betweenness)` columns for a partition of `n_sources` random sources.

    `loads` are optional weights for each edge's two endpoints: the number of original vertices
    that each endpoint represents. They default to 1.
    """
    ids, u, v = _reindex_vertices(src, dst)
    weights = np.empty(len(ids))
    weights[u], weights[v] = loads or (1, 1)
    sources = np.random.default_rng(_SAMPLE_SEED).permutation(len(ids))[
        share:n_sources:n_shares
    ]
    yield src, dst, _accumulate_edge_betweenness(u, v, weights, sources)


def thin(
    n_done: int, n_allowed: int, src: np.ndarray, dst: np.ndarray
) -> Iterator[tuple]:
    """Remove the highest-betweenness edges until the graph splits, for at most `n_allowed` rounds.

    Yields `(total removal rounds, is disconnected, vertex, vertex)` columns. If the graph is
    disconnected, the last two map each vertex to the minimum vertex id in its component.
    Otherwise they hold the remaining edges.
    """
    ids, u, v = _reindex_vertices(src, dst)
    for n_removals in range(n_done + 1, n_done + n_allowed + 1):
        scores = np.floor(
            np.round(
                _accumulate_edge_betweenness(
                    u, v, np.ones(len(ids)), np.arange(len(ids))
                )
                * 10,
                6,
            )
        )
        keep_mask = scores < scores.max()
        u, v = u[keep_mask], v[keep_mask]
        roots = _find_component_roots(u, v, len(ids))
        if roots.any():
            u, v = np.arange(len(ids)), roots
            break
    yield np.full(len(u), n_removals), np.full(len(u), roots.any()), ids[u], ids[v]


def growth(
    score: np.ndarray,
    src: np.ndarray,
    dst: np.ndarray,
    src_load: np.ndarray,
    dst_load: np.ndarray,
) -> Iterator[tuple]:
    """Add edges in ascending score order, tracking component edge counts with union-find.

    `src_load` and `dst_load` are the numbers of edges already contracted into each endpoint.
    Yields, per edge, its score, whether it merges two components, and the previous edge count of
    each component. The second count is 0 for an edge within a single component.
    """
    ids, u, v = _reindex_vertices(src, dst)
    initial_counts = np.zeros(len(ids), dtype=np.int64)
    initial_counts[u], initial_counts[v] = src_load, dst_load
    edge_counts = initial_counts.tolist()
    parent = list(range(len(ids)))

    def find(vertex: int) -> int:
        while parent[vertex] != vertex:
            parent[vertex] = parent[parent[vertex]]
            vertex = parent[vertex]
        return vertex

    order = np.argsort(score)
    events = []
    for left, right in zip(u[order].tolist(), v[order].tolist()):
        left, right = find(left), find(right)
        n_merged_edges = edge_counts[right] if left != right else 0
        events.append((left != right, edge_counts[left], n_merged_edges))
        parent[right] = left
        edge_counts[left] += n_merged_edges + 1
    yield score[order], *zip(*events)


def _reindex_vertices(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    return ids, endpoints[: len(src)], endpoints[len(src) :]


def _find_component_roots(u: np.ndarray, v: np.ndarray, n_vertices: int) -> np.ndarray:
    """Return the minimum vertex in each vertex's component, using hooking and pointer jumping."""
    root = np.arange(n_vertices)
    while (root[u] != root[v]).any():
        np.minimum.at(root, np.maximum(root[u], root[v]), np.minimum(root[u], root[v]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _multi_source_bfs(
    u: np.ndarray, v: np.ndarray, n_vertices: int, sources: np.ndarray
) -> Iterator:
    """Run bit-parallel breadth-first searches in batches of up to 64 sources.

    A slot is `vertex * 64 + lane`. Each batch yields its sources, the shortest path count per
    slot, and the traversals at each depth: the edge indices, the offset of each edge's first
    traversal, and the parent and child slots.
    """
    tail = np.concatenate([u, v])
    head = np.concatenate([v, u])
    batch_size = int(np.clip(_STEP_BUDGET // len(u), 1, _LANES))
    for start in range(0, len(sources), batch_size):
        batch_sources = sources[start : start + batch_size]
        lanes = np.arange(len(batch_sources))
        frontier = np.zeros(n_vertices, dtype="<u8")
        frontier[batch_sources] = np.uint64(1) << lanes.astype(np.uint64)
        unvisited = ~frontier
        n_paths = np.zeros(n_vertices * _LANES)
        n_paths[batch_sources * _LANES + lanes] = 1
        levels = []
        while (active_lanes := frontier[tail] & unvisited[head]).any():
            arcs = np.flatnonzero(active_lanes != 0)
            masks = active_lanes[arcs]
            frontier = np.zeros_like(frontier)
            np.bitwise_or.at(frontier, head[arcs], masks)
            unvisited &= ~frontier

            bits = np.flatnonzero(
                np.unpackbits(masks.view(np.uint8), bitorder="little").view(bool)
            )
            step_arc = bits // _LANES
            lane = bits & (_LANES - 1)
            parent = (tail[arcs] * _LANES)[step_arc] + lane
            child = (head[arcs] * _LANES)[step_arc] + lane
            np.add.at(n_paths, child, n_paths[parent])
            n_steps = np.bitwise_count(masks).astype(np.intp)
            levels.append((arcs % len(u), np.cumsum(n_steps) - n_steps, parent, child))
        yield batch_sources, n_paths, levels


def _slot_depths(levels: list[tuple], n_slots: int) -> np.ndarray:
    """Return the BFS depth of each slot, or 0 for sources and unused lanes."""
    hops = np.zeros(n_slots, dtype=np.int32)
    for depth, (_, _, _, child) in enumerate(levels, start=1):
        hops[child] = depth
    return hops


def _accumulate_edge_betweenness(
    u: np.ndarray, v: np.ndarray, weights: np.ndarray, sources: np.ndarray
) -> np.ndarray:
    """Compute edge betweenness from `sources`, halved as edges are undirected (Brandes, 2001)."""
    scores = np.zeros(len(u))
    for batch_sources, n_paths, levels in _multi_source_bfs(
        u, v, len(weights), sources
    ):
        n_pairs = np.outer(weights, np.resize(weights[batch_sources], _LANES)).ravel()
        flow_per_path = n_pairs / np.maximum(n_paths, 1)
        for edges, offsets, parent, child in reversed(levels):
            flow = flow_per_path[child]
            np.add.at(flow_per_path, parent, flow)
            np.add.at(scores, edges, np.add.reduceat(flow * n_paths[parent], offsets))
    return scores / 2
