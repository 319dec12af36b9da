"""Min-cost flow from text pools to source quotas, with a convex cost for reusing a pool."""

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np

# A pool's cost is quadratic in its passes, approximated by this many linear steps per pass.
STEPS_PER_PASS = 8


def route(
    pool: np.ndarray,
    pool_size: np.ndarray,
    source: np.ndarray,
    quota: np.ndarray,
    max_passes: int,
) -> Iterator[tuple]:
    """Yield the min-cost maximum flow over the given arcs as `(pool, source, words)` columns.

    Uses successive shortest paths. Only a pool's supply steps carry a cost, so any augmenting path
    from the cheapest step that still has one is a shortest path.
    """
    arcs = list(zip(pool.tolist(), source.tolist()))
    pool_sizes = dict(zip(pool.tolist(), pool_size.tolist()))
    demand = dict(sorted(zip(source.tolist(), quota.tolist())))
    pools_by_source = defaultdict(list)
    flows = defaultdict(dict)
    used = dict.fromkeys(pool_sizes, 0)
    for pool_id, source_id in sorted(arcs):
        pools_by_source[source_id].append(pool_id)
        flows[pool_id][source_id] = 0

    for step in range(1, max_passes * STEPS_PER_PASS + 1):
        supply = {
            p: size * step // STEPS_PER_PASS - used[p] for p, size in pool_sizes.items()
        }
        exhausted = set()
        for source_id in demand:
            while demand[source_id] and (
                path := _find_augmenting_path(
                    source_id, pools_by_source, flows, supply, exhausted
                )
            ):
                forward, backward = path[::2], path[1::2]
                pool_id = forward[0][0]
                bottleneck = min(
                    demand[source_id],
                    supply[pool_id],
                    *(flows[p][s] for p, s in backward),
                )
                for path_arcs, delta in (
                    (forward, bottleneck),
                    (backward, -bottleneck),
                ):
                    for p, s in path_arcs:
                        flows[p][s] += delta
                demand[source_id] -= bottleneck
                supply[pool_id] -= bottleneck
                used[pool_id] += bottleneck
    yield pool, source, np.array([flows[p][s] for p, s in arcs], np.int64)


def _find_augmenting_path(
    target: int, pools_by_source: dict, flows: dict, supply: dict, exhausted: set
) -> list[tuple[int, int]]:
    """Return alternating forward and backward arcs from a pool with remaining supply to `target`.

    Sources visited by a failed search are added to `exhausted` and skipped in later searches.
    """
    paths, visited_pools = {target: []}, set()
    queue = deque([] if target in exhausted else [target])
    while queue:
        source = queue.popleft()
        for pool in pools_by_source[source]:
            if supply[pool]:
                return [(pool, source), *paths[source]]
        for pool in pools_by_source[source]:
            if pool not in visited_pools:
                visited_pools.add(pool)
                for neighbor, flow in flows[pool].items():
                    if flow and neighbor not in paths and neighbor not in exhausted:
                        paths[neighbor] = [
                            (pool, neighbor),
                            (pool, source),
                            *paths[source],
                        ]
                        queue.append(neighbor)
    exhausted.update(paths)
    return []
