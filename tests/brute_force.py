"""Brute-force reference implementations that compute expected results on small inputs."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def group_by_key(pairs) -> dict:
    """Group `(key, value)` pairs into a set of values per key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def find_frequent_itemsets(rows, min_support: int) -> list[tuple]:
    """Find frequent itemsets by counting every subset of every basket."""
    counts = Counter(
        subset
        for items in group_by_key(rows).values()
        for size in range(1, len(items) + 1)
        for subset in combinations(sorted(items), size)
    )
    return [
        (list(items), support)
        for items, support in counts.items()
        if support >= min_support
    ]


def find_shortest_paths(edges) -> dict:
    """Return the distance and shortest path count from each source to each reachable vertex."""
    neighbors = group_by_key([*edges, *((b, a) for a, b in edges)])
    paths = {}
    for source in list(neighbors):
        visited, frontier, hops = {}, {source: 1}, 0
        while frontier:
            visited.update(
                {vertex: (hops, n_paths) for vertex, n_paths in frontier.items()}
            )
            next_frontier = Counter()
            for vertex, n_paths in frontier.items():
                next_frontier.update(
                    dict.fromkeys(neighbors[vertex] - visited.keys(), n_paths)
                )
            frontier, hops = next_frontier, hops + 1
        paths[source] = visited
    return paths


def find_connected_components(edges, vertices=()) -> dict:
    """Map each vertex to the smallest vertex in its connected component."""
    return {v: v for v in vertices} | {
        v: min(reachable) for v, reachable in find_shortest_paths(edges).items()
    }


def betweenness(edges) -> dict:
    """Compute exact edge betweenness by summing over all source-target pairs."""
    paths = find_shortest_paths(edges)
    return {
        (a, b): sum(
            Fraction(n_paths_to_a * n_paths_from_b, paths[source][target][1])
            for source, (hops_to_a, n_paths_to_a) in paths[a].items()
            for target, (hops_from_b, n_paths_from_b) in paths[b].items()
            if hops_to_a + 1 + hops_from_b == paths[source][target][0]
        )
        for a, b in edges
    }


def sweep(scores: dict, min_edges: int) -> list[tuple]:
    """Repeatedly remove the highest-scoring edges until at most `min_edges` remain.

    Returns one tuple per step: step number, removed score, remaining edge count, community count,
    exact modularity and community membership.
    """
    vertices, remaining, steps = find_connected_components(scores), dict(scores), []
    while len(remaining) > min_edges:
        max_score = max(remaining.values())
        remaining = {
            edge: score for edge, score in remaining.items() if score < max_score
        }
        membership = find_connected_components(remaining, vertices)
        edge_counts = Counter(membership[a] for a, _ in remaining).values()
        modularity = (
            1 - Fraction(sum(c * c for c in edge_counts), len(remaining) ** 2)
            if remaining
            else 0
        )
        n_communities = len(set(membership.values()))
        steps.append(
            (
                len(steps) + 1,
                max_score,
                len(remaining),
                n_communities,
                modularity,
                membership,
            )
        )
    return steps


def split(edges) -> list[tuple]:
    """Run Girvan-Newman on each connected component until it first splits.

    Returns one tuple per vertex: vertex, original component, community and removal round count.
    """
    result = []
    for component, vertices in group_by_key(
        (root, v) for v, root in find_connected_components(edges).items()
    ).items():
        remaining, n_removals = [edge for edge in edges if edge[0] in vertices], 0
        while set(
            (membership := find_connected_components(remaining, vertices)).values()
        ) == {component}:
            quantized = {
                edge: math.floor(value * 10)
                for edge, value in betweenness(remaining).items()
            }
            remaining = [
                edge for edge in remaining if quantized[edge] < max(quantized.values())
            ]
            n_removals += 1
        result += [
            (vertex, component, community, n_removals)
            for vertex, community in membership.items()
        ]
    return result


def euclidean_distance(a, b) -> float:
    """Compute the Euclidean distance, summing the dimensions in order."""
    total = 0.0
    for x, y in zip(a, b):
        total += (x - y) * (x - y)
    return math.sqrt(total)


def cluster_agglomeratively(vectors, k: int = 1) -> tuple[list[tuple], dict]:
    """Run naive centroid linkage down to `k` clusters; return the merges and final members."""
    centroids = dict(enumerate(vectors))
    members = {cluster_id: [cluster_id] for cluster_id in centroids}
    merges = []
    while len(centroids) > k:
        distance, a, b = min(
            (euclidean_distance(centroids[a], centroids[b]), a, b)
            for a, b in combinations(centroids, 2)
        )
        merged_id, n_a, n_b = (
            len(vectors) + len(merges),
            len(members[a]),
            len(members[b]),
        )
        members[merged_id] = members.pop(a) + members.pop(b)
        centroids[merged_id] = [
            x if x == y else (n_a * x + n_b * y) / (n_a + n_b)
            for x, y in zip(centroids.pop(a), centroids.pop(b))
        ]
        merges.append((len(merges) + 1, a, b, merged_id, n_a + n_b, distance))
    return merges, members


def get_majority_label(labels):
    """Return the most frequent non-null label, breaking ties by the smallest label."""
    counts = Counter(label for label in labels if label is not None)
    return min(counts, key=lambda label: (-counts[label], label), default=None)


def compute_silhouettes(vectors, k: int) -> list[tuple]:
    """Return each point's index, cluster id, index in the cluster, cluster size and silhouette."""
    _, clusters = cluster_agglomeratively(vectors, k)
    rows = []
    for cluster_id, members in clusters.items():
        for member_index, point in enumerate(members):
            distance_sums = {
                other: sum(
                    math.dist(vectors[point], vectors[member])
                    for member in clusters[other]
                )
                for other in clusters
            }
            cohesion = distance_sums.pop(cluster_id) / max(len(members) - 1, 1)
            separation = min(
                (
                    distance_sums[other] / len(clusters[other])
                    for other in distance_sums
                ),
                default=cohesion,
            )
            silhouette = (
                0.0
                if len(members) == 1
                else (separation - cohesion) / (max(cohesion, separation) or 1)
            )
            rows.append((point, cluster_id, member_index, len(members), silhouette))
    return rows


def modularity(edges, membership: dict) -> Fraction:
    """Compute the standard modularity of a graph for the given community membership."""
    degrees = Counter(membership[vertex] for edge in edges for vertex in edge)
    internal_fraction = Fraction(
        sum(membership[a] == membership[b] for a, b in edges), len(edges)
    )
    return internal_fraction - sum(
        Fraction(degree, 2 * len(edges)) ** 2 for degree in degrees.values()
    )


def find_best_merge(edges, membership: dict) -> tuple[Fraction, dict]:
    """Return the best modularity and membership from at most one merge of adjacent communities."""
    community_pairs = sorted({(membership[a], membership[b]) for a, b in edges})
    candidates = [
        {v: a if c == b else c for v, c in membership.items()}
        for a, b in community_pairs
    ]
    best = max(
        [membership, *candidates], key=lambda candidate: modularity(edges, candidate)
    )
    return modularity(edges, best), best


def blocks(edges) -> list[tuple]:
    """Find the biconnected components (blocks) and return one tuple per block and member vertex.

    Each tuple holds the endpoints of the block's smallest edge, the vertex, the block's vertex and
    edge counts, the number of blocks containing the vertex, and the number of vertices that its
    removal disconnects from the largest remaining part of its component.

    Two edges share a block if no single vertex removal leaves their remaining endpoints in
    different connected components.
    """
    components = find_connected_components(edges)
    components_without = {
        v: find_connected_components(
            [e for e in edges if v not in e], components.keys() - {v}
        )
        for v in components
    }
    signatures = {
        (a, b): tuple(components_without[v][b if v == a else a] for v in components)
        for a, b in edges
    }
    rows = []
    for block in group_by_key(
        (signature, edge) for edge, signature in signatures.items()
    ).values():
        members = {vertex for edge in block for vertex in edge}
        for v in members:
            component_sizes = Counter(
                root
                for root in components_without[v].values()
                if components[root] == components[v]
            )
            n_disconnected = component_sizes.total() - max(component_sizes.values())
            rows.append(
                (
                    *min(block),
                    v,
                    len(members),
                    len(block),
                    len(component_sizes),
                    n_disconnected,
                )
            )
    return rows
