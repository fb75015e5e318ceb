"""In-memory reference implementations for validating the distributed graph algorithms."""

from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np


def compute_shortest_distances(
    start: int, groups: Iterable[Iterable[int]]
) -> dict[int, int]:
    """Return the minimum hops from ``start`` to each reachable node. Nodes in a group are adjacent."""
    return _search(start, _build_adjacency(groups))


def find_connected_components(groups: Iterable[Iterable[int]]) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    adjacency, roots = _build_adjacency(groups), {}
    for node in sorted(adjacency):
        if node not in roots:
            roots.update(dict.fromkeys(_search(node, adjacency), node))
    return roots


def pagerank(nodes: Iterable[int], transitions: Iterable[tuple]) -> dict[int, float]:
    """Compute exact PageRank, linking each transition's sources to its targets without self-loops."""
    index = {node: position for position, node in enumerate(nodes)}
    num_nodes = len(index)
    edges = Counter(
        (src, dst)
        for sources, targets in transitions
        for src in sources
        for dst in targets
        if src != dst
    )
    weights = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in edges.items():
        weights[index[target], index[source]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            index,
            np.linalg.solve(coefficients, np.full(num_nodes, 0.15) / max(num_nodes, 1)),
        )
    )


def _build_adjacency(groups: Iterable[Iterable[int]]) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for group in groups:
        for node in group:
            adjacency[node].update(group)
    return adjacency


def _search(start: int, adjacency: dict[int, set[int]]) -> dict[int, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances
