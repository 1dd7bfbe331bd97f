"""Simple, unoptimized reference implementations of the library's Spark computations."""

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Sequence

import numpy as np


def distance_km(origin: Sequence[float], destination: Sequence[float]) -> float:
    """Compute the great-circle distance from the chord between two points on the unit sphere."""

    def to_unit_vector(position: Sequence[float]) -> tuple[float, float, float]:
        lat, lng = map(math.radians, position)
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    return round(
        2
        * 6371
        * math.asin(math.dist(to_unit_vector(origin), to_unit_vector(destination)) / 2),
        3,
    )


def connected_components(nodes: Iterable[Hashable], edges: Iterable[Sequence]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for source, target, *_ in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def shortest_paths(origin: Hashable, edges: Iterable[tuple]) -> dict:
    """Map each reachable node to its minimum cost and fewest hops at that cost, using Dijkstra."""
    adjacency = defaultdict(list)
    for source, target, cost in edges:
        adjacency[source].append((target, cost))
    best, queue = {}, [(0, 0, origin)]
    while queue:
        total_cost, hops, node = heapq.heappop(queue)
        if node not in best:
            best[node] = (total_cost, hops)
            for target, cost in adjacency[node]:
                heapq.heappush(queue, (total_cost + cost, hops + 1, target))
    return best


def pagerank(
    nodes: Iterable[Hashable], edges: Iterable[tuple], damping: float = 0.85
) -> dict:
    """Compute PageRank by solving the linear system for the stationary distribution."""
    index = {node: position for position, node in enumerate(nodes)}
    transitions = np.zeros((len(index), len(index)))
    for source, target, weight in edges:
        transitions[index[source], index[target]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(index), (1 - damping) / len(index))
    return dict(
        zip(
            index,
            np.linalg.solve(np.eye(len(index)) - damping * transitions.T, teleport),
        )
    )


def modularity(community: dict, edges: Sequence[tuple]) -> float:
    """Return the fraction of edge weight within communities minus that expected at random."""
    total_weight = sum(weight for *_, weight in edges)
    volumes, internal_weight = Counter(), 0
    for source, target, weight in edges:
        volumes.update({community[source]: weight})
        volumes.update({community[target]: weight})
        internal_weight += weight * (community[source] == community[target])
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )
