"""Pure Python reference implementations used to verify the distributed graph algorithms."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable


def build_adjacency(edges: Iterable[tuple]) -> dict:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def groups_of(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the minimum node and the size of its connected component."""
    adjacency, components = build_adjacency(edges), {}
    for start in nodes:
        if start not in components:
            members, frontier = {start}, {start}
            while (
                frontier := {
                    neighbor for node in frontier for neighbor in adjacency[node]
                }
                - members
            ):
                members |= frontier
            components |= dict.fromkeys(members, (min(members), len(members)))
    return components


def shortest_paths(edges: Iterable[tuple], origins: Iterable) -> dict:
    """Map each reachable node to its hop count and nearest origin, breaking ties by the smallest origin."""
    adjacency, paths = build_adjacency(edges), {}
    frontier = {origin: (0, origin) for origin in origins}
    while frontier:
        paths |= frontier
        candidates = defaultdict(list)
        for node, (hops, origin) in frontier.items():
            for neighbor in adjacency[node] - paths.keys():
                candidates[neighbor].append((hops + 1, origin))
        frontier = {
            node: min(node_candidates) for node, node_candidates in candidates.items()
        }
    return paths
