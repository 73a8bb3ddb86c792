"""Brute-force reference implementations of the graph algorithms."""

import numpy as np


def page_rank(nodes: list, edges: list[tuple], damping: float = 0.85) -> dict:
    """Solve the PageRank linear system directly for (source, target, weight) edges."""
    if not nodes:
        return {}
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def components(edges: list[tuple]) -> set[frozenset]:
    groups = set()
    for edge in edges:
        overlapping = {group for group in groups if group & set(edge)}
        groups = groups - overlapping | {frozenset(edge).union(*overlapping)}
    return {group for group in groups if len(group) > 1}
