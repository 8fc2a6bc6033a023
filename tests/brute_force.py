"""Brute-force reference implementations of the graph and text algorithms."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import permutations

Adjacency = dict[object, Counter]


def build_adjacency(memberships: Iterable[tuple]) -> Adjacency:
    """Build an adjacency map weighted by the number of groups that each pair of nodes shares."""
    groups = defaultdict(set)
    for node, group in memberships:
        groups[group].add(node)
    adjacency = defaultdict(Counter)
    for members in groups.values():
        for node, neighbor in permutations(members, 2):
            adjacency[node][neighbor] += 1
    return dict(adjacency)


def components(adjacency: Adjacency) -> set[frozenset]:
    result, unvisited = set(), set(adjacency)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in adjacency[node]
            } - component
        result.add(frozenset(component))
        unvisited -= component
    return result


def core_numbers(adjacency: Adjacency) -> dict:
    remaining = {node: set(neighbors) for node, neighbors in adjacency.items()}
    cores = {}
    k = 0
    while remaining:
        node = min(remaining, key=lambda candidate: len(remaining[candidate]))
        cores[node] = k = max(k, len(remaining[node]))
        for neighbor in remaining.pop(node):
            remaining[neighbor].remove(node)
    return cores


def diffuse(adjacency: Adjacency, initial_scores: dict, steps: int) -> dict:
    scores = initial_scores
    for _ in range(steps):
        scores = {
            node: 0.5 * initial_scores[node]
            + 0.5
            * sum(scores[neighbor] for neighbor in neighbors.elements())
            / neighbors.total()
            for node, neighbors in adjacency.items()
        }
    return scores


def within_one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    diff_idx = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return (
        a[diff_idx + 1 :] == b[diff_idx + 1 :]
        or a[diff_idx + 1 :] == b[diff_idx:]
        or a[diff_idx:] == b[diff_idx + 1 :]
    )
