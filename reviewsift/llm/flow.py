"""Allocate a word budget across sources and decide which documents supply it when sources overlap."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping

Source = str | None
# Membership pattern: the sources that a document belongs to.
Pattern = tuple[Source, ...]


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_repeats: int,
) -> dict[Source, float]:
    """Allocate a budget by weight, capping each source at ``max_repeats`` times its size.

    Any excess is redistributed to the remaining sources. Sources without a weight get zero.
    """
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = sorted(
        (s for s in sizes if weights.get(s, 0) > 0), key=lambda s: sizes[s] / weights[s]
    )
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in weighted_sources:
        targets[source] = min(
            float(max_repeats * sizes[source]),
            budget * weights[source] / remaining_weight,
        )
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def min_cost_max_flow(
    capacities: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Pattern, dict[Source, int]]:
    """Compute how many words each pattern supplies to each of its sources, using min-cost max-flow.

    Each pattern has one incoming edge per repetition, with the pattern's capacity and increasing cost.
    It can send flow to any of its sources, up to that source's quota. Only the incoming edges have a
    cost, so successive shortest paths use the first epoch, then the second and so on, and the flow is
    optimal for any convex repetition cost.
    """
    flows: dict[Source, dict[Pattern, int]] = defaultdict(dict)
    demand = defaultdict(int, quotas)
    exhausted = set()
    for _ in range(max_repeats):
        for pattern, residual in capacities.items():
            while residual and (
                path := _find_augmenting_path(pattern, flows, demand, exhausted)
            ):
                # Each subsequent pattern on the path reroutes flow from one source to the next.
                reverse_edges = [
                    (supplier, source)
                    for (_, source), (supplier, _) in zip(path, path[1:])
                ]
                target = path[-1][1]
                amount = min(
                    residual,
                    demand[target],
                    *(flows[source][supplier] for supplier, source in reverse_edges),
                )
                for supplier, source in path:
                    flows[source][supplier] = flows[source].get(supplier, 0) + amount
                for supplier, source in reverse_edges:
                    flows[source][supplier] -= amount
                    if not flows[source][supplier]:
                        del flows[source][supplier]
                residual -= amount
                demand[target] -= amount
    return {
        p: {source: flows[source][p] for source in p if p in flows[source]}
        for p in capacities
    }


def _find_augmenting_path(
    start: Pattern,
    flows: Mapping[Source, Mapping[Pattern, int]],
    demand: Mapping[Source, int],
    exhausted: set,
) -> list[tuple[Pattern, Source]]:
    """Find a path from ``start`` to a source with remaining quota, using breadth-first search.

    If there is none, add the visited sources to ``exhausted``, since no later path can pass through them.
    """
    for source in start:
        if demand[source] > 0:
            return [(start, source)]
    visited = set(start)
    queue = deque([(start, source)] for source in start if source not in exhausted)
    while queue:
        path = queue.popleft()
        for supplier in flows[path[-1][1]]:
            for neighbour in supplier:
                if neighbour not in visited and neighbour not in exhausted:
                    if demand[neighbour] > 0:
                        return [*path, (supplier, neighbour)]
                    visited.add(neighbour)
                    queue.append([*path, (supplier, neighbour)])
    exhausted.update(visited)
    return []
