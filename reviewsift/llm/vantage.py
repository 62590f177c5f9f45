"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming distance.

Each node measures distance on the bits of a mask. If a matching pair differs in at most ``slack`` of
those bits, then by the triangle inequality its two distances from the vantage point differ by at most
``slack``. A point therefore only needs to search both subtrees when it is that close to the boundary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

ALL_BITS = (1 << 64) - 1
HALVES = (ALL_BITS >> 32, ALL_BITS ^ (ALL_BITS >> 32))
VANTAGE_CANDIDATES = 6
LEAF_POINTS = 192
# Maximum number of distances held in memory at once.
BLOCK_DISTANCES = 1 << 20


class Metric(NamedTuple):
    """Hamming distance on the bits of ``mask``, in which matching pairs differ by at most ``slack``."""

    mask: int
    slack: int

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute masked Hamming distances between fingerprints, with NumPy broadcasting."""
        return np.bitwise_count((left ^ right) & np.uint64(self.mask)).view(np.int8)


@dataclass(frozen=True)
class Node:
    """An internal node. Points within ``radius`` of the vantage point go to ``inner``. A None child is a leaf."""

    vantage: np.uint64
    metric: Metric
    radius: int
    inner: Node | None
    outer: Node | None
    leaves: int


def metrics_for(half: int, max_distance: int) -> tuple[Metric, Metric]:
    """Return the metrics available to the tree for one half of the bits.

    A close pair has at most half of its differing bits in one of the halves. One tree per half can
    therefore prune with half the slack, which narrows the overlap at every boundary. The full
    fingerprint remains available for points that the half cannot distinguish.
    """
    return Metric(HALVES[half], max_distance // 2), Metric(ALL_BITS, max_distance)


def count_leaves(tree: Node | None) -> int:
    """Return the number of leaves in the tree."""
    return tree.leaves if tree else 1


def build_tree(
    points: np.ndarray, metrics: Sequence[Metric], leaf_size: int
) -> Node | None:
    """Recursively split distinct points at median distances until no leaf has more than ``leaf_size``."""
    if len(points) <= leaf_size:
        return None
    candidates = points[np.linspace(0, len(points) - 1, VANTAGE_CANDIDATES).astype(int)]
    splits = [
        _median_split(points, vantage, metric)
        for metric in metrics
        for vantage in candidates
    ]
    _, vantage, metric, radius = min(splits)
    is_inner = metric.distances(points, vantage) <= radius
    inner = build_tree(points[is_inner], metrics, leaf_size)
    outer = build_tree(points[~is_inner], metrics, leaf_size)
    return Node(
        vantage, metric, radius, inner, outer, count_leaves(inner) + count_leaves(outer)
    )


def _median_split(
    points: np.ndarray, vantage: np.uint64, metric: Metric
) -> tuple[float, np.uint64, Metric, int]:
    """Return the most balanced split around a vantage point as ``(cost, vantage, metric, radius)``.

    The cost is the fraction of pairs that still need to be compared after the split.
    """
    cdf = np.cumsum(np.bincount(metric.distances(points, vantage))) / len(points)
    if len(cdf) == 1:
        return np.inf, vantage, metric, 0
    radius = int(np.abs(cdf[:-1] - 0.5).argmin())
    inner_probe_rate = cdf[min(radius + metric.slack, len(cdf) - 1)]
    outer_probe_rate = 1 - cdf[radius - metric.slack] if radius >= metric.slack else 1
    return (
        cdf[radius] * inner_probe_rate + (1 - cdf[radius]) * outer_probe_rate,
        vantage,
        metric,
        radius,
    )


def traverse_tree(
    tree: Node | None, members: np.ndarray, probes: np.ndarray, leaf_offset: int = 0
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the index of each leaf reached, with its members and the probe points routed to it.

    Every matching pair of members, or of a member and a probe, occurs in exactly one leaf: when a
    boundary separates two members, only the inner one is replicated to the other side as a probe.
    """
    if not len(members) and not len(probes):
        return
    if tree is None:
        yield leaf_offset, members, probes
        return
    slack = tree.metric.slack
    margins = tree.metric.distances(members, tree.vantage) - tree.radius
    probe_margins = tree.metric.distances(probes, tree.vantage) - tree.radius
    yield from traverse_tree(
        tree.inner, members[margins <= 0], probes[probe_margins <= slack], leaf_offset
    )
    outer_probes = np.concatenate(
        [probes[probe_margins > -slack], members[(margins > -slack) & (margins <= 0)]]
    )
    yield from traverse_tree(
        tree.outer,
        members[margins > 0],
        outer_probes,
        leaf_offset + count_leaves(tree.inner),
    )


def find_close_pairs(
    members: np.ndarray, probes: np.ndarray, half: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs within ``max_distance`` that include a member and are assigned to this half's tree."""
    metrics = metrics_for(half, max_distance)
    first_half_metric, full_metric = metrics_for(0, max_distance)
    for _, leaf_members, leaf_probes in traverse_tree(
        build_tree(members, metrics, LEAF_POINTS), members, probes
    ):
        queries = np.concatenate([leaf_members, leaf_probes])
        step = BLOCK_DISTANCES // LEAF_POINTS
        for start in range(0, len(queries), step):
            rows, columns = np.nonzero(
                full_metric.distances(queries[start : start + step, None], leaf_members)
                <= max_distance
            )
            left = queries[start + rows]
            right = leaf_members[columns]
            assigned_half = (
                first_half_metric.distances(left, right) > first_half_metric.slack
            )
            should_emit = (start + rows > columns) & (assigned_half == half)
            if should_emit.any():
                yield left[should_emit], right[should_emit]
