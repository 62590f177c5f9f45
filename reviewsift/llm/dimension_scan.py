"""Adaptive dimension scan over one tile of queries and vectors, based on ADSampling (Gao and Long, 2023).

After a random rotation, the fraction of a squared distance in the first ``d`` of ``D`` coordinates
follows Beta(d / 2, (D - d) / 2). A candidate is pruned when its partial distance is too large to be a
plausible fraction of its distance threshold, and its remaining column blocks are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Maximum number of query-vector pairs tested at once.
BLOCK_PAIRS = 1 << 16
VECTOR_BATCH_SIZE = 256
# Tolerance for float32 rounding error, so that ties are never pruned.
ROUNDING_TOLERANCE = 1e-5


def normalise_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and L2 norms of non-zero vectors, avoiding overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norm = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    return vectors / max_abs / scaled_norm, (max_abs * scaled_norm).ravel()


@dataclass(frozen=True)
class DimensionScan:
    """A rotation matrix split into column blocks, with the maximum plausible distance fraction after each block."""

    blocks: list[np.ndarray]
    shares: list[float]

    @classmethod
    def of(
        cls, dimensions: int, block_width: int, significance: float, seed: int
    ) -> DimensionScan:
        """Build a scan. ``significance`` is the probability that one test prunes a borderline candidate."""
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(dimensions, dimensions))
        )
        split_points = range(block_width, dimensions, block_width)
        shares = [
            _beta_quantile(1 - significance, d / 2, (dimensions - d) / 2)
            for d in split_points
        ]
        return cls(np.split(rotation, split_points, axis=1), [*shares, 1.0])

    def top(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        probes: tuple[np.ndarray, np.ndarray],
        vector_ids: np.ndarray,
        vectors: np.ndarray,
        list_ids: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact inner products of each query's top ``k`` vectors; empty slots score -inf.

        ``probes`` pairs query indices with the inverted lists they probe. Each query excludes its own id and
        prunes vectors that cannot reach its ``min_scores`` entry, a known lower bound on its k-th best score.
        """
        top_ids = np.zeros((len(queries), k), np.int64)
        top_scores = np.full((len(queries), k), -np.inf)
        (query_blocks, query_norms), (blocks, norms) = self.rotate(
            queries
        ), self.rotate(vectors)
        for query_idx, vector_idx in _probe_blocks(probes, list_ids):
            # Convert the k-th best inner product to a squared distance threshold between unit vectors.
            score_thresholds = np.maximum(
                top_scores[query_idx, -1], min_scores[query_idx]
            )
            limits = (
                2
                - 2
                * (score_thresholds / query_norms[query_idx])[:, None]
                / norms[vector_idx]
            )
            rows, cols = self.survivors(
                [b[query_idx] for b in query_blocks],
                [b[vector_idx] for b in blocks],
                limits,
            )
            not_self = query_ids[query_idx[rows]] != vector_ids[vector_idx[cols]]
            rows = query_idx[rows[not_self]]
            cols = vector_idx[cols[not_self]]
            # Sum strictly left to right so identical vectors get identical scores regardless of position.
            scores = np.cumsum(queries[rows] * vectors[cols], axis=1)[:, -1]
            _merge_top_k(top_ids, top_scores, rows, vector_ids[cols], scores)
        return top_ids, top_scores

    def rotate(self, vectors: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the rotated unit vectors as contiguous column blocks, along with the original norms."""
        unit_vectors, norms = normalise_rows(vectors)
        return [
            (unit_vectors @ block).astype(np.float32) for block in self.blocks
        ], norms

    def survivors(
        self,
        query_blocks: list[np.ndarray],
        vector_blocks: list[np.ndarray],
        limits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and vector indices of pairs whose squared distance passes every test against ``limits``."""
        left, right = query_blocks[0], vector_blocks[0]
        partial_dist = (
            (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
        )
        rows, cols = np.nonzero(
            partial_dist <= self.shares[0] * limits + ROUNDING_TOLERANCE
        )
        partial_dist = partial_dist[rows, cols]
        limits = limits[rows, cols]
        for left, right, share in zip(
            query_blocks[1:], vector_blocks[1:], self.shares[1:]
        ):
            diffs = left.take(rows, axis=0) - right.take(cols, axis=0)
            partial_dist += np.einsum("ij,ij->i", diffs, diffs)
            passed = np.flatnonzero(partial_dist <= share * limits + ROUNDING_TOLERANCE)
            rows = rows[passed]
            cols = cols[passed]
            partial_dist = partial_dist[passed]
            limits = limits[passed]
        return rows, cols


def _probe_blocks(
    probes: tuple[np.ndarray, np.ndarray], list_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query indices and vector indices for each probed inverted list, in batches of bounded size."""
    probe_query_idx, probe_list_ids = probes
    for list_id in np.unique(list_ids):
        query_idx = probe_query_idx[probe_list_ids == list_id]
        vector_idx = np.flatnonzero(list_ids == list_id)
        for vector_batch in np.split(
            vector_idx, range(VECTOR_BATCH_SIZE, len(vector_idx), VECTOR_BATCH_SIZE)
        ):
            query_batch_size = BLOCK_PAIRS // len(vector_batch)
            for start in range(0, len(query_idx), query_batch_size):
                yield query_idx[start : start + query_batch_size], vector_batch


def _merge_top_k(
    top_ids: np.ndarray,
    top_scores: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge scored candidates into each query's sorted top-k results in place, breaking ties by smaller id."""
    is_eligible = scores >= top_scores[rows, -1]
    affected_rows = np.unique(rows[is_eligible])
    k = top_scores.shape[1]
    rows = np.concatenate([np.repeat(affected_rows, k), rows[is_eligible]])
    ids = np.concatenate([top_ids[affected_rows].ravel(), ids[is_eligible]])
    scores = np.concatenate([top_scores[affected_rows].ravel(), scores[is_eligible]])
    order = np.lexsort((ids, -scores, rows))
    selected = order[
        np.searchsorted(rows[order], affected_rows)[:, None] + np.arange(k)
    ]
    top_ids[affected_rows], top_scores[affected_rows] = ids[selected], scores[selected]


def _beta_quantile(probability: float, a: float, b: float) -> float:
    """Approximate a quantile of the beta distribution, rounding up to a fine grid."""
    edges = np.linspace(0, 1, 1 << 14)
    midpoints = (edges[1:] + edges[:-1]) / 2
    log_density = (a - 1) * np.log(midpoints) + (b - 1) * np.log1p(-midpoints)
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return float(
        edges[1 + np.searchsorted(cumulative_mass, probability * cumulative_mass[-1])]
    )
