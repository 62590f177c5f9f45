"""Exact-size random sampling that does not depend on row order or partitioning.

Each row gets a seeded 64-bit hash of its key (see :func:`ticket`). Sampling ``k`` rows of a class
means taking the ``k`` lowest hashes. Histograms of the hashes locate the ``k``-th value, which is
then used as a filter threshold. The reviews themselves are never sorted or shuffled, and a retried
task samples the same rows.

The functions that return a column expect labelled rows whose key is unique.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, shiftright, xxhash64

from reviewsift.functions import arrays
from reviewsift.functions.labels import CLASSES, map_label

SEED = 42
REVIEW_KEY = ("review_id",)
HOLDOUT_SHARE = Fraction(1, 5)

# Number of additional hash bits resolved by each histogram pass.
HISTOGRAM_BITS = 10
# Maximum number of hashes to sort in a single task.
MAX_SORTED_ROWS = 1_000_000


def ticket(purpose: str, seed: int = SEED, key: Sequence[str] = REVIEW_KEY) -> Column:
    """Return a seeded hash of the row key, salted with ``purpose`` to keep samples independent."""
    return xxhash64(lit(f"{purpose}:{seed}"), *key)


class _BucketPosition(NamedTuple):
    """The histogram bucket that contains a target hash, and the hash's rank within that bucket."""

    label: str
    bucket: int
    rank: int
    bucket_size: int


class StratifiedSampler:
    """Samples each class in hash order. The constructor eagerly computes class counts into ``sizes``."""

    def __init__(
        self, rows: DataFrame, row_hash: Column, max_sorted_rows: int = MAX_SORTED_ROWS
    ):
        self._ticket = row_hash
        self._tickets = rows.select("label", row_hash.alias("ticket"))
        self._max_sorted_rows = max_sorted_rows
        self._histogram = _histogram(self._tickets, 64 - HISTOGRAM_BITS)
        self.sizes: Counter[str] = Counter()
        for row in self._histogram:
            self.sizes[row.label] += row.size

    def among_first(self, quotas: Mapping[str, int]) -> Column:
        """Return a mask that selects exactly the given number of rows from each class."""
        return self.section({label: [quotas.get(label, 0)] for label in CLASSES}) == 0

    def section(self, boundaries: Mapping[str, Sequence[int]]) -> Column:
        """Split each class after the given ranks and return each row's zero-based split index."""
        cutoffs = self._tickets_at(
            {(label, r) for label in boundaries for r in boundaries[label] if r > 0}
        )

        def exceeds_cutoff(label: str, rank: int) -> Column:
            return (self._ticket > cutoffs[label, rank]).cast("int") if rank else lit(1)

        return map_label(
            {
                label: sum(
                    (exceeds_cutoff(label, r) for r in boundaries[label]), lit(0)
                )
                for label in boundaries
            }
        )

    def _tickets_at(self, targets: set[tuple[str, int]]) -> dict[tuple[str, int], int]:
        """Find the hash at each ``(label, rank)``, refining buckets until they are small enough to sort."""
        if not targets:
            return {}
        shift = 64 - HISTOGRAM_BITS
        positions = {
            target: _locate_rank(self._histogram, *target) for target in targets
        }
        while shift >= HISTOGRAM_BITS and any(
            pos.bucket_size > self._max_sorted_rows for pos in positions.values()
        ):
            refined_histogram = _histogram(
                self._within(positions.values(), shift), shift - HISTOGRAM_BITS
            )
            shift -= HISTOGRAM_BITS
            for target, pos in positions.items():
                sub_buckets = [
                    row
                    for row in refined_histogram
                    if row.bucket >> HISTOGRAM_BITS == pos.bucket
                ]
                positions[target] = _locate_rank(sub_buckets, pos.label, pos.rank)

        window = Window.partitionBy("label", "bucket").orderBy("ticket")
        ranked = self._within(positions.values(), shift).withColumn(
            "rank", F.row_number().over(window)
        )
        matches = ranked.filter(
            col("rank").isin({pos.rank for pos in positions.values()})
        ).collect()
        hash_by_position = {
            (row.label, row.bucket, row.rank): row.ticket for row in matches
        }
        return {
            target: hash_by_position[pos.label, pos.bucket, pos.rank]
            for target, pos in positions.items()
        }

    def _within(self, positions: Iterable[_BucketPosition], shift: int) -> DataFrame:
        bucketed = self._tickets.withColumn("bucket", shiftright("ticket", shift))
        return bucketed.filter(col("bucket").isin({pos.bucket for pos in positions}))


def _histogram(hashes: DataFrame, shift: int) -> list[Row]:
    buckets = hashes.groupBy("label", shiftright("ticket", shift).alias("bucket"))
    return sorted(buckets.agg(count("*").alias("size")).collect())


def _locate_rank(histogram: Sequence[Row], label: str, rank: int) -> _BucketPosition:
    for row in histogram:
        if row.label == label:
            if rank <= row.size:
                return _BucketPosition(label, row.bucket, rank, row.size)
            rank -= row.size
    raise ValueError(f"Class {label} has too few rows for this draw")


def downsample_mask(rows: DataFrame, row_hash: Column, max_ratio: int = 3) -> Column:
    """Return a mask that downsamples the majority class to 2:1 if the class ratio exceeds ``max_ratio``."""
    sampler = StratifiedSampler(rows, row_hash)
    minority, majority = sorted(sampler.sizes[label] for label in CLASSES)
    if minority == 0 or majority <= max_ratio * minority:
        return lit(True)
    return sampler.among_first(
        {label: min(n, 2 * minority) for label, n in sampler.sizes.items()}
    )


def held_out(
    rows: DataFrame, row_hash: Column, fraction: Fraction = HOLDOUT_SHARE
) -> Column:
    """Return a stratified mask that selects exactly ``fraction`` of the rows, rounded up."""
    sampler = StratifiedSampler(rows, row_hash)
    return sampler.among_first(proportional_quotas(sampler.sizes, fraction))


def proportional_quotas(sizes: Mapping[str, int], fraction: Fraction) -> dict[str, int]:
    """Allocate a fraction of all rows across classes using the largest remainder method."""
    total_rows = sum(sizes.values())
    sample_size = math.ceil(total_rows * fraction)
    quotas = {label: sample_size * size // total_rows for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(sample_size * sizes[label] % total_rows), label)
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def assign_folds(rows: DataFrame, row_hash: Column, num_folds: int) -> Column:
    """Assign each row a zero-based fold. Fold sizes differ by at most one, per class and overall."""
    sampler = StratifiedSampler(rows, row_hash)
    boundaries, remainder_offset = {}, 0
    for label in CLASSES:
        # Distribute remainder rows round-robin, continuing from where the previous class stopped.
        base_size, remainder = divmod(sampler.sizes[label], num_folds)
        fold_sizes = [
            base_size + ((fold - remainder_offset) % num_folds < remainder)
            for fold in range(num_folds)
        ]
        boundaries[label] = list(accumulate(fold_sizes[:-1]))
        remainder_offset += remainder
    return sampler.section(boundaries)


def sample(rows: DataFrame, row_hash: Column, size: int) -> DataFrame:
    """Sample ``size`` rows, or all if there are fewer, numbered from 1 in ``sample_no``."""
    if size > MAX_SORTED_ROWS // 100:
        numbered = number_rows(rows, row_hash, rows.count(), "sample_no")
        return numbered.filter(col("sample_no") <= size)
    sampled = rows.withColumn("_ticket", row_hash).orderBy("_ticket").limit(size)
    row_number = F.row_number().over(Window.orderBy("_ticket")).cast("long")
    return sampled.withColumn("sample_no", row_number).drop("_ticket")


def number_rows(
    rows: DataFrame,
    row_hash: Column,
    approx_count: int,
    output_col: str,
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Number rows from 1 in hash order, sorting equal-width hash buckets in parallel."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    bits = min(16, max(parallelism, approx_count // max_sorted_rows).bit_length())
    bucketed = rows.withColumn(
        "_slice", shiftright(row_hash, 64 - bits) + 2 ** (bits - 1)
    )
    bucket_sizes = dict(bucketed.groupBy("_slice").count().collect())
    offsets = list(
        accumulate((bucket_sizes.get(index, 0) for index in range(2**bits)), initial=0)
    )
    offset = get(
        arrays.collection_literal(offsets, "array<bigint>"), col("_slice").cast("int")
    )
    rank_in_bucket = F.row_number().over(Window.partitionBy("_slice").orderBy(row_hash))
    return bucketed.withColumn(output_col, offset + rank_in_bucket).drop("_slice")
