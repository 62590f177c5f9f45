"""Near-duplicate detection using SimHash fingerprints and exact range search with vantage-point trees."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import accumulate, batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, coalesce, col, lit

from reviewsift.frames import materialize, scratch
from reviewsift.llm import vantage
from reviewsift.llm.batches import Batches, map_column_in_arrow, iter_numeric_chunks
from reviewsift.llm.components import find_component_roots, union_sets
from reviewsift.llm.groups import (
    drop_rejected,
    salted_left_join,
    get_shuffle_partitions,
    seeded_uniform,
    with_group_totals,
)

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 16
POINT_BATCH_SIZE = 1 << 20

# The partitioning trees are built from this many sampled fingerprints per shard. Each tree is capped at
# MAX_SHARDS, which bounds the sample and tree sizes; beyond that limit, shards grow instead.
SAMPLE_PER_SHARD = 32
MAX_SHARDS = 1 << 16
MIN_SHARD_POINTS = 256

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def compute_fingerprints(
    docs_df: DataFrame,
    shingle_size: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and the 64-bit SimHash of its full text as the bigint column ``fingerprint``.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, including duplicates. Text with fewer than ``shingle_size`` words
    is treated as a single shingle; null or blank text has fingerprint 0.
    """

    def make_batch_hasher():
        return lambda texts: [
            [_compute_simhash(text, shingle_size) for text in texts.to_pylist()]
        ]

    text = coalesce(text_column, lit("")).cast("binary")
    return map_column_in_arrow(
        docs_df.select(id_column, text_column),
        text,
        text_column,
        make_batch_hasher,
        "fingerprint bigint",
    )


def find_near_duplicates(
    docs_df: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 3,
    *,
    shard_points: int = 1 << 18,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint``, ``component_id`` and ``component_size`` for each row of ``docs_df``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. Null and blank texts have fingerprint 0 and are matched as usual.
    Repeated rows count as duplicates. ``component_id`` is null only if every id in the component is null. Other
    columns are ignored, and empty input produces empty output.
    """
    fingerprints_df = compute_fingerprints(
        docs_df, shingle_size, id_column=id_column, text_column=text_column
    )
    return assign_components(
        fingerprints_df, max_distance, shard_points=shard_points, id_column=id_column
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each near-duplicate component, preserving all columns."""
    components_df = find_near_duplicates(docs_df, shingle_size, max_distance)
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    # The canonical row may itself be duplicated, in which case its extra copies are rejected.
    counts_df = components_df.groupBy(
        "doc_id", "fingerprint", is_canonical.alias("kept")
    ).count()
    duplicates_df = counts_df.filter(col("count") > 1).withColumn("kept", lit(False))
    return drop_rejected(docs_df, counts_df.union(duplicates_df))


def assign_components(
    fingerprints_df: DataFrame,
    max_distance: int = 3,
    *,
    shard_points: int = 1 << 18,
    id_column: str = "doc_id",
) -> DataFrame:
    """Group (id, ``fingerprint``) rows into connected components, as described in :func:`find_near_duplicates`.

    Only distinct fingerprints are searched, and each shard emits a spanning forest instead of all matching
    pairs, so neither exact nor near duplicates cause a row explosion.
    """
    with scratch(fingerprints_df.sparkSession) as checkpoint:
        nodes_df = checkpoint(
            fingerprints_df.select(
                col(id_column).alias("id"), col("fingerprint").alias("node")
            )
        )
        points = checkpoint(
            nodes_df.select(col("node").alias("fingerprint")).distinct()
        )
        edges_df = _search_shards(points, max_distance, shard_points, _spanning_forest)
        components_df = salted_left_join(
            nodes_df, find_component_roots(edges_df, checkpoint), "node", "id"
        )
        components_df = materialize(
            components_df.select("id", "node", coalesce("parent", "node").alias("root"))
        )
    return with_group_totals(components_df, "root", "id").select(
        col("id").alias(id_column),
        col("node").alias("fingerprint"),
        col("first_id").alias("component_id"),
        col("group_size").alias("component_size"),
    )


def find_close_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 3, *, shard_points: int = 1 << 18
) -> DataFrame:
    """Return each pair of distinct fingerprints within ``max_distance`` once, as ``low``, ``high``, ``distance``."""
    points = materialize(fingerprints_df.select("fingerprint").dropna().distinct())
    pairs_df = _search_shards(
        points, max_distance, shard_points, lambda _, found: found
    ).toDF("high", "low")
    return pairs_df.select(
        "low", "high", bit_count(col("low").bitwiseXOR(col("high"))).alias("distance")
    )


def _compute_simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    width = min(shingle_size, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    votes = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return np.packbits(votes > 0).view(np.int64).item()


def _search_shards(
    points: DataFrame,
    max_distance: int,
    shard_points: int,
    build_edges: Callable[[np.ndarray, Pairs], Pairs],
) -> DataFrame:
    """Search each shard with a local tree and convert its pairs to ``node`` > ``parent`` edges via ``build_edges``."""

    def search_shard(shard_table: pa.Table) -> pa.Table:
        members, replicas = (
            np.sort(shard_table[name].combine_chunks().flatten().to_numpy()).view(
                np.uint64
            )
            for name in ("members", "visitors")
        )
        pairs = vantage.find_close_pairs(
            members, replicas, shard_table["half"][0].as_py(), max_distance
        )
        edge_batches = [
            np.stack(batch)
            for batch in build_edges(np.concatenate([members, replicas]), pairs)
        ]
        endpoints = np.hstack([np.empty((2, 0), np.uint64), *edge_batches]).view(
            np.int64
        )
        return pa.table(
            {"node": endpoints.max(axis=0), "parent": endpoints.min(axis=0)}
        )

    shards_df = _route_to_shards(
        points, _build_shard_trees(points, max_distance, shard_points)
    )
    partitioned_df = shards_df.repartitionById(get_shuffle_partitions(points), "shard")
    return partitioned_df.groupBy("shard").applyInArrow(
        search_shard, "node bigint, parent bigint"
    )


def _build_shard_trees(
    points: DataFrame, max_distance: int, shard_points: int
) -> list[vantage.Node | None]:
    """Build a tree per fingerprint half, with shards as leaves. Sampling affects balance, not which pairs are found."""
    num_points = points.count()
    parallelism = min(
        get_shuffle_partitions(points) // len(vantage.HALVES),
        num_points // MIN_SHARD_POINTS,
    )
    num_shards = min(max(parallelism, math.ceil(num_points / shard_points)), MAX_SHARDS)
    if num_shards < 2:
        return [None for _ in vantage.HALVES]
    sample_df = points.filter(
        seeded_uniform(HASH_SEED, "fingerprint")
        < num_shards * SAMPLE_PER_SHARD / num_points
    )
    sample = np.sort(sample_df.toArrow()["fingerprint"].to_numpy()).view(np.uint64)
    return [
        vantage.build_tree(
            sample, vantage.metrics_for(half, max_distance), SAMPLE_PER_SHARD * 3 // 2
        )
        for half in range(len(vantage.HALVES))
    ]


def _route_to_shards(points: DataFrame, trees: list[vantage.Node | None]) -> DataFrame:
    """Route each point to one shard per tree, replicating it to the ``visitors`` of shards whose boundary it overlaps."""
    list_type = pa.list_(pa.int64())
    schema = pa.schema(
        {
            "shard": pa.int32(),
            "half": pa.int32(),
            "members": list_type,
            "visitors": list_type,
        }
    )
    shard_offsets = [0, *accumulate(map(vantage.count_leaves, trees))]

    def route_batches(batches: Batches) -> Batches:
        for chunk in iter_numeric_chunks(batches, POINT_BATCH_SIZE):
            members = chunk.view(np.uint64)
            for half, tree in enumerate(trees):
                for leaves in batched(
                    vantage.traverse_tree(
                        tree, members, members[:0], shard_offsets[half]
                    ),
                    1024,
                ):
                    shard_ids, *point_columns = zip(*leaves)
                    shard_members, shard_replicas = (
                        [values.view(np.int64) for values in column]
                        for column in point_columns
                    )
                    yield pa.record_batch(
                        [
                            shard_ids,
                            [half] * len(shard_ids),
                            shard_members,
                            shard_replicas,
                        ],
                        schema=schema,
                    )

    return points.mapInArrow(
        route_batches,
        "shard int, half int, members array<bigint>, visitors array<bigint>",
    )


def _spanning_forest(points: np.ndarray, found: Pairs) -> Pairs:
    """Reduce the pairs in ``found`` to a forest with the same connected components and at most one edge per point."""
    points = np.sort(points)
    roots = np.arange(len(points))
    edge_buffer = []
    num_buffered = 0
    for batch in found:
        edge_buffer.append(np.searchsorted(points, batch))
        num_buffered += len(batch[0])
        if num_buffered >= len(points):
            roots = union_sets(roots, *np.hstack(edge_buffer))
            edge_buffer = []
            num_buffered = 0
    if edge_buffer:
        roots = union_sets(roots, *np.hstack(edge_buffer))
    has_parent = roots != np.arange(len(points))
    yield points[has_parent], points[roots[has_parent]]
