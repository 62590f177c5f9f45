"""Approximate nearest neighbour search by inner product, using inverted lists and an adaptive dimension scan."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from reviewsift.frames import materialize, scratch, create_small_df
from reviewsift.functions import arrays
from reviewsift.llm.batches import Batches, split_batches
from reviewsift.llm.dimension_scan import DimensionScan, normalise_rows
from reviewsift.llm.groups import seeded_uniform

log = logging.getLogger(__name__)

SAMPLE_PER_LIST = 32
KMEANS_ITERATIONS = 8
PROBE_BATCH_SIZE = 1 << 14
# Split even a small index into this many cells to parallelize the scan, unless the cells would be tiny.
MIN_CELLS, MIN_CELL_ROWS = 16, 512
PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index: materialized ``id``, ``vector`` and ``list`` rows, and a unit centroid per list.

    Input DataFrames need the columns ``vec_id`` and ``embedding``; others are ignored. A row is excluded
    if its id is null, or its vector is null, all zeros, contains a null or non-finite value, or does not
    have the most common length among the indexed vectors.
    """

    rows: DataFrame
    centroids: np.ndarray
    seed: int

    @classmethod
    def build(
        cls, vectors: DataFrame, *, max_sample: int = 1 << 17, seed: int = 42
    ) -> VectorIndex:
        """Cluster vectors into inverted lists by direction. Centroids are fitted on at most ``max_sample`` rows."""
        valid_df = _filter_valid_vectors(vectors)
        modal_size = (
            valid_df.groupBy(F.size("vector").alias("size"))
            .count()
            .orderBy(desc("count"), "size")
            .first()
        )
        if modal_size is None:
            return cls(valid_df.withColumn("list", lit(0)), np.empty((0, 0)), seed)
        dimensions, count = modal_size
        rows = valid_df.filter(F.size("vector") == dimensions)
        num_lists = max(1, min(math.isqrt(count), max_sample // SAMPLE_PER_LIST))
        sample_key = seeded_uniform(seed, "id")
        sample_size = min(max_sample, num_lists * SAMPLE_PER_LIST)
        sample = (
            rows.filter(sample_key < (sample_size + 32) / count)
            .orderBy(sample_key, "vector")
            .limit(sample_size)
            .toArrow()
        )
        if not len(sample):
            sample = rows.orderBy("id", "vector").limit(sample_size).toArrow()
        centroids = _cluster_directions(
            normalise_rows(_to_matrix(sample["vector"]))[0], num_lists
        )

        @arrow_udf("int")
        def assign_list(values: pa.Array) -> pa.Array:
            return pa.array(
                _find_nearest_centroids(
                    normalise_rows(_to_matrix(values))[0], centroids
                ),
                pa.int32(),
            )

        return cls(
            materialize(rows.withColumn("list", assign_list("vector"))), centroids, seed
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        target_recall: float = 0.97,
        trial_queries: int = 256,
        significance: float = 0.002,
        block_width: int = 16,
        tile_rows: int = 8_192,
    ) -> DataFrame:
        """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id`` and the exact ``score``.

        Each query probes its nearest lists. To calibrate the number of probes, a sample of ``trial_queries``
        queries is searched by brute force over all rows, and lists are added until recall on that sample
        reaches ``target_recall``. Work is partitioned into tiles of about ``tile_rows`` queries and as many
        vectors. The tiles of a query's nearest list are scanned first, to set a score threshold for the rest.

        A query never matches its own id, and ties go to the smaller id. Queries are deduplicated, while
        duplicate indexed rows are separate candidates. The result is empty if the queries or the index are.
        """
        spark = queries.sparkSession
        if not len(self.centroids):
            return _top_k_per_query(create_small_df(spark, [], PAIR_SCHEMA), k)
        dimensions = self.centroids.shape[1]
        scan = DimensionScan.of(dimensions, block_width, significance, self.seed)
        with scratch(spark) as persist:
            valid_queries = _filter_valid_vectors(queries).filter(
                F.size("vector") == dimensions
            )
            unique_queries = persist(
                valid_queries.groupBy("id").agg(F.min("vector").alias("vector"))
            )
            # Only the first k duplicates of a vector can be returned, plus one in case the query is among them.
            duplicate_rank = row_number().over(
                Window.partitionBy("vector").orderBy("id")
            )
            candidates = persist(
                self.rows.withColumn("copy", duplicate_rank)
                .filter(col("copy") <= k + 1)
                .drop("copy")
            )

            query_sample = (
                unique_queries.orderBy(seeded_uniform(self.seed, "id"))
                .limit(trial_queries)
                .toArrow()
            )
            num_probes = self._probes_needed(query_sample, candidates, k, target_recall)
            list_sizes = np.zeros(len(self.centroids), np.int64)
            for list_id, size in candidates.groupBy("list").count().collect():
                list_sizes[list_id] = size
            # Pack small lists into cells, so that a query is shuffled once per cell instead of once per list.
            cell_rows = min(
                tile_rows, max(MIN_CELL_ROWS, list_sizes.sum() // MIN_CELLS)
            )
            cell_ids = np.unique(
                (np.cumsum(list_sizes) - list_sizes) // cell_rows, return_inverse=True
            )[1].astype(np.int32)
            cell_vectors = candidates.withColumn(
                "cell",
                get(arrays.collection_literal(cell_ids.tolist(), "array<int>"), "list"),
            )

            def scan_cells(query_df: DataFrame, nearest_cell: bool) -> DataFrame:
                routed_queries = persist(
                    _route_queries(
                        query_df,
                        self.centroids,
                        list_sizes,
                        cell_ids,
                        num_probes,
                        k,
                        nearest_cell,
                    )
                )
                return _scan_tiles(
                    routed_queries,
                    cell_vectors,
                    np.bincount(cell_ids, list_sizes),
                    tile_rows,
                    scan,
                    k,
                )

            initial_top_k = persist(
                _top_k_per_query(
                    scan_cells(
                        unique_queries.withColumn("floor", lit(-math.inf)),
                        nearest_cell=True,
                    ),
                    k,
                )
            )
            thresholds = (
                initial_top_k.filter(col("rank") == k)
                .select("query_id", "score")
                .toDF("id", "floor")
            )
            remaining_pairs = scan_cells(
                unique_queries.join(thresholds, "id", "left").fillna(
                    {"floor": -math.inf}
                ),
                nearest_cell=False,
            )
            return materialize(
                _top_k_per_query(initial_top_k.drop("rank").union(remaining_pairs), k)
            )

    def _probes_needed(
        self,
        query_sample: pa.Table,
        candidates: DataFrame,
        k: int,
        target_recall: float,
    ) -> int:
        """Return the number of nearest lists to probe to reach ``target_recall`` on the sampled queries."""
        if not len(query_sample):
            return 1
        query_ids = query_sample["id"].to_numpy()
        queries = normalise_rows(_to_matrix(query_sample["vector"]))[0]

        def search_brute_force(batches: Batches) -> Batches:
            scores, ids, lists = (
                np.empty((len(queries), 0), dtype)
                for dtype in (np.float64, np.int64, np.int32)
            )
            for batch in split_batches(batches):
                shape = (len(queries), len(batch))
                batch_ids = batch["id"].to_numpy()
                products = np.where(
                    query_ids[:, None] == batch_ids,
                    -np.inf,
                    queries @ _to_matrix(batch["vector"]).T,
                )
                batch_results = (
                    products,
                    np.broadcast_to(batch_ids, shape),
                    np.broadcast_to(batch["list"].to_numpy(), shape),
                )
                merged = [
                    np.hstack(pair) for pair in zip((scores, ids, lists), batch_results)
                ]
                top_indices = np.argpartition(
                    -merged[0], min(k, merged[0].shape[1]) - 1, axis=1
                )[:, :k]
                scores, ids, lists = (
                    np.take_along_axis(values, top_indices, 1) for values in merged
                )
            columns = (
                np.repeat(np.arange(len(queries)), scores.shape[1]),
                ids.ravel(),
                scores.ravel(),
                lists.ravel(),
            )
            yield pa.record_batch(
                list(columns), ["query_id", "vec_id", "score", "list"]
            )

        pairs = candidates.mapInArrow(
            search_brute_force, f"{PAIR_SCHEMA}, list int"
        ).filter(col("score") > -math.inf)
        ground_truth = _top_k_per_query(pairs, k).toArrow()
        if not len(ground_truth):
            return 1
        list_ranks = np.argsort(np.argsort(-queries @ self.centroids.T, axis=1), axis=1)
        required_probes = (
            1
            + list_ranks[
                ground_truth["query_id"].to_numpy(), ground_truth["list"].to_numpy()
            ]
        )
        num_probes = int(np.quantile(required_probes, target_recall, method="higher"))
        log.info(
            "%d of %d lists hold %.3f of true neighbours",
            num_probes,
            len(self.centroids),
            np.mean(required_probes <= num_probes),
        )
        return num_probes


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("bigint").alias("id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # This also rejects NaN, which sorts above infinity, and null components, which make the predicate null.
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return rows.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return values.flatten().to_numpy().reshape(len(values), -1)


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    chunks = np.array_split(unit_vectors, math.ceil(len(unit_vectors) / 1024))
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def _cluster_directions(unit_vectors: np.ndarray, num_lists: int) -> np.ndarray:
    """Fit centroids with spherical k-means, initialized from the first distinct vectors of a shuffled sample."""
    unit_vectors = unit_vectors[
        np.sort(np.unique(unit_vectors, axis=0, return_index=True)[1])
    ]
    centroids = unit_vectors[:num_lists].copy()
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(unit_vectors, centroids), unit_vectors)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalise_rows(sums[is_nonzero])[0]
    return centroids


def _route_queries(
    queries: DataFrame,
    centroids: np.ndarray,
    list_sizes: np.ndarray,
    cell_ids: np.ndarray,
    num_probes: int,
    k: int,
    nearest_cell: bool,
) -> DataFrame:
    """Return one row per query and ``cell``, with the ``lists`` to probe in that cell.

    A query probes its ``num_probes`` nearest lists, plus as many more as needed to cover ``k`` rows besides
    its own. If ``nearest_cell`` is true, only the nearest list's cell is returned; otherwise only the others.
    """

    def route(batches: Batches) -> Batches:
        for batch in split_batches(
            batches, max_rows=max(1, PROBE_BATCH_SIZE // max(num_probes, k))
        ):
            order = np.argsort(
                -normalise_rows(_to_matrix(batch["vector"]))[0] @ centroids.T, axis=1
            )
            rank_mask = (np.arange(len(list_sizes)) < num_probes) | (
                np.cumsum(list_sizes[order], axis=1) - list_sizes[order] <= k
            )
            probe_mask = np.zeros(order.shape, bool)
            np.put_along_axis(probe_mask, order, rank_mask, axis=1)
            query_indices, lists = np.nonzero(
                probe_mask & ((cell_ids == cell_ids[order[:, :1]]) == nearest_cell)
            )
            starts = np.flatnonzero(
                np.diff(query_indices * len(cell_ids) + cell_ids[lists], prepend=-1)
            )
            routed = batch.take(query_indices[starts]).append_column(
                "cell", pa.array(cell_ids[lists[starts]])
            )
            yield routed.append_column(
                "lists",
                pa.ListArray.from_arrays([*starts, len(lists)], lists.astype(np.int32)),
            )

    return queries.mapInArrow(
        route,
        "id bigint, vector array<double>, floor double, cell int, lists array<int>",
    )


def _scan_tiles(
    routed_queries: DataFrame,
    cell_vectors: DataFrame,
    cell_sizes: np.ndarray,
    tile_rows: int,
    scan: DimensionScan,
    k: int,
) -> DataFrame:
    """Partition each cell's queries and vectors into a grid of tiles, and return each tile's top ``k`` per query."""
    grids = routed_queries.groupBy("cell").agg(
        ceil(F.count("*") / tile_rows).alias("query_parts")
    )
    row_parts = [math.ceil(size / (2 * tile_rows)) for size in cell_sizes]
    # Safe to broadcast: there is at most one cell per list, and the sample size limit bounds the list count.
    grids = broadcast(
        grids.withColumn(
            "row_parts",
            get(arrays.collection_literal(row_parts, "array<bigint>"), "cell"),
        )
    )

    def assign_tiles(df: DataFrame, axis: str, other_axis: str) -> DataFrame:
        """Hash-partition rows along ``axis`` and replicate them across all partitions of ``other_axis``."""
        tiled_df = df.join(grids, "cell").filter(col("row_parts") > 0)
        tiled_df = tiled_df.withColumn(
            f"{axis}_part", pmod(xxhash64("id"), col(f"{axis}_parts"))
        )
        return tiled_df.withColumn(
            f"{other_axis}_part",
            explode(sequence(lit(0), col(f"{other_axis}_parts") - 1)),
        )

    def scan_tile(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        query_ids = queries["id"].to_numpy()
        thresholds = queries["floor"].to_numpy()
        ids = np.empty((len(queries), 0), np.int64)
        scores = np.empty((len(queries), 0))
        if len(queries) and len(vectors):
            vectors = vectors.sort_by("id")
            lists = queries["lists"].combine_chunks()
            probes = lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()
            index_arrays = (
                vectors["id"].to_numpy(),
                _to_matrix(vectors["vector"]),
                vectors["list"].to_numpy(),
            )
            ids, scores = scan.top(
                query_ids,
                _to_matrix(queries["vector"]),
                thresholds,
                probes,
                *index_arrays,
                k,
            )
        is_hit = scores > -np.inf
        return pa.table(
            {
                "query_id": query_ids[np.nonzero(is_hit)[0]],
                "vec_id": ids[is_hit],
                "score": scores[is_hit],
            }
        )

    tile_keys = "cell", "query_part", "row_part"
    query_groups = (
        assign_tiles(routed_queries, "query", "row")
        .select(*tile_keys, "id", "vector", "floor", "lists")
        .groupBy(*tile_keys)
    )
    vector_groups = (
        assign_tiles(cell_vectors, "row", "query")
        .select(*tile_keys, "id", "vector", "list")
        .groupBy(*tile_keys)
    )
    return query_groups.cogroup(vector_groups).applyInArrow(scan_tile, PAIR_SCHEMA)


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return pairs.select("query_id", rank.alias("rank"), *pairs.columns[1:]).filter(
        col("rank") <= k
    )
