"""Exact deduplication: find candidates with counting quotient filters, then verify them byte by byte."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    row_number,
    sha2,
    shiftrightunsigned,
    when,
    xxhash64,
)

from reviewsift.frames import materialize, scratch
from reviewsift.llm.batches import Batches, iter_numeric_chunks
from reviewsift.llm.groups import (
    drop_rejected,
    null_safe_join,
    salted_left_join,
    salt,
    get_shuffle_partitions,
    join_by_id,
)
from reviewsift.llm.quotient_filter import CountingQuotientFilter

FINGERPRINTS_PER_FILTER = 1 << 22


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as an empty string."""
    return regexp_replace(coalesce(text, lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def find_exact_duplicates(
    docs: DataFrame,
    *,
    fingerprint_bits: int = 56,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Rows are duplicates if their full texts match after :func:`normalise_whitespace`, and the smallest id in
    each group is kept. A text whose fingerprint occurs once is unique and is never shuffled. All others are
    compared byte by byte, so ``fingerprint_bits`` affects performance but not the result.

    Null and empty texts are equal. Exactly one row per group is kept, even if that row is repeated. A row
    with a null id is kept only if all ids in its group are null. Other columns are ignored, and empty input
    produces empty output.
    """
    if not 1 <= fingerprint_bits <= 63:
        raise ValueError("A fingerprint has 1 to 63 bits")
    rows = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    text = normalise_whitespace(col("text"))
    fingerprint = shiftrightunsigned(xxhash64(text), 64 - fingerprint_bits)
    with scratch(docs.sparkSession) as persist:
        digests = persist(
            rows.select(
                "id",
                fingerprint.alias("fingerprint"),
                sha2(text, 256).alias("text_sha256"),
            )
        )
        counted = salted_left_join(
            digests,
            _find_repeated_fingerprints(digests, fingerprint_bits),
            "fingerprint",
            "id",
        )
        candidate_ids = persist(counted.dropna(subset="count").select("id"))

        unique = join_by_id(digests, candidate_ids, "id", "left_anti").withColumns(
            {
                "keep_id": col("id"),
                "group_size": lit(1).cast("bigint"),
                "kept": lit(True),
            }
        )
        salted = persist(
            _group_within_salted_buckets(
                join_by_id(rows, candidate_ids, "id").withColumn("text", text)
            )
        )
        columns = (
            col("id").alias(id_column),
            "keep_id",
            "group_size",
            "kept",
            "text_sha256",
        )
        return materialize(
            unique.select(*columns).union(_merge_salted_groups(salted).select(*columns))
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest ``doc_id`` in each group and all its columns."""
    return drop_rejected(docs, find_exact_duplicates(docs))


def _find_repeated_fingerprints(digests: DataFrame, fingerprint_bits: int) -> DataFrame:
    """Return each ``fingerprint`` that occurs more than once, with its ``count``.

    Each partition builds a filter per fingerprint range, so that ranges can be merged independently. A
    fingerprint uses two filter slots regardless of how often it occurs.
    """
    low_bits = max(0, fingerprint_bits - get_shuffle_partitions(digests).bit_length())

    def build_filters(batches: Batches) -> Batches:
        for values in map(
            np.sort, iter_numeric_chunks(batches, FINGERPRINTS_PER_FILTER)
        ):
            ranges, starts = np.unique(values >> low_bits, return_index=True)
            parts = np.split(values & ((1 << low_bits) - 1), starts[1:])
            filters = [
                CountingQuotientFilter.of(part, low_bits).to_bytes() for part in parts
            ]
            yield pa.record_batch({"range": ranges.astype(np.int32), "filter": filters})

    def merge_filters(partial_filters: pa.Table) -> pa.Table:
        filters = map(
            CountingQuotientFilter.from_bytes, partial_filters["filter"].to_pylist()
        )
        values, counts = CountingQuotientFilter.merge(filters, low_bits).items()
        values |= partial_filters["range"][0].as_py() << low_bits
        return pa.table(
            {"fingerprint": values[counts > 1], "count": counts[counts > 1]}
        )

    filters = digests.select("fingerprint").mapInArrow(
        build_filters, "range int, filter binary"
    )
    repartitioned = filters.repartitionById(get_shuffle_partitions(digests), "range")
    return repartitioned.groupBy("range").applyInArrow(
        merge_filters, "fingerprint bigint, count bigint"
    )


def _group_within_salted_buckets(candidates: DataFrame) -> DataFrame:
    """Group identical texts within salted buckets to mitigate skew. Only each group's first row retains the text."""
    window = Window.partitionBy("text_sha256", "salt", "text")
    salted = candidates.withColumns(
        {"text_sha256": sha2("text", 256), "salt": salt(candidates, "id")}
    )
    ranked = salted.withColumns(
        {
            "is_head": row_number().over(window.orderBy(col("id").asc_nulls_last()))
            == 1,
            "head_id": F.min("id").over(window),
            "cell_size": count("*").over(window),
        }
    )
    return ranked.withColumn("text", when(col("is_head"), col("text")))


def _merge_salted_groups(salted: DataFrame) -> DataFrame:
    """Aggregate the first rows of the salted groups by text, then join the totals back to every row."""
    window = Window.partitionBy("text_sha256", "text")
    join_keys = ["text_sha256", "salt", "head_id"]
    group_totals = salted.filter("is_head").select(
        *join_keys,
        F.min("head_id").over(window).alias("keep_id"),
        F.sum("cell_size").over(window).alias("group_size"),
    )
    joined = null_safe_join(salted.drop("text"), group_totals, join_keys)
    return joined.withColumn(
        "kept", col("is_head") & col("id").eqNullSafe(col("keep_id"))
    )
