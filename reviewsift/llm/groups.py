"""Skew-resistant joins, aggregations, ranking and sampling by key.

Everything here uses only the DataFrame API. Temporary columns are prefixed with an underscore.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    create_map,
    floor,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from reviewsift.frames import materialize

BUCKETS_PER_PARTITION = 16
MAX_BROADCAST_IDS = 500_000
ROWS_PER_LANE = 25


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions. This affects query plans but not results."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def seeded_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic uniform value in [0, 1) that depends only on the seed and the columns."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def salt(rows: DataFrame, column: Column | str) -> Column:
    """Return a salt that splits a hot key into as many buckets as there are shuffle partitions."""
    return pmod(xxhash64(column), lit(get_shuffle_partitions(rows)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_by_id(
    rows: DataFrame, ids: DataFrame, id_column: str, how: str = "left_semi"
) -> DataFrame:
    """Join wide rows to a narrow, materialized id table, broadcasting it when small to avoid shuffling the rows."""
    return null_safe_join(
        rows,
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids,
        [id_column],
        how,
    )


def drop_rejected(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` using ``keep_flags``, which has one row of ``doc_id`` and ``kept`` per document.

    If rows share an id (including null) and only some are kept, one row per distinct text is retained.
    """
    by_id = keep_flags.groupBy("doc_id").agg(
        bool_and("kept").alias("all"), bool_or("kept").alias("some")
    )
    rejected = materialize(by_id.filter(~col("all")))
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    retained = join_by_id(rows, rejected.select("doc_id"), "doc_id", "left_anti")
    if not (ambiguous_ids := rejected.filter("some").select("doc_id")).isEmpty():
        retained = retained.union(
            join_by_id(rows, ambiguous_ids, "doc_id").dropDuplicates(["doc_id", "text"])
        )
    return retained.select("row.*")


def salted_left_join(
    rows: DataFrame, values: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Left-join ``values``, which has one row per key, to ``rows``, which may have skewed keys.

    Rows are salted by ``salt_by``, and each value is replicated only to the buckets that contain its key.
    """
    salted = rows.withColumn("_salt", salt(rows, salt_by))
    salted_values = salted.select(key, "_salt").distinct().join(values, key)
    return salted.join(salted_values, [key, "_salt"], "left").drop("_salt")


def with_group_totals(rows: DataFrame, key: str, id_column: str) -> DataFrame:
    """Add ``first_id`` and ``group_size``: the minimum id and the row count for each key.

    Keys must not be null. Only the totals for duplicate keys are joined back to the rows.
    """
    salted = rows.withColumn("_salt", salt(rows, id_column))
    partial_totals = salted.groupBy(key, "_salt").agg(
        F.min(id_column).alias("_id"), F.count("*").alias("_rows")
    )
    key_window = Window.partitionBy(key)
    totals = partial_totals.select(
        key,
        "_salt",
        F.min("_id").over(key_window).alias("first_id"),
        F.sum("_rows").over(key_window).alias("group_size"),
    )
    joined = salted.join(
        totals.filter(col("group_size") > 1), [key, "_salt"], "left"
    ).drop("_salt")
    return joined.withColumns(
        {
            "first_id": coalesce("first_id", id_column),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def with_running_total(
    rows: DataFrame,
    group_key: Column | str,
    random_key: Column,
    weight: Column,
    ties: Sequence[Column | str],
) -> DataFrame:
    """Add ``before``, the cumulative weight of a group's preceding rows, and the group's ``total`` weight.

    Each group is ordered and range-bucketed by the uniform ``random_key``. Only the per-bucket sums go to
    a single partition, and the rows are shuffled once, by bucket. Null keys form their own group.
    """
    num_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(rows)
    bucketed = rows.withColumns(
        {
            "_group": to_json(array(group_key)),
            "_bucket": floor(random_key * num_buckets),
            "_draw": random_key,
            "_weight": weight,
        }
    )
    group_window = Window.partitionBy("_group")
    bucket_sums = bucketed.groupBy("_group", "_bucket").agg(
        F.sum("_weight").alias("_sum")
    )
    offsets = bucket_sums.select(
        "_group",
        "_bucket",
        (F.sum("_sum").over(group_window.orderBy("_bucket")) - col("_sum")).alias(
            "_offset"
        ),
        F.sum("_sum").over(group_window).alias("total"),
    )
    bucket_window = Window.partitionBy("_group", "_bucket").orderBy("_draw", *ties)
    running_sum = F.sum("_weight").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.join(offsets, ["_group", "_bucket"])
        .withColumn("before", col("_offset") + running_sum - col("_weight"))
        .drop("_group", "_bucket", "_draw", "_weight", "_offset")
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list:
    """Collect a table of model parameters to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"There are more than {limit} {description}")
    return collected


def sample_per_class(
    rows: DataFrame, label: str, random_key: Column, size: int, max_classes: int
) -> DataFrame:
    """Sample at most ``size`` rows per non-null label, using the uniform ``random_key``.

    Each class is downsampled to slightly more than ``size`` rows before the shuffle. It is then split into
    shards, each of which fills its quota with the rows that have the smallest random keys.
    """
    counts = collect_bounded(
        rows.dropna(subset=label).groupBy(label).count(), max_classes, "classes"
    )
    if not counts:
        return rows.limit(0)
    oversample_size = size + 6 * math.sqrt(size) + 12
    rates = create_map(
        *(
            lit(entry)
            for name, count in counts
            for entry in (name, oversample_size / count)
        )
    )
    shards = math.ceil(size / ROWS_PER_LANE)
    sampled = rows.withColumn("_draw", random_key).filter(
        col("_draw") < rates[col(label)]
    )
    rank = row_number().over(
        Window.partitionBy(label, pmod(xxhash64("_draw"), lit(shards))).orderBy("_draw")
    )
    return (
        sampled.withColumn("_place", rank)
        .filter(col("_place") <= size // shards)
        .drop("_draw", "_place")
    )
