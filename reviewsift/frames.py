"""DataFrame helpers for controlling partitioning, materialisation and recomputation."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, collect_list, explode, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewsift.session import new_scratch_path
from reviewsift.sources import storage

MAX_CONCURRENT_ACTIONS = 5


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has at most half that many partitions."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def prevent_filter_pushdown(rows: DataFrame, col_name: str) -> DataFrame:
    """Make downstream filters use the computed column ``col_name`` instead of re-evaluating its expression.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    clean or parse a text once per condition. Filters on a generator's output cannot be pushed down.
    """
    return rows.withColumn(col_name, explode(array(col_name)))


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without recomputing them."""
    return (
        prevent_filter_pushdown(rows.withColumn("_keep", condition), "_keep")
        .where("_keep")
        .drop("_keep")
    )


def store(rows: DataFrame, location: str) -> DataFrame:
    """Write a Parquet table in overwrite mode and read it back."""
    return _write_and_read(
        rows, storage.check_safe_to_overwrite(rows.sparkSession, location), "overwrite"
    )


def _write_and_read(rows: DataFrame, location: str, mode: str = "error") -> DataFrame:
    rows.write.parquet(location, mode=mode)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by checkpointing to Parquet in the shared folder. Files are deleted when Spark exits.

    Unlike a cache, the checkpoint survives executor loss, and downstream scans benefit from column pruning.
    """
    folder = new_scratch_path(rows.sparkSession, "scratch")
    checkpointed_df = _write_and_read(rows, folder)
    storage.remove_on_exit(rows.sparkSession, folder)
    return checkpointed_df


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary subfolder of the shared folder and delete it when the context exits."""
    folder = new_scratch_path(spark, "scratch")
    file_system, path = storage.locate(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a checkpoint function like :func:`materialize` whose files are deleted when the context exits."""
    with scratch_folder(spark) as folder:
        yield lambda rows: _write_and_read(rows, f"{folder}/{uuid.uuid4().hex}")


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Collect a fixed-size summary into a local DataFrame so it can be reused without recomputation."""
    return summary_df.sparkSession.createDataFrame(summary_df.toArrow())


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Catalyst has size statistics and no Python workers are needed."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def with_totals(summary_df: DataFrame, **totals: Column) -> DataFrame:
    """Add global aggregates to every row of a fixed-size summary."""
    aggregates = [total.alias(name) for name, total in totals.items()]
    aggregated_df = summary_df.agg(
        collect_list(struct("*")).alias("_rows"), *aggregates
    )
    return aggregated_df.select(inline("_rows"), *totals)


def named_struct(**fields: Any) -> Column:
    """Build a struct from columns and literal values."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Any]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    Iterative fits spend much of their time between jobs, so overlapping them keeps executors busy. Each
    fit holds working copies of its data, so concurrency is capped at ``max_workers``.
    """

    def run_action(action: Callable[[], Any]) -> Any:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), action)
            for action in actions
        ]
        return [future.result() for future in futures]
