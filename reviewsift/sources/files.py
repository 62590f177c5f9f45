"""Read whole files as rows, for non-splittable formats."""

from __future__ import annotations

import io
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

MAX_INLINE_BYTES = 64 * 1024**2
READ_AHEAD_BYTES = 8 * 1024**2


def read_product_list(spark: SparkSession, location: str) -> DataFrame:
    """Read a text file with one product id per line."""
    return spark.read.text(location).toDF("raw_line")


def read_whole_files(
    spark: SparkSession,
    location: str,
    max_inline_bytes: int = MAX_INLINE_BYTES,
    **options: str | bool,
) -> DataFrame:
    """Return one row per non-empty file, with ``file_id`` (a hash of the path), ``file_name`` and ``file_bytes``.

    Files larger than ``max_inline_bytes`` have null ``file_bytes`` and ``is_streamed`` set. :func:`open_file`
    streams them through Arrow's filesystem API, so no task has to hold one in memory.
    """
    files = spark.read.load(location, "binaryFile", **options)
    id_columns = (xxhash64("path"), "path")
    is_large = col("length") > max_inline_bytes
    inline = files.filter(~is_large).select(*id_columns, "content", lit(False))
    streamed = files.filter(is_large).select(
        *id_columns, lit(None).cast("binary"), lit(True)
    )
    return inline.union(streamed).toDF(
        "file_id", "file_name", "file_bytes", "is_streamed"
    )


def open_file(file_name: str, content: pa.BinaryScalar) -> BinaryIO:
    """Open one row of :func:`read_whole_files` as a seekable stream inside a task."""
    if content.is_valid:
        return io.BufferedReader(pa.BufferReader(content.as_buffer()))
    file_system, path = FileSystem.from_uri(quote(file_name, safe="/:@"))
    return io.BufferedReader(file_system.open_input_file(path), READ_AHEAD_BYTES)
