"""Read and write standard CSV: a header row, quotes escaped by doubling, and multiline quoted fields."""

from __future__ import annotations

import codecs
import re
from collections.abc import Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    min_by,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from reviewsift.frames import (
    concurrently,
    materialize,
    ensure_min_partitions,
    union_all,
)
from reviewsift.sources import storage

UTF_8 = "utf-8"
LATIN_1 = "latin-1"
BYTE_ORDER_MARK = "\ufeff"
LIST_SEPARATOR = ", "

_DIALECT = {
    "header": "true",
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Without charToEscapeQuoteEscaping, the reader treats NUL as an escape and drops it from quoted fields.
_READ_OPTIONS = {**_DIALECT, "multiLine": "true", "charToEscapeQuoteEscaping": "\uffff"}
# For files written by this module. With a null sentinel that never occurs in the data, an unquoted
# empty field still reads as null but a quoted empty field stays ''.
READ_BACK_OPTIONS = {**_READ_OPTIONS, "lineSep": "\n", "nullValue": "\uffff\ufffe"}


def read_csv(spark: SparkSession, location: str, encoding: str = UTF_8) -> DataFrame:
    """Read CSV files as string columns, with empty fields as null. Mismatched headers raise an error.

    Multiline CSV is not splittable, so Spark reads each file in a single task. Jobs with expensive
    per-row work should use :func:`load_csv`.
    """
    charset = codecs.lookup(encoding).name.replace("iso8859", "iso-8859")
    reader = spark.read.options(**_READ_OPTIONS, encoding=charset, enforceSchema=False)
    scans = [
        reader.csv(paths, lineSep=line_sep)
        for line_sep, paths in _group_by_line_ending(spark, location).items()
    ]
    return union_all(map(_strip_byte_order_mark, scans))


def _group_by_line_ending(
    spark: SparkSession, location: str
) -> dict[str | None, list[str]]:
    """Group files by whether their first line ends in CRLF. Spark's auto-detection would alter quoted CRLF."""
    lines = spark.read.text(location, lineSep="\n").filter(
        col("_metadata.file_block_start") == 0
    )
    numbered = lines.select(
        "_metadata.file_path", "value", monotonically_increasing_id().alias("number")
    )
    files = numbered.groupBy("file_path").agg(
        min_by(col("value").rlike(r"\r\x00*\z"), "number").alias("crlf")
    )
    crlf_flags = sorted(
        row.crlf for row in files.select("crlf").distinct().collect()
    ) or [False]

    def get_paths(crlf: bool) -> list[str]:
        """Collect file paths only for mixed line endings. Spark lists just as many to plan any scan."""
        if len(crlf_flags) == 1:
            return [location]
        paths = (
            unquote(row.file_path)
            for row in files.filter(col("crlf") == crlf).collect()
        )
        return [re.sub(r"([*?\[\]{}\\])", r"\\\1", path) for path in paths]

    return {"\r\n" if crlf else None: get_paths(crlf) for crlf in crlf_flags}


def _strip_byte_order_mark(rows: DataFrame) -> DataFrame:
    boms = (BYTE_ORDER_MARK, BYTE_ORDER_MARK.encode().decode(LATIN_1))
    renames = {
        name: name.removeprefix(bom).strip('"')
        for name in rows.columns[:1]
        for bom in boms
        if name.startswith(bom)
    }
    return rows.withColumnsRenamed(renames)


def load_csv(spark: SparkSession, location: str, encoding: str = UTF_8) -> DataFrame:
    """Parse CSV files once and materialize the result, so partitions are balanced despite skewed file sizes."""
    return materialize(ensure_min_partitions(read_csv(spark, location, encoding)))


def read_reviews(
    spark: SparkSession, location: str, encoding: str = UTF_8
) -> DataFrame:
    """Load reviews like :func:`load_csv` and ensure a unique ``review_id``, which sampling relies on.

    IDs are generated unless the input already has unique, non-null ones. An invalid ID column is
    preserved as ``given_review_id``.
    """
    rows = read_csv(spark, location, encoding)
    reviews = materialize(
        ensure_min_partitions(rows.withColumn("_number", monotonically_increasing_id()))
    )
    ids_are_unique = count_distinct("review_id") == count("*")
    if "review_id" in reviews.columns and reviews.agg(ids_are_unique).first()[0]:
        return reviews.drop("_number")
    renamed = reviews.withColumnRenamed("review_id", "given_review_id")
    return renamed.select(col("_number").alias("review_id"), "*").drop("_number")


def read_back(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read CSV written by this module, preserving line breaks and the distinction between null and ``''``."""
    return spark.read.schema(schema).options(**READ_BACK_OPTIONS).csv(location)


def flatten_lists(rows: DataFrame) -> DataFrame:
    """Convert each ``array<string>`` column to a delimited string."""
    array_columns = [name for name, dtype in rows.dtypes if dtype == "array<string>"]
    return rows.withColumns(
        {name: array_join(name, LIST_SEPARATOR) for name in array_columns}
    )


def write_csv(rows: DataFrame, location: str) -> None:
    """Write a directory of UTF-8 CSV part files, overwriting any existing output."""
    writer = flatten_lists(rows).write.mode("overwrite").options(**WRITE_OPTIONS)
    writer.csv(storage.check_safe_to_overwrite(rows.sparkSession, location))


def write_reports(folder: str, reports: Mapping[str, DataFrame]) -> None:
    """Write each small, fixed-size report as a single CSV part file under ``<folder>/<key>``."""
    spark = next(iter(reports.values())).sparkSession
    writes = [
        partial(write_csv, report.coalesce(1), f"{folder}/{name}")
        for name, report in reports.items()
    ]
    concurrently(spark, writes)
