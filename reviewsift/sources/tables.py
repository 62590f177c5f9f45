"""Read Parquet tables stored at ``<folder>/<name>.parquet`` as a single file or a directory of part files."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from reviewsift.frames import ensure_min_partitions

# The stop word list is capped because it is a model parameter and is saved with each fitted model.
MAX_STOP_WORDS = 10_000
FILES_PER_BATCH = 10_000


def table_path(folder: str, name: str) -> str:
    """Return the path of a table."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table without repartitioning it."""
    return spark.read.parquet(table_path(folder, name))


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table for text processing, with enough partitions to use every core."""
    return ensure_min_partitions(read_table(spark, folder, name))


def stream_pattern(folder: str, name: str) -> str:
    """Return a glob matching only the table, since the streaming file source rejects a plain file path."""
    return f"{folder}/{{{name}}}.parquet"


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table's files as a streaming DataFrame."""
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    return reader.parquet(stream_pattern(folder, name))


def collect_stop_words(
    words_df: DataFrame, max_words: int = MAX_STOP_WORDS
) -> list[str]:
    """Collect sorted, distinct stop words, raising if there are more than ``max_words`` non-null rows."""
    rows = words_df.select("word").dropna().limit(max_words + 1).collect()
    if len(rows) > max_words:
        raise ValueError(f"A stop list may hold at most {max_words} words")
    return sorted({row.word for row in rows})


def read_stop_words(spark: SparkSession, folder: str) -> list[str]:
    """Read the folder's ``stop_words`` table into a list."""
    return collect_stop_words(
        spark.read.schema("word string").parquet(table_path(folder, "stop_words"))
    )


def default_stop_words() -> list[str]:
    """Return Spark's default English stop words."""
    return sorted(StopWordsRemover.loadDefaultStopWords("english"))
