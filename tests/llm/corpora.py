"""Small synthetic test corpora and a helper for varying shuffle partitioning."""

from contextlib import contextmanager

from pyspark.sql.functions import lit

from reviewsift.frames import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
LONG_TEXT = " ".join(f"word{i % 9973}" for i in range(150_000))

# Covers nulls in every column, empty, blank and very long texts, ties, and an exact duplicate row.
EDGE_CASE_ROWS = [
    (1, "the same few words here", "en", "a"),
    (1, "the same few words here", "en", "a"),
    (2, "the same few words here", "en", "b"),
    (3, None, "en", "a"),
    (4, "", None, None),
    (5, " \t\r\n", "de", None),
    (6, LONG_TEXT, "en", "b"),
    (None, "ein Text ganz ohne Nummer", "de", "c"),
    (None, None, None, None),
]

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "size",
    "Shard",
    "slot",
    "count",
    "kept",
    "keep_id",
    "fingerprint",
    "score",
    "copies",
    "total",
    "before",
    "verdict",
    "host",
    "payload",
    "digest",
    "token_ids",
    "words",
    "toxic",
    "_salt",
    "_draw",
    "a.b",
)


def documents(spark, rows):
    """Create a documents DataFrame. Omitted trailing columns default to null."""
    return create_small_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df):
    """Add columns whose names collide with those used by the operators."""
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def edge_case_documents(spark):
    """Create a DataFrame of the edge-case rows with conflicting columns added."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@contextmanager
def many_partitions(spark, count=23):
    """Temporarily use ``count`` shuffle partitions with AQE coalescing disabled, to simulate a large table."""
    overrides = {
        "spark.sql.shuffle.partitions": count,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
