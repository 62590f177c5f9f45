"""Helpers for building small DataFrames and comparing results."""

import csv
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np

from reviewsift.frames import create_small_df


def texts(spark, *values):
    """Create a DataFrame of review texts with sequential IDs starting at 0."""
    return create_small_df(
        spark, enumerate(values), "review_id bigint, review_text string"
    )


def collect_records(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def column(df, name, order_by="review_id"):
    """Collect the values of one column, sorted by the `order_by` column."""
    return [
        row[name] for row in sorted(collect_records(df), key=lambda row: row[order_by])
    ]


def run_concurrently(spark, data_dir, queries):
    """Run queries in a thread pool and map each to a completed future holding its rows.

    Small queries spend most of their time waiting, so running them concurrently is faster.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            query: pool.submit(lambda q: collect_records(q(spark, data_dir)), query)
            for query in queries
        }


def read_csv_records(directory):
    """Read all CSV part files in a directory with Python's csv module."""
    rows = []
    for part in sorted(Path(directory).glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def auc(rows, score_col="probability", label_col="label"):
    """Compute ROC AUC as the fraction of (generated, original) pairs ranked correctly, counting ties as half."""
    generated, original = (
        np.array([r[score_col] for r in rows if r[label_col] == label])
        for label in ("CG", "OR")
    )
    return (np.sign(generated[:, None] - original).mean() + 1) / 2


def run_sql(data_dir, sql):
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of dicts are equal, ignoring row order and allowing for floating-point error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=True
    ):
        assert list(actual_row) == list(expected_row)
        for name, value in expected_row.items():
            if isinstance(value, float) and isinstance(actual_row[name], float):
                matches = math.isclose(
                    actual_row[name], value, rel_tol=tolerance, abs_tol=tolerance
                )
            else:
                matches = actual_row[name] == value and type(actual_row[name]) is type(
                    value
                )
            assert matches, f"{name} differs: {actual_row} != {expected_row}"


def _sort_rows(rows):
    def to_naive_utc(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    def sort_key(row):
        exact_values = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return exact_values, [
            round(value, 10) for value in row.values() if isinstance(value, float)
        ]

    return sorted(
        ({name: to_naive_utc(value) for name, value in row.items()} for row in rows),
        key=sort_key,
    )
