"""Helpers for applying Python functions to a column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 4_096

Batches = Iterator[pa.RecordBatch]


def to_valid_utf8(col_name: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode the text."""
    return make_valid_utf8(coalesce(col_name, lit("")))


def quote_identifier(name: str) -> str:
    """Quote a column name so it resolves even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the quoted names of all columns not in ``excluded``, compared case-insensitively."""
    excluded_lower = {name.lower() for name in excluded}
    return [
        quote_identifier(name)
        for name in df.columns
        if name.lower() not in excluded_lower
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int = MAX_SLICE_ROWS
) -> Batches:
    """Halve batches until each fits the byte and row limits or has one row, to bound derived array sizes."""
    for batch in batches:
        if len(batch) <= 1 or (
            batch.nbytes <= SLICE_BYTES and len(batch) <= min(max_rows, MAX_SLICE_ROWS)
        ):
            yield batch
        else:
            midpoint = len(batch) // 2
            yield from split_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_rows
            )


def iter_numeric_chunks(batches: Batches, chunk_size: int) -> Iterator[np.ndarray]:
    """Concatenate batches of a single numeric column into arrays of about ``chunk_size`` values."""
    buffer = []
    for batch in batches:
        buffer.append(batch.column(0).to_numpy())
        if sum(map(len, buffer)) >= chunk_size:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def map_column_in_arrow(
    df: DataFrame,
    input_expr: Column,
    replaced_col: str,
    make_transform: Callable[[], Callable[[pa.Array], Sequence[Any]]],
    schema: str,
) -> DataFrame:
    """Replace ``replaced_col`` with the columns in ``schema``, computed from ``input_expr``.

    ``make_transform`` runs once per task and returns a function that maps a batch of input values to the
    new columns. Other columns pass through unless a new column has the same name. No shuffle is required.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)
    projected_df = df.select(
        *columns_except(df, [replaced_col, *result_schema.names]), input_expr
    )
    # mapInArrow does not support dots in column names, so temporarily rename columns by position.
    positional_df = projected_df.toDF(
        *(f"_{position}" for position in range(len(projected_df.columns)))
    )

    def transform_batches(batches: Batches) -> Batches:
        transform = None
        for batch in split_batches(batches):
            transform = transform or make_transform()
            *passthrough_cols, values = batch.columns
            results = [
                pa.array(result, field.type)
                for result, field in zip(transform(values), arrow_schema)
            ]
            yield pa.record_batch(
                [*passthrough_cols, *results],
                [*batch.schema.names[:-1], *arrow_schema.names],
            )

    result_df = positional_df.mapInArrow(
        transform_batches,
        StructType([*positional_df.schema.fields[:-1], *result_schema.fields]),
    )
    return result_df.toDF(*projected_df.columns[:-1], *result_schema.names)
