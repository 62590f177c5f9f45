"""Resolve the text column of a review dataset and normalize the types of its other columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from reviewsift.functions.labels import known_label, encode_label
from reviewsift.functions.numbers import nan_to_null, parse_number

# Candidate names for the review text column, in priority order.
TEXT_COLUMNS = ("review_text", "text", "review")
PUBLISH_COLUMNS = ("review", "review_text", "text")
# Columns a label can be read or derived from, in priority order.
LABEL_SOURCES = ("label", "review_sentiment", "ratings")
NUMERIC_COLUMNS = ("ratings", "rating", "review_sentiment")


def find_first_column(df: DataFrame, candidates: Sequence[str]) -> str | None:
    """Return the first candidate in the schema, or None. Resolved per DataFrame, not per row."""
    return next((name for name in candidates if name in df.columns), None)


def text_column(reviews: DataFrame, candidates: Sequence[str] = TEXT_COLUMNS) -> Column:
    """Return the review text column."""
    col_name = find_first_column(reviews, candidates)
    if col_name is None:
        raise ValueError(
            f"No text column: expected one of {list(candidates)} in {reviews.columns}"
        )
    return col(col_name)


def with_review_text(
    reviews: DataFrame, candidates: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Copy the text column to ``review_text``."""
    return reviews.withColumn("review_text", text_column(reviews, candidates))


def with_known_label(reviews: DataFrame) -> DataFrame:
    """Normalize ``label`` to a valid class or null, adding the column if it is missing."""
    label = known_label() if "label" in reviews.columns else lit(None).cast("string")
    return reviews.withColumn("label", label)


def as_double(df: DataFrame, col_name: str) -> Column:
    """Convert a numeric or string column to double; NaN and unparseable values become null."""
    if dict(df.dtypes)[col_name] == "string":
        return parse_number(col(col_name))
    return nan_to_null(col(col_name).cast("double"))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: nan_to_null(_quoted_col(name)) for name in float_cols})


def fill_missing(reviews: DataFrame) -> DataFrame:
    """Fill missing numbers with 0 and missing strings with ``''``. Null labels are preserved."""
    numeric_types = ("tinyint", "smallint", "int", "bigint", "float", "double")
    fill_exprs = {
        name: coalesce(
            _quoted_col(name), lit("" if dtype == "string" else 0).cast(dtype)
        )
        for name, dtype in reviews.dtypes
        if name != "label" and dtype in ("string", *numeric_types)
    }
    return replace_nan_with_null(reviews).withColumns(fill_exprs)


def coerce_types(reviews: DataFrame) -> DataFrame:
    """Parse ratings and sentiment, fill missing values, and encode the label as ``y``."""
    cast_exprs = {
        name: as_double(reviews, name)
        for name in NUMERIC_COLUMNS
        if name in reviews.columns
    }
    typed_df = with_known_label(reviews.withColumns(cast_exprs))
    return fill_missing(typed_df).withColumn("y", encode_label())


def _quoted_col(col_name: str) -> Column:
    """Return a backtick-quoted column reference, since CSV headers may contain dots."""
    return col("`" + col_name.replace("`", "``") + "`")
