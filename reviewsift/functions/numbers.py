"""Arithmetic and parsing expressions that never raise, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnan, lit, try_divide, when

DECIMAL_NUMBER = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return when(~isnan(number), number)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null for values like ``NaN``, ``4,5`` and ``3 stars``."""
    return when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def probability_or_null(number: Column) -> Column:
    """Return the number if it is in [0, 1], otherwise null."""
    return when(number.between(0.0, 1.0), number)


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two row counts as decimals to avoid 64-bit overflow."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")
