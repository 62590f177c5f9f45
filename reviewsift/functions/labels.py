"""Binary class labels and related expressions. Computer-generated is the positive class."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

GENERATED = "CG"
ORIGINAL = "OR"
CLASSES = (GENERATED, ORIGINAL)
NO_LABEL = "none"


def known_label(col_name: str = "label") -> Column:
    """Return the label if it exactly matches one of the classes, otherwise null."""
    return when(col(col_name).isin(*CLASSES), col(col_name))


def fill_missing_label(label: Column) -> Column:
    """Replace null labels with a placeholder that can be used as a row key in reports."""
    return coalesce(label, lit(NO_LABEL))


def encode_label(col_name: str = "label") -> Column:
    """Encode generated as 1, original as 0, and missing or unknown labels as null."""
    return (known_label(col_name) == GENERATED).cast("int")


def label_from_condition(condition: Column) -> Column:
    """Return ``GENERATED`` if the condition is true, ``ORIGINAL`` if false, and null if it is null."""
    return when(condition, GENERATED).when(~condition, ORIGINAL)


def map_label(values_by_label: Mapping[str, Any]) -> Column:
    """Map each row's label to a literal or column, returning null for unmapped labels."""
    label = col("label")
    when_generated = when(label == GENERATED, values_by_label.get(GENERATED))
    return when_generated.when(label == ORIGINAL, values_by_label.get(ORIGINAL))
