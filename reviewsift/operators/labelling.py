"""Derive labels for unlabelled review datasets and union them with labelled datasets."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from reviewsift.functions.labels import GENERATED, ORIGINAL, known_label
from reviewsift.operators.columns import (
    LABEL_SOURCES,
    find_first_column,
    as_double,
    replace_nan_with_null,
)

log = logging.getLogger(__name__)


def sentiment_label(reviews: DataFrame) -> Column:
    """Derive a label from sentiment: generated below 0.4, original above 0.6, otherwise null."""
    sentiment = as_double(reviews, "review_sentiment")
    return when(sentiment < 0.4, GENERATED).when(sentiment > 0.6, ORIGINAL)


def ratings_label(reviews: DataFrame) -> Column:
    """Derive a label from ``ratings``: generated if <= 2.5, original if >= 3.5, otherwise null."""
    rating = as_double(reviews, "ratings")
    return when(rating <= 2.5, GENERATED).when(rating >= 3.5, ORIGINAL)


def binary_rating_label(reviews: DataFrame) -> Column:
    """Derive a non-null label from ``rating``: generated below 3, otherwise original."""
    if "rating" not in reviews.columns:
        log.warning(
            "There is no rating column, so every review is labelled %s", ORIGINAL
        )
        return lit(ORIGINAL)
    return when(as_double(reviews, "rating") < 3, GENERATED).otherwise(ORIGINAL)


def resolve_label(reviews: DataFrame) -> Column:
    """Use the ``label`` column if present, falling back to sentiment and then to ratings."""
    source = find_first_column(reviews, LABEL_SOURCES)
    if source is None:
        raise ValueError(f"No label source: expected one of {list(LABEL_SOURCES)}")
    if source == "label":
        return known_label()
    return (
        sentiment_label(reviews)
        if source == "review_sentiment"
        else ratings_label(reviews)
    )


def assign_and_filter_labels(reviews: DataFrame, label: Column) -> DataFrame:
    """Set ``label`` and drop rows where it is null."""
    return reviews.withColumn("label", label).filter(col("label").isNotNull())


def union_datasets(labelled_df: DataFrame, unlabelled_df: DataFrame) -> DataFrame:
    """Union two datasets by column name, labelling the second as original if it has no label column."""
    if "label" not in unlabelled_df.columns:
        unlabelled_df = unlabelled_df.withColumn("label", lit(ORIGINAL))
    left_df = _with_source(labelled_df, "labeled")
    right_df = _with_source(unlabelled_df, "unlabeled")
    return replace_nan_with_null(
        left_df.unionByName(right_df, allowMissingColumns=True)
    )


def _with_source(reviews: DataFrame, source: str) -> DataFrame:
    if find_first_column(reviews, ("review_text", "review")) == "review":
        reviews = reviews.withColumn("review_text", col("review"))
    return reviews.withColumnRenamed("source", "original_source").select(
        lit(source).alias("source"), "*"
    )
