"""Queries that clean, derive and audit labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reviewsift.frames import union_all
from reviewsift.operators import audit, columns, labelling, style
from reviewsift.plans import datasets
from reviewsift.sources.tables import read_stop_words, read_table, read_text_table


def coerce_and_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table with ratings cast to numbers, missing values filled and the label encoded."""
    typed = columns.coerce_types(read_table(spark, data_dir, "training_reviews"))
    return typed.select(
        "review_id", "asin", "review_text", "ratings", "review_sentiment", "label", "y"
    )


def label_from_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive labels for unlabelled reviews from their sentiment, dropping neutral reviews."""
    reviews = columns.with_review_text(read_table(spark, data_dir, "unlabeled_reviews"))
    labelled = labelling.assign_and_filter_labels(
        reviews, labelling.sentiment_label(reviews)
    )
    return labelled.select("review_id", "review_text", "review_sentiment", "label")


def label_from_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive labels for unlabelled reviews from their rating strings, dropping neutral and unparseable ones."""
    reviews = columns.with_review_text(read_table(spark, data_dir, "unlabeled_reviews"))
    labelled = labelling.assign_and_filter_labels(
        reviews, labelling.ratings_label(reviews)
    )
    rating_value = columns.as_double(reviews, "ratings").alias("rating_value")
    return labelled.select("review_id", "review_text", rating_value, "label")


def label_from_rating_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a binary label from the numeric rating of every row in ``labeled_reviews``."""
    reviews = columns.replace_nan_with_null(
        read_table(spark, data_dir, "labeled_reviews")
    )
    label = labelling.binary_rating_label(reviews)
    return reviews.select("review_id", "rating", label.alias("derived_label"))


def derived_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare labels derived from sentiment and ratings with the ground truth."""
    return audit.derived_label_agreement(
        read_table(spark, data_dir, "training_reviews")
    )


def audit_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both training datasets for missing labels, class imbalance and label leakage through metadata."""
    return union_all(
        datasets.audit_labels(read_table(spark, data_dir, name)).select(
            lit(name).alias("dataset"), "*"
        )
        for name in ("training_reviews", "unlabeled_reviews")
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews in each class and flag the majority class."""
    return audit.class_distribution(read_table(spark, data_dir, "training_reviews"))


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean text length, rating and sentiment of each class."""
    return audit.class_profile(read_table(spark, data_dir, "training_reviews"))


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the training table has enough rows for training and pseudo-labelling."""
    return audit.check_training_readiness(
        read_table(spark, data_dir, "training_reviews")
    )


def class_style_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the usable review count and mean style features for each label."""
    reviews = read_text_table(spark, data_dir, "training_reviews")
    return audit.style_profile(
        style.clean_and_measure(reviews, read_stop_words(spark, data_dir))
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weights that offset class imbalance among the usable training reviews."""
    reviews = style.filter_labelled(
        read_text_table(spark, data_dir, "training_reviews")
    )
    return audit.class_weights(style.prepare(reviews, read_stop_words(spark, data_dir)))
