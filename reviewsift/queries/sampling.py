"""Class balancing, splitting, sampling and augmentation. All samples are deterministic and exact in size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewsift.frames import store
from reviewsift.operators import augment, sampling
from reviewsift.operators.sampling import ticket
from reviewsift.plans import datasets
from reviewsift.queries.features import training_rows
from reviewsift.session import new_scratch_path
from reviewsift.sources.tables import read_stop_words, read_table

SAMPLE_SIZE = 20
FOLDS = 10


def downsample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the labelled reviews retained when a dominant class is downsampled to twice the minority size."""
    reviews = datasets.filter_splittable(
        read_table(spark, data_dir, "training_reviews")
    )
    keep_mask = sampling.downsample_mask(reviews, ticket("downsample"))
    return reviews.select("review_id", "label", keep_mask.alias("kept"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of the labelled reviews, stratified by label."""
    reviews = read_table(spark, data_dir, "training_reviews")
    return datasets.split_file(reviews, new_scratch_path(spark, "split")).select(
        "review_id", "label", "role"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled reviews to ten folds, stratified by label."""
    reviews = datasets.filter_splittable(
        read_table(spark, data_dir, "training_reviews")
    )
    fold = sampling.assign_folds(reviews, ticket("fold"), FOLDS)
    return reviews.select("review_id", "label", fold.alias("fold"))


def sample_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of twenty rows from ``labeled_reviews``."""
    sampled = sampling.sample(
        read_table(spark, data_dir, "labeled_reviews"), ticket("sample"), SAMPLE_SIZE
    )
    return sampled.select(
        col("sample_no").cast("int"), "review_id", "review_text", "label"
    )


def augment_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training reviews plus enough augmented minority-class rows to balance the classes."""
    stop_words = read_stop_words(spark, data_dir)
    reviews = training_rows(spark, data_dir, stop_words)
    augmented = augment.append_augmented_rows(
        reviews, augment.oversample_minority(reviews), stop_words
    )
    return augmented.select(
        "review_id", "copy_no", "label", "edit", "clean_text", "word_count"
    )


def augment_minority_reduced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the minority class by up to 50% with slightly shortened copies, and flag the sampled rows."""
    stop_words = read_stop_words(spark, data_dir)
    reviews = training_rows(spark, data_dir, stop_words)
    flagged = augment.mark_light_augmentations(reviews)
    augmented = augment.append_augmented_rows(
        reviews, augment.extract_light_augmentations(flagged), stop_words
    )
    store(augmented, new_scratch_path(spark, "augmented"))
    return flagged.select("review_id", "label", "clean_text", "drawn", "augmented_text")
