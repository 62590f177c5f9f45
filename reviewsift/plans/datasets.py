"""Jobs that turn review files into training data."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit, when

from reviewsift.frames import concurrently, materialize_summary, materialize
from reviewsift.functions.labels import (
    CLASSES,
    NO_LABEL,
    known_label,
    encode_label,
    fill_missing_label,
)
from reviewsift.models.clustering import PseudoLabeller
from reviewsift.models.features import FeatureSpace
from reviewsift.models.vectors import ENTRY_COLUMNS
from reviewsift.operators import (
    audit,
    augment,
    labelling,
    sampling,
    style,
    style_batches,
)
from reviewsift.operators.columns import LABEL_SOURCES, text_column, with_review_text
from reviewsift.operators.sampling import SEED, ticket
from reviewsift.sources import storage
from reviewsift.sources.csv_files import write_csv

log = logging.getLogger(__name__)

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
DROPPED = "dropped"
# Columns of a prepared review that are required for training.
PREPARED_COLUMNS = ("review_id", "label", "clean_text", *style.ALL_FEATURES)


def has_role(*roles: str) -> Column:
    """Return whether a row's ``role`` is one of ``roles``."""
    return col("role").isin(*roles)


def audit_labels(reviews: DataFrame) -> DataFrame:
    """Log and return the label audit findings. Findings are advisory and never fail the job."""
    findings = materialize_summary(audit.check_label_leakage(reviews))
    for check, observed, threshold, flagged in findings.collect():
        if "label" not in reviews.columns:
            candidate_columns = [
                name for name in LABEL_SOURCES if name in reviews.columns
            ]
            log.warning(
                "There is no label column. Columns that could supply one: %s",
                candidate_columns,
            )
        elif flagged:
            log.warning("The %s is %.2f, above %s", check, observed, threshold)
    return findings


def combine_files(
    labelled: DataFrame, unlabelled: DataFrame, output_dir: str
) -> DataFrame:
    """Write the union of two review datasets to ``<output_dir>/combined_csv`` and log row counts per label."""
    combined = labelling.union_datasets(labelled, unlabelled)
    observation = Observation()
    label_group = fill_missing_label(known_label())
    counts = [
        count_if(label_group == label).alias(label) for label in (*CLASSES, NO_LABEL)
    ]
    write_csv(combined.observe(observation, *counts), f"{output_dir}/combined_csv")
    log.info("Combined reviews per label: %s", observation.get)
    return combined


def filter_splittable(reviews: DataFrame) -> DataFrame:
    """Return the reviews that have both non-null text and a class label."""
    return style.filter_labelled(reviews).filter(text_column(reviews).isNotNull())


def split_file(reviews: DataFrame, output_dir: str, seed: int = SEED) -> DataFrame:
    """Write a stratified 80/20 split as ``train`` and ``test`` CSVs, keeping all columns."""
    rows = filter_splittable(reviews)
    is_test = sampling.held_out(rows, ticket(TEST, seed))
    splits = {TRAIN: rows.filter(~is_test), TEST: rows.filter(is_test)}
    concurrently(
        rows.sparkSession,
        (partial(write_csv, df, f"{output_dir}/{role}") for role, df in splits.items()),
    )
    return rows.withColumn("role", when(is_test, TEST).otherwise(TRAIN))


def materialize_prepared_reviews(
    reviews: DataFrame,
    stop_words: Sequence[str],
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Prepare reviews once and materialize them with ``keep``, for jobs that read them repeatedly."""
    return keep(
        style.prepare(reviews, stop_words, style_batches.clean_and_measure).select(
            *PREPARED_COLUMNS
        )
    )


def fill_missing_labels(
    reviews: DataFrame, is_candidate: Column, stop_words: Sequence[str]
) -> tuple[DataFrame, PseudoLabeller | None]:
    """Fit a pseudo-labeller on the candidate rows and label them. Expects materialized reviews with features."""
    labeller = PseudoLabeller.fit(reviews.filter(is_candidate), stop_words)
    if labeller is None:
        return reviews, None
    pseudo_labelled = materialize(
        labeller.label(reviews.filter(is_candidate)).select(reviews.columns)
    )
    return reviews.filter(~is_candidate).unionByName(pseudo_labelled), labeller


def assign_split_role(reviews: DataFrame, is_eligible: Column, seed: int) -> Column:
    """Downsample eligible rows to a class ratio of at most 2:1, then split 80/20 into train and validation."""
    is_retained = is_eligible & sampling.downsample_mask(
        reviews.filter(is_eligible), ticket("rebalance", seed), max_ratio=2
    )
    is_validation = sampling.held_out(
        reviews.filter(is_retained), ticket(VALIDATION, seed)
    )
    return when(
        is_retained, when(is_validation, VALIDATION).otherwise(TRAIN)
    ).otherwise(DROPPED)


def build_training_set(
    reviews: DataFrame, stop_words: Sequence[str], output_dir: str, seed: int = SEED
) -> DataFrame:
    """Build balanced, vectorised training and validation sets from partly labelled reviews.

    Writes ``sets``, partitioned by role, with the fitted ``features`` and ``clusters``. The result
    also includes the prepared reviews that were dropped, with null vector columns.
    """
    prepared = materialize_prepared_reviews(reviews, stop_words).withColumn(
        "given_label", col("label")
    )
    labelled, labeller = fill_missing_labels(
        prepared, col("label").isNull(), stop_words
    )
    if labeller:
        labeller.save(reviews.sparkSession, f"{output_dir}/clusters")
    role = assign_split_role(labelled, col("label").isNotNull(), seed)
    rows = labelled.withColumns({"y": encode_label(), "role": role})
    columns = ("review_id", "given_label", "label", "y", "role")
    vectorised = _write_sets(
        rows.filter(~has_role(DROPPED)), columns, stop_words, output_dir
    )
    return vectorised.unionByName(
        rows.filter(has_role(DROPPED)).select(*columns), allowMissingColumns=True
    )


def build_augmented_training_set(
    labelled: DataFrame,
    unlabelled: DataFrame,
    stop_words: Sequence[str],
    output_dir: str,
    seed: int = SEED,
) -> DataFrame:
    """Build vectorised sets by augmenting the labelled reviews and pseudo-labelling the unlabelled ones.

    Augmentation runs after the split, so no near-duplicate of a validation review leaks into training.
    Writes ``sets``, partitioned by role, and the fitted ``features``.
    """
    if "label" not in labelled.columns:
        labelled = labelled.withColumn("label", labelling.binary_rating_label(labelled))
    inputs = [
        with_review_text(df, ("review_text", "review"))
        for df in (labelled, unlabelled.drop("label"))
    ]
    prepared_labelled, prepared_unlabelled = (
        materialize_prepared_reviews(df, stop_words) for df in inputs
    )
    pseudo_labelled, _ = fill_missing_labels(prepared_unlabelled, lit(True), stop_words)
    combined = prepared_labelled.withColumn("source", lit("labeled")).unionByName(
        pseudo_labelled.withColumn("source", lit("unlabeled"))
    )

    rows = style.filter_labelled(combined)
    is_validation = sampling.held_out(
        rows, ticket(VALIDATION, seed, ("source", "review_id"))
    )
    rows = rows.withColumn("role", when(is_validation, VALIDATION).otherwise(TRAIN))
    oversampled = augment.oversample_minority(
        rows.filter(has_role(TRAIN) & (col("source") == "labeled")), seed
    )
    augmented = materialize(
        augment.append_augmented_rows(rows, oversampled, stop_words)
    )
    columns = ("source", "review_id", "copy_no", "label", "role", "clean_text")
    return _write_sets(augmented, columns, stop_words, output_dir)


def _write_sets(
    rows: DataFrame, columns: Sequence[str], stop_words: Sequence[str], output_dir: str
) -> DataFrame:
    """Fit the feature space on the training rows only, then vectorise and write all rows."""
    spark = rows.sparkSession
    feature_space = FeatureSpace.fit(rows.filter(has_role(TRAIN)), stop_words)
    feature_space.save(spark, f"{output_dir}/features")
    vectorised = feature_space.vectorise(rows).select(*columns, *ENTRY_COLUMNS)
    vectorised.write.partitionBy("role").parquet(
        storage.check_safe_to_overwrite(vectorised.sparkSession, f"{output_dir}/sets"),
        mode="overwrite",
    )
    return (
        spark.read.schema(vectorised.schema)
        .parquet(f"{output_dir}/sets")
        .select(vectorised.columns)
    )
