"""Data quality checks for training data: class balance, row counts, and label leakage.

Each check is a single pass with partial aggregation, so class skew adds no extra cost.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count_if,
    inline,
    length,
    try_divide,
    try_subtract,
    when,
    zeroifnull,
)

from reviewsift.frames import named_struct, create_small_df, with_totals
from reviewsift.functions.labels import (
    CLASSES,
    NO_LABEL,
    known_label,
    fill_missing_label,
)
from reviewsift.functions.numbers import safe_divide
from reviewsift.operators import style
from reviewsift.operators.columns import (
    TEXT_COLUMNS,
    find_first_column,
    as_double,
    text_column,
)
from reviewsift.operators.labelling import ratings_label, sentiment_label

MIN_TRAINING_ROWS = 100
MIN_LABELLED_FOR_PSEUDO_LABELS = 300
# The neural network uses scaled balanced class weights, with an extra boost for the minority class.
NET_WEIGHT_SCALE = 0.8
NET_MINORITY_BOOST = 1.2

FINDINGS_SCHEMA = (
    "check_name string, observed double, threshold double, flagged boolean"
)
# Check name -> (class profile column, function comparing its max and min, threshold).
LEAKAGE_CHECKS = {
    "class_imbalance": ("reviews", try_divide, 3.0),
    "length_ratio": ("mean_length", try_divide, 1.5),
    "rating_gap": ("mean_rating", try_subtract, 1.0),
    "sentiment_gap": ("mean_sentiment", try_subtract, 0.3),
}


def class_distribution(reviews: DataFrame) -> DataFrame:
    """Return each class's count, share and majority/minority flags, with the imbalance ratio."""
    class_count = F.col("reviews")
    return _class_sizes(reviews).select(
        "label",
        class_count,
        (class_count / F.col("total")).alias("share"),
        (class_count == F.col("largest")).alias("is_majority"),
        (class_count == F.col("smallest")).alias("is_minority"),
        (F.col("largest") / F.col("smallest")).alias("imbalance_ratio"),
    )


def class_weights(reviews: DataFrame) -> DataFrame:
    """Compute balanced class weights and the scaled variant used by the neural network."""
    class_count = F.col("reviews")
    balanced_weight = F.col("total") / (F.col("classes") * class_count)
    minority_boost = when(
        class_count == F.col("smallest"), NET_MINORITY_BOOST
    ).otherwise(1.0)
    return _class_sizes(reviews).select(
        "label",
        class_count,
        balanced_weight.alias("balanced_weight"),
        (balanced_weight * NET_WEIGHT_SCALE * minority_boost).alias("net_weight"),
    )


def _class_sizes(reviews: DataFrame) -> DataFrame:
    class_counts = (
        style.filter_labelled(reviews)
        .groupBy("label")
        .agg(F.count("*").alias("reviews"))
    )
    return with_totals(
        class_counts,
        classes=F.count("*"),
        total=F.sum("reviews"),
        largest=F.max("reviews"),
        smallest=F.min("reviews"),
    )


def class_profile(reviews: DataFrame) -> DataFrame:
    """Return each class's count and, where available, its mean text length, rating and sentiment."""
    features = {}
    if text_col_name := find_first_column(reviews, TEXT_COLUMNS):
        features["mean_length"] = length(text_col_name)
    if "ratings" in reviews.columns:
        features["mean_rating"] = as_double(reviews, "ratings")
    if "review_sentiment" in reviews.columns:
        features["mean_sentiment"] = as_double(reviews, "review_sentiment")
    return (
        style.filter_labelled(reviews)
        .groupBy("label")
        .agg(
            F.count("*").alias("reviews"),
            *(avg(col).alias(name) for name, col in features.items()),
        )
    )


def check_label_leakage(reviews: DataFrame) -> DataFrame:
    """Return one row per applicable check, flagged if the class difference exceeds its threshold.

    A model could learn these differences as a shortcut instead of learning the writing style.
    """
    if "label" not in reviews.columns:
        finding = ("missing_label_column", None, None, True)
        return create_small_df(reviews.sparkSession, [finding], FINDINGS_SCHEMA)
    profile = class_profile(reviews)
    checks = [
        named_struct(
            check_name=name,
            observed=compare(F.max(column), F.min(column)),
            threshold=threshold,
        )
        for name, (column, compare, threshold) in LEAKAGE_CHECKS.items()
        if column in profile.columns
    ]
    findings = profile.agg(array(*checks).alias("checks")).select(inline("checks"))
    return findings.withColumn(
        "flagged", (F.col("observed") > F.col("threshold")).eqNullSafe(True)
    )


def check_training_readiness(reviews: DataFrame) -> DataFrame:
    """Return one row indicating whether there are enough reviews to train and to pseudo-label."""
    has_text = text_column(reviews).isNotNull()
    has_label = known_label().isNotNull()
    counts = reviews.agg(
        F.count("*").alias("total_rows"),
        count_if(~has_text).alias("null_text_rows"),
        count_if(has_text & has_label).alias("labeled_rows"),
        count_if(has_text & ~has_label).alias("unlabeled_rows"),
    )
    has_enough_labels = F.col("labeled_rows") >= MIN_LABELLED_FOR_PSEUDO_LABELS
    return counts.withColumns(
        {
            "can_train": F.col("total_rows") >= MIN_TRAINING_ROWS,
            "can_pseudo_label": has_enough_labels & (F.col("unlabeled_rows") > 0),
        }
    )


def derived_label_agreement(reviews: DataFrame) -> DataFrame:
    """Cross-tabulate ground-truth labels against labels derived from sentiment and ratings."""
    methods = {"sentiment": sentiment_label(reviews), "ratings": ratings_label(reviews)}
    label_counts = (
        style.filter_labelled(reviews)
        .groupBy(
            "label",
            *(fill_missing_label(rule).alias(name) for name, rule in methods.items()),
        )
        .count()
    )
    cells = []
    for method, label, derived in product(methods, CLASSES, (*CLASSES, NO_LABEL)):
        class_count = when(F.col("label") == label, F.col("count"))
        count = zeroifnull(F.sum(when(F.col(method) == derived, class_count)))
        share = safe_divide(count, F.sum(class_count))
        cells.append(
            named_struct(
                method=method,
                label=label,
                derived_label=derived,
                reviews=count,
                share=share,
            )
        )
    return label_counts.agg(array(*cells).alias("cells")).select(inline("cells"))


def style_profile(features_df: DataFrame) -> DataFrame:
    """Return total and usable review counts per label, with mean style features of usable reviews."""
    is_usable = F.col("usable")
    means = [
        avg(when(is_usable, F.col(f))).alias(f"mean_{f}") for f in style.STYLE_FEATURES
    ]
    return (
        features_df.withColumn("usable", style.quality_filter_status() == style.KEPT)
        .groupBy(fill_missing_label(known_label()).alias("label"))
        .agg(
            F.count("*").alias("reviews"),
            count_if(is_usable).alias("usable_reviews"),
            *means,
        )
    )
