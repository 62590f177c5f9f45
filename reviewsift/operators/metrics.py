"""Exact classification metrics.

A *score table* has one row per model and review, with ``model``, ``score`` and the booleans
``actual`` and ``predicted``, which are true for generated. A *counts table* has the confusion counts
``tp``, ``fp``, ``tn`` and ``fn``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    sequence,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from reviewsift.frames import named_struct, create_small_df, with_totals
from reviewsift.functions.labels import GENERATED, ORIGINAL
from reviewsift.functions.numbers import exact_product, safe_divide
from reviewsift.operators.bands import quantile_edges, with_band
from reviewsift.operators.style import filter_labelled

CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")
METRICS = ("accuracy", "precision", "recall", "f1", "balanced_accuracy", "auc")
BALANCE_METRIC = "precision_recall_ratio"
HISTOGRAM_BINS = 20


def unpivot_scores(
    scored_df: DataFrame,
    models: Sequence[str],
    keep: Sequence[str] = (),
    predicted: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Unpivot the ``p_<model>`` columns of labelled rows, dropping invalid scores.

    Scores above 0.5 are predicted as generated, unless ``predicted`` overrides the model's rule.
    """
    rules = {model: col(f"p_{model}") > 0.5 for model in models} | dict(predicted or {})
    entries = [
        named_struct(model=m, score=col(f"p_{m}"), predicted=rules[m]) for m in models
    ]
    actual = (col("label") == GENERATED).alias("actual")
    scores = filter_labelled(scored_df).select(*keep, actual, inline(array(*entries)))
    return scores.filter(col("score").between(0.0, 1.0))


def confusion_counts(
    df: DataFrame, group_cols: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count ``actual`` against ``predicted`` per group, optionally weighted by the ``weight`` column."""
    actual = col("actual")
    predicted = col("predicted")
    conditions = (
        actual & predicted,
        ~actual & predicted,
        ~actual & ~predicted,
        actual & ~predicted,
    )
    row_weight = col(weight) if weight else lit(1)
    sums = [zeroifnull(F.sum(when(condition, row_weight))) for condition in conditions]
    return df.groupBy(*group_cols).agg(
        *(s.alias(name) for s, name in zip(sums, CONFUSION_COLUMNS, strict=True))
    )


def decision_counts(
    predictions: DataFrame, label_col: str = "label", weight: str | None = None
) -> DataFrame:
    """Return one row of confusion counts from ``label_col`` and ``prediction``, ignoring unlabelled rows."""
    outcomes = {
        "actual": when(
            col(label_col).isin(GENERATED, ORIGINAL), col(label_col) == GENERATED
        ),
        "predicted": col("prediction") == GENERATED,
    }
    return confusion_counts(predictions.withColumns(outcomes), weight=weight)


def class_rates(positive_label: str) -> dict[str, Column]:
    """Return precision, recall and F1 expressions over a counts table for the given positive class."""
    col_names = (
        ("tp", "fp", "fn") if positive_label == GENERATED else ("tn", "fn", "fp")
    )
    tp, fp, fn = (col(name) for name in col_names)
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def with_rates(counts: DataFrame) -> DataFrame:
    """Add class totals and all metrics derived from the confusion counts."""
    tp, fp, tn, fn = (col(name) for name in CONFUSION_COLUMNS)
    total = tp + fp + tn + fn
    generated_rates = class_rates(GENERATED)
    return counts.withColumns(
        {
            "reviews": total,
            "positives": tp + fn,
            "negatives": fp + tn,
            "accuracy": safe_divide(tp + tn, total),
            "error_rate": safe_divide(fp + fn, total),
            **generated_rates,
            "balanced_accuracy": (generated_rates["recall"] + safe_divide(tn, tn + fp))
            / 2,
        }
    )


def counts_by_score(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts per group and distinct score, and assign each score a ``band``.

    Tied scores are aggregated before the shuffle, and bands follow the score quantiles. Running
    sums can then be computed per band without task skew, regardless of the score distribution.
    """
    num_partitions = int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (edges,) = quantile_edges(scores, ["score"], 4 * num_partitions)
    return with_band(confusion_counts(scores, [*group_cols, "score"]), "score", edges)


def sum_over_higher_ranks(
    value: Column, group_cols: Sequence[str], order_col: str
) -> Column:
    """Sum ``value`` over the group's rows with a higher ``order_col``, which must be unique per group."""
    window = Window.partitionBy(*group_cols).orderBy(desc(order_col))
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value


def evaluate(scores: DataFrame, group_cols: Sequence[str] = ("model",)) -> DataFrame:
    """Compute confusion counts and all ``METRICS`` for each group in a score table.

    The AUC is exact (Mann-Whitney U). Each negative is paired with the positives ranked above it in
    its own band and all those in higher bands; a concordant pair scores two points and a tie one.
    """
    positives = col("tp") + col("fn")
    negatives = col("fp") + col("tn")
    sums = [F.sum(name).alias(name) for name in (*CONFUSION_COLUMNS, "points")]
    in_band_points = (
        2 * sum_over_higher_ranks(positives, [*group_cols, "band"], "score") + positives
    )
    higher_band_points = 2 * sum_over_higher_ranks(positives, group_cols, "band")
    num_pairs = exact_product(positives, negatives).cast("double")
    totals = (
        counts_by_score(scores, group_cols)
        .withColumn("points", exact_product(negatives, in_band_points))
        .groupBy(*group_cols, "band")
        .agg(*sums)
        .withColumn(
            "points", col("points") + exact_product(negatives, higher_band_points)
        )
        .groupBy(*group_cols)
        .agg(*sums)
        .withColumn("auc", try_divide(col("points").cast("double"), 2 * num_pairs))
    )
    return with_rates(totals.drop("points"))


def fill_missing_models(results: DataFrame, models: Sequence[str]) -> DataFrame:
    """Add a row of zeros for each model with no valid scores, leaving its AUC null."""
    models_df = create_small_df(
        results.sparkSession, [(model,) for model in models], "model string"
    )
    fill_cols = [name for name in results.columns if name != "auc"]
    return models_df.join(results, "model", "left").fillna(0, fill_cols)


def confusion_matrix(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot each row of a counts table into four rows, one per (true label, prediction) pair."""
    cell_specs = [
        (GENERATED, GENERATED, "tp", "positives"),
        (GENERATED, ORIGINAL, "fn", "positives"),
        (ORIGINAL, GENERATED, "fp", "negatives"),
        (ORIGINAL, ORIGINAL, "tn", "negatives"),
    ]
    cells = [
        named_struct(
            true_label=label,
            prediction=prediction,
            reviews=col(count_col),
            row_share=safe_divide(col(count_col), col(total_col)),
        )
        for label, prediction, count_col, total_col in cell_specs
    ]
    return with_rates(counts).select(
        *group_cols, inline(array(*cells)), "accuracy", "error_rate"
    )


def classification_report(counts: DataFrame) -> DataFrame:
    """Return per-class precision, recall and F1, with macro and support-weighted averages."""
    generated_rates = class_rates(GENERATED)
    original_rates = class_rates(ORIGINAL)
    positives = col("positives")
    negatives = col("negatives")
    total = col("reviews")
    macro_avg = {
        name: (generated_rates[name] + original_rates[name]) / 2
        for name in generated_rates
    }
    weighted_avg = {
        name: safe_divide(
            generated_rates[name] * positives + original_rates[name] * negatives, total
        )
        for name in generated_rates
    }
    report_rows = array(
        named_struct(row_name=GENERATED, **generated_rates, support=positives),
        named_struct(row_name=ORIGINAL, **original_rates, support=negatives),
        named_struct(row_name="macro avg", **macro_avg, support=total),
        named_struct(row_name="weighted avg", **weighted_avg, support=total),
    )
    return with_rates(counts).select(inline(report_rows), "accuracy")


def fold_summary(fold_metrics: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return each metric's mean and standard deviation across folds, noting precision/recall balance."""
    metric_names = (*METRICS, BALANCE_METRIC)
    mean = col("mean_value")
    summary = (
        fold_metrics.withColumn(BALANCE_METRIC, try_divide("precision", "recall"))
        .unpivot("model", list(metric_names), "metric", "value")
        .groupBy("model", "metric")
        .agg(
            count("value").cast("int").alias("folds"),
            avg("value").alias("mean_value"),
            stddev_pop("value").alias("std_dev"),
        )
    )
    balance_note = (
        when(mean > 1.3, "precision_higher")
        .when(mean < 0.77, "recall_higher")
        .when(mean.isNotNull(), "balanced")
    )
    grid = create_small_df(
        summary.sparkSession,
        product(models, metric_names),
        "model string, metric string",
    )
    full_summary = grid.join(summary, ["model", "metric"], "left").fillna(0, ["folds"])
    return full_summary.withColumn(
        "note", when(col("metric") == BALANCE_METRIC, balance_note)
    )


def confidence_histogram(
    predictions: DataFrame, weight: str | None = None
) -> DataFrame:
    """Count reviews per prediction in 20 equal-width bins between the min and max confidence.

    Pre-aggregating at four decimal places bounds the table size and makes the bin edges exact.
    """
    scale = 10_000
    scaled_confidence = col("units")
    low = col("low")
    span = col("high") - col("low")
    confidence_counts = predictions.groupBy(
        "prediction", F.round(col("confidence") * scale).cast("long").alias("units")
    ).agg(F.sum(weight or lit(1)).alias("reviews"))
    bin_index = floor(safe_divide(HISTOGRAM_BINS * (scaled_confidence - low), span)) + 1
    bin_counts = (
        with_totals(
            confidence_counts,
            low=F.min(scaled_confidence),
            high=F.max(scaled_confidence),
        )
        .groupBy(
            "prediction",
            "low",
            "high",
            least(bin_index, lit(HISTOGRAM_BINS)).alias("own"),
        )
        .agg(F.sum("reviews").alias("reviews"))
    )

    def compute_edge(edge_index: Column) -> Column:
        return (low * HISTOGRAM_BINS + edge_index * span) / (scale * HISTOGRAM_BINS)

    all_bins = explode(sequence(lit(1), when(span > 0, HISTOGRAM_BINS).otherwise(1)))
    edges = compute_edge(col("bin") - 1).alias("bin_low"), compute_edge(
        col("bin")
    ).alias("bin_high")
    count_in_bin = when(col("bin") == col("own"), col("reviews")).otherwise(0)
    grouped_bins = bin_counts.withColumn("bin", all_bins).groupBy(
        "prediction", "bin", *edges
    )
    return grouped_bins.agg(F.sum(count_in_bin).alias("reviews"))
