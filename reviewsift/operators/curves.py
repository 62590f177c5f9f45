"""ROC and precision-recall curves. On a curve, scores *at or above* a threshold count as generated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    get,
    hypot,
    inline,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from reviewsift.frames import named_struct, create_small_df
from reviewsift.functions import arrays
from reviewsift.functions.labels import CLASSES, GENERATED
from reviewsift.functions.numbers import probability_or_null, safe_divide
from reviewsift.operators.bands import quantile_edges, with_band
from reviewsift.operators.metrics import (
    counts_by_score,
    evaluate,
    unpivot_scores,
    sum_over_higher_ranks,
)
from reviewsift.operators.style import filter_labelled

OPERATING_POINT_SCHEMA = "model string, auc double, threshold double, fpr double, tpr double, distance double"


def cumulative_counts(scores: DataFrame) -> DataFrame:
    """Compute cumulative ``tp`` and ``fp`` per model and distinct score, with the model's class totals.

    Running sums are computed within each score band, then offset by the totals of higher bands,
    so no single task has to process an entire curve.
    """
    generated = col("generated")
    original = col("original")
    score_counts = counts_by_score(scores, ["model"]).select(
        "model",
        # A non-nullable band avoids an inferred null filter that would compute it before aggregation.
        zeroifnull("band").alias("band"),
        col("score").alias("threshold"),
        (col("tp") + col("fn")).alias("generated"),
        (col("fp") + col("tn")).alias("original"),
    )
    band_keys = ["model", "band"]
    model_window = Window.partitionBy("model")
    band_offsets = (
        score_counts.groupBy(band_keys)
        .agg(F.sum(generated).alias("generated"), F.sum(original).alias("original"))
        .select(
            *band_keys,
            sum_over_higher_ranks(generated, ["model"], "band").alias("tp_above"),
            sum_over_higher_ranks(original, ["model"], "band").alias("fp_above"),
            F.sum(generated).over(model_window).alias("positives"),
            F.sum(original).over(model_window).alias("negatives"),
        )
    )
    return score_counts.join(band_offsets, band_keys).select(
        "model",
        "threshold",
        (
            col("tp_above")
            + sum_over_higher_ranks(generated, band_keys, "threshold")
            + generated
        ).alias("tp"),
        (
            col("fp_above")
            + sum_over_higher_ranks(original, band_keys, "threshold")
            + original
        ).alias("fp"),
        "positives",
        "negatives",
    )


def roc(scores: DataFrame) -> DataFrame:
    """Compute the full ROC curve for each model in a score table."""
    return cumulative_counts(scores).select(
        "model",
        "threshold",
        "tp",
        "fp",
        try_divide("tp", "positives").alias("tpr"),
        try_divide("fp", "negatives").alias("fpr"),
    )


def precision_recall(scores: DataFrame) -> DataFrame:
    """Compute precision, recall and F2 at every distinct score for each model in a score table."""
    tp = col("tp")
    predicted_positives = col("tp") + col("fp")
    positives = col("positives")
    return cumulative_counts(scores).select(
        "model",
        "threshold",
        safe_divide(tp, predicted_positives).alias("precision"),
        safe_divide(tp, positives).alias("recall"),
        safe_divide(5 * tp, 4 * positives + predicted_positives).alias("f2"),
    )


def compact_roc(
    scored_df: DataFrame, models: Sequence[str], steps: int = 400
) -> DataFrame:
    """Compute ROC curves of at most ``2 * (steps + 1)`` exact points from the ``p_<model>`` columns.

    Thresholds are per-class score quantiles, so TPR and FPR change by at most about ``1 / steps``
    between adjacent points, except at tied scores. Only counts are shuffled, not scores.
    """
    df = filter_labelled(scored_df).withColumns(
        {m: probability_or_null(col(f"p_{m}")) for m in models}
    )
    class_scores = {
        f"{model}_{label}": when(col("label") == label, col(model))
        for model in models
        for label in CLASSES
    }
    quantiles = quantile_edges(df.withColumns(class_scores), list(class_scores), steps)
    edges = dict(zip(class_scores, quantiles, strict=True))
    thresholds = {
        m: sorted({e for label in CLASSES for e in edges[f"{m}_{label}"]})
        for m in models
    }
    for model in models:
        df = with_band(df, model, thresholds[model], band=model)

    generated = col("generated")
    original = col("original")
    model_window = Window.partitionBy("model")
    model_thresholds = arrays.collection_literal(
        thresholds, "map<string,array<double>>"
    )[col("model")]
    points = (
        df.select(
            "label",
            inline(array(*(named_struct(model=m, band=col(m)) for m in models))),
        )
        .groupBy("model", "band")
        .agg(
            count_if(col("label") == GENERATED).alias("generated"),
            count_if(col("label") != GENERATED).alias("original"),
        )
        .filter(col("band").isNotNull())
        .select(
            "model",
            get(model_thresholds, col("band") - 1).alias("threshold"),
            *(
                try_divide(
                    sum_over_higher_ranks(n, ["model"], "band") + n,
                    F.sum(n).over(model_window),
                ).alias(rate)
                for n, rate in ((generated, "tpr"), (original, "fpr"))
            ),
        )
    )
    return points.dropna()


def best_operating_point(scored_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return the model with the highest AUC and its ROC point closest to (FPR=0, TPR=1)."""
    aucs = dict(
        evaluate(unpivot_scores(scored_df, models))
        .select("model", "auc")
        .dropna()
        .collect()
    )
    if not aucs:
        return create_small_df(scored_df.sparkSession, [], OPERATING_POINT_SCHEMA)
    best_model = max((model for model in models if model in aucs), key=aucs.get)
    points = roc(unpivot_scores(scored_df, [best_model])).withColumn(
        "distance", hypot("fpr", 1 - col("tpr"))
    )
    # Round so that distances differing only by floating-point error are treated as ties.
    nearest = points.orderBy(F.round("distance", 14), desc("threshold")).limit(1)
    return nearest.select(
        "model",
        lit(aucs[best_model]).alias("auc"),
        "threshold",
        "fpr",
        "tpr",
        "distance",
    )
