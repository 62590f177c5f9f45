"""Tune the ensemble's weights and threshold from the member models' validation scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from reviewsift.frames import with_totals
from reviewsift.functions import arrays
from reviewsift.functions.numbers import exact_product
from reviewsift.operators import metrics
from reviewsift.operators.curves import cumulative_counts
from reviewsift.operators.decisions import (
    MEMBER_COLUMNS,
    MEMBERS,
    UNTUNED_THRESHOLD,
    UNTUNED_WEIGHTS,
    EnsembleWeights,
    weighted_probability,
)
from reviewsift.operators.style import filter_labelled
from reviewsift.sources import storage

ENSEMBLE = "ensemble"
NET_WEIGHT_LIMITS = (0.30, 0.40)
BOOSTED_WEIGHT_LIMITS = (0.35, 0.45)
SWEEP_THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7)
F1_THRESHOLDS = tuple(percent / 100 for percent in range(35, 66))


@dataclass(frozen=True)
class EnsembleParams:
    """The member weights and decision threshold of an ensemble."""

    weights: EnsembleWeights
    threshold: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters as JSON, overwriting any existing file."""
        params = {"weights": self.weights._asdict(), "threshold": self.threshold}
        storage.write_json(spark, path, params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EnsembleParams | None:
        """Read the parameters from JSON, or return ``None`` if the file does not exist."""
        if not storage.exists(spark, path):
            return None
        params = storage.read_json(spark, path)
        return cls(EnsembleWeights(**params["weights"]), params["threshold"])


UNTUNED_PARAMS = EnsembleParams(UNTUNED_WEIGHTS, UNTUNED_THRESHOLD)


def tune(scored: DataFrame) -> EnsembleParams | None:
    """Tune weights and threshold on ``label`` and the member scores. Return ``None`` if a class is absent."""
    weights = tuned_weights(scored)
    if weights is None:
        return None
    (thresholds,) = best_thresholds(ensemble_scores(scored, weights)).collect()
    return EnsembleParams(weights, thresholds.blended_threshold)


def filter_fully_scored(scored: DataFrame) -> DataFrame:
    """Return the labelled reviews that have a valid score from all three members."""
    net_valid, boosted_valid, forest_valid = (
        col(name).between(0.0, 1.0) for name in MEMBER_COLUMNS
    )
    return filter_labelled(scored).filter(net_valid & boosted_valid & forest_valid)


def member_weights(scored: DataFrame) -> DataFrame:
    """Compute each member's quality score and weight (its share of the total score, within fixed bounds)."""
    model, score = col("model"), col("score")
    member_metrics = (
        metrics.evaluate(metrics.unpivot_scores(filter_fully_scored(scored), MEMBERS))
        .filter(col("auc").isNotNull())
        .select("model", "auc", "f1", "balanced_accuracy")
        .withColumn(
            "score", 0.5 * col("auc") + 0.3 * col("f1") + 0.2 * col("balanced_accuracy")
        )
    )

    def clamp_share(member: str, lower: float, upper: float) -> Column:
        share = try_divide(F.sum(when(model == member, score)), F.sum(score))
        return least(greatest(share, lit(lower)), lit(upper))

    shares = with_totals(
        member_metrics,
        net=clamp_share("net", *NET_WEIGHT_LIMITS),
        boosted=clamp_share("boosted", *BOOSTED_WEIGHT_LIMITS),
    )
    net, boosted = col("net"), col("boosted")
    weight = (
        when(model == "net", net)
        .when(model == "boosted", boosted)
        .otherwise(1 - net - boosted)
    )
    return shares.withColumn("weight", weight).drop("net", "boosted")


def tuned_weights(scored: DataFrame) -> EnsembleWeights | None:
    """Collect the three weights from :func:`member_weights`, or return ``None`` if a class is absent."""
    weights = dict(member_weights(scored).select("model", "weight").collect())
    return EnsembleWeights(**weights) if weights else None


def ensemble_scores(
    scored: DataFrame, weights: EnsembleWeights, threshold: float = 0.5
) -> DataFrame:
    """Return the ensemble's weighted scores and predictions in long format."""
    score_col = f"p_{ENSEMBLE}"
    weighted = filter_fully_scored(scored).withColumn(
        score_col, weighted_probability(weights)
    )
    return metrics.unpivot_scores(
        weighted, [ENSEMBLE], predicted={ENSEMBLE: col(score_col) > threshold}
    )


def sweep_thresholds(
    scores: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute confusion counts and rates per threshold, classifying scores above it as generated.

    Returns no rows unless both classes are present. Reviews are pre-aggregated by the number of
    thresholds they exceed, so a finer grid does not shuffle more rows.
    """
    thresholds = sorted(thresholds)
    grid = arrays.collection_literal(thresholds, "array<double>")
    num_exceeded = size(F.filter(grid, lambda threshold: col("score") > threshold))
    counts = scores.groupBy("actual", num_exceeded.alias("passed")).count()
    predictions = counts.select(
        "*", posexplode(grid).alias("step", "threshold")
    ).withColumn("predicted", col("step") < col("passed"))
    rates = metrics.with_rates(
        metrics.confusion_counts(predictions, ["threshold"], weight="count")
    )
    return rates.filter((col("positives") > 0) & (col("negatives") > 0)).select(
        "threshold", *metrics.CONFUSION_COLUMNS, "precision", "recall", "f1"
    )


def best_thresholds(scores: DataFrame) -> DataFrame:
    """Return the thresholds that maximise F1, Youden's index and F2, and their weighted average.

    Candidates are compared using integers and high-precision decimals to avoid false ties from rounding.
    """
    tp = col("tp")
    fp = col("fp")
    threshold = col("threshold")
    positives = col("positives")
    negatives = col("negatives")
    f1 = _decimal_ratio(tp, 2 * tp + fp + col("fn"))
    f2 = _decimal_ratio(tp, 4 * positives + tp + fp)
    youden = exact_product(tp, negatives) - exact_product(fp, positives)

    best_f1_threshold = max_by(threshold, struct(f1, -threshold))
    grid_optima = sweep_thresholds(scores, F1_THRESHOLDS).agg(
        when(F.max("f1") == 0, 0.5).otherwise(best_f1_threshold).alias("f1_threshold"),
        F.max("f1").alias("best_f1"),
    )
    curve_optima = cumulative_counts(scores).agg(
        max_by(threshold, struct(youden, threshold)).alias("youden_threshold"),
        max_by(threshold, struct(f2, -threshold)).alias("f2_threshold"),
    )
    combined = grid_optima.unionByName(curve_optima, allowMissingColumns=True)
    best = combined.agg(
        *(F.max(name).alias(name) for name in combined.columns)
    ).dropna()
    blended_threshold = (
        0.45 * best.f1_threshold
        + 0.35 * best.youden_threshold
        + 0.2 * best.f2_threshold
    )
    return best.withColumn("blended_threshold", blended_threshold)


def tuned_scores(scored: DataFrame, params: EnsembleParams) -> DataFrame:
    """Return scores for the members (threshold 0.5) and the ensemble (tuned threshold) on the same reviews."""
    member_scores = metrics.unpivot_scores(filter_fully_scored(scored), MEMBERS)
    return member_scores.unionByName(
        ensemble_scores(scored, params.weights, params.threshold)
    )


def tuned_metrics(scored: DataFrame, params: EnsembleParams) -> DataFrame:
    """Compute metrics for :func:`tuned_scores`, adding each model's weight and threshold."""
    weights = arrays.collection_literal(
        {**params.weights._asdict(), ENSEMBLE: 1.0}, "map<string,double>"
    )
    param_columns = {
        "weight": weights[col("model")],
        "threshold": when(col("model") == ENSEMBLE, params.threshold).otherwise(0.5),
    }
    return metrics.evaluate(tuned_scores(scored, params)).withColumns(param_columns)


def _decimal_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide counts to 25 decimal places, enough to distinguish ratios over a trillion rows."""
    return try_divide(
        numerator.cast("decimal(24,11)"), denominator.cast("decimal(13,0)")
    )
