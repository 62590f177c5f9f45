"""Evaluation metrics, curves and ensemble tuning based on precomputed model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewsift.operators import curves, metrics, tuning
from reviewsift.operators.decisions import MEMBERS, UNTUNED_WEIGHTS
from reviewsift.plans.evaluation import tune_and_save
from reviewsift.session import new_scratch_path
from reviewsift.sources.tables import read_table

MODELS = (*MEMBERS, "svm", "knn", "logistic", "naive_bayes")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six metrics, including exact AUC, for each of the seven classifiers."""
    metrics_df = metrics.evaluate(
        metrics.unpivot_scores(_read_scored_reviews(spark, data_dir), MODELS)
    )
    return metrics.fill_missing_models(
        metrics_df.select("model", "reviews", *metrics.METRICS), MODELS
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each classifier."""
    counts = metrics.confusion_counts(
        metrics.unpivot_scores(_read_scored_reviews(spark, data_dir), MODELS), ["model"]
    )
    return metrics.confusion_matrix(
        metrics.fill_missing_models(counts, MODELS), ["model"]
    )


def cross_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each classifier's metrics across the validation folds."""
    scores = metrics.unpivot_scores(
        _read_scored_reviews(spark, data_dir), MODELS, keep=["fold"]
    )
    return metrics.fold_summary(metrics.evaluate(scores, ["model", "fold"]), MODELS)


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each classifier."""
    return curves.roc(
        metrics.unpivot_scores(_read_scored_reviews(spark, data_dir), MODELS)
    )


def roc_curves_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a downsampled ROC curve for each classifier, suitable for plotting."""
    return curves.compact_roc(_read_scored_reviews(spark, data_dir), MODELS)


def precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F2 for each classifier at every distinct score threshold."""
    return curves.precision_recall(
        metrics.unpivot_scores(_read_scored_reviews(spark, data_dir), MODELS)
    )


def best_operating_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ensemble member with the highest AUC and its ROC point closest to (0, 1)."""
    return curves.best_operating_point(_read_scored_reviews(spark, data_dir), MEMBERS)


def ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ensemble weights from each member's performance on the labelled reviews."""
    return tuning.member_weights(_read_scored_reviews(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted ensemble's confusion counts, precision and recall at five thresholds."""
    return tuning.sweep_thresholds(_ensemble_scores(spark, data_dir))


def ensemble_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted ensemble's ROC curve for comparison with its members' curves."""
    return curves.roc(_ensemble_scores(spark, data_dir)).dropna().drop("model")


def tune_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted ensemble's best thresholds by F1, Youden's J and F2, and their weighted average."""
    return tuning.best_thresholds(_ensemble_scores(spark, data_dir))


def tune_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save the ensemble's settings, and compare it with its members."""
    metrics_df = tune_and_save(
        _read_scored_reviews(spark, data_dir), new_scratch_path(spark, "tuning")
    )
    return metrics_df.select("model", "weight", "threshold", *metrics.METRICS)


def _read_scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_reviews")


def _ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scored_df = _read_scored_reviews(spark, data_dir)
    return tuning.ensemble_scores(
        scored_df, tuning.tuned_weights(scored_df) or UNTUNED_WEIGHTS
    )
