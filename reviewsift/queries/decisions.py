"""Queries that apply decision rules to precomputed model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewsift.operators import decisions, metrics
from reviewsift.plans.evaluation import report_decisions
from reviewsift.session import new_scratch_path
from reviewsift.sources.tables import read_stop_words, read_table, read_text_table

# Tuned threshold saved with the models that produced the precomputed scores.
SAVED_THRESHOLD = 0.47138886732111557


def ensemble_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the three ensemble members' scores using the untuned weights and threshold."""
    predictions = decisions.ensemble_predict(
        read_table(spark, data_dir, "scored_reviews")
    )
    return predictions.select("review_id", "probability", "prediction")


def batch_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each review using the conservative batch decision rule."""
    predictions = _decide(read_table(spark, data_dir, "scored_reviews"))
    return predictions.select("review_id", "probability", "prediction", "confidence")


def batch_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linguistic reason codes for each batch prediction."""
    explanations = decisions.add_batch_reasons(
        _decide(read_text_table(spark, data_dir, "scored_reviews")),
        read_stop_words(spark, data_dir),
        read_table(spark, data_dir, "sentiment_lexicon"),
    )
    return explanations.select("review_id", "prediction", "pattern_score", "reasoning")


def product_prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each product's reviews that the batch rule classifies as generated."""
    return decisions.product_summary(
        _decide(read_table(spark, data_dir, "scored_reviews"))
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and average precision, recall and F1 for the batch predictions."""
    predictions = _decide(read_table(spark, data_dir, "scored_reviews"))
    return report_decisions(predictions, new_scratch_path(spark, "evaluation"))


def explain_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable prediction and phrase-based reason codes for each review."""
    explanations = decisions.explain(read_text_table(spark, data_dir, "scored_reviews"))
    return explanations.select("review_id", *decisions.EXPLANATION_COLUMNS)


def stream_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each review using the scoring service's decision rule."""
    return _decide_live(spark, data_dir, legacy=False)


def stream_decision_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each review using the scoring service's legacy rule, to reconcile its historical logs."""
    return _decide_live(spark, data_dir, legacy=True)


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of the scoring service's confidence for each predicted class."""
    return metrics.confidence_histogram(stream_decision(spark, data_dir))


def _decide(scored_df: DataFrame) -> DataFrame:
    return decisions.batch_decision(
        decisions.filter_scorable(scored_df), SAVED_THRESHOLD
    )


def _decide_live(spark: SparkSession, data_dir: str, legacy: bool) -> DataFrame:
    scored_df = decisions.filter_scorable(
        read_text_table(spark, data_dir, "scored_reviews")
    )
    predictions = decisions.live_decision(scored_df, legacy)
    return predictions.select("review_id", "prediction", "confidence", "reasoning")
