"""Convert ensemble member probabilities into a prediction, a confidence score and reason codes.

The input columns are ``p_net``, ``p_boosted``, ``p_forest`` and ``review_text``. All rules are
stateless and shuffle-free, so they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    length,
    lit,
    lower,
    size,
    try_divide,
    when,
)

from reviewsift.functions import arrays, text
from reviewsift.functions.labels import GENERATED, ORIGINAL, label_from_condition
from reviewsift.functions.numbers import probability_or_null
from reviewsift.functions.wording import ENGLISH, WordLists
from reviewsift.operators import signals
from reviewsift.operators.sentiment import sentiment_consistency


class EnsembleWeights(NamedTuple):
    """Soft-voting weight of each ensemble member."""

    net: float
    boosted: float
    forest: float


MEMBERS = EnsembleWeights._fields
MEMBER_COLUMNS = tuple(f"p_{member}" for member in MEMBERS)

UNTUNED_WEIGHTS = EnsembleWeights(0.35, 0.45, 0.2)
UNTUNED_THRESHOLD = 0.75
BATCH_WEIGHTS = EnsembleWeights(0.4, 0.4, 0.2)
LIVE_WEIGHTS = EnsembleWeights(0.5, 0.3, 0.2)
LIVE_THRESHOLD = 0.65

EXPLANATION_COLUMNS = (
    "prediction",
    "confidence",
    "raw_probability",
    "threshold_used",
    "reasoning",
)
ERROR = "Error"
DEFAULT_REASON = "overall_pattern"


def weighted_probability(
    weights: EnsembleWeights, failed: float | None = None
) -> Column:
    """Return the weighted ensemble probability, substituting ``failed`` for invalid member scores."""
    net, boosted, forest = (
        weight * coalesce(probability_or_null(col(name)), lit(failed))
        for weight, name in zip(weights, MEMBER_COLUMNS, strict=True)
    )
    return net + boosted + forest


def ensemble_predict(
    scored_df: DataFrame,
    weights: EnsembleWeights = UNTUNED_WEIGHTS,
    threshold: float = UNTUNED_THRESHOLD,
) -> DataFrame:
    """Add ``probability`` and ``prediction``; both are null if any member has no valid score."""
    weighted_df = scored_df.withColumn("probability", weighted_probability(weights))
    return weighted_df.withColumn(
        "prediction", label_from_condition(col("probability") > threshold)
    )


def filter_scorable(reviews: DataFrame) -> DataFrame:
    """Keep only reviews with non-blank text."""
    return reviews.filter(text.has_content(col("review_text")))


def batch_threshold(tuned_threshold: float | None) -> float:
    """Return the tuned threshold plus a margin to reduce false positives, or 0.7 if untuned."""
    return 0.7 if tuned_threshold is None else min(0.85, tuned_threshold + 0.1)


def batch_decision(scored_df: DataFrame, tuned_threshold: float | None) -> DataFrame:
    """Add ``probability``, ``threshold``, ``prediction`` and ``confidence`` using the conservative batch rule."""
    threshold = batch_threshold(tuned_threshold)
    probability = col("probability")
    confidence = when(probability > threshold, probability).otherwise(1 - probability)
    return ensemble_predict(scored_df, BATCH_WEIGHTS, threshold).withColumns(
        {
            "threshold": lit(threshold),
            "prediction": coalesce("prediction", lit(ERROR)),
            "confidence": coalesce(confidence, lit(0.0)),
        }
    )


def add_batch_reasons(
    predictions: DataFrame,
    stop_words: Sequence[str],
    lexicon: DataFrame,
    word_lists: WordLists = ENGLISH,
) -> DataFrame:
    """Add raw-text signals and a ``reasoning`` column listing those that support the prediction."""
    signals_df = (
        predictions.transform(signals.raw_style, stop_words)
        .transform(signals.sentence_rhythm)
        .transform(signals.unusual_patterns, word_lists)
        .transform(sentiment_consistency, lexicon)
    )
    return add_reasons_from_signals(signals_df)


def add_reasons_from_signals(signals_df: DataFrame) -> DataFrame:
    """Add the batch ``reasoning`` column from existing prediction and signal columns."""

    def round_signal(col_name: str) -> Column:
        """Round a signal so floating-point error cannot push it across a threshold."""
        return F.round(col_name, 9)

    consistency = round_signal("consistency")
    generated_rules = {
        "low_diversity": round_signal("unique_ratio") < 0.55,
        "high_repetition": round_signal("repetition_score") > 0.15,
        "odd_stopword_rate": ~round_signal("stopwords_ratio").between(0.15, 0.6),
        "uniform_sentences": (round_signal("length_variation") < 0.3)
        & (col("sentence_count") > 2),
        "uniform_sentiment": (consistency > 0.85)
        & (F.abs(round_signal("mean_polarity")) > 0.5),
        "unusual_patterns": col("pattern_score") > 0,
        "few_details": (round_signal("detail_ratio") < 0.3) & (col("word_count") > 30),
        "extreme_language": round_signal("extreme_ratio") > 0.1,
        "formulaic": col("formulaic_count") >= 2,
    }
    original_rules = {
        "high_diversity": round_signal("unique_ratio") > 0.7,
        "low_repetition": round_signal("repetition_score") < 0.1,
        "varied_sentences": round_signal("length_variation") > 0.4,
        "varied_sentiment": (consistency > 0.3) & (consistency < 0.7),
        "specific_details": round_signal("detail_ratio") > 0.4,
    }
    reasoning = (
        when(col("prediction") == GENERATED, _matching_reasons(generated_rules))
        .when(col("prediction") == ORIGINAL, _matching_reasons(original_rules))
        .otherwise(lit(["error"]))
    )
    return _with_default_reason(signals_df.withColumn("reasoning", reasoning))


def explain(
    scored_df: DataFrame,
    weights: EnsembleWeights = UNTUNED_WEIGHTS,
    threshold: float = UNTUNED_THRESHOLD,
    word_lists: WordLists = ENGLISH,
) -> DataFrame:
    """Return a human-readable prediction and phrase-based reasons for each scorable review."""
    predictions = ensemble_predict(scored_df, weights, threshold).dropna(
        subset=["review_text", "probability"]
    )
    return explain_probability(predictions, threshold, word_lists)


def explain_probability(
    predictions: DataFrame, threshold: float, word_lists: WordLists = ENGLISH
) -> DataFrame:
    """Add the ``EXPLANATION_COLUMNS`` to reviews that have a ``probability`` from any model."""
    probability = col("probability")
    is_generated = probability > threshold
    confidence = greatest(probability, 1 - probability)
    reasons = {
        "repetitive_phrases": is_generated & col("repetitive_phrases"),
        "generic_expressions": is_generated & col("generic_expressions"),
        "mixed_sentiment": is_generated & col("mixed_sentiment"),
        "natural_patterns": ~is_generated & col("natural_patterns"),
        "high_confidence": confidence > 0.9,
        "low_confidence": confidence < 0.6,
    }
    return signals.phrase_flags(predictions, word_lists).withColumns(
        {
            "prediction": when(is_generated, "Computer Generated").otherwise(
                "Original"
            ),
            "confidence": confidence,
            "raw_probability": probability,
            "threshold_used": lit(threshold),
            "reasoning": _matching_reasons(reasons),
        }
    )


def live_decision(
    scored_df: DataFrame, legacy: bool = False, word_lists: WordLists = ENGLISH
) -> DataFrame:
    """Add ``prediction``, ``confidence`` and ``reasoning`` using the scoring service's rule.

    Four cheap text heuristics adjust the probability that the review is original. ``legacy`` starts
    from the probability that it is *generated* and skips clamping to [0, 1]. This inverts most
    predictions and is only useful for comparison with legacy logs.
    """
    raw_text = col("review_text")
    word_count = col("_word_count")
    diversity = col("_diversity")
    heuristics = {
        "low_diversity": ((word_count > 100) & (diversity < 0.7), -0.05),
        "high_repetition": (
            (word_count > 15)
            & (text.count_occurrences(raw_text, ".") * 15 > word_count),
            -0.1,
        ),
        "high_diversity": (diversity > 0.8, 0.05),
        "natural_wording": (
            text.contains_any(col("_lowered"), word_lists.personal_wording),
            0.05,
        ),
    }
    p_generated = weighted_probability(LIVE_WEIGHTS, failed=0.5)
    p_original = p_generated if legacy else 1 - p_generated
    for reason, (_, adjustment) in heuristics.items():
        p_original += when(array_contains("reasoning", reason), adjustment).otherwise(
            0.0
        )
    if not legacy:
        p_original = least(greatest(p_original, lit(0.0)), lit(1.0))

    words = col("_words")
    is_too_short = col("_too_short")
    is_original = col("_belief") > LIVE_THRESHOLD
    confidence = F.round(
        when(is_original, col("_belief")).otherwise(1 - col("_belief")), 4
    )
    output_exprs = {
        "prediction": label_from_condition(~is_too_short & ~is_original),
        "confidence": when(is_too_short, 0.5).otherwise(confidence),
        "reasoning": when(is_too_short, lit(["too_short"])).otherwise(col("reasoning")),
    }
    predictions = (
        scored_df.withColumns(
            {"_words": text.split_raw_words(raw_text), "_lowered": lower(raw_text)}
        )
        .withColumns(
            {"_word_count": size(words), "_diversity": arrays.distinct_ratio(words)}
        )
        .withColumn(
            "reasoning",
            _matching_reasons({reason: rule[0] for reason, rule in heuristics.items()}),
        )
        .withColumns(
            {"_belief": p_original, "_too_short": length(text.strip(raw_text)) < 3}
        )
        .withColumns(output_exprs)
        .drop(
            "_words", "_lowered", "_word_count", "_diversity", "_belief", "_too_short"
        )
    )
    return _with_default_reason(predictions)


def product_summary(predictions: DataFrame) -> DataFrame:
    """Count predictions per product. Partial aggregation reduces hot keys before the shuffle."""
    prediction = col("prediction")
    generated_count = count_if(prediction == GENERATED)
    is_valid = prediction != ERROR
    return predictions.groupBy(coalesce("asin", lit("unknown")).alias("asin")).agg(
        count("*").alias("reviews"),
        generated_count.alias("predicted_cg"),
        count_if(prediction == ORIGINAL).alias("predicted_or"),
        count_if(~is_valid).alias("errors"),
        try_divide(generated_count, count_if(is_valid)).alias("cg_share"),
        avg(when(is_valid, col("confidence"))).alias("mean_confidence"),
    )


def _matching_reasons(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the conditions that are true, preserving order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _with_default_reason(predictions: DataFrame) -> DataFrame:
    matched_reasons = when(size("reasoning") > 0, col("reasoning"))
    return predictions.withColumn(
        "reasoning", coalesce(matched_reasons, lit([DEFAULT_REASON]))
    )
