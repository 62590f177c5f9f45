"""DuckDB SQL reference implementations of the decision queries."""

from reviewsift.queries import text_sql
from reviewsift.queries.text_sql import (
    UNICODE_SPACE,
    count,
    is_probability,
    lower,
    safe_divide,
    words,
)

_SCORABLE = (
    f"(FROM scored_reviews WHERE regexp_matches(review_text, '[^{UNICODE_SPACE}]'))"
)


def _weighted_probability(
    net_weight: float, boosted_weight: float, forest_weight: float, failed: str = "NULL"
) -> str:
    weights = {
        "p_net": net_weight,
        "p_boosted": boosted_weight,
        "p_forest": forest_weight,
    }
    return " + ".join(
        f"{weight} * if({is_probability(col)}, {col}, {failed})"
        for col, weight in weights.items()
    )


def _matching_reasons(**conditions: str) -> str:
    case_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{reason}' END"
        for reason, condition in conditions.items()
    )
    return f"list_filter([{case_exprs}], lambda reason: reason IS NOT NULL)"


def _live_decision(adjusted_score: str) -> str:
    trimmed_text = f"regexp_replace(review_text, '^[{UNICODE_SPACE}]+|[{UNICODE_SPACE}]+$', '', 'g')"
    personal_pattern = " i | my | me |can''t|don''t|isn''t|wasn''t"
    reasons = _matching_reasons(
        low_diversity="narrow",
        high_repetition="dotted",
        high_diversity="varied",
        natural_wording="personal",
    )
    return f"""
    WITH cues AS (
        SELECT review_id, {_weighted_probability(0.5, 0.3, 0.2, failed="0.5")} AS p,
            length({trimmed_text}) < 3 AS too_short,
            len(words) > 100 AND list_unique(words) / len(words) < 0.7 AS narrow,
            len(words) > 15 AND {count("review_text", "[.]")} > len(words) / 15 AS dotted,
            {safe_divide("list_unique(words)", "len(words)")} > 0.8 AS varied,
            regexp_matches({lower("review_text")}, '{personal_pattern}') AS personal
        FROM (SELECT *, {words("review_text")} AS words FROM {_SCORABLE})),
    beliefs AS (SELECT *, {adjusted_score} AS q, {reasons} AS reasons FROM cues)
    SELECT review_id, if(too_short OR q > 0.65, 'OR', 'CG') AS prediction,
        if(too_short, 0.5, round(if(q > 0.65, q, 1 - q)::VARCHAR::DECIMAL(30, 20), 4))::DOUBLE
            AS confidence,
        CASE WHEN too_short THEN ['too_short'] WHEN reasons = [] THEN ['overall_pattern']
            ELSE reasons END AS reasoning
    FROM beliefs"""


ENSEMBLE_PREDICT = f"""
SELECT review_id, {_weighted_probability(0.35, 0.45, 0.2)} AS probability,
    CASE WHEN probability > 0.75 THEN 'CG' WHEN probability <= 0.75 THEN 'OR' END AS prediction
FROM scored_reviews"""

BATCH_DECISION = f"""
SELECT review_id, {_weighted_probability(0.4, 0.4, 0.2)} AS probability,
    CASE WHEN probability IS NULL THEN 'Error'
        WHEN probability > 0.47138886732111557e0 + 0.1 THEN 'CG' ELSE 'OR' END AS prediction,
    CASE prediction WHEN 'CG' THEN probability WHEN 'OR' THEN 1 - probability ELSE 0 END AS confidence
FROM {_SCORABLE}"""

_GENERATED_REASONS = _matching_reasons(
    low_diversity="round(unique_ratio, 9) < 0.55",
    high_repetition="round(repetition_score, 9) > 0.15",
    odd_stopword_rate="round(stopwords_ratio, 9) NOT BETWEEN 0.15 AND 0.6",
    uniform_sentences="round(length_variation, 9) < 0.3 AND sentence_count > 2",
    uniform_sentiment="round(consistency, 9) > 0.85 AND abs(round(mean_polarity, 9)) > 0.5",
    unusual_patterns="pattern_score > 0",
    few_details="detail_ratio < 0.3 AND word_count > 30",
    extreme_language="round(extreme_ratio, 9) > 0.1",
    formulaic="formulaic_count >= 2",
)
_ORIGINAL_REASONS = _matching_reasons(
    high_diversity="round(unique_ratio, 9) > 0.7",
    low_repetition="round(repetition_score, 9) < 0.1",
    varied_sentences="round(length_variation, 9) > 0.4",
    varied_sentiment="round(consistency, 9) > 0.3 AND round(consistency, 9) < 0.7",
    specific_details="detail_ratio > 0.4",
)

BATCH_REASONS = f"""
SELECT review_id, prediction, pattern_score, if(reasons = [], ['overall_pattern'], reasons) AS reasoning
FROM (SELECT *, CASE prediction WHEN 'CG' THEN {_GENERATED_REASONS} WHEN 'OR' THEN {_ORIGINAL_REASONS}
          ELSE ['error'] END AS reasons
      FROM ({BATCH_DECISION})
      JOIN ({text_sql.raw_style(_SCORABLE)}) USING (review_id)
      JOIN ({text_sql.sentence_rhythm(_SCORABLE)}) USING (review_id)
      JOIN ({text_sql.wording_signals(_SCORABLE)}) USING (review_id)
      JOIN ({text_sql.patterns(_SCORABLE)}) USING (review_id)
      JOIN ({text_sql.sentiment_consistency(_SCORABLE)}) USING (review_id))"""

PRODUCT_PREDICTION_SUMMARY = f"""
SELECT coalesce(asin, 'unknown') AS asin, count(*) AS reviews,
    count(*) FILTER (prediction = 'CG') AS predicted_cg,
    count(*) FILTER (prediction = 'OR') AS predicted_or,
    count(*) FILTER (prediction = 'Error') AS errors,
    predicted_cg / nullif(predicted_cg + predicted_or, 0) AS cg_share,
    avg(confidence) FILTER (prediction <> 'Error') AS mean_confidence
FROM ({BATCH_DECISION}) JOIN scored_reviews USING (review_id) GROUP BY 1"""

CLASSIFICATION_REPORT = f"""
WITH outcomes AS (
    SELECT label, if(prediction = 'CG', 'CG', 'OR') AS predicted
    FROM ({BATCH_DECISION}) JOIN scored_reviews USING (review_id) WHERE label IN ('CG', 'OR')),
counts AS (
    SELECT row_name, count(*) FILTER (label = predicted) AS hits,
        count(*) FILTER (predicted = row_name) AS flagged, count(*) FILTER (label = row_name) AS support
    FROM (VALUES ('CG'), ('OR')) AS classes(row_name) LEFT JOIN outcomes ON row_name IN (label, predicted)
    GROUP BY row_name),
classes AS (
    SELECT row_name, {safe_divide("hits", "flagged")} AS precision, {safe_divide("hits", "support")} AS recall,
        {safe_divide("2 * hits", "flagged + support")} AS f1, support,
        {safe_divide("sum(hits) OVER ()", "sum(support) OVER ()")} AS accuracy
    FROM counts)
FROM classes
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes
UNION ALL SELECT 'weighted avg', {safe_divide("sum(precision * support)", "sum(support)")},
    {safe_divide("sum(recall * support)", "sum(support)")}, {safe_divide("sum(f1 * support)", "sum(support)")},
    sum(support)::BIGINT, max(accuracy)
FROM classes"""

_EXPLANATIONS = _matching_reasons(
    repetitive_phrases="probability > 0.75 AND repetitive_phrases",
    generic_expressions="probability > 0.75 AND generic_expressions",
    mixed_sentiment="probability > 0.75 AND mixed_sentiment",
    natural_patterns="probability <= 0.75 AND natural_patterns",
    high_confidence="confidence > 0.9",
    low_confidence="confidence < 0.6",
)

EXPLAIN_REVIEW = f"""
SELECT review_id, if(probability > 0.75, 'Computer Generated', 'Original') AS prediction,
    greatest(probability, 1 - probability) AS confidence, probability AS raw_probability,
    0.75::DOUBLE AS threshold_used, {_EXPLANATIONS} AS reasoning
FROM ({ENSEMBLE_PREDICT}) JOIN ({text_sql.phrase_flags("scored_reviews")}) USING (review_id)
WHERE probability IS NOT NULL"""

_ADJUSTMENTS = "- 0.05 * narrow::INT - 0.1 * dotted::INT + 0.05 * varied::INT + 0.05 * personal::INT"

STREAM_DECISION = _live_decision(f"least(1, greatest(0, 1 - p {_ADJUSTMENTS}))")
STREAM_DECISION_LEGACY = _live_decision(f"p {_ADJUSTMENTS}")

CONFIDENCE_HISTOGRAM = f"""
WITH spans AS (
    SELECT prediction, round(confidence * 10000)::BIGINT AS units, min(units) OVER () AS low,
        max(units) OVER () - low AS span
    FROM ({STREAM_DECISION})),
bins AS (SELECT *, unnest(range(1, if(span = 0, 2, 21)))::INT AS bin FROM spans)
SELECT prediction, bin, (low + (bin - 1) * span / 20) / 10000 AS bin_low,
    (low + bin * span / 20) / 10000 AS bin_high,
    count(*) FILTER (bin = least(20, 1 + 20 * (units - low) // greatest(span, 1))) AS reviews
FROM bins GROUP BY prediction, bin, low, span"""
