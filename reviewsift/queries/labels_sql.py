"""The label queries in DuckDB SQL."""

from reviewsift.operators.style import STYLE_FEATURES
from reviewsift.queries.text_sql import (
    KNOWN_LABEL,
    with_style_features,
    prepared_reviews,
    safe_divide,
)

_NUMBER = r"^[ \t-\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t-\r]*$"
_RATING = f"try_cast(regexp_extract(ratings, '{_NUMBER}', 1) AS DOUBLE)"
_SENTIMENT = "if(isnan(review_sentiment), NULL, review_sentiment)"
_RATING_LABEL = (
    f"CASE WHEN {_RATING} <= 2.5 THEN 'CG' WHEN {_RATING} >= 3.5 THEN 'OR' END"
)
_SENTIMENT_LABEL = (
    f"CASE WHEN {_SENTIMENT} < 0.4 THEN 'CG' WHEN {_SENTIMENT} > 0.6 THEN 'OR' END"
)
_LABELLED = "(FROM training_reviews WHERE label IN ('CG', 'OR'))"

COERCE_AND_FILL_MISSING = f"""
SELECT review_id, coalesce(asin, '') AS asin, coalesce(review_text, '') AS review_text,
    coalesce({_RATING}, 0) AS ratings, coalesce({_SENTIMENT}, 0) AS review_sentiment,
    {KNOWN_LABEL} AS label, ({KNOWN_LABEL} = 'CG')::INT AS y
FROM training_reviews"""

LABEL_FROM_SENTIMENT = f"""
SELECT review_id, review AS review_text, review_sentiment, {_SENTIMENT_LABEL} AS label
FROM unlabeled_reviews WHERE label IS NOT NULL"""

LABEL_FROM_RATINGS = f"""
SELECT review_id, review AS review_text, {_RATING} AS rating_value, {_RATING_LABEL} AS label
FROM unlabeled_reviews WHERE label IS NOT NULL"""

LABEL_FROM_RATING_BINARY = """
SELECT review_id, if(isnan(rating), NULL, rating) AS rating, if(rating < 3, 'CG', 'OR') AS derived_label
FROM labeled_reviews"""

DERIVED_LABEL_AGREEMENT = f"""
WITH derived AS (
    SELECT 'sentiment' AS method, label, coalesce({_SENTIMENT_LABEL}, 'none') AS found FROM {_LABELLED}
    UNION ALL SELECT 'ratings', label, coalesce({_RATING_LABEL}, 'none') FROM {_LABELLED}),
cells AS (
    SELECT *, unnest(['CG', 'OR', 'none']) AS derived_label
    FROM (VALUES ('sentiment', 'CG'), ('sentiment', 'OR'), ('ratings', 'CG'), ('ratings', 'OR'))
        AS pairs(method, label))
SELECT method, label, derived_label, count(*) FILTER (found = derived_label) AS reviews,
    {safe_divide("reviews", "count(found)")} AS share
FROM cells LEFT JOIN derived USING (method, label)
GROUP BY method, label, derived_label"""

CLASS_DISTRIBUTION = f"""
SELECT label, reviews, reviews / sum(reviews) OVER () AS share,
    reviews = max(reviews) OVER () AS is_majority, reviews = min(reviews) OVER () AS is_minority,
    max(reviews) OVER () / min(reviews) OVER () AS imbalance_ratio
FROM (SELECT label, count(*) AS reviews FROM {_LABELLED} GROUP BY label)"""

CLASS_PROFILE = f"""
SELECT label, count(*) AS reviews, avg(length(review_text)) AS mean_length,
    avg({_RATING}) AS mean_rating, avg({_SENTIMENT}) AS mean_sentiment
FROM {_LABELLED} GROUP BY label"""

AUDIT_TRAINING_LABELS = f"""
WITH checks AS (
    SELECT unnest(['class_imbalance', 'length_ratio', 'rating_gap', 'sentiment_gap']) AS check_name,
        unnest([max(reviews) / min(reviews), max(mean_length) / nullif(min(mean_length), 0),
            max(mean_rating) - min(mean_rating), max(mean_sentiment) - min(mean_sentiment)])
            AS observed,
        unnest([3, 1.5, 1, 0.3]::DOUBLE[]) AS threshold
    FROM ({CLASS_PROFILE}))
SELECT 'training_reviews' AS dataset, *, coalesce(observed > threshold, false) AS flagged FROM checks
UNION ALL SELECT 'unlabeled_reviews', 'missing_label_column', NULL, NULL, true"""

TRAINING_READINESS = f"""
SELECT count(*) AS total_rows, count(*) - count(review_text) AS null_text_rows,
    count(review_text) FILTER ({KNOWN_LABEL} IS NOT NULL) AS labeled_rows,
    count(review_text) - labeled_rows AS unlabeled_rows,
    total_rows >= 100 AS can_train, labeled_rows >= 300 AND unlabeled_rows > 0 AS can_pseudo_label
FROM training_reviews"""

CLASS_STYLE_PROFILE = f"""
SELECT coalesce({KNOWN_LABEL}, 'none') AS label, count(*) AS reviews,
    count(*) FILTER (verdict = 'kept') AS usable_reviews,
    {", ".join(f"avg({name}) FILTER (verdict = 'kept') AS mean_{name}" for name in STYLE_FEATURES)}
FROM {with_style_features("training_reviews")} GROUP BY 1"""

CLASS_WEIGHTS = f"""
SELECT label, reviews, sum(reviews) OVER () / (count(*) OVER () * reviews) AS balanced_weight,
    balanced_weight * 0.8 * if(reviews = min(reviews) OVER (), 1.2, 1) AS net_weight
FROM (SELECT label, count(*) AS reviews FROM {prepared_reviews(_LABELLED)} GROUP BY label)"""
