"""DuckDB SQL reference implementations of the feature queries."""

from reviewsift.operators.style import STYLE_FEATURES
from reviewsift.queries.text_sql import (
    STYLE_COLUMNS,
    UNLABELLED,
    WORD,
    prepared_reviews,
)

_Z_SCORES = ", ".join(
    f"({feature} - avg({feature}) FILTER (trains) OVER ())"
    f" / coalesce(nullif(stddev_pop({feature}) FILTER (trains) OVER (), 0), 1) AS {feature}"
    for feature in STYLE_FEATURES
)

STANDARDIZE_FEATURES = f"""
SELECT review_id, {_Z_SCORES}
FROM (SELECT review_id, label IN ('CG', 'OR') AS trains, {STYLE_COLUMNS}
      FROM {prepared_reviews("training_reviews")})"""

CLUSTERING_TFIDF = f"""
WITH reviews AS MATERIALIZED (SELECT review_id, clean_text FROM {prepared_reviews(UNLABELLED)}),
counts AS (
    SELECT review_id, term, count(*) AS occurrences
    FROM (SELECT review_id, unnest(regexp_extract_all(clean_text, '{WORD}+')) AS term FROM reviews)
    WHERE length(term) > 1 AND term NOT IN (SELECT word FROM stop_words)
    GROUP BY review_id, term),
vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM reviews)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term ORDER BY sum(occurrences) DESC, term LIMIT 500),
weights AS (SELECT review_id, term, occurrences * idf AS raw FROM counts JOIN vocabulary USING (term))
SELECT review_id, coalesce(term, '') AS term,
    coalesce(raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)), 0) AS weight
FROM reviews LEFT JOIN weights USING (review_id)"""
