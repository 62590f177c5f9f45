"""The final results of the streaming queries in DuckDB SQL."""

from reviewsift.queries.collection_sql import as_json_object
from reviewsift.queries.decisions_sql import STREAM_DECISION
from reviewsift.queries.text_sql import UNICODE_SPACE, safe_divide


def _envelope_field(key: str) -> str:
    outer = f"(m ->> '$.review_data.{key}')"
    nested = f"(m ->> '$.review_data.reviews[0].{key}')"
    return f"""coalesce(CASE WHEN shape = 'nested' AND coalesce({outer}, '') IN ('', 'N/A') THEN {nested}
        WHEN shape <> 'flat' THEN {outer} END, 'N/A')"""


_MESSAGES = rf"""(
    WITH shaped AS (
        SELECT *, CASE WHEN json_exists(m, '$.text') THEN 'flat'
            WHEN coalesce(m ->> '$.review_data.text', '') = ''
                AND json_array_length(m, '$.review_data.reviews') > 0 THEN 'nested'
            ELSE 'envelope' END AS shape,
            CASE shape WHEN 'flat' THEN m -> '$.text' WHEN 'envelope' THEN m -> '$.review_data.text'
                ELSE m -> '$.review_data.reviews[0].text' END AS chosen,
            m ->> 'timestamp' AS stamp
        FROM (SELECT *, {as_json_object("payload")} AS m FROM topic_messages))
    SELECT *, chosen ->> '$' AS review_text, coalesce(m ->> 'product_asin', 'unknown') AS product_asin,
        {_envelope_field("rating")} AS rating, {_envelope_field("title")} AS title,
        coalesce(CASE WHEN json_type(m, 'timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN make_timestamp((try_cast(stamp AS DECIMAL(24, 6)) * 1000000)::BIGINT)
            WHEN regexp_full_match(stamp, '\d{{4}}-\d\d-\d\d([T ][\d:.]+)?')
                THEN try_cast(stamp AS TIMESTAMP) END,
            make_timestamp(epoch_us(appended_at))) AS event_time,
        CASE WHEN m IS NULL THEN 'malformed'
            WHEN coalesce(json_type(chosen), 'NULL') = 'NULL' THEN 'no_text'
            WHEN json_type(chosen) <> 'VARCHAR' THEN 'not_string'
            WHEN NOT regexp_matches(review_text, '[^{UNICODE_SPACE}]') THEN 'blank' END AS reason
    FROM shaped)"""

STREAM_DECODE_MESSAGES = f"""
SELECT message_id, shape, event_time, product_asin, rating, title, review_text
FROM {_MESSAGES} WHERE reason IS NULL"""

STREAM_REJECTED_MESSAGES = f"""
SELECT message_id, make_timestamp(epoch_us(appended_at)) AS appended_at, payload, reason
FROM {_MESSAGES} WHERE reason IS NOT NULL"""

STREAM_PREVIEW = f"""
SELECT message_id, event_time, product_asin, rating, title,
    if(length(review_text) > 100, left(review_text, 100) || '...', review_text) AS preview
FROM ({STREAM_DECODE_MESSAGES})"""

STREAM_MERGE_TRUE_LABELS = f"""
SELECT message_id, product_asin, left(review_text, 500) AS review_text, true_label,
    make_timestamp(epoch_us(labeled_at)) AS labeled_at
FROM ({STREAM_DECODE_MESSAGES})
LEFT JOIN (
    FROM message_labels WHERE true_label IN ('CG', 'OR')
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY labeled_at DESC NULLS LAST, true_label) = 1
) USING (message_id)"""

STREAM_RUNNING_METRICS = f"""
SELECT count(*) FILTER (prediction = 'CG') AS predicted_cg,
    count(*) FILTER (prediction = 'OR') AS predicted_or,
    count(*) FILTER (label = 'CG' AND prediction = 'CG') AS tp,
    count(*) FILTER (label = 'OR' AND prediction = 'CG') AS fp,
    count(*) FILTER (label = 'OR' AND prediction = 'OR') AS tn,
    count(*) FILTER (label = 'CG' AND prediction = 'OR') AS fn,
    {safe_divide("tp + tn", "tp + fp + tn + fn")} AS accuracy,
    {safe_divide("tp", "tp + fp")} AS precision_cg, {safe_divide("tp", "tp + fn")} AS recall_cg,
    {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1_cg,
    {safe_divide("tn", "tn + fn")} AS precision_or, {safe_divide("tn", "tn + fp")} AS recall_or,
    {safe_divide("2 * tn", "2 * tn + fp + fn")} AS f1_or
FROM ({STREAM_DECISION}) JOIN scored_reviews USING (review_id)"""
