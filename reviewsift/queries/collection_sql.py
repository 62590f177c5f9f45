"""DuckDB SQL reference implementations of the collection queries."""

from reviewsift.queries.text_sql import UNICODE_SPACE


def as_json_object(expr: str) -> str:
    """Build SQL that casts ``expr`` to JSON if it is a valid JSON object and returns null otherwise."""
    return f"CASE WHEN json_valid({expr}) THEN if(json_type({expr}) = 'OBJECT', {expr}::JSON, NULL) END"


_ITEMS = f"""(
    SELECT *, coalesce(json_exists(item, '$.asin') AND json_exists(item, '$.text'), false) AS is_review
    FROM (SELECT *, {as_json_object("item_json")} AS item FROM scraped_items))"""
_PRODUCTS = f"""(
    SELECT DISTINCT regexp_replace(raw_line, '^[{UNICODE_SPACE}]+|[{UNICODE_SPACE}]+$', '', 'g') AS asin
    FROM product_list WHERE asin <> '')"""

COLLECT_PRODUCT_REVIEWS = f"""
SELECT asin, count(item) AS item_count, count(item_id) - count(item) AS rejected_count,
    count(*) FILTER (is_review) AS review_count,
    count(*) FILTER (json_array_length(item, '$.reviews') > 0) AS message_count
FROM {_PRODUCTS} LEFT JOIN {_ITEMS} ON asin = requested_asin GROUP BY asin"""

CONVERT_REVIEW_DUMP = f"""
SELECT item_id,
    coalesce(item ->> 'productTitle', '') AS product_title,
    coalesce(item ->> 'asin', '') AS asin,
    coalesce(item ->> 'text', '') AS text,
    coalesce(item ->> 'date', '') AS review_date,
    coalesce(item ->> 'userName', '') AS username,
    coalesce(CASE WHEN json_type(item, 'numberOfHelpful') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(item ->> 'numberOfHelpful' AS BIGINT) END, 0) AS number_of_helpful,
    if((item -> 'verified')::VARCHAR = 'true', 'True', 'False') AS verified,
    coalesce(item ->> 'rating', '') AS rating,
    coalesce(item ->> 'title', '') AS title,
    coalesce(item ->> 'reviewId', '') AS review_ref,
    coalesce(item ->> 'countRatings', '') AS count_ratings,
    coalesce(item ->> 'productRating', '') AS product_rating
FROM {_ITEMS} WHERE is_review"""

RECENT_REVIEWS_PER_PRODUCT = rf"""
SELECT item_id, asin,
    (row_number() OVER (PARTITION BY asin ORDER BY posted_on DESC NULLS LAST, fetched_at DESC, item_id))::INT
        AS recency_rank,
    posted_on, coalesce(item ->> 'text', '') AS text
FROM (SELECT *, try_cast(regexp_extract(item ->> 'date', '^\d{{4}}-\d\d-\d\d$') AS DATE) AS posted_on
      FROM {_PRODUCTS} JOIN {_ITEMS} ON asin = requested_asin WHERE is_review)
QUALIFY recency_rank <= 50"""

COMBINE_DATASETS = """
SELECT 'labeled' AS source, review_id, review_text, label, if(isnan(rating), NULL, rating) AS rating
FROM labeled_reviews
UNION ALL BY NAME
SELECT 'unlabeled' AS source, review_id, review AS review_text, 'OR' AS label, review, ratings,
    if(isnan(review_sentiment), NULL, review_sentiment) AS review_sentiment
FROM unlabeled_reviews"""
