"""The text queries in DuckDB SQL, and fragments that the other SQL modules share.

A fragment's ``source`` is a table or parenthesised query with a ``review_text`` column.
"""

WORD_CHARACTERS = r"\pL\pN_"
UNICODE_SPACE = r"\pZ\t-\r\x85"
SPACE = UNICODE_SPACE + r"\x1c-\x1f"
WORD = f"[{WORD_CHARACTERS}]"

KNOWN_LABEL = "CASE WHEN label IN ('CG', 'OR') THEN label END"
STYLE_COLUMNS = """length, word_count, avg_word_length, unique_words_ratio, punctuation_count,
    sentence_count, caps_ratio, stopwords_ratio, avg_sentence_length, repetition_score,
    grammar_complexity"""
UNLABELLED = "(SELECT *, review AS review_text FROM unlabeled_reviews)"
_NONBLANK_REVIEWS = (
    f"(FROM training_reviews WHERE regexp_matches(review_text, '[^{SPACE}]'))"
)
_STOP_WORDS = "(SELECT coalesce(list(word), []) FROM stop_words)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that evaluates to 0 when the denominator is zero."""
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def is_probability(number: str) -> str:
    """Return a SQL predicate for the range [0, 1]. Parquet statistics hide NaN from DuckDB's comparisons."""
    return f"({number} BETWEEN 0 AND 1 AND NOT isnan({number}))"


def lower(text: str) -> str:
    """Return SQL for full Unicode lowercasing; DuckDB's ``lower`` mishandles final sigma and dotted capital I."""
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    ignorable = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:’"
    final_sigma = (
        f"([{cased}][{ignorable}]*)Σ([{ignorable}]*(?:[^{cased}{ignorable}]|$))"
    )
    dotted_i_replaced = f"replace({text}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_replaced}, '{final_sigma}', '\1ς\2', 'g'))"


def clean(text: str) -> str:
    """Return SQL that lowercases the text and removes URLs, mentions and symbols."""
    without_urls = (
        f"regexp_replace({lower(text)}, 'http[^{SPACE}]+|www.[^{SPACE}]+', '', 'g')"
    )
    without_mentions = f"regexp_replace({without_urls}, '@{WORD}+', '', 'g')"
    return f"trim(regexp_replace({without_mentions}, '[^{WORD_CHARACTERS}.,!?]+', ' ', 'g'))"


def words(text: str) -> str:
    """Return SQL that splits the text into whitespace-delimited tokens."""
    return f"regexp_extract_all({text}, '[^{SPACE}]+')"


def count(text: str, pattern: str) -> str:
    """Return SQL that counts the regex matches in the text."""
    return f"len(regexp_extract_all({text}, '{pattern}'))"


def _repetition_ratio(tokens: str) -> str:
    repeated_count = (
        f"len(list_filter(map_values(list_histogram({tokens})), lambda n: n > 2))"
    )
    return safe_divide(repeated_count, f"len({tokens})")


def with_style_features(source: str) -> str:
    """Return a subquery that adds cleaned text, style features and the quality filter status (``verdict``)."""
    connectives = "although|however|nevertheless|therefore|thus|moreover"
    complex_sentence_count = (
        f"len(list_filter(sentences, lambda s: regexp_matches(s, '{connectives}')))"
    )
    return f"""(
    WITH cleaned AS (
        SELECT *, {clean("review_text")} AS clean_text, {_STOP_WORDS} AS stop_list FROM {source}),
    pieces AS (
        SELECT *, {words("clean_text")} AS words,
            list_filter(string_split(clean_text, '.'), lambda s: trim(s) <> '') AS sentences
        FROM cleaned),
    features AS (
        SELECT * EXCLUDE (stop_list),
            length(clean_text) AS length,
            len(words) AS word_count,
            coalesce(list_avg(list_transform(words, lambda w: length(w))), 0) AS avg_word_length,
            {safe_divide("list_unique(words)", "len(words)")} AS unique_words_ratio,
            {count("clean_text", "[.,!?]")} AS punctuation_count,
            {count("clean_text", "[.]")} + 1 AS sentence_count,
            {safe_divide(count("clean_text", r"\p{Lu}"), "length(clean_text)")} AS caps_ratio,
            {safe_divide("len(list_filter(words, lambda w: w IN stop_list))", "len(words)")}
                AS stopwords_ratio,
            coalesce(list_avg(list_transform(sentences, lambda s: len({words("s")}))), 0)
                AS avg_sentence_length,
            if(len(sentences) = 0, 0, {_repetition_ratio("words")}) AS repetition_score,
            {safe_divide(complex_sentence_count, "len(sentences)")} AS grammar_complexity
        FROM pieces)
    SELECT *, CASE
        WHEN review_text IS NULL THEN 'null_text'
        WHEN length(review_text) <= 10 THEN 'too_short'
        WHEN word_count NOT BETWEEN 5 AND 2000 THEN 'word_count'
        WHEN unique_words_ratio <= 0.2 THEN 'unique_words_ratio'
        WHEN stopwords_ratio >= 0.7 THEN 'stopwords_ratio'
        WHEN caps_ratio >= 0.5 THEN 'caps_ratio'
        WHEN avg_sentence_length <= 2 THEN 'avg_sentence_length'
        ELSE 'kept' END AS verdict
    FROM features)"""


def prepared_reviews(source: str) -> str:
    """Return a subquery of the reviews that pass the quality filter, with their style features."""
    return f"(FROM {with_style_features(source)} WHERE verdict = 'kept')"


def raw_style(source: str) -> str:
    """Return a query for the style features of the raw text."""
    return f"""
    SELECT review_id, length(review_text) AS char_count, len(words) AS word_count,
        {count("review_text", "!")} AS exclamation_count,
        {count("review_text", "[?]")} AS question_count,
        list_unique(words) / len(words) AS unique_ratio,
        {count("review_text", r"\p{Lu}")} / length(review_text) AS caps_ratio,
        len(list_filter(words, lambda w: {lower("w")} IN stop_list)) / len(words) AS stopwords_ratio,
        {_repetition_ratio("words")} AS repetition_score
    FROM (SELECT *, {words("review_text")} AS words, {_STOP_WORDS} AS stop_list FROM {source})"""


def sentence_rhythm(source: str) -> str:
    """Return a query for each review's sentence count, mean sentence length and length variation."""
    return f"""
    SELECT review_id, count(n) AS sentence_count, coalesce(avg(n), 0) AS avg_sentence_length,
        coalesce(stddev_pop(n) / greatest(1, avg(n)), 0) AS length_variation
    FROM (SELECT review_id, nullif(len({words("piece")}), 0) AS n
          FROM (SELECT review_id, unnest(string_split(review_text, '.')) AS piece FROM {source}))
    GROUP BY review_id"""


def wording_signals(source: str) -> str:
    """Return a query that measures superlatives, formulaic phrases and product detail terms."""
    return f"""
    SELECT review_id,
        len(list_filter(words, lambda w: w IN ('amazing', 'awesome', 'worst', 'terrible', 'best',
            'perfect', 'horrible'))) / len(words) AS extreme_ratio,
        len(list_filter(['highly recommend', 'great product', 'excellent quality', 'very happy',
            'definitely recommend', 'money well spent'], lambda p: contains(lowered, p)))::INT
            AS formulaic_count,
        len(list_filter(['use', 'quality', 'size', 'color', 'price', 'material', 'feature'],
            lambda p: contains(lowered, p))) / 7 AS detail_ratio
    FROM (SELECT review_id, {lower("review_text")} AS lowered, {words("lowered")} AS words
          FROM {source})"""


def patterns(source: str) -> str:
    """Return a query that scores unusual patterns. DuckDB lacks backreferences, so adjacent tokens are compared."""
    token_pattern = f"{WORD}+[^{WORD_CHARACTERS}]*"
    word_space_pattern = f"{WORD}+[{SPACE}]+"
    return f"""
    SELECT review_id,
        regexp_matches(review_text, '[!?]{{3}}') AS punctuation_run,
        regexp_matches(review_text, '[A-Z]{{5}}') AS capitals_run,
        len(list_filter(range(3, len(runs)), lambda i: spaced[i - 2] AND spaced[i - 1] AND spaced[i]
            AND starts_with(runs[i + 1], runs[i]))) > 0 AS doubled_word,
        punctuation_run::INT + capitals_run::INT + 2 * doubled_word::INT
            + if(formulaic_count >= 2, formulaic_count, 0) AS pattern_score
    FROM (SELECT *, regexp_extract_all(lower(review_text), '{token_pattern}') AS runs,
              list_transform(runs, lambda r: regexp_full_match(r, '{word_space_pattern}')) AS spaced
          FROM {source})
    JOIN ({wording_signals(source)}) USING (review_id)"""


def sentiment_consistency(source: str) -> str:
    """Return a query for each review's mean polarity and its consistency across sentences."""
    normalised = f"replace({lower('review_text')}, '|', '/')"
    delimited = rf"regexp_replace({normalised}, '([.!?])[{SPACE}]', '\1|', 'g')"
    return f"""
    WITH pieces AS (
        SELECT review_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
        FROM (SELECT review_id, string_split({delimited}, '|') AS parts FROM {source})),
    sentences AS (
        SELECT review_id, place, regexp_extract_all(piece, '{WORD}+') AS tokens
        FROM pieces WHERE regexp_matches(piece, '[^{SPACE}]')),
    hits AS (
        SELECT review_id, place, avg(polarity) AS polarity
        FROM (SELECT review_id, place, unnest(tokens) AS word FROM sentences)
        JOIN (SELECT word, avg(polarity) AS polarity FROM sentiment_lexicon GROUP BY word) USING (word)
        GROUP BY review_id, place)
    SELECT review_id, avg(len(tokens)) AS tokens_per_sentence, count(scored) AS scored_sentences,
        coalesce(avg(scored), 0) AS mean_polarity,
        if(count(scored) = 0, 0.5, greatest(0, 1 - stddev_pop(scored))) AS consistency
    FROM (SELECT *, CASE WHEN len(tokens) > 3 THEN coalesce(polarity, 0) END AS scored
          FROM sentences LEFT JOIN hits USING (review_id, place))
    GROUP BY review_id"""


def phrase_flags(source: str) -> str:
    """Return a query for the four phrase flags."""
    left_boundary = f"(^|[^{WORD_CHARACTERS}])"
    non_word = f"[^{WORD_CHARACTERS}]"
    markers = "however|nevertheless|although|specifically|particularly|especially"
    markers += "|honestly|truthfully|frankly"
    return f"""
    SELECT review_id,
        list_max(list_transform(['very good', 'great product', 'highly recommend', 'excellent quality'],
            lambda p: len(string_split(cleaned, p)))) > 2 AS repetitive_phrases,
        regexp_matches(cleaned, 'the only reason|we have had|very pretty|the materials are good'
            || '|the quality is good') AS generic_expressions,
        regexp_matches(cleaned, 'great|good|excellent|amazing|love')
            AND regexp_matches(cleaned, 'bad|poor|terrible|hate|awful') AS mixed_sentiment,
        regexp_matches(cleaned, '{left_boundary}({markers})({non_word}|$)|[!?]{{2}}')
            OR regexp_matches(cleaned, '{left_boundary}(love|hate|amazing|terrible){non_word}.*but')
            AS natural_patterns
    FROM (SELECT review_id, {clean("review_text")} AS cleaned FROM {source})
    WHERE cleaned IS NOT NULL"""


CLEAN_TEXT = (
    f"SELECT review_id, {clean('review_text')} AS clean_text FROM training_reviews"
)

LINGUISTIC_FEATURES = f"""
SELECT review_id, {STYLE_COLUMNS} FROM {with_style_features("training_reviews")} WHERE review_text IS NOT NULL"""

SERVING_FEATURES = f"""
SELECT review_id, {STYLE_COLUMNS}
FROM (SELECT * REPLACE (greatest(len(sentences), 1) AS sentence_count,
                        {_repetition_ratio("tokens")} AS repetition_score)
      FROM (SELECT *, regexp_extract_all(clean_text, '{WORD}+|[.,!?]') AS tokens
            FROM {with_style_features("labeled_reviews")} WHERE review_text IS NOT NULL))"""

QUALITY_FILTER = f"""
SELECT review_id, verdict, coalesce(regexp_matches(review_text, '[^{SPACE}]'), false) AS scorable
FROM {with_style_features("training_reviews")}"""

PREPARE_REVIEWS = f"""
SELECT review_id, coalesce(asin, '') AS asin, {KNOWN_LABEL} AS label, coalesce(ratings, '') AS ratings,
    coalesce(if(isnan(review_sentiment), NULL, review_sentiment), 0) AS review_sentiment, clean_text,
    {STYLE_COLUMNS}
FROM {prepared_reviews("training_reviews")}"""

CLUSTER_FEATURES = f"""
SELECT review_id, word_count, avg_word_length, unique_words_ratio, stopwords_ratio,
    len(sentences) AS sentence_count, avg_sentence_length,
    punctuation_count / length AS punctuation_ratio
FROM {prepared_reviews(UNLABELLED)}"""

RAW_STYLE_FEATURES = raw_style(_NONBLANK_REVIEWS)
SENTENCE_LENGTH_VARIATION = sentence_rhythm(_NONBLANK_REVIEWS)
WORDING_SIGNALS = wording_signals(_NONBLANK_REVIEWS)
UNUSUAL_PATTERN_SCORE = patterns(_NONBLANK_REVIEWS)
SENTIMENT_CONSISTENCY = sentiment_consistency(_NONBLANK_REVIEWS)
PHRASE_FLAGS = phrase_flags("training_reviews")
