"""Style features of the cleaned text, and the quality filter that builds on them.

All transformations are row-wise, so they need no shuffle and also work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    replace,
    size,
    sort_array,
    split,
    trim,
    when,
)

from reviewsift.frames import filter_without_pushdown
from reviewsift.functions import arrays, text
from reviewsift.functions.labels import CLASSES, known_label
from reviewsift.functions.numbers import safe_divide
from reviewsift.functions.wording import ENGLISH, WordLists
from reviewsift.operators.columns import (
    fill_missing,
    with_known_label,
    with_review_text,
)

# Classifier input features, in vector order.
STYLE_FEATURES = (
    "length",
    "word_count",
    "avg_word_length",
    "unique_words_ratio",
    "punctuation_count",
    "sentence_count",
    "caps_ratio",
    "stopwords_ratio",
    "avg_sentence_length",
    "repetition_score",
    "grammar_complexity",
)
# Clustering input features, in vector order.
CLUSTER_FEATURES = (
    "word_count",
    "avg_word_length",
    "unique_words_ratio",
    "stopwords_ratio",
    "nonblank_sentences",
    "avg_sentence_length",
    "punctuation_ratio",
)
ALL_FEATURES = tuple(dict.fromkeys(STYLE_FEATURES + CLUSTER_FEATURES))

MIN_RAW_LENGTH = 11
KEPT = "kept"


def add_style_features(
    reviews: DataFrame, stop_words: Sequence[str], word_lists: WordLists = ENGLISH
) -> DataFrame:
    """Add ``ALL_FEATURES``, computed from ``clean_text``. Catalyst prunes any unused columns."""
    cleaned = col("clean_text")
    length = col("length")
    words = col("_words")
    sentences = col("_sentences")
    base_columns = {
        "length": F.length(cleaned).cast("long"),
        "punctuation_count": sum(
            text.count_occurrences(cleaned, mark) for mark in text.PUNCTUATION
        ),
        "_words": sort_array(text.split_clean_words(cleaned)),
        "_sentences": F.filter(
            split(cleaned, r"\."), lambda sentence: trim(sentence) != ""
        ),
    }
    word_count = size(words)
    sentence_count = size(sentences)
    sentence_word_count = size(
        text.split_clean_words(replace(cleaned, lit("."), lit(" ")))
    )
    complex_sentences = F.filter(
        sentences, lambda sentence: text.contains_any(sentence, word_lists.connectives)
    )
    # Some non-ASCII letters have no lowercase form, so they remain uppercase after cleaning.
    uppercase_count = when(text.is_ascii(cleaned), 0).otherwise(
        text.uppercase_count(cleaned)
    )
    features = {
        "word_count": word_count.cast("long"),
        "avg_word_length": safe_divide(
            length - text.count_occurrences(cleaned, " "), word_count
        ),
        "unique_words_ratio": arrays.distinct_ratio(words),
        "sentence_count": text.count_occurrences(cleaned, ".") + 1,
        "caps_ratio": safe_divide(uppercase_count, length),
        "stopwords_ratio": safe_divide(arrays.count_in(words, stop_words), word_count),
        "avg_sentence_length": safe_divide(sentence_word_count, sentence_count),
        "repetition_score": when(
            sentence_count > 0, arrays.repetition_ratio(words)
        ).otherwise(0.0),
        "grammar_complexity": safe_divide(size(complex_sentences), sentence_count),
        "nonblank_sentences": sentence_count.cast("long"),
        "punctuation_ratio": safe_divide(col("punctuation_count"), length),
    }
    return (
        reviews.withColumns(base_columns)
        .withColumns(features)
        .drop("_words", "_sentences")
    )


def clean_and_measure(reviews: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add ``clean_text`` and its style features to every review, without applying the quality filter."""
    return add_style_features(
        reviews.withColumn("clean_text", text.clean(col("review_text"))), stop_words
    )


def add_serving_features(reviews: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add ``clean_text`` and the feature variant used to inspect individual reviews.

    Only non-blank sentences are counted, and repetition is computed over tokens, including punctuation.
    """
    tokens = text.find_all(col("clean_text"), f"{text.WORD}+|[{text.PUNCTUATION}]")
    overrides = {
        "sentence_count": greatest("nonblank_sentences", lit(1)),
        "repetition_score": arrays.repetition_ratio(col("_tokens")),
    }
    with_features = clean_and_measure(reviews, stop_words).withColumn(
        "_tokens", sort_array(tokens)
    )
    return with_features.withColumns(overrides).drop("_tokens")


def quality_filter_status() -> Column:
    """Return the first quality rule that a review fails, or ``kept``. Requires the style features."""
    raw = col("review_text")
    return (
        when(raw.isNull(), "null_text")
        .when(F.length(raw) < MIN_RAW_LENGTH, "too_short")
        .when(~col("word_count").between(5, 2000), "word_count")
        .when(col("unique_words_ratio") <= 0.2, "unique_words_ratio")
        .when(col("stopwords_ratio") >= 0.7, "stopwords_ratio")
        .when(col("caps_ratio") >= 0.5, "caps_ratio")
        .when(col("avg_sentence_length") <= 2, "avg_sentence_length")
        .otherwise(KEPT)
    )


def prepare(
    reviews: DataFrame,
    stop_words: Sequence[str],
    extract_features: Callable[
        [DataFrame, Sequence[str]], DataFrame
    ] = clean_and_measure,
) -> DataFrame:
    """Clean reviews, add style features and apply the quality filter. Labels are not required."""
    reviews = with_known_label(with_review_text(reviews))
    length_filtered = reviews.filter(F.length("review_text") >= MIN_RAW_LENGTH)
    with_features = extract_features(fill_missing(length_filtered), stop_words)
    return filter_without_pushdown(with_features, quality_filter_status() == KEPT)


def filter_labelled(reviews: DataFrame) -> DataFrame:
    """Return the reviews that have a valid class label."""
    return reviews.filter(col("label").isin(*CLASSES))


def filter_unlabelled(reviews: DataFrame) -> DataFrame:
    """Return the reviews that have no known label."""
    return reviews.filter(known_label().isNull())
