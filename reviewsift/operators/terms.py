"""Tokenize ``clean_text`` into the terms that the text models count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    sort_array,
    transform,
    when,
)

from reviewsift.frames import named_struct
from reviewsift.functions import arrays, text


def with_ngrams(reviews: DataFrame) -> DataFrame:
    """Add a ``terms`` column of unigrams and bigrams, with accents removed."""
    tokens = col("_tokens")
    tokenized = reviews.withColumn(
        "_tokens", text.tokens(text.fold_accents(col("clean_text")))
    )
    return tokenized.withColumn("terms", concat(tokens, arrays.bigrams(tokens))).drop(
        "_tokens"
    )


def with_content_words(reviews: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add a ``terms`` column of words with two or more characters, excluding stop words."""
    words = text.tokens(col("clean_text"), min_length=2)
    return reviews.withColumn(
        "terms", F.filter(words, lambda word: ~word.isin(*stop_words))
    )


def counts_per_review(reviews: DataFrame) -> DataFrame:
    """Return one count per review and distinct term, run-length encoding the sorted terms to avoid a shuffle."""
    terms, run_ends = col("terms"), col("_ends")

    def mark_run_end(term: Column, position: Column) -> Column:
        return when(~term.eqNullSafe(get(terms, position + 1)), position)

    def encode_run(end: Column, run_index: Column) -> Column:
        previous_end = coalesce(get(run_ends, run_index - 1), lit(-1))
        return named_struct(
            term=get(terms, end), occurrences=(end - previous_end).cast("long")
        )

    return (
        reviews.withColumn("terms", sort_array(terms))
        .withColumn("_ends", array_compact(transform(terms, mark_run_end)))
        .select("review_id", inline(transform(run_ends, encode_run)))
    )
