"""Vectorised Arrow implementation of the cleaning and features in :mod:`reviewsift.operators.style`.

The results are bit-identical. Words are dictionary-encoded, so each distinct word in a batch is processed once
and sorts and comparisons use integers instead of strings. Used by jobs that already need Python workers.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, when
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from reviewsift.functions import text
from reviewsift.functions.wording import ENGLISH
from reviewsift.operators.style import ALL_FEATURES
from reviewsift.operators.term_batches import (
    slice_by_bytes,
    count_pairs,
    translate_bytes,
)

COUNT_FEATURES = (
    "length",
    "word_count",
    "punctuation_count",
    "sentence_count",
    "nonblank_sentences",
)
OUTPUT_FIELDS = (
    StructField("clean_text", StringType()),
    *(
        StructField(name, LongType() if name in COUNT_FEATURES else DoubleType())
        for name in ALL_FEATURES
    ),
)

_ASCII_LINK = r"(?:http|www[^\n])[^\t-\r\x1c- ]+"
_ASCII_MENTION = r"@\w+"
# A malformed UTF-8 byte passes the ASCII check. Spark reads it as a symbol, so map it to one here too.
_LOWERCASE_TABLE = bytes(range(128)).lower() + b"~" * 128
_SYMBOLS_TO_SPACES = re.sub(
    rf"[^\w{text.PUNCTUATION}]".encode(), b" ", bytes(range(256))
)


class FeatureExtension(NamedTuple):
    """Extra ``fields`` computed in the same UDF call, from the feature batch and additional ``inputs``.

    The inputs may reference ``clean_text``, which at that point is null for ASCII-only texts.
    """

    fields: Sequence[StructField] = ()
    inputs: Sequence[Column] = ()
    compute: Callable[..., Sequence[pa.Array]] = lambda _: ()


def clean_and_measure(
    reviews: DataFrame,
    stop_words: Sequence[str],
    extension: FeatureExtension | None = None,
) -> DataFrame:
    """Add ``clean_text`` and its style features to a batch or streaming DataFrame of reviews.

    Non-ASCII texts are cleaned in Spark, so that only Spark's regex engine defines what counts as a letter.
    """
    (extra_fields, extra_inputs, compute_extra), stop_words = (
        extension or FeatureExtension(),
        list(stop_words),
    )
    schema = StructType([*OUTPUT_FIELDS, *extra_fields])
    field_names = schema.names

    def process_slice(
        ascii_texts: pa.Array,
        cleaned: pa.Array,
        uppercase_count: pa.Array,
        *extras: pa.Array,
    ) -> pa.Array:
        features = _compute_features(
            pc.coalesce(cleaned, _clean_ascii(ascii_texts)), uppercase_count, stop_words
        )
        return pa.StructArray.from_arrays(
            [*features.columns, *compute_extra(features, *extras)], field_names
        )

    def process_batch(*columns: pa.Array) -> pa.Array:
        slices = slice_by_bytes(pc.coalesce(*columns[:2]))
        return pa.concat_arrays(
            [
                process_slice(*(column[row_slice] for column in columns))
                for row_slice in slices
            ]
        )

    raw = col("review_text")
    cleaned = col("clean_text")
    udf_inputs = (
        when(text.is_ascii(raw), raw),
        cleaned,
        text.uppercase_count(cleaned),
        *extra_inputs,
    )
    return (
        reviews.withColumn("clean_text", when(~text.is_ascii(raw), text.clean(raw)))
        .withColumn("_measured", arrow_udf(process_batch, schema)(*udf_inputs))
        .withColumns({name: col("_measured")[name] for name in field_names})
        .drop("_measured")
    )


def _clean_ascii(texts: pa.Array) -> pa.Array:
    texts = translate_bytes(texts, _LOWERCASE_TABLE)
    for pattern in (_ASCII_LINK, _ASCII_MENTION):
        texts = pc.replace_substring_regex(texts, pattern, "")
    without_symbols = pc.ascii_trim_whitespace(
        translate_bytes(texts, _SYMBOLS_TO_SPACES)
    )
    return pc.binary_join(
        pc.ascii_split_whitespace(without_symbols), pa.scalar(" ", texts.type)
    )


def _compute_features(
    cleaned: pa.Array, uppercase_count: pa.Array, stop_words: Sequence[str]
) -> pa.RecordBatch:
    """Compute ``OUTPUT_FIELDS`` for cleaned texts. Null texts get null counts and ratios of 0."""
    texts = cleaned.fill_null("")
    length = pc.utf8_length(texts).to_numpy()
    word_lists = pc.ascii_split_whitespace(pc.if_else(length > 0, texts, None))
    encoded = word_lists.flatten().dictionary_encode()
    words = encoded.dictionary
    codes = encoded.indices.to_numpy().astype(np.int64)

    def sum_over_words(word_values: pa.Array) -> np.ndarray:
        return _sum_per_list(word_lists, np.asarray(word_values)[codes])

    word_count = np.diff(word_lists.offsets)
    punctuation_count = sum_over_words(
        pc.count_substring_regex(words, f"[{text.PUNCTUATION}]")
    )
    rows, _, frequencies = count_pairs(
        pc.list_parent_indices(word_lists).to_numpy(), codes, len(words)
    )
    distinct_count, repeated_count = (
        np.bincount(ids, minlength=len(texts)) for ids in (rows, rows[frequencies > 2])
    )

    sentence_lists = pc.split_pattern(texts, ".")
    sentences = sentence_lists.flatten()
    nonblank_count = _sum_per_list(
        sentence_lists, pc.not_equal(pc.ascii_trim_whitespace(sentences), "")
    )
    complex_count = _sum_per_list(
        sentence_lists,
        pc.match_substring_regex(
            sentences, "|".join(map(re.escape, ENGLISH.connectives))
        ),
    )
    features = {
        "length": length,
        "word_count": word_count,
        "avg_word_length": _safe_divide(length - (word_count - 1), word_count),
        "unique_words_ratio": _safe_divide(distinct_count, word_count),
        "punctuation_count": punctuation_count,
        "sentence_count": np.diff(sentence_lists.offsets),
        "caps_ratio": _safe_divide(uppercase_count.fill_null(0).to_numpy(), length),
        "stopwords_ratio": _safe_divide(
            sum_over_words(pc.is_in(words, pa.array(stop_words, words.type))),
            word_count,
        ),
        "avg_sentence_length": _safe_divide(
            sum_over_words(pc.count_substring_regex(words, "[^.]+")), nonblank_count
        ),
        "repetition_score": _safe_divide(
            repeated_count * (nonblank_count > 0), word_count
        ),
        "grammar_complexity": _safe_divide(complex_count, nonblank_count),
        "nonblank_sentences": nonblank_count,
        "punctuation_ratio": _safe_divide(punctuation_count, length),
    }
    features |= {
        name: pa.array(features[name], pa.int64(), np.asarray(cleaned.is_null()))
        for name in COUNT_FEATURES
    }
    return pa.record_batch(
        {"clean_text": cleaned} | {name: features[name] for name in ALL_FEATURES}
    )


def _sum_per_list(lists: pa.Array, values: np.ndarray | pa.Array) -> np.ndarray:
    prefix_sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(np.asarray(values), out=prefix_sums[1:])
    return np.diff(prefix_sums[lists.offsets.to_numpy()])


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return np.divide(
        numerators, denominators, out=np.zeros(len(numerators)), where=denominators > 0
    )
