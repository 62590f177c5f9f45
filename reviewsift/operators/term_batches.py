"""Vectorised Arrow implementation of the tokenization in :mod:`reviewsift.operators.terms`.

Terms are dictionary-encoded: each distinct term in a batch is stored once, and its occurrences are integer
codes. This is much cheaper than allocating a string for every unigram and bigram of every review.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, when

from reviewsift.functions import text

# Approximate number of bytes to tokenize at a time, which bounds a task's memory use.
SLICE_BYTES = 2_000_000
_ASCII_SYMBOLS_TO_SPACES = bytes(
    code if code > 127 or chr(code).isalnum() or chr(code) == "_" else ord(" ")
    for code in range(256)
)


class TermOccurrences(NamedTuple):
    """Term occurrences, each stored as the row index of its text and an index into ``terms``."""

    rows: np.ndarray
    codes: np.ndarray
    terms: pa.Array


class Tokenizer(NamedTuple):
    """An input text column and the function that tokenizes an Arrow batch of it."""

    texts: Column
    cut: Callable[[pa.Array], TermOccurrences]


def ngram_tokenizer() -> Tokenizer:
    """Return a tokenizer for the unigrams and bigrams of ``clean_text``, with accents removed."""
    return Tokenizer(
        _with_ascii_separators(text.fold_accents(col("clean_text"))),
        _extract_unigrams_and_bigrams,
    )


def content_words(stop_words: Sequence[str]) -> Tokenizer:
    """Return a tokenizer for ``clean_text`` that drops stop words and single-character words."""
    return Tokenizer(
        _with_ascii_separators(col("clean_text")),
        partial(_words, min_length=2, skipped=list(stop_words)),
    )


def corpus_counts(
    reviews: DataFrame, tokenizer: Tokenizer, fold: Column | None = None
) -> DataFrame:
    """Compute ``total_count`` and ``document_count`` per term and ``fold``, pre-aggregating before the only shuffle."""
    tokenize = tokenizer.cut

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold_id in batch["fold"].unique():
                texts = batch["text"].filter(pc.equal(batch["fold"], fold_id))
                for row_slice in slice_by_bytes(texts):
                    rows, codes, terms = tokenize(texts[row_slice])
                    _, document_codes, _ = count_pairs(rows, codes, len(terms))
                    counts = (
                        np.bincount(ids, minlength=len(terms))
                        for ids in (codes, document_codes)
                    )
                    names = ["term", "fold", "total_count", "document_count"]
                    yield pa.record_batch(
                        [terms, pa.repeat(fold_id, len(terms)), *counts], names
                    )

    inputs = reviews.select(
        tokenizer.texts.alias("text"),
        lit(0 if fold is None else fold).cast("int").alias("fold"),
    )
    partial_counts = inputs.mapInArrow(
        count_terms, "term string, fold int, total_count bigint, document_count bigint"
    )
    return partial_counts.groupBy("term", "fold").agg(
        *(F.sum(name).alias(name) for name in ("total_count", "document_count"))
    )


def count_pairs(
    rows: np.ndarray, codes: np.ndarray, num_codes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct (row, code) pairs in ascending order, with counts. Codes must be below ``num_codes``."""
    bits = num_codes.bit_length()
    keys, counts = np.unique(rows << bits | codes, return_counts=True)
    return keys >> bits, keys & (2**bits - 1), counts


def slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Return row slices of about ``SLICE_BYTES`` each. Empty input produces one empty slice."""
    end_offsets = pc.binary_length(texts).fill_null(0).to_numpy().cumsum()
    starts = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return [
        slice(start, end) for start, end in pairwise([0, *starts.tolist(), len(texts)])
    ]


def translate_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    """Map every byte of the texts through a translation table."""
    # Copy first: a slice shares the whole batch's buffer, whereas a copy holds only its own bytes.
    validity, offsets, data = pa.concat_arrays([texts]).buffers()
    translated = pa.py_buffer(bytes(data or b"").translate(table))
    return pa.Array.from_buffers(
        texts.type, len(texts), [validity, offsets, translated]
    )


def _with_ascii_separators(source: Column) -> Column:
    """Replace non-ASCII symbols with spaces in Spark, so that only its regex engine defines what a letter is."""
    cleaned = col("clean_text")
    symbol_pattern = rf"[^\x00-\x7f{text.WORD_CHARACTERS}]"
    return when(text.is_ascii(cleaned), cleaned).otherwise(
        regexp_replace(source, symbol_pattern, " ")
    )


def _words(
    texts: pa.Array, min_length: int = 1, skipped: Sequence[str] = ()
) -> TermOccurrences:
    word_lists = pc.ascii_split_whitespace(
        translate_bytes(texts, _ASCII_SYMBOLS_TO_SPACES)
    )
    encoded = word_lists.flatten().dictionary_encode()
    words = encoded.dictionary
    codes = encoded.indices.to_numpy()
    is_skipped = pc.is_in(words, pa.array(skipped, words.type)).to_numpy(
        zero_copy_only=False
    )
    vocab_mask = (pc.utf8_length(words).to_numpy() >= min_length) & ~is_skipped
    token_mask = vocab_mask[codes]
    rows = pc.list_parent_indices(word_lists).to_numpy()
    return TermOccurrences(
        rows[token_mask],
        (vocab_mask.cumsum() - 1)[codes[token_mask]],
        words.filter(vocab_mask),
    )


def _extract_unigrams_and_bigrams(texts: pa.Array) -> TermOccurrences:
    rows, codes, words = _words(texts)
    same_row = rows[:-1] == rows[1:]
    encoded = pa.array(
        (codes[:-1] * len(words) + codes[1:])[same_row]
    ).dictionary_encode()
    first, second = np.divmod(encoded.dictionary.to_numpy(), len(words))
    bigrams = pc.binary_join_element_wise(
        words.take(first), words.take(second), pa.scalar(" ", words.type)
    )
    return TermOccurrences(
        np.concatenate([rows, rows[1:][same_row]]),
        np.concatenate([codes, encoded.indices.to_numpy() + len(words)]),
        pa.concat_arrays([words, bigrams]),
    )
