"""Tests that batched text cleaning and style features exactly match the column expression implementation."""

import random

import pytest
from pyspark.sql.functions import unhex

from reviewsift.frames import materialize
from reviewsift.operators import style, style_batches
from reviewsift.operators.term_batches import SLICE_BYTES
from reviewsift.plans.datasets import PREPARED_COLUMNS, materialize_prepared_reviews
from tests.support import get_physical_plan, collect_records, texts

STOP_WORDS = ["the", "a", "é"]
# These fragments, including the links and mentions, are synthetic test data.
ASCII_FRAGMENTS = [
    "The",
    "a",
    "kettle",
    "thus",
    "HOWEVER",
    "http",
    "www",
    "://x.y",
    "@",
    "_",
    "7",
    ".",
    "..",
    *" " * 8,
]
NON_ASCII_FRAGMENTS = [
    "é",
    "İ",
    "Σ",
    "ϒ",
    "²",
    "😀",
    "’",
    " ",
    "\u0085",
    "́",
    "K",
    "水",
]


def generate_edge_case_texts(count):
    rng = random.Random(3)
    ascii_chars = [chr(code) for code in range(128)]
    pools = (
        ASCII_FRAGMENTS,
        ASCII_FRAGMENTS * 9 + ascii_chars,
        ASCII_FRAGMENTS * 3 + NON_ASCII_FRAGMENTS,
    )
    return [
        "".join(rng.choices(pools[i % 3], k=rng.randrange(60))) for i in range(count)
    ]


def assert_style_features_match_reference(reviews):
    expected_df, actual_df = (
        module.clean_and_measure(reviews, STOP_WORDS).select(
            "review_id", "clean_text", *style.ALL_FEATURES
        )
        for module in (style, style_batches)
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_records(actual_df) == collect_records(expected_df)


@pytest.mark.parametrize(
    "values",
    [
        [
            None,
            "",
            " ",
            ". . .",
            "www\nshop",
            "www shop",
            "a a a b.b b.b",
            *generate_edge_case_texts(3000),
        ],
        [None],
        ["", "#"],
        ["é ϒ"],
        ["first", "Long words. " * (SLICE_BYTES // 11), None, "é last", "The end"],
    ],
)
def test_batched_features_match_column_expressions(spark, values):
    assert_style_features_match_reference(texts(spark, *values).coalesce(1))


def test_malformed_bytes_are_treated_as_symbols(spark):
    # These synthetic byte strings are deliberately invalid UTF-8.
    hex_df = texts(
        spark, *(raw.hex() for raw in (b"a\x80b", b"http\xffx y", b"caf\xe9 au lait"))
    )
    assert_style_features_match_reference(
        hex_df.withColumn("review_text", unhex("review_text").cast("string"))
    )


def test_prepares_training_rows_with_one_arrow_eval_and_no_array_sort(spark):
    reviews = materialize(texts(spark, *generate_edge_case_texts(300)).coalesce(1))
    prepared_df = materialize_prepared_reviews(reviews, STOP_WORDS, keep=lambda df: df)
    assert (
        get_physical_plan(prepared_df).count("ArrowEvalPython"),
        get_physical_plan(prepared_df).count("sort_array"),
    ) == (1, 0)
    assert (
        collect_records(prepared_df)
        == collect_records(style.prepare(reviews, STOP_WORDS).select(*PREPARED_COLUMNS))
        != []
    )
