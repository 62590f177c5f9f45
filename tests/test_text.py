"""Tests for text cleaning, style features and signals, using hand-computed examples and edge cases."""

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from reviewsift.frames import create_small_df
from reviewsift.functions import text
from reviewsift.operators import style, terms
from reviewsift.sources.tables import read_table
from tests.plain import term_counts
from tests.support import (
    assert_same_rows,
    column,
    get_physical_plan,
    collect_records,
    texts,
)

# Synthetic fragments used to generate deliberately garbled text.
FRAGMENTS = [
    *" \t\n\u00a0\u2003\u3000\x1c\x85.,!?'\"\\@_#²½ﬁßÉİ😀好ℂ\u0301\u200b",
    *("http", "www", "good ", "Good ", "but", "it ", "ΟΔΟΣ ", "ＧＯ", "नहीं", "가"),
]


@pytest.fixture(scope="module")
def garbled():
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(1500)]


def clean_text_reference(value):
    for pattern, replacement in (
        (r"(http|www.)\S+", ""),
        (r"@\w+", ""),
        (r"[^\w.,!?]+", " "),
    ):
        value = re.sub(pattern, replacement, value.lower())
    return value.strip()


def with_clean_text(reviews_df):
    return reviews_df.withColumn("clean_text", text.clean(col("review_text")))


def test_clean_returns_expected_text(spark):
    examples = {
        "Visit www.shop.test NOW, @bob! It's GREAT.": "visit now, ! it s great.",
        "awwww so cute": "aw cute",
        "Café #1": "café 1",
        " \n ": "",
        None: None,
    }
    assert column(with_clean_text(texts(spark, *examples)), "clean_text") == list(
        examples.values()
    )


def test_clean_matches_python_reference(spark, garbled):
    assert column(with_clean_text(texts(spark, *garbled)), "clean_text") == [
        clean_text_reference(t) for t in garbled
    ]


def test_term_counts_match_python_reference(spark, garbled):
    expected = []
    for review_id, review_text in enumerate(garbled):
        counts = term_counts(clean_text_reference(review_text))
        expected += [
            {"review_id": review_id, "term": t, "occurrences": n}
            for t, n in counts.items()
        ]
    terms_df = terms.with_ngrams(with_clean_text(texts(spark, *garbled)))
    assert_same_rows(collect_records(terms.counts_per_review(terms_df)), expected)


def test_style_features_match_hand_computed_values(spark):
    reviews_df = texts(spark, "good good good. however it broke.", "", ". . . .")
    text_row, empty_row, dots_row = (
        style.clean_and_measure(reviews_df, ["it"])
        .select(*style.STYLE_FEATURES)
        .collect()
    )
    assert list(text_row) == pytest.approx(
        [33, 6, 28 / 6, 5 / 6, 2, 3, 0, 1 / 6, 3, 0, 0.5]
    )
    assert list(empty_row) == [0, 0, 0, 0, 0, 1, 0, 0, 0, 0, 0]
    assert (dots_row.word_count, dots_row.repetition_score) == (4, 0)

    serving_row = style.add_serving_features(reviews_df, []).first()
    assert (serving_row.sentence_count, serving_row.repetition_score) == (2, 1 / 8)


def test_quality_filter_status_reports_each_rule(spark):
    examples = {
        None: "null_text",
        "a b c d ef": "too_short",
        "a b c d efg": "kept",
        "only four words here": "word_count",
        " ".join(f"w{n}" for n in range(2000)): "kept",
        " ".join(f"w{n}" for n in range(2001)): "word_count",
        "buy buy buy buy buy": "unique_words_ratio",
        "it is it is fine": "stopwords_ratio",
        "ℂℂℂ ℍℍℍ ℕℕℕ ℙℙℙ ℚℚℚ": "caps_ratio",
        "so good. so nice. so cheap.": "avg_sentence_length",
    }
    features_df = style.clean_and_measure(texts(spark, *examples), ["it", "is"])
    actual = column(
        features_df.withColumn("verdict", style.quality_filter_status()), "verdict"
    )
    assert actual == list(examples.values())


def test_prepare_selects_text_column_and_separates_labelled_from_unlabelled(spark):
    sentence = "this kettle boils water quickly"
    rows = [
        (1, "ignored", sentence, "CG"),
        (2, sentence, None, "OR"),
        (3, "", sentence, "N/A"),
    ]
    reviews_df = create_small_df(
        spark, rows, "review_id bigint, review string, text string, label string"
    )
    prepared_df = style.prepare(reviews_df, [])
    assert column(style.filter_labelled(prepared_df), "review_id") == [1]
    assert column(style.filter_unlabelled(prepared_df), "review_id") == [3]
    with pytest.raises(ValueError, match="No text column"):
        style.prepare(reviews_df.drop("review", "text"), [])


def test_prepare_cleans_once_in_jvm_without_shuffle(spark, tiny_dir, stop_words):
    plan = get_physical_plan(
        style.prepare(read_table(spark, tiny_dir, "training_reviews"), stop_words)
    )
    assert plan.count("lower(") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan
