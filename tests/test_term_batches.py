"""Batched term counting and weighting produce exactly the same results as the column expressions."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from reviewsift.models.features import LOG_TABLE_SIZE, ClusterSpace, FeatureSpace
from reviewsift.models.vectors import ENTRY_COLUMNS
from reviewsift.operators import style, term_batches
from tests.support import column, get_physical_plan, collect_records, texts

# Synthetic test data, including the garbled texts.
EDGE_CASE_TEXTS = (
    "The kettle is good, good, good. The lid_2 is not!",
    "Café crème, naïve ﬁt: ½ cup of 東京 tea 𝒳 é",
    "the cafe sells a good kettle",
    "a a a a a a a b",
    "kettle",
    "...!?",
    "",
)


@pytest.fixture
def reviews(spark, monkeypatch):
    monkeypatch.setattr(term_batches, "SLICE_BYTES", 60)
    return style.clean_and_measure(
        texts(spark, *EDGE_CASE_TEXTS * 5).repartition(2), ["the", "is"]
    )


@pytest.mark.parametrize("space_type", [FeatureSpace, ClusterSpace])
def test_corpus_counts_match_terms_column(reviews, space_type):
    term_freqs, doc_freqs = Counter(), Counter()
    for row in collect_records(space_type.with_terms(reviews, ["the", "is"])):
        term_keys = [(term, row["review_id"] % 3) for term in row["terms"]]
        term_freqs.update(term_keys)
        doc_freqs.update(set(term_keys))
    counts_df = term_batches.corpus_counts(
        reviews, space_type.cutter(["the", "is"]), col("review_id") % 3
    )
    assert sorted(counts_df.collect()) == sorted(
        (*key, term_freqs[key], doc_freqs[key]) for key in term_freqs
    )
    assert "Generate" not in get_physical_plan(counts_df)


@pytest.mark.parametrize("space_type", [FeatureSpace, ClusterSpace])
def test_vectorise_matches_transform_exactly(reviews, space_type):
    space = space_type.fit(reviews, ["the", "is"])
    for input_df in (reviews, reviews.filter("clean_text = ''")):
        actual, expected = (
            method(input_df)
            .orderBy("review_id")
            .select("features", *ENTRY_COLUMNS)
            .collect()
            for method in (space.vectorise, space.transform)
        )
        assert actual == expected
    assert "UDF(" not in get_physical_plan(space.vectorise(reviews))


def test_vectorise_handles_long_text_and_empty_vocabulary(spark, reviews):
    long_text_df = style.clean_and_measure(
        texts(spark, "good " * (LOG_TABLE_SIZE + 2) + "kettle"), ["the"]
    )
    for train_df in (reviews, long_text_df):
        space = FeatureSpace.fit(train_df, ["the"])
        actual, expected = (
            column(method(long_text_df), "feature_values")[0]
            for method in (space.vectorise, space.transform)
        )
        assert actual == pytest.approx(expected, rel=1e-14)
    assert space.vocabulary.terms == []
