"""Tests for the vocabulary, TF-IDF weights and feature vectors against a pure Python reference."""

import json
import math
from collections import Counter, defaultdict

import pytest

from reviewsift.models.features import FeatureSpace
from reviewsift.operators import style
from reviewsift.plans import datasets
from reviewsift.queries import features as queries
from reviewsift.sources.tables import read_table
from tests.plain import ReferenceFeatureSpace, term_counts
from tests.support import assert_same_rows, get_physical_plan, collect_records, texts


@pytest.fixture(scope="module")
def prepared(spark, data_dir, stop_words):
    return collect_records(
        style.prepare(read_table(spark, data_dir, "training_reviews"), stop_words)
    )


@pytest.fixture(scope="module")
def plain(prepared):
    return ReferenceFeatureSpace([row for row in prepared if row["label"]])


def test_ngram_counts(spark, data_dir, prepared):
    counts_by_review = defaultdict(Counter)
    for row in collect_records(queries.ngram_counts(spark, data_dir)):
        counts_by_review[row["review_id"]][row["term"]] = row["occurrences"]
    assert all(
        counts_by_review[row["review_id"]] == term_counts(row["clean_text"])
        for row in prepared
    )


def test_vocabulary(spark, data_dir, plain):
    expected = [
        {
            "term": t,
            "term_index": i,
            "total_count": plain.totals[t],
            "document_count": plain.documents[t],
            "idf": plain.idf[t],
        }
        for t, i in plain.index.items()
    ]
    assert len(expected) == 1000
    assert_same_rows(collect_records(queries.fit_vocabulary(spark, data_dir)), expected)


def test_tfidf_weights(spark, data_dir, prepared, plain):
    expected = [
        {
            "review_id": row["review_id"],
            "term_index": plain.index.get(term, -1),
            "term": term,
            "weight": weight,
        }
        for row in prepared
        for term, weight in (plain.weights(row) or {"": 0.0}).items()
    ]
    assert_same_rows(collect_records(queries.tfidf_weights(spark, data_dir)), expected)


def test_feature_vectors_for_unseen_reviews(spark, data_dir, stop_words, plain):
    feature_names = [*plain.index, *style.STYLE_FEATURES]
    expected = [
        {
            "review_id": row["review_id"],
            "feature_index": index,
            "feature_name": feature_names[index],
            "feature_value": value,
        }
        for row in collect_records(
            style.prepare(read_table(spark, data_dir, "labeled_reviews"), stop_words)
        )
        for index, value in plain.entries(row).items()
    ]
    assert_same_rows(
        collect_records(queries.assemble_features(spark, data_dir)), expected
    )


def test_handles_empty_vocabulary_and_constant_features(spark, tmp_path):
    reviews = style.prepare(texts(spark, *["the very same five words"] * 7), ["the"])
    feature_space = FeatureSpace.fit(reviews, ["the"])
    feature_space.save(spark, str(tmp_path))
    assert FeatureSpace.load(spark, str(tmp_path)) == feature_space
    vectors = feature_space.transform(reviews)
    assert (
        vectors.first().features.toArray().tolist()
        == vectors.first().feature_values
        == [0.0] * 11
    )
    with pytest.raises(ValueError, match="no usable training reviews"):
        FeatureSpace.fit(reviews.limit(0), [])


def test_vocabulary_is_empty_without_training_rows(
    spark, tiny_dir, stop_words, tmp_path
):
    reviews = style.filter_unlabelled(read_table(spark, tiny_dir, "training_reviews"))
    reviews.write.parquet(str(tmp_path / "training_reviews.parquet"))
    read_table(spark, tiny_dir, "stop_words").write.parquet(
        str(tmp_path / "stop_words.parquet")
    )
    assert queries.fit_vocabulary(spark, str(tmp_path)).isEmpty()
    weights = queries.tfidf_weights(spark, str(tmp_path)).drop("review_id").collect()
    assert weights == [(-1, "", 0.0)] * style.prepare(reviews, stop_words).count() != []


def test_fit_without_each_fold_matches_separate_fits(spark, tiny_dir, stop_words):
    reviews = queries.training_rows(spark, tiny_dir, stop_words).selectExpr(
        "*", "int(pmod(review_id, 3)) AS fold"
    )
    feature_spaces = FeatureSpace.fit_without_each_fold(
        FeatureSpace.with_terms(reviews, stop_words), 3, stop_words
    )
    for fold, feature_space in enumerate(feature_spaces):
        expected = FeatureSpace.fit(reviews.filter(f"fold != {fold}"), stop_words)
        assert feature_space.vocabulary == expected.vocabulary
        assert feature_space.scaling.means == pytest.approx(
            expected.scaling.means, rel=1e-12
        )
        assert feature_space.scaling.deviations == pytest.approx(
            expected.scaling.deviations, rel=1e-12
        )


def test_vector_entries_require_no_shuffle_or_python_udf(spark, tiny_dir, stop_words):
    reviews = queries.training_rows(spark, tiny_dir, stop_words)
    plan = get_physical_plan(
        FeatureSpace.fit(reviews, stop_words).transform(reviews).drop("features")
    )
    assert "Exchange" not in plan
    assert "Python" not in plan


def assert_vectors_fitted_on_train_rows(rows):
    reference = ReferenceFeatureSpace([row for row in rows if row["role"] == "train"])
    for row in rows:
        if row["role"] == "dropped":
            assert row["feature_indices"] is row["feature_values"] is None
        else:
            entries = reference.entries(row)
            assert row["feature_indices"] == list(entries)
            assert row["feature_values"] == pytest.approx(
                list(entries.values()), abs=1e-9
            )
    return reference


@pytest.mark.slow
def test_training_set_from_one_table(spark, tiny_dir, stop_words, tmp_path):
    reviews = read_table(spark, tiny_dir, "training_reviews")
    prepared_by_id = {
        row["review_id"]: row
        for row in collect_records(style.prepare(reviews, stop_words))
    }
    rows = collect_records(
        datasets.build_training_set(reviews, stop_words, str(tmp_path))
    )
    assert sorted(row["review_id"] for row in rows) == sorted(prepared_by_id)
    assert all(
        row["given_label"] == prepared_by_id[row["review_id"]]["label"] for row in rows
    )
    assert all(
        row["given_label"] in (None, row["label"])
        and row["y"] == (row["label"] == "CG")
        for row in rows
    )

    label_counts = Counter(row["label"] for row in rows if row["role"] != "dropped")
    assert label_counts["OR"] == 2 * label_counts["CG"]
    assert sum(row["role"] == "validation" for row in rows) == math.ceil(
        label_counts.total() / 5
    )
    reference = assert_vectors_fitted_on_train_rows(
        [prepared_by_id[row["review_id"]] | row for row in rows]
    )
    assert json.loads((tmp_path / "features/feature_names.json").read_text())[
        :-11
    ] == list(reference.index)
    assert (tmp_path / "clusters/centroids.json").exists()


@pytest.mark.slow
def test_training_set_from_two_tables(spark, tiny_dir, stop_words):
    rows = collect_records(
        style.add_style_features(
            queries.build_training_set_two_tables(spark, tiny_dir), stop_words
        )
    )
    roles = {
        (row["source"], row["review_id"]): row["role"]
        for row in rows
        if row["copy_no"] == 0
    }
    assert Counter(roles.values())["validation"] == math.ceil(len(roles) / 5)
    oversampled_groups = {
        (row["source"], roles[row["source"], row["review_id"]])
        for row in rows
        if row["copy_no"]
    }
    assert oversampled_groups == {("labeled", "train")}
    label_counts = Counter(
        row["label"]
        for row in rows
        if (row["source"], row["role"]) == ("labeled", "train")
    )
    assert label_counts["CG"] == label_counts["OR"]
    assert_vectors_fitted_on_train_rows(rows)
