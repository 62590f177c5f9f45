"""Test language identification: holdout accuracy, multiple centroids per language and distance-based rejection."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from reviewsift.llm import queries
from reviewsift.llm.language_id import LanguageModel
from tests.llm.corpora import documents, many_partitions, edge_case_documents
from tests.support import column, collect_records

# Synthetic languages with disjoint alphabets. The second language uses two scripts.
ALPHABETS = [("one", "aeklmn"), ("two", "oprstu"), ("two", "абвгде")]


def random_text(letters, seed, num_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def predict_languages(spark, model, texts):
    return column(
        documents(spark, enumerate(texts)).withColumn("found", model.predict()),
        "found",
        "doc_id",
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark,
        [
            (n, random_text(ALPHABETS[n % 3][1], n), ALPHABETS[n % 3][0])
            for n in range(240)
        ],
    )


@pytest.fixture(scope="module")
def model(corpus):
    return LanguageModel.fit(corpus, texts_per_language=64)


def test_centroids_cover_each_script_of_a_language(spark, model):
    predictions = predict_languages(
        spark, model, [random_text(letters, -1).upper() for _, letters in ALPHABETS]
    )
    assert [row["language"] for row in predictions] == ["one", "two", "two"]
    assert all(row["similarity"] > 0.8 for row in predictions)
    assert model.languages.tolist() == ["one"] * 4 + ["two"] * 4
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)


def test_rejects_unknown_language_but_accepts_short_text(spark, model):
    unknown, short = predict_languages(
        spark, model, [random_text("awxyzq", 1), "kalme nam"]
    )
    assert (unknown["language"], unknown["nearest"], unknown["rejected"]) == (
        "und",
        "one",
        True,
    )
    assert (short["language"], short["rejected"]) == ("one", False)


def test_prediction_uses_full_text(spark, model):
    (prediction,) = predict_languages(
        spark,
        model,
        [random_text("aeklmn", 1, 300) + " " + random_text("oprstu", 2, 60_000)],
    )
    assert prediction["nearest"] == "two"


def test_model_is_independent_of_partitioning_and_round_trips(
    spark, corpus, model, tmp_path
):
    with many_partitions(spark):
        LanguageModel.fit(corpus.repartition(3), texts_per_language=64).save(
            spark, str(tmp_path / "model.npz")
        )
    loaded_model = LanguageModel.load(spark, str(tmp_path / "model.npz"))
    assert all(
        np.array_equal(value, getattr(loaded_model, name))
        for name, value in vars(model).items()
    )


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    model = LanguageModel.fit(docs)
    predictions = [
        row["found"]
        for row in collect_records(docs.select(model.predict().alias("found")))
    ]
    assert [row["nearest"] for row in predictions] == [
        "en",
        "en",
        "en",
        "und",
        "und",
        "und",
        "en",
        "de",
        "und",
    ]
    assert all(0 <= row["similarity"] <= 1 for row in predictions)
    assert [
        row["nearest"]
        for row in predict_languages(spark, model, ["12 + ½ \u0301", "字"])
    ] == ["und", "en"]


def test_handles_empty_input(spark, model):
    assert predict_languages(spark, model, []) == []
    (prediction,) = predict_languages(
        spark, LanguageModel.fit(documents(spark, [])), ["some words"]
    )
    assert prediction == {
        "language": "und",
        "nearest": "und",
        "similarity": 0.0,
        "rejected": True,
    }


def test_query_is_accurate_on_holdout_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    rows = collect_records(queries.predicted_languages(spark, data_dir))
    holdout_rows = [row for row in rows if row["held_out"]]
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert 0.2 < len(holdout_rows) / len(rows) < 0.3
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in holdout_rows])
        > 0.97
    )
    assert np.mean([row["rejected"] for row in holdout_rows]) < 0.03
