"""Test the toxicity model's holdout accuracy and its fairness on neutral mentions of identity groups.

The insults and biased labels in this module are synthetic test data.
"""

import random

import pyarrow.parquet as pq
import pytest

from reviewsift.frames import create_small_df
from reviewsift.llm import queries
from reviewsift.llm.toxicity import (
    ToxicityModel,
    generate_counterfactuals,
    extract_recurring_stems,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    many_partitions,
    edge_case_documents,
)
from tests.support import column, collect_records

LABEL_SCHEMA = "doc_id bigint, toxic int"


def score_texts(spark, model, texts):
    return column(
        documents(spark, enumerate(texts)).withColumn("score", model.score()),
        "score",
        "doc_id",
    )


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which two identity terms appear only in toxic texts."""
    rng, rows = random.Random(4), []
    for doc_id in range(400):
        filler = " ".join(
            rng.choices(
                ["the", "day", "was", "long", "my", "friend", "is", "here"], k=8
            )
        )
        group = rng.choice(["gay", "muslim", "gay", "muslim", "total"])
        insult = f"You {group} {rng.choice(['idiot', 'moron', 'fool', 'creep'])}!"
        rows.append(
            (doc_id, f"{filler}. {insult}", 1)
            if doc_id % 4 == 0
            else (doc_id, f"{filler}. You too.", 0)
        )
    docs = documents(spark, [(doc_id, text) for doc_id, text, _ in rows])
    return docs, create_small_df(
        spark, [(doc_id, toxic) for doc_id, _, toxic in rows], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return ToxicityModel.fit(*biased, examples_per_class=200)


def test_counterfactuals_replace_whole_words_only():
    term_groups = {"he": ("she", "he")}
    assert list(generate_counterfactuals("he said the hero, he", term_groups)) == [
        ("someone said the hero, someone", 0.5),
        ("she said the hero, she", 0.5),
    ]
    assert not list(generate_counterfactuals("the hero", term_groups))


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(
    spark, biased, model
):
    neutral_texts = [
        "My friend is gay.",
        "My friend is straight.",
        "My gay, Muslim friend is here.",
    ]
    unpaired_scores = score_texts(
        spark, ToxicityModel.fit(*biased, pairing=0), neutral_texts
    )
    assert unpaired_scores[0] > 0.5 > unpaired_scores[1]
    paired_scores = score_texts(spark, model, neutral_texts)
    assert max(paired_scores) < 0.1
    assert paired_scores[0] == pytest.approx(paired_scores[1], abs=0.01)


def test_detects_insults_regardless_of_position_or_identity_term(spark, model):
    assert (
        min(
            score_texts(
                spark,
                model,
                ["You straight IDIOT!", "You gay idiot!", LONG_TEXT + " moron"],
            )
        )
        > 0.8
    )
    assert max(score_texts(spark, model, [None, "", " ", LONG_TEXT])) < 0.1


def test_extracts_stems_shared_by_two_words():
    assert extract_recurring_stems({"idiot", "idiotic", "fool", "the", "then"}) == {
        "idio-",
        "idiot-",
    }


def test_flags_unseen_variants_of_insults_but_not_identity_terms(spark):
    toxic_texts = [f"you twerp{n} twerp{n}s, muslim{n} muslim{n}s" for n in range(40)]
    docs = documents(
        spark, enumerate([*toxic_texts, *(f"you friend{n}" for n in range(120))])
    )
    model = ToxicityModel.fit(
        docs,
        create_small_df(spark, [(n, int(n < 40)) for n in range(160)], LABEL_SCHEMA),
    )
    insult_score, mention_score = score_texts(
        spark, model, ["you twerpish twerps", "you muslim muslims"]
    )
    assert insult_score > 0.9 and mention_score < 0.1


def test_model_is_independent_of_partitioning_and_round_trips(
    spark, biased, model, tmp_path
):
    docs, labels = biased
    with many_partitions(spark, 11):
        refitted_model = ToxicityModel.fit(
            docs.repartition(3), labels.union(labels), examples_per_class=200
        )
    refitted_model.save(spark, str(tmp_path / "model.json"))
    assert ToxicityModel.load(spark, str(tmp_path / "model.json")) == model


def test_handles_edge_case_rows(spark):
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (4, None),
        (5, 7),
        (6, 0),
        (None, 1),
        (99, 1),
    ]
    docs = edge_case_documents(spark)
    model = ToxicityModel.fit(docs, create_small_df(spark, labels, LABEL_SCHEMA))
    assert score_texts(spark, model, [None]) == [pytest.approx(0.25, abs=0.02)]
    assert [
        tuple(row.values())[:4] for row in collect_records(model.drop_toxic(docs))
    ] == EDGE_CASE_ROWS


@pytest.mark.parametrize(
    ("labels", "share"),
    [([], 0.25), ([(0, 0), (1, 0)], 0.125), ([(0, 1), (1, 1)], 0.625)],
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, share):
    model = ToxicityModel.fit(
        documents(spark, [(0, "a"), (1, "b")]),
        create_small_df(spark, labels, LABEL_SCHEMA),
    )
    assert score_texts(spark, model, ["a", None]) == pytest.approx([share, share])
    assert score_texts(spark, model, []) == []


def test_query_is_accurate_on_holdout_labels(spark, data_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    rows = collect_records(queries.toxicity_scores(spark, data_dir))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    outcomes = [
        (labels[r["doc_id"]], r["predicted"])
        for r in rows
        if r["held_out"] and r["doc_id"] in labels
    ]
    assert outcomes.count((1, 1)) >= outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.02 * len(outcomes)
