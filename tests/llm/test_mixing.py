"""Test source mixing: budget allocation, min-cost flow against brute force, and whole-document sampling."""

import random
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest

from reviewsift.frames import create_small_df
from reviewsift.llm import queries
from reviewsift.llm.flow import allocate_budget, min_cost_max_flow
from reviewsift.llm.mixing import Corpus
from tests.llm.corpora import documents, many_partitions, edge_case_documents
from tests.support import column, get_physical_plan, collect_records


def test_redistributes_excess_budget_until_targets_are_within_caps():
    sizes = {"a": 10, "b": 55, "c": 500, "d": 500, "e": 9}
    weights = {"a": 5, "b": 2, "c": 1, "d": 1}
    assert allocate_budget(sizes, weights, 360, 2) == {
        "a": 20,
        "b": 110,
        "c": 115,
        "d": 115,
        "e": 0,
    }
    assert allocate_budget({"a": 1, "b": 0}, {"a": 1, "b": 1}, 100, 2) == {
        "a": 2,
        "b": 0,
    }


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    capacities = {
        p: rng.randint(1, 2)
        for p in rng.sample([("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "c")], 3)
    }
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in capacities for source in pattern]

    def compute_objective(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(outflow[p] > 2 * capacities[p] for p in outflow) or any(
            inflow[s] > quotas[s] for s in inflow
        ):
            return 1, 0
        return -outflow.total(), sum(
            outflow[p] + 2 * max(0, outflow[p] - capacities[p]) for p in outflow
        )

    flows = min_cost_max_flow(capacities, quotas, 2)
    optimum = min(map(compute_objective, product(range(5), repeat=len(arcs))))
    assert (
        compute_objective([flows[pattern].get(source, 0) for pattern, source in arcs])
        == optimum
    )


def test_assigns_multi_source_documents_to_minimize_repetition(spark):
    memberships = (
        [["web"]] * 600
        + [["wiki", "web", "wiki"]] * 200
        + [["wiki"]] * 100
        + [["code"]] * 100
        + [[], None]
    )
    rows = [(doc_id, "w " * 10, sources) for doc_id, sources in enumerate(memberships)]
    df = create_small_df(
        spark, rows, "doc_id bigint, text string, source array<string>"
    )
    corpus = Corpus.of(df)
    targets = {"web": 4000, "wiki": 3000, "code": 2500}
    assert corpus.source_sizes == {"code": 1000, "web": 8000, "wiki": 3000}
    credited = column(corpus.select(targets, 3), "credited", "doc_id")
    assert Counter(source for sources in credited for source in sources) == {
        "web": 400,
        "wiki": 300,
        "code": 250,
    }
    assert credited[600:900] == [["wiki"]] * 300
    assert {len(sources) for sources in credited[900:1000]} == {2, 3}
    assert credited[1000:] == [[], []]
    mixed = corpus.mix(targets, 3)
    assert column(mixed, "doc_id", "doc_id") == [
        doc_id for doc_id, sources in enumerate(credited) for _ in sources
    ]
    assert "hashpartitioning" not in get_physical_plan(mixed)
    with many_partitions(spark):
        assert (
            column(
                Corpus.of(df.repartition(7)).select(targets, 3), "credited", "doc_id"
            )
            == credited
        )
    assert column(corpus.select(targets, 3, seed=1), "credited", "doc_id") != credited


def test_handles_edge_case_rows(spark):
    corpus = Corpus.of(edge_case_documents(spark))
    assert list(corpus.source_sizes.items()) == [
        ("a", 10),
        ("b", 150_005),
        ("c", 5),
        (None, 0),
    ]
    rows = collect_records(corpus.select({"a": 15, "b": 150_005, "c": 99, None: 7}, 2))
    expected = [
        (1, 10),
        (1, 5),
        (2, 5),
        (3, 0),
        (4, 0),
        (5, 0),
        (6, 150_000),
        (None, 10),
        (None, 0),
    ]
    assert Counter((row["doc_id"], row["taken"]) for row in rows) == Counter(expected)
    assert Corpus.of(documents(spark, [])).select({"a": 1}, 2).isEmpty()


def test_null_source_meets_its_target(spark):
    corpus = Corpus.of(documents(spark, [(0, "a b"), (1, "c d", "en", "null")]))
    assert column(corpus.select({None: 4, "null": 2}, 2), "credited", "doc_id") == [
        [None, None],
        ["null"],
    ]


def test_query_meets_every_target_within_tolerance(spark, data_dir):
    docs = {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    rows = collect_records(queries.source_mixture(spark, data_dir))
    assert {row["doc_id"]: row["size"] for row in rows} == {
        n: len(d["text"].encode().split()) for n, d in docs.items()
    }
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
    total = 0
    for source in {doc["source"] for doc in docs.values()}:
        source_rows = [row for row in rows if docs[row["doc_id"]]["source"] == source]
        sizes = [row["size"] for row in source_rows]
        target = source_rows[0]["target"]
        assert source_rows[0]["source_size"] == sum(sizes) >= target / 2
        assert (
            abs(sum(row["taken"] for row in source_rows) - target) <= max(sizes) / 2 + 1
        )
        total += target
    assert total == pytest.approx(1.5 * sum(row["size"] for row in rows))
