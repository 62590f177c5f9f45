"""Test that quotient filters preserve counts and deduplication groups only byte-identical normalized texts."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewsift.llm import groups, queries, queries_sql
from reviewsift.llm.exact_dedup import find_exact_duplicates
from reviewsift.llm.quotient_filter import CountingQuotientFilter
from tests.llm.corpora import LONG_TEXT, documents, many_partitions, edge_case_documents
from tests.support import assert_same_rows, column, collect_records, run_sql


@given(st.data(), st.sampled_from([0, 1, 5, 12, 40, 63]))
@settings(max_examples=200, deadline=None, database=None)
def test_merging_filters_of_any_size_preserves_counts(data, bits):
    entry_strategy = st.tuples(
        st.integers(0, (1 << bits) - 1), st.sampled_from([1, 1, 2, 300])
    )
    partitions = data.draw(
        st.lists(
            st.lists(entry_strategy, min_size=1, max_size=60), min_size=1, max_size=4
        )
    )
    arrays = [np.repeat(*zip(*partition)) for partition in partitions]
    serialized = [
        CountingQuotientFilter.of(values, bits).to_bytes() for values in arrays
    ]
    actual = CountingQuotientFilter.merge(
        map(CountingQuotientFilter.from_bytes, serialized), bits
    ).items()
    assert list(zip(*actual)) == sorted(Counter(np.concatenate(arrays)).items())


def test_serialized_filter_is_smaller_than_raw_fingerprints():
    values = np.random.default_rng(0).integers(0, 1 << 40, 58_000)
    assert len(CountingQuotientFilter.of(values, 40).to_bytes()) < 4 * len(values)


def test_normalizes_only_ascii_whitespace_runs(spark):
    texts = [
        "a b",
        "a \t\r\n\x0b\x0cb",
        "a\nb",
        " a b",
        "\n\na  b",
        "A b",
        "a\xa0b",
        "ab",
        LONG_TEXT,
        LONG_TEXT + ".",
    ]
    result = find_exact_duplicates(documents(spark, enumerate(texts)))
    assert column(result, "keep_id", "doc_id") == [0, 0, 0, 3, 3, 5, 6, 7, 8, 9]


@pytest.mark.parametrize(("bits", "broadcast_ids"), [(2, 10_000), (9, 0)])
def test_handles_fingerprint_collisions_and_skewed_groups(
    spark, monkeypatch, bits, broadcast_ids
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_IDS", broadcast_ids)
    texts = [
        "hot" if doc_id % 3 == 1 else f"text {doc_id % 400}" for doc_id in range(900)
    ]
    with many_partitions(spark, 11):
        rows = collect_records(
            find_exact_duplicates(
                documents(spark, enumerate(texts)).repartition(6), fingerprint_bits=bits
            )
        )
    assert sorted(tuple(row.values())[:4] for row in rows) == [
        (doc_id, texts.index(text), texts.count(text), doc_id == texts.index(text))
        for doc_id, text in enumerate(texts)
    ]


def test_handles_edge_case_rows(spark):
    rows = collect_records(find_exact_duplicates(edge_case_documents(spark)))
    duplicates = [(1, 1, 3, True), (1, 1, 3, False), (2, 1, 3, False)]
    empty = [(3, 3, 3, True), (4, 3, 3, False)]
    expected = [
        *duplicates,
        *empty,
        (None, 3, 3, False),
        (5, 5, 1, True),
        (6, 6, 1, True),
        (None, None, 1, True),
    ]
    assert Counter(tuple(row.values())[:4] for row in rows) == Counter(expected)
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, queries_sql.EXACT_DUPLICATE_GROUPS).to_pylist()
    assert_same_rows(
        collect_records(queries.exact_duplicate_groups(spark, data_dir)), expected
    )
