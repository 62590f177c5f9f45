"""Test that shards are balanced, deterministic and stratified by source, with contiguous slots."""

import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from reviewsift.llm import queries
from reviewsift.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    many_partitions,
    edge_case_documents,
)
from tests.support import get_physical_plan, collect_records

SOURCES = ["hot"] * 1000 + ["middle"] * 400 + [None] * 160 + ["rare"] * 43


def places(rows):
    return sorted((row["shard"], row["slot"]) for row in rows)


def expected_shard_slots(num_rows, num_shards):
    return [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(num_rows // num_shards + (shard < num_rows % num_shards))
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark, [(doc_id, "text", "en", source) for doc_id, source in enumerate(SOURCES)]
    )


def test_shards_preserve_source_distribution(corpus):
    rows = collect_records(assign_shards(corpus, 16))
    assert places(rows) == expected_shard_slots(len(SOURCES), 16)
    counts = Counter((row["shard"], row["source"]) for row in rows)
    for source, size in Counter(SOURCES).items():
        assert all(abs(counts[shard, source] - size / 16) < 2 for shard in range(16))


def test_assignment_depends_on_seed_not_partitioning(spark, corpus):
    def get_assignments(docs, seed):
        return {
            row["doc_id"]: (row["shard"], row["slot"])
            for row in collect_records(assign_shards(docs, 4, seed=seed))
        }

    baseline = get_assignments(corpus, 1)
    with many_partitions(spark):
        assert get_assignments(corpus.repartition(5), 1) == baseline
    reseeded = get_assignments(corpus, 2)
    assert sum(
        reseeded[doc_id][0] == baseline[doc_id][0] for doc_id in baseline
    ) < 0.35 * len(baseline)


def test_assigns_slot_to_every_edge_case_row(spark):
    rows = collect_records(assign_shards(edge_case_documents(spark), 16))
    assert places(rows) == expected_shard_slots(len(EDGE_CASE_ROWS), 16)
    assert Counter(tuple(row.values())[:4] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert all(row["row"] == row["a.b"] == row["total"] == "extra" for row in rows)
    assert assign_shards(documents(spark, []), 3).isEmpty()


def test_writes_each_shard_in_slot_order(corpus, tmp_path):
    write_shards(assign_shards(corpus, 3), str(tmp_path / "shards"))
    for shard, size in enumerate([535, 534, 534]):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in part_files
            for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


def test_query_computes_sizes_and_checksums_without_python_udfs(spark, tiny_dir):
    result = queries.interleaved_shards(spark, tiny_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    }
    rows = collect_records(result)
    assert places(rows) == expected_shard_slots(len(texts), 16)
    assert {
        row["doc_id"]: (row["size"], row["text_crc32"], row["law"]) for row in rows
    } == {
        doc_id: (len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    }
