"""Test SimHash fingerprints, near-duplicate pairs and connected components against brute-force references."""

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from reviewsift.frames import scratch, create_small_df
from reviewsift.llm import queries, simhash, vantage
from reviewsift.llm.components import find_component_roots
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    many_partitions,
    edge_case_documents,
)
from tests.support import column, collect_records


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_pairs(points, max_distance):
    return np.argwhere(
        np.bitwise_count(points.view(np.uint64)[:, None] ^ points.view(np.uint64))
        <= max_distance
    )


def reference_components(points):
    labels = np.arange(len(points))
    pairs = reference_pairs(points, 3)
    while (labels[pairs[:, 0]] != labels[pairs[:, 1]]).any():
        np.minimum.at(labels, pairs[:, 0], labels[pairs[:, 1]])
    return labels.tolist()


@pytest.fixture(scope="module")
def points():
    """Generate random fingerprints, near-duplicate chains, and a dense cluster that differs only in its low bits."""
    rng = np.random.default_rng(5)
    fingerprints = rng.integers(0, 1 << 64, 1200, np.uint64).tolist()
    for _ in range(1800):
        flipped_bits = set(rng.integers(0, 64, rng.integers(6)).tolist())
        fingerprints.append(
            fingerprints[-rng.integers(1, 300)] ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints += (
        fingerprints[0] ^ rng.integers(0, 1 << 14, 700, np.uint64)
    ).tolist()
    return rng.permutation(np.array(fingerprints, np.uint64)).view(np.int64)


@pytest.fixture(scope="module")
def prints(spark, points):
    return create_small_df(
        spark, enumerate(points.tolist()), "doc_id bigint, fingerprint bigint"
    )


def test_fingerprints_match_reference(spark):
    texts = [
        "One",
        "one TWO",
        "a b c",
        "a b c d",
        "a\x0bb\x0cc\r\nd a b c",
        "É\xa0é\x1cx y",
        " ",
        "",
        None,
    ]
    actual = column(
        simhash.compute_fingerprints(documents(spark, enumerate(texts))),
        "fingerprint",
        "doc_id",
    )
    assert [value % (1 << 64) for value in actual] == [
        reference_fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize("distance", [1, 3, 6])
def test_finds_each_close_pair_exactly_once_across_shards(prints, points, distance):
    distinct = np.unique(points)
    expected = [
        (distinct[a], distinct[b])
        for a, b in reference_pairs(distinct, distance)
        if a < b
    ]
    rows = collect_records(
        simhash.find_close_fingerprints(prints, distance, shard_points=400)
    )
    assert sorted((row["low"], row["high"]) for row in rows) == expected


def test_vantage_point_tree_prunes_most_pairs():
    fingerprints = np.unique(
        np.random.default_rng(1).integers(0, 1 << 64, 50_000, np.uint64)
    )
    tree = vantage.build_tree(
        fingerprints, vantage.metrics_for(0, 3), vantage.LEAF_POINTS
    )
    leaves = vantage.traverse_tree(tree, fingerprints, fingerprints[:0])
    assert (
        sum(len(owned) * (len(owned) + len(replicas)) for _, owned, replicas in leaves)
        < 0.02 * len(fingerprints) ** 2
    )


def test_components_match_brute_force(spark, prints, points):
    with many_partitions(spark, 11):
        result = simhash.assign_components(prints, shard_points=200)
        assert column(result, "component_id", "doc_id") == reference_components(points)


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = [(node + 1, node) for node in range(60)] + [
        (5000, node) for node in range(1000, 1300)
    ]
    with many_partitions(spark, 5), scratch(spark) as checkpoint:
        roots = collect_records(
            find_component_roots(
                create_small_df(spark, edges, "node bigint, parent bigint"), checkpoint
            )
        )
    expected = [(node, 0) for node in range(1, 61)] + [
        (node, 1000) for node in [*range(1001, 1300), 5000]
    ]
    assert sorted((row["node"], row["parent"]) for row in roots) == expected


def test_handles_edge_case_rows(spark):
    rows = collect_records(simhash.find_near_duplicates(edge_case_documents(spark)))
    components = [1, 1, 1, 3, 3, 3, 6, None, 3]
    assert Counter(
        (row["doc_id"], row["fingerprint"] % (1 << 64), row["component_id"])
        for row in rows
    ) == Counter(
        (doc_id, reference_fingerprint(text), component)
        for (doc_id, text, *_), component in zip(EDGE_CASE_ROWS, components)
    )
    assert simhash.find_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    expected = np.array(
        [reference_fingerprint(text) for text in table["text"].to_pylist()], np.uint64
    )
    result = queries.simhash_components(spark, data_dir)
    assert column(result, "fingerprint", "doc_id") == [
        f"{value:016x}" for value in expected
    ]
    assert (
        column(result, "component_id", "doc_id")
        == table["doc_id"].take(reference_components(expected)).to_pylist()
    )
