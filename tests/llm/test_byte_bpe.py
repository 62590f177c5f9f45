"""Test that the SentencePiece model produces the same token IDs as tiktoken and decodes losslessly."""

import base64
import hashlib
import os
import random
import sys
from itertools import batched

import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewsift.frames import create_small_df
from reviewsift.llm import queries
from reviewsift.llm.byte_bpe import Tokenizer
from reviewsift.llm.pre_tokens import SPLIT_PATTERN, make_splitter
from tests.llm.corpora import EDGE_CASE_ROWS, documents, edge_case_documents
from tests.support import column, collect_records

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def reference_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_tokenizer()


@pytest.fixture(scope="module")
def expected_ids():
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE), "rb"
    ) as file:
        return reference_encoder(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, file)
            }
        )


def test_token_ids_match_tiktoken_and_round_trip(spark, tokenizer, expected_ids):
    pieces = [
        *"ab e\t\n\r'sltdA1٣½.-_\0\x1c\x85\xa0\u2028\u3000▁éß中文한😀\u0301\ufeff\ufffd\U0010ffff"
    ]
    pieces += ["  ", "'ll", "the", "<unk>", "<|endoftext|>", "Ā"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(1500)]
    texts += [
        "".join(chr(rng.randrange(0x2100, 0xA700)) for _ in range(200)),
        "a" * 20_001,
        " " * 5000,
        "-=" * 999,
    ]
    encoded = tokenizer.encode(documents(spark, enumerate(texts)))
    assert column(encoded, "token_ids", "doc_id") == [
        expected_ids(text) for text in texts
    ]
    assert column(tokenizer.decode(encoded), "decoded", "doc_id") == [
        text.encode() for text in texts
    ]


def test_pre_tokenization_matches_tiktoken_for_all_assigned_code_points(spark):
    # With these ranks, the IDs show whether a character shares a pre-token with a preceding letter, digit or period.
    pairs = [bytes([prefix, byte]) for prefix in b"a1." for byte in range(256)]
    ranks = BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Cs}\p{Co}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [
        "".join(f"a{c}\n1{c}\n.{c}\n" for c in batch)
        for batch in batched(assigned_chars, 16)
    ]
    encoded = (
        Tokenizer.from_ranks(ranks)
        .encode(documents(spark, enumerate(texts)))
        .select("doc_id", "token_ids")
    )
    actual = encoded.toArrow().sort_by("doc_id")["token_ids"].to_pylist()
    tiktoken_encode = reference_encoder(ranks)
    assert [
        text[1]
        for text, ids in zip(texts, actual, strict=True)
        if ids != tiktoken_encode(text)
    ] == []


def test_pre_tokens_match_regex_and_never_span_texts():
    split = make_splitter()

    @settings(max_examples=1500, deadline=None, database=None)
    @given(st.lists(st.text("'' \n\xa0stmdrvleS1.é😀", max_size=8), max_size=5))
    def assert_matches_regex(texts):
        expected = [
            [match.encode() for match in regex.findall(SPLIT_PATTERN, text)]
            for text in texts
        ]
        assert split(texts).to_pylist() == expected

    assert_matches_regex()
    assert split(["a'", "s  ", "b'l", "l"]).to_pylist() == [
        [b"a", b"'"],
        [b"s", b"  "],
        [b"b", b"'", b"l"],
        [b"l"],
    ]


def test_supports_custom_split_pattern(spark):
    ranks = BYTE_RANKS | {b"12": 256, b"34": 257, b" a": 258}
    pattern = r"\p{N}{1,3}|\p{L}+|[^\p{L}\p{N}]"
    texts = ["1234 a12", "", "3412"]
    encoded = Tokenizer.from_ranks(ranks, pattern).encode(
        documents(spark, enumerate(texts))
    )
    assert column(encoded, "token_ids", "doc_id") == [
        reference_encoder(ranks, pattern)(text) for text in texts
    ]


def test_supports_rank_gaps_and_tokens_unreachable_by_merges(spark):
    ranks = BYTE_RANKS | {b"bc": 300, b"ab": 310, b"abc": 400, b"xyz": 999}
    texts = ["abc", "abab", "xyz", "xyzxyz"]
    result = Tokenizer.from_ranks(ranks).round_trip(documents(spark, enumerate(texts)))
    assert column(result, "token_ids", "doc_id") == [
        reference_encoder(ranks)(text) for text in texts
    ]
    assert column(result, "decoded", "doc_id") == [text.encode() for text in texts]
    with pytest.raises(ValueError, match="every byte"):
        Tokenizer.from_ranks({b"a": 0})


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, 256], [-1], [104, None], [0xC3]]
    df = create_small_df(
        spark, enumerate(id_lists), "doc_id bigint, token_ids array<int>"
    )
    decoded = column(Tokenizer.from_ranks(BYTE_RANKS).decode(df), "decoded", "doc_id")
    assert decoded == [b"hi", b"", None, None, None, None, b"\xc3"]


def test_handles_edge_case_rows(spark, tokenizer, expected_ids):
    rows = collect_records(tokenizer.round_trip(edge_case_documents(spark)))
    assert [
        (row["doc_id"], row["token_ids"], row["decoded"], row["a.b"]) for row in rows
    ] == [
        (doc_id, expected_ids(text or ""), (text or "").encode(), "extra")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert tokenizer.round_trip(documents(spark, [])).isEmpty()


def test_query_returns_expected_digests_for_every_document(
    spark, data_dir, expected_ids
):
    expected = {}
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = expected_ids(row["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        ]
        expected[row["doc_id"]] = [row["doc_id"], len(ids), *digests]
    assert {
        row["doc_id"]: list(row.values())
        for row in collect_records(queries.token_digests(spark, data_dir))
    } == expected
