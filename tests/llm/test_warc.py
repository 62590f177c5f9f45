"""Test that WARC archives round-trip exactly and corruption is reported without losing adjacent records.

All pages and records in this module, including the corrupt ones, are synthetic test data.
"""

import base64
import hashlib
import io
import struct
from collections import Counter

import pytest
import zstandard

from reviewsift.frames import materialize, create_small_df
from reviewsift.llm import queries, queries_sql, warc
from reviewsift.llm.warc_format import (
    DICTIONARY_MAGIC,
    format_record,
    read_entries,
    skippable_frame,
)
from tests.llm.corpora import LONG_TEXT, with_conflicting_columns
from tests.support import assert_same_rows, collect_records, run_sql

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(record_id, **header_overrides):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
        "WARC-Target-URI": f"http://example.org/{record_id}",
    }
    headers |= {
        name.replace("_", "-"): value for name, value in header_overrides.items()
    }
    return format_record(
        {name: value for name, value in headers.items() if value},
        b"body %d" % record_id,
    )


def read(content):
    return [entry.payload or entry.error for entry in read_entries(io.BytesIO(content))]


def test_edge_case_pages_round_trip(spark, tmp_path):
    duplicate_html, small_html = "é" * 50, "x" * 99
    pages = [
        (9, "http://example.org/9", duplicate_html),
        (4, "http://example.org/4", duplicate_html),
        (7, "http://example.org/a b\r\nWARC-Type: revisit", duplicate_html),
        (None, "http://example.org/none", duplicate_html),
        (1, "http://example.org/1", small_html),
        (1, "http://example.org/1", small_html),
        (2, None, small_html),
        (3, "", None),
        (5, "http://example.org/5", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (6, "http://example.org/6", LONG_TEXT),
    ]
    folder = str(tmp_path / "archives")
    warc.write_archives(
        with_conflicting_columns(create_small_df(spark, pages, PAGE_SCHEMA)), folder
    )
    rows = collect_records(
        warc.resolve_revisits(materialize(warc.read_archives(spark, folder)))
    )
    assert Counter(
        (row["page_id"], row["payload"].decode()) for row in rows
    ) == Counter((page_id, html or "") for page_id, _, html in pages)
    assert {
        row["page_id"]: row["refers_to"]
        for row in rows
        if row["record_type"] != "response"
    } == {7: 4, 9: 4}
    assert {"about:blank", "http://example.org/a%20b%0D%0AWARC-Type:%20revisit"} < {
        row["url"] for row in rows
    }
    for row in rows:
        assert row["payload_bytes"] == len(row["payload"])
        assert row["payload_digest"] == hashlib.sha256(row["payload"]).hexdigest()


def test_archives_have_dictionary_and_one_frame_per_record(spark, tmp_path):
    pages = [
        (n, f"http://example.org/{n}", f"<p>{LONG_TEXT[n * 900 : n * 900 + 5000]}</p>")
        for n in range(600)
    ]
    folder = tmp_path / "with space"
    df = create_small_df(spark, pages, PAGE_SCHEMA).coalesce(1)
    warc.write_archives(df, str(folder), archive_bytes=1 << 20)
    files = list(folder.glob("*.warc.zst"))
    record_count = 0
    assert len(files) > 2
    for file in files:
        content = file.read_bytes()
        magic, length = struct.unpack_from("<II", content)
        assert magic == DICTIONARY_MAGIC
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + length])
        )
        assert (
            zstandard.get_frame_parameters(content[8 + length :]).dict_id
            == dictionary.dict_id()
        )
        stream = zstandard.ZstdDecompressor(dictionary).stream_reader(
            content, read_across_frames=True
        )
        record_count += stream.read().count(b"WARC/1.1\r\n")
    assert record_count == len(pages)

    loaded = collect_records(warc.read_archives(spark, str(folder)))
    assert sorted(row["page_id"] for row in loaded) == list(range(600))
    assert_same_rows(
        collect_records(warc.read_archives(spark, str(folder), stream_above=0)), loaded
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(
        create_small_df(spark, [], PAGE_SCHEMA), str(tmp_path / "empty")
    )
    assert warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path / "empty"))
    ).isEmpty()


def test_accepts_uncompressed_dictionary_and_reports_missing_dictionary():
    dictionary = zstandard.train_dictionary(
        1024, [make_warc_record(record_id) for record_id in range(200)]
    )
    frames = b"".join(
        map(
            zstandard.ZstdCompressor(dict_data=dictionary).compress,
            [make_warc_record(1), make_warc_record(2)],
        )
    )
    assert read(skippable_frame(dictionary.as_bytes(), DICTIONARY_MAGIC) + frames) == [
        b"body 1",
        b"body 2",
    ]
    assert ["ictionary" in error for error in read(frames)] == [True, True]


def test_validates_base32_digests():
    digest = base64.b32encode(hashlib.sha1(b"body 1").digest()).decode()
    frames = [
        zstandard.compress(
            make_warc_record(record_id, WARC_Block_Digest=f"sha1:{digest}")
        )
        for record_id in (1, 2)
    ]
    assert read(b"".join(frames)) == [b"body 1", "warc-block-digest does not match"]


@pytest.mark.parametrize(
    ("frame", "reason"),
    [
        (
            zstandard.compress(make_warc_record(0).replace(b"WARC/1.1", b"HTTP/1.1")),
            "version",
        ),
        (
            zstandard.compress(make_warc_record(0, WARC_Record_ID=None)),
            "warc-record-id is missing",
        ),
        (
            zstandard.compress(make_warc_record(0, WARC_Type="revisit")),
            "warc-profile is missing",
        ),
        (zstandard.compress(make_warc_record(0, WARC_Date="yesterday")), "malformed"),
        (
            zstandard.compress(make_warc_record(0).replace(b"Length: 6", b"Length: 5")),
            "content-length",
        ),
        (
            zstandard.compress(make_warc_record(0) + make_warc_record(0)),
            "content-length",
        ),
        (
            zstandard.compress(make_warc_record(0, WARC_Payload_Digest="sha256:00")),
            "payload-digest",
        ),
        (
            zstandard.ZstdCompressor(write_checksum=True).compress(make_warc_record(0))[
                :-4
            ]
            + b"\0\0\0\0",
            "checksum",
        ),
        (zstandard.compress(make_warc_record(0))[:40], ""),
        (b"not a frame at all", ""),
    ],
    ids=range(10),
)
def test_reports_corrupt_record_and_continues_reading(frame, reason):
    before, error, after = read(
        zstandard.compress(make_warc_record(1))
        + frame
        + zstandard.compress(make_warc_record(2))
    )
    assert (before, after) == (b"body 1", b"body 2")
    assert reason in error


def test_handles_empty_and_truncated_files():
    assert read(b"") == []
    assert read(zstandard.compress(make_warc_record(1))[:-9]) == [
        "the frame is cut short"
    ]
    assert read(skippable_frame(b"dictionary", DICTIONARY_MAGIC)[:-1]) == [
        "a skippable frame is cut short"
    ]


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, queries_sql.ARCHIVED_PAGES).to_pylist()
    assert_same_rows(collect_records(queries.archived_pages(spark, data_dir)), expected)
