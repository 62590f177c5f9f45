"""Tests for CSV files, incoming files, JSON dumps and topics. All malformed input is synthetic."""

import csv
import io
import json
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from reviewsift.frames import create_small_df
from reviewsift.queries import collection as queries
from reviewsift.sources import csv_files, tables
from tests.support import assert_same_rows, column, read_csv_records, collect_records

NOW = datetime(2024, 1, 1, tzinfo=UTC)
EDGE_CASE_FILES = [
    b"",
    b"text\n",
    b'\xef\xbb\xbf"text",label\r\n\r\n"a\r\nb ""c"" \\",CG,surplus\r\n""\r\n,OR',
    b'\n\nreview,text,ratings\ncaf\xe9,12" wide, 4 \nshort\n',
    b"Text,label\nfine,OR\n",
    b"\xef\xbb\xbftext,label\ncaf\xe9,OR\n",
    b'review\n"' + b'long ""field"",\n' * 5000 + b'"\n"never closed,\n',
]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(3)
    edge_cases = [
        "".join(rng.choices('a ,"\\\n\r\t#é😀\0', k=rng.randrange(7)))
        for _ in range(3000)
    ]
    rows = [
        (a, b, n)
        for n, (a, b) in enumerate(
            zip([None, "", *edge_cases], [*edge_cases, None, ""], strict=True)
        )
    ]
    source_df = create_small_df(
        spark, rows, "first string, second string, number bigint"
    )
    for column_order in (source_df.columns, source_df.columns[::-1]):
        csv_files.write_csv(source_df.select(column_order), str(tmp_path))
        actual_df = csv_files.read_back(
            spark, str(tmp_path), source_df.select(column_order).schema
        )
        assert_same_rows(
            collect_records(actual_df.select(source_df.columns)),
            collect_records(source_df),
        )
        assert column(actual_df.select("number", "second"), "second", "number") == [
            row[1] for row in rows
        ]
        stdlib_rows = sorted(
            (int(r["number"]), r["first"], r["second"])
            for r in read_csv_records(tmp_path)
        )
        assert stdlib_rows == [(n, a or "", b or "") for a, b, n in rows]


@pytest.mark.parametrize(
    ("written", "read"),
    [("utf-8-sig", "utf-8"), ("latin-1", "latin1"), ("utf-16", "utf-16")],
)
def test_read_csv_handles_encodings(spark, tmp_path, written, read):
    (tmp_path / "a.csv").write_text(
        '"text",label\r\ncafé,CG\r\n', encoding=written, newline=""
    )
    assert collect_records(csv_files.read_csv(spark, str(tmp_path), read)) == [
        {"text": "café", "label": "CG"}
    ]


@pytest.mark.parametrize(
    ("content", "kept"),
    [("review_id\na\nb", True), ("review_id\na\na", False), ("x\na\na", False)],
)
def test_loaded_reviews_have_unique_ids(spark, tmp_path, content, kept):
    (tmp_path / "a.csv").write_text(content)
    ids = column(csv_files.read_reviews(spark, str(tmp_path)), "review_id")
    assert len(set(ids)) == 2
    assert (ids == ["a", "b"]) == kept


@pytest.mark.parametrize("endings", [["\n"], ["\r\n"], ["\r\n", "\n"]])
def test_preserves_quoted_line_breaks_and_unescaped_quotes(spark, tmp_path, endings):
    lines = [
        "text,label",
        '"a\r\nb",CG',
        '"c\nd\re","OR"',
        '12" wide,CG',
        '"5" tall,',
        "",
    ]
    for index, line_ending in enumerate(endings):
        (tmp_path / f"part {index}+1.csv").write_text(
            line_ending.join(lines), newline=""
        )
    expected = [
        ("a\r\nb", "CG"),
        ("c\nd\re", "OR"),
        ('12" wide', "CG"),
        ('"5" tall', None),
    ]
    assert csv_files.read_csv(spark, str(tmp_path)).collect() == expected * len(endings)


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("review_text,label\nfirst,CG\n")
    (tmp_path / "b.csv").write_text("label,review_text\nOR,second\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_csv(spark, str(tmp_path)).collect()


def test_rejects_oversized_stop_word_list(spark):
    with pytest.raises(ValueError, match="at most"):
        tables.collect_stop_words(
            spark.range(tables.MAX_STOP_WORDS + 1).select(
                col("id").cast("string").alias("word")
            )
        )
