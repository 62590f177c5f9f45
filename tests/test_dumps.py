"""Tests for JSON dump and item parsing against a whole-file Python reference. All corrupt input is synthetic."""

import io
import json
import random

import pytest
from reviewsift.queries import collection as queries
from reviewsift.sources import dumps
from tests.support import column, texts

STRICT_JSON_DECODER = json.JSONDecoder(parse_constant=int)
INVALID_JSON = object()


def try_parse_json(text):
    try:
        return STRICT_JSON_DECODER.decode(text)
    except ValueError:
        return INVALID_JSON


def parse_dump_reference(content):
    text = content.decode("utf-8-sig", errors="replace")
    if not text.lstrip(" \t\r\n").startswith("["):
        values = [
            try_parse_json(line) for line in text.split("\n") if line.strip(" \t\r")
        ]
        return (
            "lines",
            INVALID_JSON in values,
            [value for value in values if value is not INVALID_JSON],
        )
    if try_parse_json(text) is not INVALID_JSON:
        return "array", False, try_parse_json(text)
    recovered_items, position = [], 0
    while (start := text.find("{", position)) >= 0:
        try:
            value, position = STRICT_JSON_DECODER.raw_decode(text, start)
            recovered_items.append(value)
        except ValueError:
            position = start + 1
    return "array", True, recovered_items


def make_review_json(index):
    text = f'review {index} with {{}} and "quotes"'
    return json.dumps({"asin": "P", "text": text, "tags": [{"a": 1}], "title": "t"})


@pytest.mark.parametrize("window", [1, 7, 1 << 16])
def test_randomly_corrupted_dumps_match_reference_for_any_window_size(
    monkeypatch, window
):
    monkeypatch.setattr(dumps, "WINDOW_BYTES", window)
    rng = random.Random(window)
    for _ in range(1500):
        strings = [
            "".join(rng.choices('a{}[],:"\\\né ', k=rng.randrange(8)))
            for _ in range(rng.randrange(5))
        ]
        values = [
            rng.choice(
                [{"text": s, "more": [{s: {}}, -1.5e30]}, {}, s, [{"a": s}], 120, None]
            )
            for s in strings
        ]
        is_jsonl = rng.random() < 0.2
        indent = rng.choice([None, 1])
        text = (
            "\n".join(map(json.dumps, values))
            if is_jsonl
            else json.dumps(values, indent=indent, ensure_ascii=False)
        )
        content = bytearray(rng.choice(["", "\ufeff", " \r\n"]) + text, "utf-8")
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(content) + 1)
            content[pos : pos + rng.randrange(3)] = rng.choice(
                [b"", b"{", b'"', b",", b"]", b"\xff", b"NaN", b"0"]
            )
        dump_format, is_corrupt, items = dumps._DumpReader(io.BytesIO(content)).read()
        assert (
            dump_format,
            is_corrupt,
            [json.loads(item) for item in items if item],
        ) == parse_dump_reference(content), content
