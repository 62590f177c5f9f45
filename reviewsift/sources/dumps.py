"""Read and write dumps of scraped items, stored as JSON Lines or as a single JSON array.

Spark's JSON reader rejects a whole array at its first malformed item. Here one task streams each file and
recovers from parse errors, so that the items can then be repartitioned and flattened in parallel.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from itertools import batched, chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewsift.frames import materialize, ensure_min_partitions
from reviewsift.functions.json import one_line
from reviewsift.functions.json_text import BLANK, TOKEN, Scanner, Walk
from reviewsift.sources import storage
from reviewsift.sources.files import open_file, read_whole_files

ITEM_SCHEMA = "file_id bigint, file_name string, form string, damaged boolean, item_no bigint, item_json string"
WINDOW_BYTES = 1 << 16
ITEMS_PER_BATCH = 2_000

_SEPARATORS = re.compile(rf"[{BLANK},\[\]]*+(.?)", re.DOTALL)
_UP_TO_A_BRACE = re.compile(r"[^{]{0,4096}+()")


def read_items(files: DataFrame) -> DataFrame:
    """Parse ``(file_id, file_name, file_bytes)`` rows into a materialized table with ``ITEM_SCHEMA``.

    ``form`` is ``array`` if the first character after any byte-order mark and whitespace is ``[``, and
    ``lines`` otherwise. A corrupt (``damaged``) array yields every valid object not nested in an earlier one.
    Items are numbered from 1, and malformed items have a null ``item_json``. Each file also has a
    placeholder row numbered 0, which is not an item. Invalid UTF-8 is replaced with U+FFFD.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(ITEM_SCHEMA))

    def iter_item_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for file_id, file_name, content in zip(
            batch[0].to_pylist(), batch[1].to_pylist(), batch[2]
        ):
            with open_file(file_name, content) as file:
                file_format, is_corrupt, items = _DumpReader(file).read()
                for item_no, item in enumerate(chain([None], items)):
                    yield file_id, file_name, file_format, is_corrupt, item_no, item

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            chain.from_iterable(map(iter_item_rows, batches)), ITEMS_PER_BATCH
        ):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return materialize(
        files.select("file_id", "file_name", "file_bytes").mapInArrow(
            parse_partition, ITEM_SCHEMA
        )
    )


def read_dump(spark: SparkSession, location: str) -> DataFrame:
    """Load a dump file or directory as ``(item_id, item_json)`` rows, including malformed items."""
    items = read_items(read_whole_files(spark, location)).where(col("item_no") > 0)
    return ensure_min_partitions(
        items.select(monotonically_increasing_id().alias("item_id"), "item_json")
    )


def write_dump(items: DataFrame, location: str) -> None:
    """Write valid ``item_json`` values as JSON Lines, overwriting any existing dump."""
    writer = items.select(one_line(col("item_json"))).write.mode("overwrite")
    writer.text(storage.check_safe_to_overwrite(items.sparkSession, location))


class _DumpReader:
    """Read one file through a sliding window, decoded as Latin-1 so that character offsets are byte offsets."""

    def __init__(self, file: BinaryIO):
        self.file, self.scanner = file, Scanner()
        self.start = len(codecs.BOM_UTF8) if file.read(3) == codecs.BOM_UTF8 else 0
        self.size = file.seek(0, 2)
        self.window, self.window_start = "", 0

    def read(self) -> tuple[str, bool, Iterator[str | None]]:
        """Return the file's format, whether it is corrupt, and an iterator over its items."""
        if self._find(TOKEN, self.start)[0] != "[":
            return "lines", None in self._lines(), self._lines()
        is_corrupt = None in self._elements()
        return "array", is_corrupt, self._salvaged() if is_corrupt else self._elements()

    def _lines(self) -> Iterator[str | None]:
        self.file.seek(self.start)
        for line in self.file:
            if item := line.decode(errors="replace").strip(BLANK):
                yield item if self.scanner.end(item, 0) == len(item) else None

    def _elements(self) -> Iterator[str | None]:
        """Yield the array's elements, ending with None if the file is not exactly one valid array."""
        token, position = self._find(TOKEN, self.start)
        if (lookahead := self._find(TOKEN, position + 1))[0] == "]":
            token, position = lookahead
        while token != "]":
            start = self._find(TOKEN, position + 1)[1]
            scan = self._value_at(start)
            item = self._text(start, scan.end) if scan.valid else None
            token, position = self._find(TOKEN, scan.end)
            if item is None or token not in (",", "]"):
                yield None
                return
            yield item
        if self._find(TOKEN, position + 1)[0]:
            yield None

    def _salvaged(self) -> Iterator[str | None]:
        """Yield every valid object in file order, and None for each malformed item."""
        position = self.start
        error_end = 0
        in_recovery = False
        unclosed_offsets = set()
        while (found := self._find(_SEPARATORS, position))[0]:
            token, start = found
            scan = (
                self._value_at(start)
                if token == "{" and start not in unclosed_offsets
                else Walk(False, start)
            )
            if scan.valid:
                yield self._text(start, scan.end)
                # An array element is followed by a comma; an object nested in a malformed item usually is not.
                position = scan.end
                in_recovery = error_end > 0 and self._find(TOKEN, scan.end)[0] != ","
                continue
            is_item_start = token == "{" and self._find(TOKEN, start + 1)[1] < scan.end
            if (
                start >= error_end
                and (is_item_start or not in_recovery)
                or start in unclosed_offsets
            ):
                yield None
            # Objects still unclosed when this scan failed would fail at the same offset, so skip rescanning them.
            unclosed_offsets.update(scan.unclosed)
            error_end = max(error_end, scan.end)
            in_recovery = True
            position = self._find(_UP_TO_A_BRACE, start + 1)[1]

    def _value_at(self, start: int) -> Walk:
        """Scan the value within the current window, falling back to streaming tokens from the file."""
        end = self.scanner.quick_end(self.window, start - self.window_start)
        if end and self.window[end - 1] in '}]"':
            return Walk(True, self.window_start + end)
        return self.scanner.walk(self._tokens(start))

    def _tokens(self, position: int) -> Iterator[tuple[str, int]]:
        while True:
            token, start = self._find(TOKEN, position)
            yield token, start
            position = start + len(token)

    def _find(self, pattern: re.Pattern, position: int) -> tuple[str, int]:
        """Return the capture group's text and offset, refilling the window until the match is complete."""
        read_size = WINDOW_BYTES
        while True:
            if 0 <= position - self.window_start <= len(self.window):
                match = pattern.match(self.window, position - self.window_start)
                if (
                    match.end() < len(self.window)
                    or self.window_start + len(self.window) >= self.size
                ):
                    return match[1], self.window_start + match.start(1)
            self.file.seek(position)
            self.window, self.window_start = (
                self.file.read(read_size).decode("latin-1"),
                position,
            )
            read_size *= 2

    def _text(self, start: int, end: int) -> str:
        self.file.seek(start)
        return self.file.read(end - start).decode(errors="replace")
