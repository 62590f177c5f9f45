"""Read and write ``.warc.zst`` web archives, validating records on read and deduplicating payloads on write."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewsift.llm.batches import Batches, split_batches
from reviewsift.llm.groups import salted_left_join, with_group_totals
from reviewsift.llm.warc_format import (
    DICTIONARY_MAGIC,
    format_record,
    read_entries,
    skippable_frame,
)
from reviewsift.sources import storage
from reviewsift.sources.files import MAX_INLINE_BYTES, open_file, read_whole_files

SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY_SCHEMA = "archive string, offset bigint, headers map<string, string>, payload binary, error string"

# Records are processed in batches of about this many uncompressed bytes.
RUN_BYTES = 1 << 20
DICTIONARY_BYTES = 1 << 15


def read_archives(
    spark: SparkSession, location: str, *, stream_above: int = MAX_INLINE_BYTES
) -> DataFrame:
    """Read and validate every record of the ``.warc.zst`` files at a location, one task per file.

    Returns ``archive``, ``offset``, ``record_type``, ``record_id``, ``url``, ``page_id``, ``refers_to_id``,
    ``payload_bytes``, ``payload_digest`` (SHA-256), ``headers``, ``payload`` and ``error``. A frame with an
    invalid checksum, header, length or digest produces a row with only ``archive``, ``offset`` and ``error``,
    and subsequent records are still read. An empty file or directory produces no rows.

    Files larger than ``stream_above`` bytes are streamed through Arrow's file systems instead of being
    loaded by Spark, so memory is bounded for any file size. Both paths use the same decoder.
    """
    files = read_whole_files(
        spark,
        location,
        stream_above,
        pathGlobFilter=f"*{SUFFIX}",
        recursiveFileLookup=True,
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(ENTRY_SCHEMA))

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            for path, content in zip(
                batch["file_name"].to_pylist(), batch["file_bytes"]
            ):
                with open_file(path, content) as file:
                    sized_entries = (
                        (entry, 1024 + len(entry.payload or b""))
                        for entry in read_entries(file)
                    )
                    for chunk in _batch_by_size(sized_entries):
                        yield pa.RecordBatch.from_pylist(
                            [{"archive": path, **vars(e)} for e in chunk], arrow_schema
                        )

    headers = col("headers")
    entries = files.mapInArrow(decode, ENTRY_SCHEMA)
    return entries.select(
        "archive",
        "offset",
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-target-uri"].alias("url"),
        headers["page-id"].try_cast("bigint").alias("page_id"),
        headers["warc-refers-to"].alias("refers_to_id"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "headers",
        "payload",
        "error",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its response, and add that response's page id as ``refers_to``.

    ``records`` is scanned three times, so persist it first; omit ``payload`` if only lengths and digests
    are needed. A revisit whose response is missing from ``records`` gets nulls.
    """
    payload_columns = [
        name
        for name in ("payload_bytes", "payload_digest", "payload")
        if name in records.columns
    ]
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = (
        records.where(col("record_type") == "response")
        .select(
            col("record_id").alias("refers_to_id"),
            col("page_id").alias("refers_to"),
            *payload_columns,
        )
        .dropDuplicates(["refers_to_id"])
    )
    revisits = salted_left_join(
        records.where(is_revisit).drop(*payload_columns),
        responses,
        "refers_to_id",
        "record_id",
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def write_archives(
    pages: DataFrame,
    location: str,
    *,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 128 << 20,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    becomes a response record and the others become revisit records. Each file holds about
    ``archive_bytes`` before compression and has its own dictionary, trained on its first records.

    Null HTML is written as an empty payload and a null URL as ``about:blank``; spaces and control
    characters in a URL are percent-encoded. A page without an id is always a response. Duplicate rows
    produce duplicate records. Other columns are ignored, and empty input produces an empty archive.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    chunks_per_file = max(1, archive_bytes // RUN_BYTES)

    def encode(batches: Batches) -> Batches:
        records = (
            _build_record(page, date)
            for batch in split_batches(batches)
            for page in batch.to_pylist()
        )
        for chunk_index, chunk in enumerate(
            _batch_by_size((record, len(record)) for record in records)
        ):
            dictionary_frame = b""
            if chunk_index % chunks_per_file == 0:
                compressor, dictionary_frame = _build_compressor(chunk)
            # The text writer appends a newline to each row, which completes the trailing skippable frame.
            frames = [
                dictionary_frame,
                *map(compressor.compress, chunk),
                skippable_frame(b"\n")[:-1],
            ]
            yield pa.record_batch({"value": pa.array([b"".join(frames)], pa.binary())})

    # Spark's built-in writer commits each file exactly once on any file system, even when tasks are retried.
    encoded_df = _with_originals(pages, min_revisit_bytes).mapInArrow(
        encode, "value binary"
    )
    writer = encoded_df.select(col("value").cast("string")).write.option(
        "maxRecordsPerFile", chunks_per_file
    )
    writer.text(location, compression="none")
    _rename_part_files(pages.sparkSession, location)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with a ``digest`` and either their ``payload`` or, for duplicates, the ``original`` page's id."""
    payload = coalesce("html", lit("")).cast("binary")
    rows = pages.select(
        "page_id", make_valid_utf8("url").alias("url"), payload.alias("payload")
    )
    grouped = with_group_totals(
        rows.withColumn("digest", sha2("payload", 256)), "digest", "page_id"
    )
    size = octet_length("payload")
    original_id = when(
        (size >= min_revisit_bytes) & (col("first_id") < col("page_id")),
        col("first_id"),
    )
    stored_payload = when(original_id.isNull(), col("payload"))
    return grouped.select(
        "page_id",
        "url",
        "digest",
        original_id.alias("original"),
        size.alias("size"),
        stored_payload.alias("payload"),
    )


def _build_record(page: dict[str, Any], date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        """Derive a deterministic id from the page id and digest, so a revisit can compute its response's id."""
        name = f"{page_id}:{page['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"

    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    headers = {
        "WARC-Type": "response" if page["original"] is None else "revisit",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = page["page_id"]
    if page["original"] is not None:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["original"]),
        }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    return format_record(headers, http_head.encode() + (page["payload"] or b""))


def _build_compressor(samples: list[bytes]) -> tuple[zstandard.ZstdCompressor, bytes]:
    """Return a compressor and its dictionary frame. No dictionary is used if there are too few samples to train one."""
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=512, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressor(write_checksum=True), b""
    frame = skippable_frame(zstandard.compress(dictionary.as_bytes()), DICTIONARY_MAGIC)
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True), frame


def _batch_by_size(sized_items: Iterable[tuple[Any, int]]) -> Iterator[list]:
    batch, batch_bytes = [], 0
    for item, size in sized_items:
        batch.append(item)
        batch_bytes += size
        if batch_bytes >= RUN_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _rename_part_files(spark: SparkSession, location: str) -> None:
    """Rename the newly written part files from ``.txt`` to ``.warc.zst``."""
    file_system, directory = storage.locate(spark, location)
    for status in file_system.listStatus(directory):
        if (name := status.getPath().getName()).endswith(".txt"):
            storage.rename(
                spark,
                f"{location}/{name}",
                f"{location}/{name.removesuffix('.txt')}{SUFFIX}",
            )
