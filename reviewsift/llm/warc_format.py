"""Binary format of a Zstandard WARC file, following the IIPC's "Zstandard Compression for WARC Files".

A file may start with a skippable frame containing a dictionary. After that, each record is one frame.
Other skippable frames may appear between records and are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import BinaryIO

import zstandard

# Magic numbers for a compressed frame, the sixteen skippable frame types, and the type used for dictionaries.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D

VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
HEADERS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
DIGESTS = ("md5", "sha1", "sha256", "sha512")
BLANK_LINE = b"\r\n\r\n"
CHUNK_BYTES = 1 << 14


class InvalidRecord(ValueError):
    """Raised when a frame does not contain exactly one well-formed record."""


@dataclass(frozen=True)
class Entry:
    """The result of reading at one file offset: a parsed record or an error message."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def skippable_frame(content: bytes, magic: int = SKIPPABLE_MAGIC) -> bytes:
    """Wrap ``content`` in a skippable frame, which decompressors ignore."""
    return struct.pack("<II", magic, len(content)) + content


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize headers and a content block as one uncompressed WARC record."""
    lines = [VERSIONS[-1], *(f"{name}: {value}" for name, value in headers.items())]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
        + BLANK_LINE
        + block
        + BLANK_LINE
    )


def read_entries(file: BinaryIO) -> Iterator[Entry]:
    """Stream the records of a seekable file. After a corrupt frame, reading resumes at the next one."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    file_size = file.seek(0, 2)
    while offset < file_size:
        file.seek(offset)
        magic, length = struct.unpack("<II", file.read(8).ljust(8, b"\0"))
        frame_end = None
        try:
            if magic & ~0xF == SKIPPABLE_MAGIC:
                if offset + 8 + length > file_size:
                    raise InvalidRecord("a skippable frame is cut short")
                frame_end = offset + 8 + length
                if magic == DICTIONARY_MAGIC:
                    decompressor = _build_decompressor(file.read(length))
            else:
                content, frame_end = _read_frame(file, offset, decompressor)
                yield Entry(offset, *parse_record(content))
        except (InvalidRecord, zstandard.ZstdError) as error:
            yield Entry(offset, error=str(error))
        offset = frame_end or _find_next_frame(file, offset + 1, file_size)


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a record and return its headers, with lowercased names, and its payload."""
    head, _, body = content.partition(BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in VERSIONS:
        raise InvalidRecord("the WARC version line is missing")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise InvalidRecord("a header line has no colon")
        headers[name.lower()] = value.strip(" \t")
    for name in (
        *MANDATORY_HEADERS,
        *HEADERS_BY_TYPE.get(headers.get("warc-type"), ()),
    ):
        if name not in headers:
            raise InvalidRecord(f"the header {name} is missing")
    try:
        datetime.fromisoformat(headers["warc-date"])
        length = int(headers["content-length"])
    except ValueError:
        raise InvalidRecord("warc-date or content-length is malformed") from None
    if len(body) != length + len(BLANK_LINE) or not body.endswith(BLANK_LINE):
        raise InvalidRecord("content-length does not match the block")

    block = body[:length]
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    _validate_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _validate_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _validate_digest(
    headers: Mapping[str, str], header_name: str, content: bytes
) -> None:
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in DIGESTS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise InvalidRecord(f"{header_name} does not match")


def _build_decompressor(dictionary_bytes: bytes) -> zstandard.ZstdDecompressor:
    """Build a decompressor from a dictionary, which may itself be compressed."""
    if dictionary_bytes.startswith(struct.pack("<I", FRAME_MAGIC)):
        dictionary_bytes = (
            zstandard.ZstdDecompressor().decompressobj().decompress(dictionary_bytes)
        )
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary_bytes)
    )


def _read_frame(
    file: BinaryIO, offset: int, decompressor: zstandard.ZstdDecompressor
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    file.seek(offset)
    decoder = decompressor.decompressobj()
    decoded_chunks = []
    while not decoder.eof:
        if not (chunk := file.read(CHUNK_BYTES)):
            raise InvalidRecord("the frame is cut short")
        decoded_chunks.append(decoder.decompress(chunk))
    return b"".join(decoded_chunks), file.tell() - len(decoder.unused_data)


def _find_next_frame(file: BinaryIO, start: int, file_size: int) -> int:
    """Return the first offset from ``start`` at which a compressed frame may begin, or ``file_size`` if none."""
    magic = struct.pack("<I", FRAME_MAGIC)
    for offset in range(start, file_size, CHUNK_BYTES):
        file.seek(offset)
        if (position := file.read(CHUNK_BYTES + len(magic) - 1).find(magic)) >= 0:
            return offset + position
    return file_size
