"""Byte-level BPE encoding and decoding with a SentencePiece model built from token ranks.

SentencePiece works on characters and always merges the highest-scoring adjacent pair, leftmost first.
Mapping each byte to a unique character and scoring each token by its negated rank makes this equivalent
to byte-level BPE, provided normalisation and all whitespace handling are disabled.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reviewsift.llm.batches import map_column_in_arrow, to_valid_utf8
from reviewsift.llm.pre_tokens import SPLIT_PATTERN, Splitter, make_splitter

# Map byte b to U+0100 + b, a range of letters with no special meaning in SentencePiece.
TO_PIECE = {byte: 0x100 + byte for byte in range(256)}
FROM_PIECE = {code_point: byte for byte, code_point in TO_PIECE.items()}

# Approximate size limit of each task's pre-token cache, and the Python overhead counted per entry.
CACHE_BYTES, ENTRY_BYTES = 64 << 20, 128


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer holding a serialised SentencePiece model, each piece's token id and a pre-tokenizer.

    Each transform replaces one column and passes the others through unless an output has the same name.
    Transforms are row-wise with no shuffle, so null ids, duplicates and empty input need no special handling.
    """

    model: bytes
    token_ids: np.ndarray
    split: Splitter

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Build the model from each token's rank, which is also its id. All 256 bytes must be tokens."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        return cls(
            serialise_model(ranks),
            np.array(sorted(ranks.values()), np.int32),
            make_splitter(pattern),
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a local ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Replace text with ``token_ids``, without truncation or special tokens. Null and empty text give ``[]``."""

        def make_transform():
            codec = _Codec(self)
            return lambda texts: [codec.encode(texts)]

        return map_column_in_arrow(
            docs,
            to_valid_utf8(text_column),
            text_column,
            make_transform,
            "token_ids array<int>",
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Replace ``token_ids`` with the ``decoded`` bytes, or null if the array is null or has an unknown id."""

        def make_transform():
            codec = _Codec(self)
            return lambda ids: [codec.decode(ids)]

        return map_column_in_arrow(
            encoded_df, col("token_ids"), "token_ids", make_transform, "decoded binary"
        )

    def round_trip(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Encode and decode in a single pass, replacing text with ``token_ids`` and the ``decoded`` bytes."""

        def make_transform():
            codec = _Codec(self)
            return lambda texts: [ids := codec.encode(texts), codec.decode(ids)]

        return map_column_in_arrow(
            docs,
            to_valid_utf8(text_column),
            text_column,
            make_transform,
            "token_ids array<int>, decoded binary",
        )


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a SentencePiece ``ModelProto`` with tokens in rank order, then the required unknown piece."""
    # Integer literals are field numbers and enum values from sentencepiece_model.proto.
    pieces = [
        _encode_field(
            1,
            _encode_field(1, _to_piece(token).encode())
            + _encode_field(2, -float(rank)),
        )
        for token, rank in sorted(ranks.items(), key=lambda entry: entry[1])
    ]
    unknown_piece = _encode_field(1, _encode_field(1, b"<unk>") + _encode_field(3, 2))
    trainer_spec = _encode_field(
        2,
        _encode_field(3, 2)
        + _encode_field(4, len(pieces) + 1)
        + _encode_field(40, len(pieces)),
    )
    no_dummy_prefix = _encode_field(3, 0)
    keep_spaces = _encode_field(4, 0)
    no_escaping = _encode_field(5, 0)
    normalizer_spec = _encode_field(
        3, _encode_field(1, b"identity") + no_dummy_prefix + keep_spaces + no_escaping
    )
    return b"".join([*pieces, unknown_piece, trainer_spec, normalizer_spec])


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(TO_PIECE)


class _Codec:
    """Per-task model instance with a cache of recently encoded pre-tokens."""

    def __init__(self, tokenizer: Tokenizer):
        self.processor = sentencepiece.SentencePieceProcessor(
            model_proto=tokenizer.model
        )
        self.token_ids = tokenizer.token_ids
        self.split = tokenizer.split
        pieces = self.processor.id_to_piece(list(range(len(self.token_ids))))
        self.places = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        self.tokens = pa.array(
            [piece.translate(FROM_PIECE).encode("latin-1") for piece in pieces]
        )
        self.cache: dict[bytes, bytes] = {}
        self.cached_bytes = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts to token ids, using dictionary encoding so only distinct pre-tokens become Python objects."""
        pre_tokens = self.split(texts.to_pylist())
        dict_encoded = pre_tokens.values.dictionary_encode()
        packed_ids = self.merge(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        offsets = np.cumsum([0, *map(len, packed_ids)]) // 4
        id_lookup = pa.ListArray.from_arrays(
            offsets, self.token_ids[np.frombuffer(b"".join(packed_ids), np.int32)]
        )
        ids = id_lookup.take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(pre_tokens.offsets), ids.values
        )

    def merge(self, pre_tokens: list[bytes]) -> list[bytes]:
        """Apply BPE merges and return each pre-token's piece ids, packed as 32-bit integers."""
        if self.cached_bytes > CACHE_BYTES:
            self.cache, self.cached_bytes = {}, 0
        cache_misses = [
            pre_token for pre_token in pre_tokens if pre_token not in self.cache
        ]
        pieces = list(map(_to_piece, cache_misses))
        for pre_token, piece, merged_ids in zip(
            cache_misses, pieces, self.processor.encode(pieces, num_threads=1)
        ):
            # A pre-token in the vocabulary encodes to a single token, even if merges would not produce it.
            piece_ids = [self.places[piece]] if piece in self.places else merged_ids
            self.cache[pre_token] = struct.pack(f"{len(piece_ids)}i", *piece_ids)
            self.cached_bytes += ENTRY_BYTES + len(pre_token) + 4 * len(piece_ids)
        return list(map(self.cache.__getitem__, pre_tokens))

    def decode(self, ids: pa.Array) -> pa.Array:
        tokens = self.tokens.take(pc.index_in(ids.flatten(), pa.array(self.token_ids)))
        offsets = np.cumsum([0, *ids.value_lengths().fill_null(0).to_numpy()])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )
