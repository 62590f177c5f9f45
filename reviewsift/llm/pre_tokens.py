"""Split texts into pre-tokens, the spans within which byte pair encoding (BPE) merges are applied.

Regex engines disagree on which of the newest code points are letters or digits. This module uses the
``tokenizers`` engine, whose character classes match tiktoken's.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import tokenizers

# The GPT-2 style pre-tokenization regex, and the contraction suffixes it matches after an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

SIGN, LETTER, NUMBER, BLANK = range(4)
# All Unicode letters, numbers and whitespace are in the first four planes.
NUM_CLASSIFIED_CODE_POINTS = 4 << 16
SURROGATES = slice(0xD800, 0xE000)

Splitter = Callable[[list[str]], pa.ListArray]


def make_splitter(pattern: str = SPLIT_PATTERN) -> Splitter:
    """Return a function that splits each text into a list of ``pattern`` matches, as UTF-8 bytes."""
    if pattern == SPLIT_PATTERN:
        return partial(_split_by_class, _character_classes())
    return partial(_split_by_pattern, pattern)


def _make_matcher(pattern: str) -> Callable[[str], list[tuple[str, tuple[int, int]]]]:
    return tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(pattern), "removed", invert=True
    ).pre_tokenize_str


def _split_by_pattern(pattern: str, texts: list[str]) -> pa.ListArray:
    matcher = _make_matcher(pattern)
    return pa.array(
        [[match.encode() for match, _ in matcher(text)] for text in texts],
        pa.list_(pa.binary()),
    )


def _character_classes() -> np.ndarray:
    code_points = np.arange(NUM_CLASSIFIED_CODE_POINTS, dtype="<u4")
    code_points[SURROGATES] = 0
    characters = code_points.tobytes().decode("utf-32-le")
    classes = np.full(len(code_points), SIGN, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (BLANK, r"\s+"),
    ):
        for _, (start, end) in _make_matcher(pattern)(characters):
            classes[start:end] = char_class
    return classes


def _split_by_class(classes: np.ndarray, texts: list[str]) -> pa.ListArray:
    """Find all ``SPLIT_PATTERN`` matches. Boundaries depend only on nearby characters, so the search is vectorised."""
    # Pad the input to allow a two-character lookahead from every position.
    joined = "".join([*texts, "\0\0\0"])
    text_offsets = np.cumsum([0, *map(len, texts)])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    char_classes = classes.take(code_points, mode="clip")
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[text_offsets] = True

    # A run of one class includes its leading space. The last whitespace before a run is split from earlier whitespace.
    is_boundary = is_text_start.copy()
    is_boundary[1:] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_boundary[:-1] |= (
        (char_classes[:-1] == BLANK) & (char_classes[1:] != BLANK) & ~is_text_start[1:]
    )

    apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        match_idx = apostrophes
        for offset, letter in enumerate(suffix, 1):
            match_idx = match_idx[
                (code_points[match_idx + offset] == ord(letter))
                & ~is_text_start[match_idx + offset]
            ]
        is_boundary[match_idx + 1], is_boundary[match_idx + 1 + len(suffix)] = (
            False,
            True,
        )

    utf8 = np.frombuffer(joined.encode(), np.uint8)
    char_offsets = np.flatnonzero(is_boundary[: text_offsets[-1] + 1])
    byte_offsets = np.flatnonzero(utf8 & 0xC0 != 0x80)[char_offsets]
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(utf8)]
    matches = pa.Array.from_buffers(pa.large_binary(), len(char_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(
        np.searchsorted(char_offsets, text_offsets), matches
    )
