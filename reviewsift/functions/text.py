"""Unicode-aware text cleaning, tokenisation and counting."""

from __future__ import annotations

import operator
import sys
import unicodedata
from collections.abc import Iterable
from functools import cache, reduce
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    length,
    lit,
    lower,
    octet_length,
    reflect,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

# Regex character class contents, without brackets. Java's built-in \w and \s match ASCII only.
WORD_CHARACTERS = r"\p{L}\p{N}_"
UNICODE_SPACE = r"\p{IsWhite_Space}"
# Text analysis also treats the four ASCII information separators as whitespace.
SPACE = UNICODE_SPACE + r"\x1c-\x1f"

WORD = f"[{WORD_CHARACTERS}]"
PUNCTUATION = ".,!?"
LINK = rf"(?:http|www[^\n])[^{SPACE}]+"
MENTION = f"@{WORD}+"


def clean(text: Column) -> Column:
    """Lowercase the text, remove URLs and mentions, and collapse disallowed characters to single spaces."""
    allowed_chars = WORD_CHARACTERS + PUNCTUATION
    stripped_text = regexp_replace(regexp_replace(lower(text), LINK, ""), MENTION, "")
    # Single spaces need no change, and skipping them saves one replacement per word.
    return trim(
        regexp_replace(
            stripped_text, f"[^{allowed_chars}](?:[^{allowed_chars}]+|(?<! ))", " "
        )
    )


def has_content(text: Column, whitespace: str = UNICODE_SPACE) -> Column:
    """Return whether the text contains a non-whitespace character; false for null."""
    return text.isNotNull() & text.rlike(f"[^{whitespace}]")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_extract(text, f"(?s)[^{UNICODE_SPACE}](?:.*[^{UNICODE_SPACE}])?", 0)


def find_all(text: Column, pattern: str) -> Column:
    """Return all matches of the pattern, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def split_raw_words(text: Column, whitespace: str = SPACE) -> Column:
    """Split on whitespace, preserving case and punctuation."""
    return find_all(text, f"[^{whitespace}]+")


def split_clean_words(text: Column) -> Column:
    """Split cleaned text into words, assuming ASCII spaces are its only whitespace."""
    return array_remove(split(text, " "), "")


def tokens(text: Column, min_length: int = 1) -> Column:
    """Extract runs of letters, numbers and underscores that are at least ``min_length`` characters long."""
    return find_all(text, f"{WORD}{{{min_length},}}")


def is_ascii(text: Column) -> Column:
    """Return whether the text contains only single-byte characters."""
    return length(text) == octet_length(text)


def fold_accents(text: Column) -> Column:
    """Normalise to NFKD and remove combining characters, using the ICU library bundled with Spark."""
    normalizer = lit("com.ibm.icu.text.Normalizer")
    decomposed = reflect(normalizer, lit("decompose"), text, lit(True))
    folded = regexp_replace(decomposed, _combining_character_pattern(), "")
    return when(~is_ascii(text), folded).otherwise(text)


@cache
def _combining_character_pattern() -> str:
    """Build a regex for characters with a non-zero combining class, a property Java regexes don't support."""
    code_points = [
        code for code in range(sys.maxunicode + 1) if unicodedata.combining(chr(code))
    ]
    runs = (
        list(run)
        for _, run in groupby(enumerate(code_points), lambda item: item[1] - item[0])
    )
    ranges = "".join(rf"\x{{{run[0][1]:x}}}-\x{{{run[-1][1]:x}}}" for run in runs)
    return rf"(?=\p{{M}})[{ranges}]"


def count_occurrences(text: Column, phrase: str) -> Column:
    """Count non-overlapping occurrences of the phrase."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(phrase)))
    return (removed_bytes / len(phrase.encode())).cast("long")


def uppercase_count(text: Column) -> Column:
    """Count Unicode uppercase characters."""
    return regexp_count(text, lit(r"\p{IsUppercase}"))


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Return whether the text contains any of the phrases as a substring."""
    return reduce(
        operator.or_, (text.contains(phrase) for phrase in phrases), lit(False)
    )


def count_matching_phrases(text: Column, phrases: Iterable[str]) -> Column:
    """Count the phrases that occur as substrings, counting each at most once."""
    return sum((text.contains(phrase).cast("int") for phrase in phrases), lit(0))
