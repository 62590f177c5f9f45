"""Word and phrase lists used to compute text signals."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class WordLists:
    """Lowercase word lists. Operators take an instance, so any list can be overridden."""

    # Connectives that mark a sentence as complex.
    connectives: tuple[str, ...] = (
        "although",
        "however",
        "nevertheless",
        "therefore",
        "thus",
        "moreover",
    )
    # Superlatives.
    extreme_words: tuple[str, ...] = (
        "amazing",
        "awesome",
        "worst",
        "terrible",
        "best",
        "perfect",
        "horrible",
    )
    # Stock phrases that are suspicious when several occur together.
    formulaic_phrases: tuple[str, ...] = (
        "highly recommend",
        "great product",
        "excellent quality",
        "very happy",
        "definitely recommend",
        "money well spent",
    )
    # Concrete product attributes.
    detail_terms: tuple[str, ...] = (
        "use",
        "quality",
        "size",
        "color",
        "price",
        "material",
        "feature",
    )
    # Stock phrases that are suspicious when one of them is repeated.
    repeated_phrases: tuple[str, ...] = (
        "very good",
        "great product",
        "highly recommend",
        "excellent quality",
    )
    # Filler typical of generated reviews.
    generic_expressions: tuple[str, ...] = (
        "the only reason",
        "we have had",
        "very pretty",
        "the materials are good",
        "the quality is good",
    )
    # Positive and negative terms; a review with both has mixed sentiment.
    positive_words: tuple[str, ...] = ("great", "good", "excellent", "amazing", "love")
    negative_words: tuple[str, ...] = ("bad", "poor", "terrible", "hate", "awful")
    # Qualifiers typical of human-written text.
    natural_markers: tuple[str, ...] = (
        "however",
        "nevertheless",
        "although",
        "specifically",
        "particularly",
        "especially",
        "honestly",
        "truthfully",
        "frankly",
    )
    # Strong sentiment terms, which human reviewers tend to follow with "but".
    strong_feelings: tuple[str, ...] = ("love", "hate", "amazing", "terrible")
    # First-person pronouns and contractions.
    personal_wording: tuple[str, ...] = (
        " i ",
        " my ",
        " me ",
        "can't",
        "don't",
        "isn't",
        "wasn't",
    )


ENGLISH = WordLists()
