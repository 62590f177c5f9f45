"""Oversample the minority class using random text augmentation.

The input is scanned several times, so it should be a materialized table of labelled, prepared reviews.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    get,
    least,
    left,
    length,
    lit,
    pmod,
    sequence,
    size,
    split,
    when,
    xxhash64,
)

from reviewsift.functions import arrays, text
from reviewsift.functions.labels import CLASSES
from reviewsift.operators import style
from reviewsift.operators.sampling import SEED, StratifiedSampler, number_rows, ticket

EDITS = ("plural", "shuffle", "delete")
# Word deletion is skipped for reviews shorter than this.
MIN_WORDS_TO_DELETE = 11
# Copies of a review are generated in batches of this size so they can be distributed across tasks.
COPIES_PER_RUN = 1_000


def oversample_minority(reviews: DataFrame, seed: int = SEED) -> DataFrame:
    """Sample minority reviews with replacement to balance the classes, and augment each sample.

    Returns only the augmented rows, with ``copy_no`` (1-based per review), the ``edit`` that was
    applied, and the augmented ``clean_text``.
    """
    class_counts = dict.fromkeys(CLASSES, 0) | dict(
        reviews.groupBy("label").count().collect()
    )
    minority = min(class_counts, key=class_counts.get)
    num_samples = (
        max(class_counts.values()) - class_counts[minority]
        if class_counts[minority]
        else 0
    )
    minority_df = reviews.filter(col("label") == minority)
    sampled_df = _sample_with_replacement(
        minority_df, max(class_counts[minority], 1), num_samples, seed
    )

    row_seed = ticket("edit", seed, ("review_id", "copy_no"))
    clean_text = col("clean_text")
    edit = get(lit(list(EDITS)), pmod(row_seed, lit(len(EDITS))).cast("int"))
    augmented_text = (
        when(edit == "plural", _toggle_plurals(clean_text, row_seed))
        .when(
            edit == "shuffle",
            array_join(arrays.seeded_shuffle(split(clean_text, r"\."), row_seed), "."),
        )
        .otherwise(
            coalesce(
                _delete_words(clean_text, row_seed, one_in=10, at_most=3), clean_text
            )
        )
    )
    return sampled_df.withColumns({"edit": edit, "clean_text": augmented_text})


def _sample_with_replacement(
    df: DataFrame, num_rows: int, num_samples: int, seed: int
) -> DataFrame:
    """Draw ``num_samples`` rows uniformly with replacement from a DataFrame of ``num_rows`` rows."""
    spark = df.sparkSession
    row_number = pmod(ticket("draw", seed, ("id",)), lit(num_rows)) + 1
    copy_counts = (
        spark.range(num_samples)
        .groupBy(row_number.alias("_number"))
        .agg(count("*").alias("_copies"))
    )
    batch_start = explode(sequence(lit(1), "_copies", lit(COPIES_PER_RUN)))
    numbered_df = number_rows(df, ticket("number", seed), num_rows, "_number")
    batches = numbered_df.join(copy_counts, "_number").withColumn("_first", batch_start)
    if num_samples > num_rows * COPIES_PER_RUN:
        batches = batches.repartition(
            max(spark.sparkContext.defaultParallelism, num_samples // 1_000_000)
        )
    batch_end = least("_copies", col("_first") + COPIES_PER_RUN - 1)
    sampled_df = batches.withColumn(
        "copy_no", explode(sequence("_first", batch_end).cast("array<int>"))
    )
    return sampled_df.drop("_number", "_copies", "_first")


def mark_light_augmentations(reviews: DataFrame, seed: int = SEED) -> DataFrame:
    """Flag up to half of the minority class as ``drawn`` and add ``augmented_text`` for those rows.

    Augmentation deletes at most two words. ``augmented_text`` is null for short reviews.
    """
    sampler = StratifiedSampler(reviews, ticket("light copy", seed))
    minority, majority = sorted(CLASSES, key=lambda label: sampler.sizes[label])
    num_samples = min(
        sampler.sizes[majority] - sampler.sizes[minority], sampler.sizes[minority] // 2
    )
    augmented_text = _delete_words(
        col("clean_text"), ticket("edit", seed), one_in=15, at_most=2
    )
    marked_df = reviews.withColumn(
        "drawn", sampler.among_first({minority: num_samples})
    )
    return marked_df.withColumn("augmented_text", when(col("drawn"), augmented_text))


def extract_light_augmentations(marked_df: DataFrame) -> DataFrame:
    """Return the augmentations from :func:`mark_light_augmentations` as separate rows."""
    updates = {
        "copy_no": lit(1),
        "edit": lit("delete"),
        "clean_text": col("augmented_text"),
    }
    return marked_df.filter(col("augmented_text").isNotNull()).withColumns(updates)


def append_augmented_rows(
    reviews: DataFrame, augmented_df: DataFrame, stop_words: Sequence[str]
) -> DataFrame:
    """Recompute style features for the augmented rows and union them with the source reviews."""
    source_df = reviews.withColumns({"copy_no": lit(0), "edit": lit("none")})
    return source_df.unionByName(
        style.add_style_features(augmented_df, stop_words).select(source_df.columns)
    )


def _toggle_plurals(clean_text: Column, row_seed: Column) -> Column:
    """Add or remove the trailing "s" of a randomly chosen word, three times."""

    def toggle_random_word(words: Column, step: Column) -> Column:
        position = pmod(xxhash64(row_seed, step), size(words)).cast("int")
        word = get(words, position)
        singular = left(word, length(word) - 1)
        plural = concat(word, lit("s"))
        toggled = array(when(word.endswith("s"), singular).otherwise(plural))
        trailing_words = F.slice(words, position + 2, size(words))
        return concat(F.slice(words, 1, position), toggled, trailing_words)

    words = split(clean_text, " ").cast("array<string>")
    return array_join(aggregate(lit([1, 2, 3]), words, toggle_random_word), " ")


def _delete_words(
    clean_text: Column, row_seed: Column, one_in: int, at_most: int
) -> Column:
    """Delete one random word per ``one_in`` words, up to ``at_most``; return null for short texts."""
    words = text.split_clean_words(clean_text)
    num_deletions = least(floor(size(words) / one_in), lit(at_most))
    remaining = arrays.drop_random_items(words, num_deletions, row_seed)
    return when(size(words) >= MIN_WORDS_TO_DELETE, array_join(remaining, " "))
