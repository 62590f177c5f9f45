"""Mix potentially overlapping sources to meet target word counts."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    lit,
    regexp_count,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from reviewsift.frames import materialize, create_small_df
from reviewsift.llm.flow import Pattern, Source, min_cost_max_flow
from reviewsift.llm.groups import collect_bounded, seeded_uniform, with_running_total

WORD = r"[^ \t-\r]+"


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("bigint")


@dataclass(frozen=True)
class Corpus:
    """Documents, their materialized ``doc_id``, ``size`` and ``sources``, and word counts per membership pattern."""

    docs: DataFrame
    rows: DataFrame
    capacities: dict[Pattern, int]

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        *,
        source_column: str = "source",
        max_patterns: int = 100_000,
    ) -> Corpus:
        """Build a corpus by counting the words in each text. ``source_column`` holds a source or an array of them.

        A null source is treated as a separate source, while a null or empty array means no source. Other
        columns are ignored. Only one sum per pattern is collected; exceeding ``max_patterns`` is an error.
        """
        source = col(source_column)
        source_array = (
            source
            if isinstance(docs.schema[source_column].dataType, ArrayType)
            else array(source)
        )
        sources = array_sort(
            array_distinct(coalesce(source_array.cast("array<string>"), array()))
        )
        packed = docs.select(
            "doc_id", "text", sources.alias("sources"), struct("*").alias("row")
        )
        rows = materialize(
            packed.select("doc_id", word_count(col("text")).alias("size"), "sources")
        )
        pattern_totals = rows.groupBy(to_json("sources")).agg(F.sum("size"))
        patterns = sorted(
            collect_bounded(pattern_totals, max_patterns, "membership patterns")
        )
        return cls(
            packed,
            rows,
            {tuple(json.loads(pattern)): words for pattern, words in patterns},
        )

    @property
    def words(self) -> int:
        """Total word count, counting each document once."""
        return sum(self.capacities.values())

    @property
    def source_sizes(self) -> dict[Source, int]:
        """Word count per source, in code point order with null last. Shared documents count towards each source."""
        sizes = Counter()
        for pattern, words in self.capacities.items():
            sizes.update(dict.fromkeys(pattern, words))
        return {
            source: sizes[source]
            for source in sorted(sizes, key=lambda name: (name is None, name))
        }

    def select(
        self, targets: Mapping[Source, float], max_repeats: int, seed: int = 42
    ) -> DataFrame:
        """Add ``copies``, ``taken`` (words selected) and ``credited`` (the source of each copy) to every row.

        A min-cost flow determines how many words each pattern supplies to each source. The pattern's
        documents are put in seeded order, repeated for more epochs if needed, and split at the cumulative
        flows. Each copy is assigned by its midpoint, so documents are never split, copy counts within a
        pattern differ by at most one, and each boundary is off by at most half a document. If overlapping
        sources cannot all reach their targets, the targets are met as far as possible.

        Documents without words are never selected. Rows with duplicate or null ids are separate documents.
        The result is deterministic for a seed, regardless of partitioning. Empty input produces empty output.
        """
        flows = min_cost_max_flow(
            self.capacities,
            {name: round(words) for name, words in targets.items()},
            max_repeats,
        )
        cutoffs = create_small_df(
            self.rows.sparkSession,
            (
                (pattern, list(zip(flow, accumulate(flow.values()))))
                for pattern, flow in flows.items()
            ),
            "sources array<string>, cuts array<struct<source: string, end: bigint>>",
        )
        size = col("size")
        ordered = with_running_total(
            self.rows,
            "sources",
            seeded_uniform(seed, "doc_id"),
            size,
            ["doc_id", "size"],
        )

        def find_cutoff(epoch: Column) -> Column:
            midpoint = epoch * col("total") + col("before") + size / 2
            return get(
                F.filter(
                    "cuts", lambda cutoff: (size > 0) & (midpoint < cutoff["end"])
                ),
                0,
            )

        credited = array_compact(transform(lit(list(range(max_repeats))), find_cutoff))[
            "source"
        ]
        selection = ordered.join(broadcast(cutoffs), "sources").select(
            *self.rows.columns, credited.alias("credited")
        )
        return selection.withColumns(
            {"copies": F.size("credited"), "taken": F.size("credited") * size}
        )

    def mix(
        self, targets: Mapping[Source, float], max_repeats: int, seed: int = 42
    ) -> DataFrame:
        """Repeat each document by its copy count from :meth:`select`, without shuffling the texts.

        Within a pattern, documents with a random key up to a threshold get one extra copy, so tasks only need
        that threshold. Rows in a pattern that share an id therefore all get the larger of their counts.
        """
        random_key = seeded_uniform(seed, "doc_id")
        selection = self.select(targets, max_repeats, seed).filter(col("size") > 0)
        thresholds = selection.groupBy("sources").agg(
            F.max(struct("copies", random_key.alias("draw"))).alias("most"),
            F.min("copies").alias("fewest"),
        )
        copies = when(random_key <= col("most.draw"), col("most.copies")).otherwise(
            col("fewest")
        )
        nonblank_docs = self.docs.filter(col("text").rlike(WORD)).join(
            broadcast(materialize(thresholds)), "sources"
        )
        return nonblank_docs.withColumn(
            "copy", explode(array_repeat(lit(0), copies))
        ).select("row.*")
