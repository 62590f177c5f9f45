"""Labelled feature vectors, partitioned and checkpointed for iterative training."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reviewsift.functions.labels import CLASSES, map_label, encode_label
from reviewsift.operators.sampling import ticket
from reviewsift.session import ensure_checkpoint_dir

# Below these sizes, the per-iteration overhead of an extra task outweighs the added parallelism.
MIN_ROWS_PER_TASK = 1_000
LIGHT_ROWS_PER_TASK = 6_000
# Tree learners store every row as one integer per feature.
TREE_ROW_BYTES = 4_200
BIN_BYTES = 4
ROW_OVERHEAD_BYTES = 156
MAX_ROWS_PER_TASK = 100_000
# Every MLlib fit caches its own copy of the training data, so concurrent fits share a cache budget:
# this fraction of executor storage memory, but no less than the minimum.
CACHE_FRACTION = 0.6
MIN_CACHE_BUDGET_BYTES = 300_000 * TREE_ROW_BYTES
MAX_CONCURRENT_FITS = 10


def cache_allowance(spark: SparkSession) -> int:
    """Return the cache budget in bytes shared by concurrent fits on the current executors."""
    executors = spark._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = sorted(
        executor.totalOnHeapStorageMemory() for executor in executors
    )
    # On a cluster, one entry is the driver, which caches no rows. Excluding the largest entry is conservative.
    return max(
        MIN_CACHE_BUDGET_BYTES,
        int(CACHE_FRACTION * sum(storage_bytes[:-1] or storage_bytes)),
    )


def get_fit_parallelism(
    num_rows: int, budget: int = MIN_CACHE_BUDGET_BYTES, row_bytes: int = TREE_ROW_BYTES
) -> int:
    """Return how many fits to run concurrently. A single fit leaves cores idle between its many short jobs."""
    return max(1, min(MAX_CONCURRENT_FITS, budget // (num_rows * row_bytes)))


def repartition_and_checkpoint(
    df: DataFrame,
    num_rows: int,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
    min_rows_per_task: int = MIN_ROWS_PER_TASK,
) -> DataFrame:
    """Checkpoint about ``num_rows`` rows in balanced, shuffled partitions determined only by ``review_id``.

    Estimators sample by row position, so this makes fits reproducible on any machine or cluster, even after executor
    loss. Partition size and count grow together, with sizes from ``min_rows_per_task`` to ``max_rows_per_task``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    num_partitions = max(
        1,
        math.isqrt(num_rows // min_rows_per_task),
        math.ceil(num_rows / max_rows_per_task),
    )
    return (
        df.repartition(num_partitions, "review_id")
        .sortWithinPartitions(ticket("layout"))
        .checkpoint()
    )


@dataclass(frozen=True)
class Examples:
    """A dataset with the columns ``review_id``, ``label``, ``y``, ``held_back`` and ``features``.

    Rows flagged ``held_back`` form the validation set, used only for early stopping. The ``held_back`` field is
    the validation row count, and ``sizes`` holds the training row count per class.
    """

    rows: DataFrame
    width: int
    sizes: Counter[str]
    held_back: int

    @classmethod
    def of(
        cls,
        features_df: DataFrame,
        is_validation: Column | None = None,
        max_rows_per_task: int = MAX_ROWS_PER_TASK,
    ) -> Examples:
        """Build a dataset from vectorised, labelled reviews. The training rows must include both classes."""
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(CLASSES)}}
        df = features_df.select(
            "review_id",
            "label",
            encode_label().cast("double").alias("y", metadata=label_metadata),
            (lit(False) if is_validation is None else is_validation).alias("held_back"),
            "features",
        )
        counts = df.groupBy("label", "held_back").count().collect()
        class_counts = Counter(
            {
                label: count
                for label, in_validation, count in counts
                if not in_validation
            }
        )
        if set(class_counts) != set(CLASSES):
            raise ValueError(
                f"Training needs reviews of both classes, but has {dict(class_counts)}"
            )
        num_features = df.schema["features"].metadata["ml_attr"]["num_attrs"]
        total = sum(row["count"] for row in counts)
        return cls(
            repartition_and_checkpoint(df, total, max_rows_per_task),
            num_features,
            class_counts,
            total - class_counts.total(),
        )

    @property
    def fitted(self) -> DataFrame:
        """The training rows, excluding the validation set."""
        return self.rows.filter(~col("held_back"))

    @property
    def count(self) -> int:
        """The number of training rows."""
        return self.sizes.total()

    @property
    def binned_row_bytes(self) -> int:
        """The approximate number of bytes that a tree learner caches per row."""
        return BIN_BYTES * self.width + ROW_OVERHEAD_BYTES

    def for_light_passes(self) -> Examples:
        """Coalesce small partitions for estimators that run many iterations with little work per row."""
        return replace(
            self, rows=self.rows.coalesce(math.ceil(self.count / LIGHT_ROWS_PER_TASK))
        )

    def balanced_weights(self) -> dict[str, float]:
        """Return class weights that give both classes equal total weight and sum to the row count over all rows."""
        return {
            label: self.count / (len(CLASSES) * class_count)
            for label, class_count in self.sizes.items()
        }

    def balanced(self) -> DataFrame:
        """Return the training rows with a class-balanced ``weight`` column."""
        return self.fitted.withColumn("weight", map_label(self.balanced_weights()))
