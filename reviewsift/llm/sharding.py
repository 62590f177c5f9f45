"""Sharding by proportional stratified interleaving, which preserves the source distribution in every shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    expr,
    floor,
    least,
    lit,
    row_number,
    struct,
    when,
)

from reviewsift.llm.batches import columns_except
from reviewsift.llm.groups import (
    get_shuffle_partitions,
    seeded_uniform,
    with_running_total,
)


def assign_shards(
    docs_df: DataFrame,
    num_shards: int,
    *,
    seed: int = 42,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a ``slot``, its consecutive index within that shard.

    Each source is shuffled using the seed and spaced evenly over [0, 1): the row with rank ``r`` out of
    ``n`` gets the fractional rank ``(r + phase) / n``. Sorting by fractional rank interleaves the sources, so any
    contiguous range has the corpus's source distribution. The sorted rows are split into shards whose row counts
    differ by at most one. The phase varies by source so that small sources do not cluster at the same rank.

    Null is treated as a separate source. Rows with duplicate or null ids get adjacent ranks and
    distinct slots. Document text is never inspected. If there are fewer rows than shards, the trailing shards are
    empty. Existing ``shard`` and ``slot`` columns are overwritten; other columns pass through.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    keyed_df = docs_df.select(
        col(id_column).alias("id"),
        col(source_column).alias("source"),
        struct(*columns_except(docs_df, ["shard", "slot"])).alias("row"),
    )
    ranked_df = with_running_total(
        keyed_df, "source", seeded_uniform(seed, "id"), lit(1), ties=["id"]
    )
    fractional_rank = (col("before") + seeded_uniform(seed, "source")) / col("total")
    ordered_df = _with_position(
        ranked_df.select("row", "source", fractional_rank.alias("fraction"))
    )

    # Distribute the remainder by assigning one extra row to each of the first shards.
    position = col("position")
    base_size = expr(f"n_rows div {num_shards}")
    remainder = col("n_rows") % num_shards
    shard = when(
        position < remainder * (base_size + 1),
        call_function("div", position, base_size + 1),
    ).otherwise(call_function("div", position - remainder, base_size))
    slot = position - shard * base_size - least(shard, remainder)
    return ordered_df.select(
        "row.*", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new path as Parquet, partitioned by shard.

    Rows are already in their final order, so reading a shard's files in filename order yields slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _with_position(df: DataFrame) -> DataFrame:
    """Add a global row index ordered by ``fraction``. Fractions are uniform, so equal-width bands avoid skew."""
    num_bands = get_shuffle_partitions(df)
    banded_df = df.withColumn(
        "band",
        least(floor(col("fraction") * num_bands), lit(num_bands - 1)).cast("int"),
    )
    # This single-partition window only holds the band counts: one row per shuffle partition.
    global_window = Window.partitionBy(col("band") < 0)
    offsets_df = (
        banded_df.groupBy("band")
        .count()
        .select(
            "band",
            (F.sum("count").over(global_window.orderBy("band")) - col("count")).alias(
                "offset"
            ),
            F.sum("count").over(global_window).alias("n_rows"),
        )
    )
    band_row_number = row_number().over(
        Window.partitionBy("band").orderBy("fraction", "source")
    )
    joined_df = banded_df.repartitionById(num_bands, "band").join(
        broadcast(offsets_df), "band"
    )
    return joined_df.withColumn("position", col("offset") + band_row_number - 1)
