"""Bucket a numeric column into quantile ranges (bands) so ordered computations can run in parallel."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

MAX_BANDS = 10_000


def quantile_edges(
    df: DataFrame, col_names: Sequence[str], num_bands: int
) -> list[list[float]]:
    """Return each column's distinct edges for about ``num_bands`` bands, including its min and max."""
    num_bands = min(num_bands, MAX_BANDS)
    probabilities = [step / num_bands for step in range(num_bands + 1)]
    quantiles = df.approxQuantile(list(col_names), probabilities, 1 / (4 * num_bands))
    return [sorted(set(values)) for values in quantiles]


def with_band(
    df: DataFrame, col_name: str, edges: Iterable[float], band: str = "band"
) -> DataFrame:
    """Add a band index: the number of distinct edges at or below the value. Nulls stay null."""
    # Adding 0.0 normalizes -0.0, which would otherwise sort below 0.0.
    splits = [-math.inf, *sorted({edge + 0.0 for edge in edges}), math.inf]
    if len(splits) == 2:
        return df.withColumn(band, when(col(col_name).isNotNull(), 0))
    bucketizer = Bucketizer(splits=splits, inputCol="_value", outputCol="_bucket")
    bucketed_df = bucketizer.transform(df.withColumn("_value", col(col_name) + 0.0))
    return bucketed_df.withColumn(band, col("_bucket").cast("int")).drop(
        "_value", "_bucket"
    )
