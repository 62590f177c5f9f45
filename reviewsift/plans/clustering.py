"""Clustering jobs for unlabelled reviews. Results are empty with fewer than three distinct valid reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reviewsift.frames import filter_without_pushdown, scratch, store
from reviewsift.models.clustering import (
    DISTANCE_COLUMNS,
    VOTER_COLUMNS,
    Clustering,
    PseudoLabeller,
)
from reviewsift.operators.style import CLUSTER_FEATURES
from reviewsift.plans.datasets import materialize_prepared_reviews
from reviewsift.sources.csv_files import write_reports


def cluster(
    reviews: DataFrame, stop_words: Sequence[str], output_dir: str
) -> DataFrame:
    """Return each valid review's cluster, distances, confidence and style features.

    Writes the result to ``assignments``, and the centroids with their vocabulary and scaling to ``model``.
    """
    columns = (
        "review_id",
        "cluster",
        *DISTANCE_COLUMNS,
        "confidence",
        *CLUSTER_FEATURES,
    )
    with scratch(reviews.sparkSession) as materialize_temp:
        prepared = materialize_prepared_reviews(reviews, stop_words, materialize_temp)
        clustering = Clustering.fit(prepared, stop_words)
        if clustering is None:
            return _empty_result(prepared, columns)
        clustering.clusters.save(reviews.sparkSession, f"{output_dir}/model")
        return store(clustering.members.select(*columns), f"{output_dir}/assignments")


def pseudo_label(
    reviews: DataFrame, stop_words: Sequence[str], output_dir: str
) -> DataFrame:
    """Pseudo-label each valid review by its cluster, using a three-model vote for the mixed cluster.

    Writes the result to ``labels``, its counts to ``sizes``, and the centroids and voting models to ``model``.
    """
    columns = (
        "review_id",
        "clean_text",
        "cluster",
        "confidence",
        *VOTER_COLUMNS,
        "label",
    )
    with scratch(reviews.sparkSession) as materialize_temp:
        prepared = materialize_prepared_reviews(reviews, stop_words, materialize_temp)
        labeller = PseudoLabeller.fit(prepared, stop_words)
        if labeller is None:
            return _empty_result(prepared, columns)
        labeller.save(reviews.sparkSession, f"{output_dir}/model")
        pseudo_labelled = filter_without_pushdown(
            labeller.label(prepared), col("label").isNotNull()
        )
        labels = store(pseudo_labelled.select(*columns), f"{output_dir}/labels")
    write_reports(output_dir, {"sizes": labels.groupBy("cluster", "label").count()})
    return labels


def _empty_result(prepared: DataFrame, columns: Sequence[str]) -> DataFrame:
    missing_columns = {
        name: lit(None).cast("double")
        for name in columns
        if name not in prepared.columns
    }
    return (
        prepared.limit(0)
        .withColumns(missing_columns | {"cluster": lit(None).cast("int")})
        .select(*columns)
    )
