"""Pseudo-label reviews with k-means, using a soft-voting ensemble to classify the middle cluster.

The three clusters are ordered by mean unique-word ratio. The cluster with the lowest ratio is
labelled generated and the one with the highest is labelled original.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrow_udf,
    avg,
    col,
    count,
    get,
    lit,
    when,
)

from reviewsift.frames import concurrently, filter_without_pushdown
from reviewsift.functions.labels import GENERATED, ORIGINAL, label_from_condition
from reviewsift.functions.numbers import safe_divide
from reviewsift.models.base import Classifier, fit_concurrently
from reviewsift.models.boosting import BoostedTrees
from reviewsift.models.examples import (
    LIGHT_ROWS_PER_TASK,
    Examples,
    cache_allowance,
    get_fit_parallelism,
    repartition_and_checkpoint,
)
from reviewsift.models.features import ClusterSpace
from reviewsift.models.forest import RandomForest
from reviewsift.models.linear import Logistic
from reviewsift.models.vectors import (
    ENTRY_COLUMNS,
    flatten_entries,
    from_ml_vector,
    to_lists,
)
from reviewsift.operators.sampling import SEED
from reviewsift.sources import storage

MIXED = "mixed"
ROLES = (GENERATED, MIXED, ORIGINAL)
DISTANCE_COLUMNS = tuple(f"distance_{cluster}" for cluster in range(len(ROLES)))
KMEANS_NUM_INITS = 10
# Approximate size of the sparse vector that k-means caches per review.
POINT_BYTES = 1_000
MIN_CONFIDENCE = 0.6

# Any two k-means clusters are linearly separable, so logistic regression needs strong regularisation to converge.
VOTERS = {
    Logistic: {"regParam": 0.05, "standardization": True, "tol": 1e-3},
    RandomForest: {"numTrees": 50, "minInstancesPerNode": 1, "subsamplingRate": 1.0},
    BoostedTrees: {
        "maxIter": 50,
        "maxDepth": 3,
        "stepSize": 0.1,
        "generated_weight": 1.0,
    },
}
VOTER_COLUMNS = tuple(f"p_{voter.name}" for voter in VOTERS)


def cluster_role() -> Column:
    """Map the ``cluster`` index to its role: generated, mixed or original."""
    return get(lit(list(ROLES)), "cluster")


@dataclass(frozen=True)
class Clusters:
    """Three cluster centroids and their feature space."""

    space: ClusterSpace
    centroids: np.ndarray

    def assign(self, reviews: DataFrame) -> DataFrame:
        """Vectorise reviews with style features, then add distances, nearest ``cluster`` and ``confidence``."""
        return self.locate(self.space.vectorise(reviews))

    def locate(self, features_df: DataFrame) -> DataFrame:
        """Like :meth:`assign`, but for reviews that are already vectorised."""
        distances = array(*DISTANCE_COLUMNS)
        assignment_columns = {
            "cluster": (array_position(distances, array_min(distances)) - 1).cast(
                "int"
            ),
            "confidence": 1
            - safe_divide(array_min(distances), sum(map(col, DISTANCE_COLUMNS))),
        }
        distance_columns = {
            name: col("_distances")[cluster]
            for cluster, name in enumerate(DISTANCE_COLUMNS)
        }
        distances_df = features_df.withColumn(
            "_distances", _centroid_distances(self.centroids)
        )
        return (
            distances_df.withColumns(distance_columns)
            .drop("_distances")
            .withColumns(assignment_columns)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the centroids with their vocabulary and scaling statistics."""
        self.space.save(spark, folder)
        storage.write_json(spark, f"{folder}/centroids.json", self.centroids.tolist())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Clusters:
        """Load saved clusters."""
        location = storage.require_artifact(
            spark, f"{folder}/centroids.json", "set of centroids"
        )
        return cls(
            ClusterSpace.load(spark, folder),
            np.array(storage.read_json(spark, location)),
        )


@dataclass(frozen=True)
class Clustering:
    """Fitted clusters and the cluster assignments of the training reviews."""

    clusters: Clusters
    members: DataFrame

    @classmethod
    def fit(cls, reviews: DataFrame, stop_words: Sequence[str]) -> Clustering | None:
        """Return the lowest-cost of several k-means runs, or ``None`` given fewer than three distinct reviews."""
        if reviews.isEmpty():
            return None
        space = ClusterSpace.fit(reviews, stop_words)
        features_df = space.vectorise(reviews).select(
            "review_id", *space.style_columns, "features"
        )
        train_df = repartition_and_checkpoint(
            features_df, space.scaling.rows, min_rows_per_task=LIGHT_ROWS_PER_TASK // 2
        )

        estimators = [
            KMeans(k=len(ROLES), maxIter=300, seed=SEED + run)
            for run in range(KMEANS_NUM_INITS)
        ]
        fit_tasks = (partial(estimator.fit, train_df) for estimator in estimators)
        parallelism = get_fit_parallelism(
            space.scaling.rows, cache_allowance(reviews.sparkSession), POINT_BYTES
        )
        models = concurrently(reviews.sparkSession, fit_tasks, parallelism)
        # Compare costs as float32: runs that reach the same optimum differ only by summation order.
        best_model = min(
            models, key=lambda model: np.float32(model.summary.trainingCost)
        )
        unordered_clusters = Clusters(space, np.array(best_model.clusterCenters()))
        if len(unordered_clusters.centroids) < len(ROLES):
            return None

        train_df = train_df.select("*", *from_ml_vector())
        unique_ratios = dict(
            unordered_clusters.locate(train_df)
            .groupBy("cluster")
            .avg("unique_words_ratio")
            .collect()
        )
        if len(unique_ratios) < len(ROLES):
            return None
        clusters = Clusters(
            space,
            unordered_clusters.centroids[
                sorted(range(len(ROLES)), key=unique_ratios.get)
            ],
        )
        return cls(clusters, clusters.locate(train_df))


def cluster_profile(members: DataFrame) -> DataFrame:
    """Summarise each cluster's role, size and mean style features."""
    return members.groupBy("cluster", cluster_role().alias("role")).agg(
        count("*").alias("reviews"),
        avg("word_count").alias("mean_word_count"),
        avg("unique_words_ratio").alias("mean_unique_ratio"),
        avg("avg_sentence_length").alias("mean_sentence_length"),
    )


@dataclass(frozen=True)
class PseudoLabeller:
    """Fitted clusters and three voting classifiers trained to separate the generated and original clusters."""

    clusters: Clusters
    voters: Sequence[Classifier]

    @classmethod
    def fit(
        cls, reviews: DataFrame, stop_words: Sequence[str]
    ) -> PseudoLabeller | None:
        """Fit on materialised reviews with style features. Return ``None`` if they cannot be clustered."""
        clustering = Clustering.fit(reviews, stop_words)
        if clustering is None:
            return None
        labelled_df = clustering.members.withColumn("label", cluster_role())
        examples = Examples.of(
            filter_without_pushdown(labelled_df, col("label") != MIXED)
        )
        return cls(clustering.clusters, fit_concurrently(VOTERS, examples))

    def vote(self, reviews: DataFrame) -> DataFrame:
        """Assign reviews with style features to clusters, then add voter probabilities and their mean, ``p_vote``."""
        return self._vote_where(reviews, lit(True))

    def label(
        self, reviews: DataFrame, min_confidence: float = MIN_CONFIDENCE
    ) -> DataFrame:
        """Set ``label`` from the cluster, or from the vote in the mixed cluster. Low-confidence rows get null."""
        is_mixed = cluster_role() == MIXED
        label = when(is_mixed, label_from_condition(col("p_vote") > 0.5)).otherwise(
            cluster_role()
        )
        is_confident = col("confidence") > min_confidence
        return self._vote_where(reviews, is_mixed).withColumn(
            "label", when(is_confident, label)
        )

    def _vote_where(self, reviews: DataFrame, condition: Column) -> DataFrame:
        """Score rows matching ``condition``. Guarding each probability lets Spark skip inference on other rows."""
        scored_df = self.clusters.assign(reviews)
        for voter in self.voters:
            column_name = f"p_{voter.name}"
            scored_df = voter.score(scored_df).withColumn(
                column_name, when(condition, col(column_name))
            )
        return scored_df.withColumn(
            "p_vote", sum(map(col, VOTER_COLUMNS)) / len(VOTER_COLUMNS)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the clusters and the voting classifiers."""
        concurrently(
            spark,
            (
                partial(model.save, spark, folder)
                for model in (self.clusters, *self.voters)
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PseudoLabeller:
        """Load a saved labeller."""
        load_tasks = (
            partial(model_type.load, spark, folder)
            for model_type in (Clusters, *VOTERS)
        )
        clusters, *voters = concurrently(spark, load_tasks)
        return cls(clusters, voters)


def _centroid_distances(centroids: np.ndarray) -> Column:
    """Compute the Euclidean distance to each centroid, reading only the sparse vector's stored entries.

    Spark interprets higher-order array functions element by element, which is slower than sending batches to NumPy.
    """
    squared_norms = [float(centroid @ centroid) for centroid in centroids]

    def compute_distances(indices: pa.Array, values: pa.Array) -> pa.Array:
        row, index, value = flatten_entries(
            pa.record_batch([indices, values], list(ENTRY_COLUMNS))
        )
        deltas = [
            np.bincount(row, value * (value - 2 * centroid[index]), len(indices))
            for centroid in centroids
        ]
        return to_lists(np.sqrt(np.maximum(np.column_stack(deltas) + squared_norms, 0)))

    return arrow_udf(compute_distances, "array<double>")(*ENTRY_COLUMNS)
