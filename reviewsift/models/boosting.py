"""Gradient-boosted trees."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from reviewsift.frames import create_small_df
from reviewsift.functions.labels import GENERATED, ORIGINAL, map_label
from reviewsift.models.base import MLLIB_COLUMNS, MLlibClassifier
from reviewsift.models.examples import Examples
from reviewsift.operators.sampling import SEED

IMPORTANCE_SCHEMA = (
    "feature_index int, feature_name string, importance double, importance_rank int"
)
GENERATED_WEIGHT = 1.2
EARLY_STOPPING_ROUNDS = 10
GBT_PARAMS = {
    "maxIter": 120,
    "maxDepth": 4,
    "stepSize": 0.03,
    "subsamplingRate": 0.7,
    "featureSubsetStrategy": "0.7",
    "minInstancesPerNode": 3,
    "maxBins": 12,
    "seed": SEED,
}


class BoostedTrees(MLlibClassifier):
    """A gradient-boosted tree classifier with logistic loss and one tree per round."""

    name = "boosted"
    bins_rows = True
    model_type = GBTClassificationModel

    @classmethod
    def fit(
        cls,
        examples: Examples,
        generated_weight: float = GENERATED_WEIGHT,
        **params: Any,
    ) -> Self:
        """Fit all trees, then truncate where validation loss fails to improve for ``EARLY_STOPPING_ROUNDS`` rounds.

        MLlib's early stopping has no patience setting, so row subsampling noise would trigger it after a few trees.
        ``params`` override ``GBT_PARAMS``.
        """
        weighted_df = examples.rows.withColumn(
            "weight", map_label({GENERATED: generated_weight, ORIGINAL: 1.0})
        )
        model = GBTClassifier(**MLLIB_COLUMNS, **(GBT_PARAMS | params)).fit(
            weighted_df.filter("NOT held_back")
        )
        if examples.held_back:
            num_rounds = rounds_worth_keeping(
                model.evaluateEachIteration(weighted_df.filter("held_back"))
            )
            if num_rounds < model.getNumTrees:
                model = _truncate_ensemble(weighted_df.sparkSession, model, num_rounds)
        return cls(model)

    def importances(self, spark: SparkSession, names: list[str]) -> DataFrame:
        """Rank features by importance, measured as their fraction of the total split gain."""
        scores = self.model.featureImportances.toArray().tolist()
        # Pad with zeros: a truncated model omits features after the last one it uses.
        scores += [0.0] * (len(names) - len(scores))
        sorted_indices = sorted(range(len(names)), key=lambda index: -scores[index])
        ranking = [
            (index, names[index], scores[index], rank)
            for rank, index in enumerate(sorted_indices, 1)
        ]
        return create_small_df(spark, ranking, IMPORTANCE_SCHEMA)


def rounds_worth_keeping(losses: Sequence[float]) -> int:
    """Return the first round (1-based) not improved on within ``EARLY_STOPPING_ROUNDS``, or else the last round."""
    best_index = 0
    for index, loss in enumerate(losses):
        if loss < losses[best_index]:
            best_index = index
        elif index - best_index == EARLY_STOPPING_ROUNDS:
            return best_index + 1
    return len(losses)


def _truncate_ensemble(
    spark: SparkSession, model: GBTClassificationModel, count: int
) -> GBTClassificationModel:
    """Build a model from the first ``count`` trees. Only MLlib's JVM class has a public constructor for this."""
    trees = model._java_obj.trees()[:count]
    weights = model._java_obj.treeWeights()[:count]
    java_model = spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        model.uid, trees, weights
    )
    return model._copyValues(GBTClassificationModel(java_model), {model.maxIter: count})
