"""Random forest classifier."""

from __future__ import annotations

from typing import Any, Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)

from reviewsift.models.base import MLLIB_COLUMNS, MLlibClassifier
from reviewsift.models.examples import Examples
from reviewsift.operators.sampling import SEED

FOREST_PARAMS = {
    "numTrees": 150,
    "maxDepth": 8,
    "minInstancesPerNode": 5,
    "subsamplingRate": 0.8,
    "featureSubsetStrategy": "sqrt",
    "maxBins": 12,
    "seed": SEED,
}


class RandomForest(MLlibClassifier):
    """A class-balanced random forest."""

    name = "forest"
    bins_rows = True
    model_type = RandomForestClassificationModel

    @classmethod
    def fit(cls, examples: Examples, **params: Any) -> Self:
        """Fit the forest; ``params`` override ``FOREST_PARAMS``."""
        # Cache node IDs to avoid traversing every tree from its root at each level. This does not change the model.
        estimator = RandomForestClassifier(
            **MLLIB_COLUMNS, **({"cacheNodeIds": True} | FOREST_PARAMS | params)
        )
        return cls.without_summary(
            examples.rows.sparkSession, estimator.fit(examples.balanced())
        )
