"""Tests that the random forest caches each row's node ID between tree levels."""

import numpy as np

from reviewsift.models.examples import Examples
from reviewsift.models.forest import RandomForest
from tests.support import column
from tests.test_classifiers import as_vectors


def test_node_id_caching_does_not_change_scores(spark):
    points = np.random.default_rng(13).normal(size=(300, 9))
    vectors = as_vectors(spark, points, points[:, 0] * points[:, 1] > 0)
    examples = Examples.of(vectors)
    cached = RandomForest.fit(examples)
    uncached = RandomForest.fit(examples, cacheNodeIds=False)
    assert cached.model.getCacheNodeIds()
    assert column(cached.score(vectors), "p_forest") == column(
        uncached.score(vectors), "p_forest"
    )
