"""Tests that early stopping reuses the trees that are already fitted."""

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import col

from reviewsift.models import boosting
from reviewsift.models.boosting import BoostedTrees
from reviewsift.models.examples import Examples
from tests.support import column, collect_records
from tests.test_classifiers import as_vectors


def test_early_stopping_truncates_model_without_refitting(spark, monkeypatch, tmp_path):
    points = np.random.default_rng(11).normal(size=(200, 5)) * [1, 1, 1, 0, 0]
    vectors = as_vectors(spark, points, points[:, 0] > points[:, 1])
    examples = Examples.of(vectors, col("review_id") < 40)
    fit_calls = []
    original_fit = GBTClassifier.fit
    expected = BoostedTrees.fit(examples, maxIter=2)

    monkeypatch.setattr(boosting, "rounds_worth_keeping", lambda _: 2)
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda estimator, df: fit_calls.append(estimator)
        or original_fit(estimator, df),
    )
    truncated_model = BoostedTrees.fit(examples, maxIter=4)
    assert len(fit_calls) == 1

    truncated_model.save(spark, str(tmp_path))
    for actual in (truncated_model, BoostedTrees.load(spark, str(tmp_path))):
        assert (actual.model.getMaxIter(), actual.model.treeWeights) == (2, [1.0, 0.03])
        assert column(actual.score(vectors), "p_boosted") == column(
            expected.score(vectors), "p_boosted"
        )
        assert collect_records(
            actual.importances(spark, list("abcde"))
        ) == collect_records(expected.importances(spark, list("abcde")))
