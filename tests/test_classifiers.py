"""Tests for classifiers, using brute-force reference implementations or held-out reviews."""

import math
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from reviewsift.frames import create_small_df
from reviewsift.models.boosting import BoostedTrees, rounds_worth_keeping
from reviewsift.models.examples import Examples, get_fit_parallelism
from reviewsift.models.forest import RandomForest
from reviewsift.models.linear import Logistic
from reviewsift.models.vectors import to_ml_vector
from reviewsift.operators import style
from reviewsift.plans import evaluation
from reviewsift.queries.features import training_rows
from reviewsift.sources.tables import read_table
from tests.plain import ReferenceFeatureSpace
from tests.support import (
    assert_same_rows,
    auc,
    column,
    read_csv_records,
    collect_records,
)


@pytest.fixture(scope="module")
def dense(spark, data_dir, stop_words):
    """Return NumPy feature matrices for the training and held-out reviews, sorted by review ID."""
    train, test = (
        collect_records(
            style.prepare(read_table(spark, data_dir, name), stop_words).orderBy(
                "review_id"
            )
        )
        for name in ("training_reviews", "labeled_reviews")
    )
    train = [row for row in train if row["label"]]
    feature_space = ReferenceFeatureSpace(train)
    return SimpleNamespace(
        train=feature_space.matrix(train),
        y=np.array([row["label"] == "CG" for row in train]),
        ids=np.array([row["review_id"] for row in train]),
        test=feature_space.matrix(test),
    )


@pytest.fixture(scope="module")
def saved_models(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


def as_vectors(spark, matrix, y=None):
    labels = ["OR"] * len(matrix) if y is None else np.where(y, "CG", "OR").tolist()
    rows = [
        (n, labels[n], list(range(len(row))), row)
        for n, row in enumerate(matrix.tolist())
    ]
    schema = "review_id bigint, label string, feature_indices array<int>, feature_values array<double>"
    return create_small_df(spark, rows, schema).select(
        "*", to_ml_vector(matrix.shape[1])
    )


def five_nearest_neighbours(train, point):
    differences = train - point
    distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
    distances[distances < 1e-6] = 0
    nearest = np.argsort(distances.round(12), kind="stable")[:5]
    return nearest, distances[nearest]


def logistic_probabilities(train, y, test):
    train, test = (
        np.column_stack([points, np.ones(len(points))]) for points in (train, test)
    )
    sample_weight = 0.5 / np.where(y, y.mean(), 1 - y.mean())
    coefficients = np.zeros(train.shape[1])
    penalty_mask = np.arange(train.shape[1]) < train.shape[1] - 1
    for _ in range(12):
        p = 1 / (1 + np.exp(-train @ coefficients))
        hessian = (train.T * sample_weight * p * (1 - p)) @ train + np.diag(
            penalty_mask
        )
        coefficients -= np.linalg.solve(
            hessian, train.T @ (sample_weight * (p - y)) + penalty_mask * coefficients
        )
    return 1 / (1 + np.exp(-test @ coefficients))


def test_examples_require_both_classes(spark):
    with pytest.raises(ValueError, match="both classes"):
        Examples.of(as_vectors(spark, np.eye(3)))


@pytest.mark.parametrize("model_type", [Logistic, RandomForest])
def test_models_score_in_session_with_observed_metrics(spark, model_type):
    spark.range(1).observe(Observation(), count("*")).collect()
    y = np.arange(40) % 2 == 0
    vectors = as_vectors(
        spark, np.random.default_rng(0).normal(size=(40, 12)) + 5 * y[:, None], y
    )
    model = model_type.fit(Examples.of(vectors))
    assert not model.model.hasSummary
    assert [
        p > 0.5 for p in column(model.score(vectors), f"p_{model.name}")
    ] == y.tolist()


def test_fit_parallelism_decreases_with_row_count():
    assert [
        get_fit_parallelism(row_count) for row_count in (100, 100_000, 10**9)
    ] == [10, 3, 1]


def test_boosting_stops_when_validation_loss_increases(spark):
    points = np.random.default_rng(7).integers(2, size=(300, 4)).astype(float)
    flip_mask = np.arange(300) < 60
    examples = Examples.of(
        as_vectors(spark, points, (points[:, 0] > 0) ^ flip_mask), col("review_id") < 60
    )
    assert BoostedTrees.fit(examples, maxIter=12).model.getNumTrees == 1


def test_boosting_respects_early_stopping_patience():
    assert rounds_worth_keeping([5, 4, *[4.5] * 9, 3, 3.5]) == 13
    assert rounds_worth_keeping([5, 4, *[4.5] * 10, 3]) == 2


@pytest.mark.slow
def test_comparison_models_score_the_same_after_loading(spark, tmp_path):
    points = np.random.default_rng(9).normal(size=(60, 12))
    vectors = as_vectors(spark, points, points[:, 0] > 0)
    models = evaluation.fit_all(evaluation.COMPARISON_MODELS, Examples.of(vectors))
    for model in models:
        model.save(spark, str(tmp_path))
    loaded = [
        model.load(spark, str(tmp_path)) for model in evaluation.COMPARISON_MODELS
    ]
    assert_same_rows(
        *(
            collect_records(evaluation.score_all(group, vectors))
            for group in (loaded, models)
        )
    )


@pytest.mark.slow
def test_cross_validation_metrics_match_saved_scores(
    spark, tiny_dir, stop_words, tmp_path
):
    reviews = training_rows(spark, tiny_dir, stop_words)
    results = collect_records(
        evaluation.cross_validate(
            reviews, evaluation.COMPARISON_MODELS, 3, stop_words, str(tmp_path)
        )
    )
    scores = collect_records(spark.read.parquet(str(tmp_path / "scores")))
    assert sorted(row["review_id"] for row in scores) == column(reviews, "review_id")
    assert len(results) == 12
    for result in results:
        fold_scores = [row for row in scores if row["fold"] == result["fold"]]
        assert result["auc"] == pytest.approx(auc(fold_scores, f"p_{result['model']}"))
        assert result["tp"] == sum(
            row["label"] == row[f"prediction_{result['model']}"] == "CG"
            for row in fold_scores
        )
    assert len(read_csv_records(tmp_path / "summary")) == 4 * 7
