"""Tests for clustering and pseudo-labelling."""

import numpy as np
import pytest

from reviewsift.models.clustering import DISTANCE_COLUMNS, VOTER_COLUMNS, PseudoLabeller
from reviewsift.operators import style
from reviewsift.plans.datasets import materialize_prepared_reviews
from reviewsift.queries import clustering as queries
from reviewsift.sources.tables import read_table
from tests.support import column, collect_records, texts

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def labelled(spark, data_dir, stop_words, tmp_path_factory):
    reviews = materialize_prepared_reviews(
        read_table(spark, data_dir, "unlabeled_reviews"), stop_words
    )
    model_dir = str(tmp_path_factory.mktemp("labeller"))
    PseudoLabeller.fit(reviews, stop_words).save(spark, model_dir)
    return collect_records(
        PseudoLabeller.load(spark, model_dir).label(reviews).drop("features")
    )


def kmeans_cost(points, centroids):
    for _ in range(40):
        squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
        centroids = np.array(
            [
                points[squared_distances.argmin(axis=1) == k].mean(axis=0)
                for k in range(3)
            ]
        )
    return squared_distances.min(axis=1).sum()


def test_clusters_are_near_optimal_kmeans_solution(labelled):
    points = np.zeros((len(labelled), 507))
    for point, row in zip(points, labelled, strict=True):
        point[row["feature_indices"]] = row["feature_values"]
    clusters = np.array([row["cluster"] for row in labelled])
    distances = np.array([[row[name] for name in DISTANCE_COLUMNS] for row in labelled])
    centroids = np.array([points[clusters == k].mean(axis=0) for k in range(3)])

    assert distances == pytest.approx(
        np.linalg.norm(points[:, None] - centroids, axis=2), abs=0.02
    )
    assert np.array_equal(clusters, distances.argmin(axis=1))
    assert np.all(
        np.diff(centroids[:, 500 + style.CLUSTER_FEATURES.index("unique_words_ratio")])
        > 0
    )
    rng = np.random.default_rng(10)
    best_cost = min(
        kmeans_cost(points, rng.choice(points, 3, replace=False)) for _ in range(10)
    )
    assert np.square(distances.min(axis=1)).sum() <= 1.01 * best_cost


def test_only_middle_cluster_is_labelled_by_soft_voting(labelled):
    outer_labels = {
        (row["cluster"], row["label"], row["p_forest"])
        for row in labelled
        if row["cluster"] != 1
    }
    assert outer_labels == {(0, "CG", None), (2, "OR", None)}
    middle_rows = [row for row in labelled if row["cluster"] == 1]
    mean_scores = [
        np.mean([row[name] for name in VOTER_COLUMNS]) for row in middle_rows
    ]
    assert [row["label"] for row in middle_rows] == [
        "CG" if score > 0.5 else "OR" for score in mean_scores
    ]
    assert (
        np.corrcoef(
            mean_scores, [row["distance_2"] - row["distance_0"] for row in middle_rows]
        )[0, 1]
        > 0.5
    )


def test_cluster_roles_match_assignments(spark, tiny_dir):
    roles = queries.cluster_roles(spark, tiny_dir)
    assert column(roles, "role", "cluster") == ["CG", "mixed", "OR"]
    sizes = np.bincount(column(queries.kmeans_clusters(spark, tiny_dir), "cluster"))
    assert column(roles, "reviews", "cluster") == sizes.tolist()


@pytest.mark.parametrize(
    "query", [queries.kmeans_clusters, queries.cluster_roles, queries.pseudo_label]
)
def test_returns_empty_with_only_two_distinct_reviews(spark, tmp_path, query):
    reviews = texts(
        spark, *["this kettle boils water quickly", "the lid broke after one week"] * 20
    )
    reviews.write.parquet(str(tmp_path / "unlabeled_reviews.parquet"))
    texts(spark, "the").toDF("id", "word").write.parquet(
        str(tmp_path / "stop_words.parquet")
    )
    assert query(spark, str(tmp_path)).isEmpty()
