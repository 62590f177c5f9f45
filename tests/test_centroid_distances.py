"""Tests for batched computation of centroid distances."""

import numpy as np
import pytest

from reviewsift.frames import create_small_df
from reviewsift.models.clustering import DISTANCE_COLUMNS, Clusters
from tests.support import get_physical_plan, collect_records


def test_assigns_sparse_points_with_one_arrow_eval_and_no_lambdas(spark):
    rng = np.random.default_rng(16)
    points = rng.normal(size=(60, 8)) * rng.integers(2, size=(60, 8))
    points[-1] = 0
    rows = [
        (n, np.flatnonzero(point).tolist(), point[point != 0].tolist())
        for n, point in enumerate(points)
    ]
    df = create_small_df(
        spark,
        rows,
        "review_id bigint, feature_indices array<int>, feature_values array<double>",
    )
    assigned_df = Clusters(None, points[:3]).locate(df)

    actual = collect_records(assigned_df.orderBy("review_id"))
    expected = np.linalg.norm(points[:, None] - points[:3], axis=2)
    assert np.array(
        [[row[name] for name in DISTANCE_COLUMNS] for row in actual]
    ) == pytest.approx(expected, abs=1e-7)
    assert [row["cluster"] for row in actual] == expected.argmin(axis=1).tolist()
    assert (
        get_physical_plan(assigned_df).count("ArrowEvalPython"),
        get_physical_plan(assigned_df).count("lambdafunction"),
    ) == (1, 0)
