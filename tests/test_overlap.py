"""Tests that independent model fits run concurrently, limited by executor memory."""

import pytest

from reviewsift.models import clustering
from reviewsift.models.boosting import BoostedTrees
from reviewsift.models.examples import (
    TREE_ROW_BYTES,
    cache_allowance,
    get_fit_parallelism,
)
from reviewsift.operators import style
from reviewsift.plans import evaluation
from tests.support import texts


@pytest.fixture
def reviews(spark):
    df = texts(spark, *(f"this kettle boiled {n} litres" for n in range(40)))
    return style.clean_and_measure(
        df.selectExpr("*", "if(review_id < 20, 'CG', 'OR') AS label"), ["this"]
    )


def get_requested_fit_parallelism(job, module, cache_budget_bytes, monkeypatch):
    """Return the number of concurrent fits the job requests, aborting it before they run."""

    def capture_parallelism(spark, fits, at_once):
        raise InterruptedError(at_once)

    monkeypatch.setattr(module, "cache_allowance", lambda _: cache_budget_bytes)
    monkeypatch.setattr(module, "concurrently", capture_parallelism)
    with pytest.raises(InterruptedError) as exc_info:
        job()
    return exc_info.value.args[0]


def test_cache_budget_is_derived_from_session_memory(spark):
    assert (
        get_fit_parallelism(170_000)
        == 1
        < get_fit_parallelism(170_000, cache_allowance(spark))
    )
    assert cache_allowance(spark) < spark._jvm.Runtime.getRuntime().maxMemory() / 2


def test_fold_parallelism_is_limited_by_cache_budget(reviews, monkeypatch):
    def job():
        evaluation.cross_validate(reviews, [BoostedTrees], 10, [], "unused")

    assert (
        get_requested_fit_parallelism(
            job, evaluation, 4 * 36 * TREE_ROW_BYTES, monkeypatch
        )
        == 4
    )


def test_kmeans_restart_parallelism_uses_sparse_vector_size(reviews, monkeypatch):
    def job():
        clustering.Clustering.fit(reviews, ["this"])

    assert (
        get_requested_fit_parallelism(job, clustering, 40 * TREE_ROW_BYTES, monkeypatch)
        == 4
    )
