"""Two tree models are fitted concurrently only if the cache can hold the binned rows of both."""

from collections import Counter
from threading import Barrier, BrokenBarrierError

import pytest

from reviewsift.models import base
from reviewsift.models.boosting import BoostedTrees
from reviewsift.models.examples import Examples
from reviewsift.models.forest import RandomForest
from reviewsift.plans.evaluation import fit_all


@pytest.mark.parametrize(
    ("other", "copies", "overlaps"), [(RandomForest, 2, True), (RandomForest, 1, False)]
)
def test_cache_size_limits_concurrent_tree_training(
    spark, monkeypatch, other, copies, overlaps
):
    examples = Examples(spark.range(0), 1000, Counter(CG=50, OR=50), 0)
    barrier = Barrier(2)

    def wait_at_barrier(_):
        try:
            barrier.wait(30 if overlaps else 1)
        except BrokenBarrierError:
            return False
        return True

    monkeypatch.setattr(
        base,
        "cache_allowance",
        lambda _: copies * examples.count * examples.binned_row_bytes,
    )
    for model_type in (BoostedTrees, other):
        monkeypatch.setattr(model_type, "fit", wait_at_barrier)
    assert fit_all([BoostedTrees, other], examples) == [overlaps, overlaps]
