"""Tests for decision rules, metrics, curves and tuning against hand-computed values."""

import json
import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from reviewsift.frames import create_small_df
from reviewsift.operators import curves, decisions, metrics, tuning
from reviewsift.plans import evaluation
from reviewsift.queries import evaluation as queries
from tests.support import auc, column, read_csv_records, collect_records

SCORES_BY_LABEL = {
    "CG": [0.92, 0.81, 0.615],
    "OR": [0.72, 0.425, 0.21, 0.11],
    "N/A": [0.5],
}


def make_unanimous_scores_df(spark, rows, string_col="label"):
    df = create_small_df(spark, rows, f"{string_col} string, p double")
    return df.withColumns(dict.fromkeys(decisions.MEMBER_COLUMNS, col("p")))


@pytest.fixture(scope="module")
def scored(spark):
    valid_scores = [
        (label, score) for label, scores in SCORES_BY_LABEL.items() for score in scores
    ]
    return make_unanimous_scores_df(
        spark, [*valid_scores, ("CG", math.nan), ("OR", 1.5), ("CG", None)]
    )


def test_metrics_match_hand_computed_values(scored):
    row = metrics.evaluate(metrics.unpivot_scores(scored, ["net"])).first()
    assert (row.tp, row.fp, row.tn, row.fn) == (3, 1, 3, 0)
    assert (row.f1, row.auc) == pytest.approx((6 / 7, 11 / 12))


def test_auc_and_roc_are_exact_for_skewed_and_tied_scores(spark):
    rng = np.random.default_rng(4)
    scores = [
        *(0.5 + rng.random(1500) * 1e-9),
        *[1.0] * 1000,
        *[0.0, -0.0] * 50,
        *rng.random(400),
    ]
    rows = [
        {"label": "CG" if rng.random() < 0.3 + s / 3 else "OR", "p": float(s)}
        for s in scores
    ]
    scores_df = metrics.unpivot_scores(
        make_unanimous_scores_df(spark, (row.values() for row in rows)), ["net"]
    )
    assert metrics.evaluate(scores_df).first().auc == pytest.approx(
        auc(rows, "p"), abs=1e-12
    )

    positive_scores = np.array([row["p"] for row in rows if row["label"] == "CG"])
    assert all(
        point["tp"] == (positive_scores >= point["threshold"]).sum()
        for point in collect_records(curves.roc(scores_df))
    )
    band_counts = metrics.counts_by_score(scores_df, ["model"]).groupBy("band").count()
    assert max(column(band_counts, "count", "band")) < len(scores) / 15


def test_compact_roc_is_subset_that_approximates_full_curve(spark, data_dir):
    compact_rows = collect_records(queries.roc_curves_compact(spark, data_dir))
    full_rows = collect_records(queries.roc_curves(spark, data_dir))
    for model in queries.MODELS:
        compact_points, full_points = (
            {
                row["threshold"]: (row["tpr"], row["fpr"])
                for row in rows
                if row["model"] == model
            }
            for rows in (compact_rows, full_rows)
        )
        assert compact_points.items() <= full_points.items()
        assert len(compact_points) <= 802
        differences = np.abs(
            np.array(list(full_points.values()))[:, None]
            - np.array(list(compact_points.values()))
        )
        assert differences.max(axis=2).min(axis=1).max() < 0.005


def test_compact_roc_is_empty_without_both_classes(scored):
    assert curves.compact_roc(scored.filter("label = 'OR'"), ["net"]).isEmpty()
    assert curves.compact_roc(scored.limit(0), ["net"]).isEmpty()


def test_tuning_matches_hand_computed_values(spark, scored, tmp_path):
    results = evaluation.tune_and_save(scored, str(tmp_path))
    saved_params = tuning.EnsembleParams.load(spark, str(tmp_path / "settings.json"))
    assert saved_params.weights == pytest.approx((1 / 3, 0.35, 19 / 60))
    assert saved_params.threshold == pytest.approx(0.45 * 0.43 + 0.55 * 0.615)
    assert column(results, "threshold", "model") == [
        0.5,
        saved_params.threshold,
        0.5,
        0.5,
    ]
    assert len(read_csv_records(tmp_path / "threshold_sweep")) == 5


def test_tuning_with_single_class_produces_no_output(scored, tmp_path):
    assert evaluation.tune_and_save(
        scored.filter("label = 'OR'"), str(tmp_path)
    ).isEmpty()
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("saved", "threshold"), [(0.47, 0.57), (0.8, 0.85), (None, 0.7)]
)
def test_batch_decision_uses_conservative_threshold(spark, saved, threshold):
    borderline_row, error_row = decisions.batch_decision(
        make_unanimous_scores_df(spark, [("", 0.55), ("", math.nan)]), saved
    ).collect()
    actual = (
        borderline_row.prediction,
        borderline_row.confidence,
        borderline_row.threshold,
    )
    assert actual == pytest.approx(("OR", 0.45, threshold))
    assert (error_row.prediction, error_row.confidence, error_row.probability) == (
        "Error",
        0,
        None,
    )


@pytest.mark.parametrize(
    ("legacy", "verdict"), [(False, ("CG", 0.65)), (True, ("OR", 0.75))]
)
def test_live_decision(spark, legacy, verdict):
    scores_df = make_unanimous_scores_df(
        spark,
        [("works as described", 0.7), (" ok\n", 0.99), ("so so", None)],
        "review_text",
    )
    decisions_df = decisions.live_decision(scores_df, legacy).select(
        "prediction", "confidence", "reasoning"
    )
    assert decisions_df.collect() == [
        (*verdict, ["high_diversity"]),
        ("OR", 0.5, ["too_short"]),
        ("CG", 0.5, ["overall_pattern"]),
    ]


def test_histogram_edges(spark):
    df = create_small_df(
        spark,
        [("CG", 0.5), ("CG", 0.57), ("CG", 0.7)],
        "prediction string, confidence double",
    )
    assert column(
        metrics.confidence_histogram(df).filter("reviews > 0"), "bin", "bin"
    ) == [1, 8, 20]
    assert metrics.confidence_histogram(df.limit(1)).collect() == [
        ("CG", 1, 0.5, 0.5, 1)
    ]


def test_decision_reports_are_written(scored, tmp_path):
    evaluation.report_decisions(decisions.batch_decision(scored, None), str(tmp_path))
    summary = json.loads((tmp_path / "metrics.json").read_text())
    assert list(summary) == [
        "accuracy",
        "error_rate",
        "precision",
        "recall",
        "f1_score",
    ]
    assert (summary["accuracy"], summary["error_rate"]) == (0.6, 0.4)
    report_row_count = len(read_csv_records(tmp_path / "classification_report"))
    assert report_row_count == len(read_csv_records(tmp_path / "confusion_matrix")) == 4
