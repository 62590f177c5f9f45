"""Tests for the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from reviewsift.queries import (
    collection,
    decisions,
    evaluation,
    features,
    labels,
    sampling,
    text,
)
from reviewsift.sources.tables import read_table
from tests.support import get_physical_plan

ROW_WISE_TRANSFORMS = (
    text.linguistic_features,
    text.sentiment_consistency,
    features.ngram_counts,
    decisions.batch_reasons,
    decisions.stream_decision,
    sampling.stratified_folds,
    collection.validate_csv_files,
)


@pytest.mark.parametrize("query", ROW_WISE_TRANSFORMS)
def test_row_wise_queries_require_no_grouping_join_or_python_udf(
    spark, tiny_dir, query
):
    assert not re.search(
        "hashpartitioning|SinglePartition|Join|Python",
        get_physical_plan(query(spark, tiny_dir)),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_physical_plan(labels.class_distribution(spark, tiny_dir))
    assert "PushedFilters: [In(label, [CG,OR])]" in plan
    assert "ReadSchema: struct<label:string>" in plan


@pytest.mark.parametrize("query", [evaluation.roc_curves, evaluation.model_comparison])
def test_scores_are_sorted_only_within_bands(spark, tiny_dir, query):
    plan = get_physical_plan(query(spark, tiny_dir))
    sort_key_prefixes = re.findall(r"Sort \[(.*?)(?:score|threshold)#\d+ DESC", plan)
    assert sort_key_prefixes
    assert all("band#" in leading_keys for leading_keys in sort_key_prefixes)
    assert "review_text" not in plan


def test_recent_reviews_use_salting_and_partial_limits_before_shuffle(spark, tiny_dir):
    plan = get_physical_plan(collection.recent_reviews_per_product(spark, tiny_dir))
    assert re.search(r"hashpartitioning\(requested_asin#\d+, _salt#", plan)
    assert plan.count("50, Partial") == 2
    assert plan.index("Join") < plan.index("Window")
