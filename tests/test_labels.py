"""Tests for deriving and auditing labels."""

import math

import pytest
from pyspark.sql.functions import col

from reviewsift.frames import create_small_df
from reviewsift.functions.numbers import parse_number
from reviewsift.operators import audit, columns, labelling
from reviewsift.plans.datasets import audit_labels
from tests.support import column, collect_records, texts


def apply_label_rule(spark, rule, field_ddl, values):
    reviews = create_small_df(
        spark, enumerate(values), f"review_id bigint, {field_ddl}"
    )
    return column(reviews.withColumn("found", rule(reviews)), "found")


def test_only_plain_decimal_numbers_are_parsed(spark):
    valid_cases = {" 4\t": 4.0, "+.5": 0.5, "5.": 5.0, "-1e1": -10.0}
    invalid_inputs = [
        "",
        "NaN",
        "Infinity",
        "4,5",
        "4f",
        "0x4",
        "４",
        "\u00a04",
        "1.2.3",
        ".",
        None,
    ]
    parsed_df = texts(spark, *valid_cases, *invalid_inputs).withColumn(
        "number", parse_number(col("review_text"))
    )
    assert column(parsed_df, "number") == [
        *valid_cases.values(),
        *[None] * len(invalid_inputs),
    ]


def test_label_rule_boundaries(spark):
    sentiments = [0.39, 0.4, 0.6, 0.61, math.nan, None]
    expected = ["CG", None, None, "OR", None, None]
    assert (
        apply_label_rule(
            spark, labelling.sentiment_label, "review_sentiment double", sentiments
        )
        == expected
    )
    star_ratings = ["2.5", "3", "3.49", "3.5", "five", None]
    assert (
        apply_label_rule(spark, labelling.ratings_label, "ratings string", star_ratings)
        == expected
    )
    ratings = [2.9, 3.0, math.nan, None]
    actual = apply_label_rule(
        spark, labelling.binary_rating_label, "rating double", ratings
    )
    assert actual == ["CG", "OR", "OR", "OR"]


def test_label_defaults_to_original_without_rating_column(spark, caplog):
    assert apply_label_rule(
        spark, labelling.binary_rating_label, "review string", ["fine"]
    ) == ["OR"]
    assert "no rating column" in caplog.text


def test_label_source_is_resolved_per_table(spark):
    reviews = create_small_df(
        spark, [(None, "1")], "review_sentiment string, ratings string"
    )
    assert reviews.select(labelling.resolve_label(reviews)).first()[0] is None
    assert (
        reviews.select(labelling.resolve_label(reviews.select("ratings"))).first()[0]
        == "CG"
    )
    with pytest.raises(ValueError, match="No label source"):
        labelling.resolve_label(texts(spark, "fine"))


def test_fill_missing_handles_dots_in_column_names(spark):
    df = create_small_df(
        spark, [(None, math.nan, None)], "`a.b` string, `c.d` double, label string"
    )
    assert collect_records(columns.fill_missing(df)) == [
        {"a.b": "", "c.d": 0.0, "label": None}
    ]


def test_class_weights_match_hand_computed_values(spark):
    reviews = create_small_df(
        spark, [("OR",)] * 80 + [("CG",)] * 20 + [(None,)], "label string"
    )
    assert column(audit.class_weights(reviews), "net_weight", "label") == pytest.approx(
        [2.4, 0.5]
    )


def test_audit_skips_checks_when_required_columns_are_missing(spark, caplog):
    reviews = create_small_df(
        spark, [("CG", "1"), ("OR", "5")], "label string, ratings string"
    )
    findings = {
        row["check_name"]: row["flagged"]
        for row in collect_records(audit_labels(reviews))
    }
    assert findings == {"class_imbalance": False, "rating_gap": True}

    assert (
        audit_labels(reviews.drop("label")).first().check_name == "missing_label_column"
    )
    assert "['ratings']" in caplog.text
