"""Model evaluation jobs: model comparison, cross-validation and tuning reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reviewsift.frames import (
    concurrently,
    materialize_summary,
    scratch,
    store,
    union_all,
)
from reviewsift.functions.labels import GENERATED, label_from_condition
from reviewsift.models.base import Classifier, fit_concurrently
from reviewsift.models.boosting import BoostedTrees
from reviewsift.models.examples import Examples, cache_allowance, get_fit_parallelism
from reviewsift.models.features import FeatureSpace
from reviewsift.models.linear import Logistic, NaiveBayes
from reviewsift.models.neighbours import NearestNeighbours
from reviewsift.models.svm import KernelSvm
from reviewsift.operators import curves, metrics, sampling, tuning
from reviewsift.operators.sampling import SEED
from reviewsift.sources import storage
from reviewsift.sources.csv_files import write_csv, write_reports

log = logging.getLogger(__name__)

# The nearest-neighbour search runs first because it reads its input twice.
COMPARISON_MODELS = (NearestNeighbours, KernelSvm, Logistic, NaiveBayes)


def fit_all(
    model_types: Sequence[type[Classifier]], examples: Examples
) -> list[Classifier]:
    """Fit the given model types concurrently on the same training examples."""
    return fit_concurrently({model_type: {} for model_type in model_types}, examples)


def score_all(models: Sequence[Classifier], vectors: DataFrame) -> DataFrame:
    """Return each review's ID and label, with ``p_<name>`` and ``prediction_<name>`` for every model."""
    output_columns = []
    for model in models:
        vectors = model.score(vectors)
        prediction = label_from_condition(model.says_generated()).alias(
            f"prediction_{model.name}"
        )
        output_columns += [f"p_{model.name}", *model.extra_columns, prediction]
    return vectors.select("review_id", "label", *output_columns)


def compare_models(
    examples: Examples, space: FeatureSpace, holdout_df: DataFrame, output: str
) -> DataFrame:
    """Fit the four comparison classifiers and evaluate them on the holdout set.

    ``holdout_df`` must contain materialized, preprocessed, labelled reviews.
    Writes ``models``, ``scores``, ``metrics``, ``confusion_matrices`` and ``roc_points``.
    """
    spark = holdout_df.sparkSession
    models = fit_all(COMPARISON_MODELS, examples)
    save_tasks = [
        partial(artifact.save, spark, f"{output}/models")
        for artifact in (space, *models)
    ]
    scored_df, *_ = concurrently(
        spark,
        [
            lambda: store(
                score_all(models, space.vectorise(holdout_df)), f"{output}/scores"
            ),
            *save_tasks,
        ],
    )
    scores = _score_table(scored_df, COMPARISON_MODELS)
    return report_models(metrics.evaluate(scores), scores, output)


def report_models(metrics_df: DataFrame, scores: DataFrame, output: str) -> DataFrame:
    """Write the ``metrics``, ``confusion_matrices`` and ``roc_points`` reports and return the metrics."""
    metrics_df = materialize_summary(metrics_df)
    reports = {
        "metrics": metrics_df,
        "confusion_matrices": metrics.confusion_matrix(metrics_df, ["model"]),
    }
    write_tasks = [
        partial(write_reports, output, reports),
        lambda: write_csv(curves.roc(scores), f"{output}/roc_points"),
    ]
    concurrently(metrics_df.sparkSession, write_tasks)
    return metrics_df


def cross_validate(
    reviews: DataFrame,
    model_types: Sequence[type[Classifier]],
    num_folds: int,
    stop_words: Sequence[str],
    output: str,
    seed: int = SEED,
) -> DataFrame:
    """Run stratified k-fold cross-validation and return metrics per model and fold.

    ``reviews`` must be materialized, preprocessed and labelled. To prevent data leakage, the vocabulary
    and scaling are fitted without the validation fold, although term counts are computed only once.
    Writes ``scores``, ``fold_metrics`` and ``summary``.
    """
    spark = reviews.sparkSession
    fold_column = sampling.assign_folds(
        reviews, sampling.ticket("fold", seed), num_folds
    )
    with scratch(spark) as materialize:
        folds_df = materialize(reviews.withColumn("fold", fold_column))

        def score_fold(fold: int, space: FeatureSpace) -> DataFrame:
            models = fit_all(
                model_types,
                Examples.of(space.vectorise(folds_df.filter(col("fold") != fold))),
            )
            scored_df = score_all(
                models, space.vectorise(folds_df.filter(col("fold") == fold))
            )
            return materialize(scored_df.withColumn("fold", lit(fold)))

        spaces = FeatureSpace.fit_without_each_fold(folds_df, num_folds, stop_words)
        fold_tasks = (
            partial(score_fold, fold, space) for fold, space in enumerate(spaces)
        )
        parallelism = get_fit_parallelism(
            spaces[0].scaling.rows * len(model_types), cache_allowance(spark)
        )
        fold_scores = concurrently(spark, fold_tasks, parallelism)
        scores = _score_table(
            store(union_all(fold_scores), f"{output}/scores"),
            model_types,
            keep=["fold"],
        )
    metrics_df = materialize_summary(metrics.evaluate(scores, ["model", "fold"]))
    summary = metrics.fold_summary(metrics_df, [model.name for model in model_types])
    write_reports(output, {"fold_metrics": metrics_df, "summary": summary})
    return metrics_df


def report_importances(
    spark: SparkSession, model: BoostedTrees, space: FeatureSpace, output: str
) -> DataFrame:
    """Write the ``feature_importance`` report and log the top 20 and bottom 10 features."""
    ranking = model.importances(spark, space.names)
    write_reports(output, {"feature_importance": ranking})
    feature_names = [row.feature_name for row in ranking.collect()]
    log.info(
        "Most important features: %s. Least important: %s",
        feature_names[:20],
        feature_names[-10:],
    )
    return ranking


def tune_and_save(scored_df: DataFrame, output: str) -> DataFrame:
    """Tune the ensemble on its members' scores and return metrics for the ensemble and each member.

    Writes ``settings.json`` (in the model bundle format) and ``threshold_sweep``.
    If either class is missing, returns an empty DataFrame and writes nothing.
    """
    tuned_params = tuning.tune(scored_df)
    if tuned_params is None:
        return tuning.tuned_metrics(scored_df.limit(0), tuning.UNTUNED_PARAMS)
    tuned_params.save(scored_df.sparkSession, f"{output}/settings.json")
    sweep = tuning.sweep_thresholds(
        tuning.ensemble_scores(scored_df, tuned_params.weights)
    )
    write_reports(output, {"threshold_sweep": sweep})
    return tuning.tuned_metrics(scored_df, tuned_params)


def report_decisions(predictions: DataFrame, output: str) -> DataFrame:
    """Evaluate ``prediction`` against ``label`` and return the classification report.

    Writes ``classification_report``, ``confusion_matrix`` and ``metrics.json``.
    """
    counts = materialize_summary(metrics.decision_counts(predictions))
    report = metrics.classification_report(counts)
    write_reports(
        output,
        {
            "classification_report": report,
            "confusion_matrix": metrics.confusion_matrix(counts),
        },
    )
    (overall,) = metrics.with_rates(counts).select("accuracy", "error_rate").collect()
    weighted_avg_df = report.filter(col("row_name") == "weighted avg")
    (averages,) = weighted_avg_df.select(
        "precision", "recall", col("f1").alias("f1_score")
    ).collect()
    storage.write_json(
        predictions.sparkSession,
        f"{output}/metrics.json",
        overall.asDict() | averages.asDict(),
    )
    return report


def _score_table(
    scored_df: DataFrame,
    model_types: Sequence[type[Classifier]],
    keep: Sequence[str] = (),
) -> DataFrame:
    predictions = {
        model.name: col(f"prediction_{model.name}") == GENERATED
        for model in model_types
    }
    return metrics.unpivot_scores(scored_df, list(predictions), keep, predictions)
