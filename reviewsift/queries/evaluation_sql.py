"""DuckDB SQL reference implementations of the evaluation queries.

The helpers' ``scores_sql`` argument is a relation with ``model``, ``score``, ``actual`` and the threshold ``cut``.
"""

from reviewsift.queries.text_sql import is_probability, safe_divide

_MEMBERS = ["net", "boosted", "forest"]
_MODELS = [*_MEMBERS, "svm", "knn", "logistic", "naive_bayes"]
_METRICS = ["accuracy", "precision", "recall", "f1", "balanced_accuracy", "auc"]
_LABELLED = "(FROM scored_reviews WHERE label IN ('CG', 'OR'))"
_FULLY_SCORED = f"""(FROM {_LABELLED}
    WHERE {" AND ".join(is_probability(f"p_{member}") for member in _MEMBERS)})"""


def _scores(source: str, models: list[str]) -> str:
    score_columns = ", ".join(f"p_{model}" for model in models)
    return f"""(
    FROM (SELECT fold, label = 'CG' AS actual, 0.5::DOUBLE AS cut, unnest({models}) AS model,
              unnest([{score_columns}]) AS score FROM {source})
    WHERE {is_probability("score")})"""


def _metrics(scores_sql: str, group_by: str = "model") -> str:
    """Build SQL for confusion counts and metrics per group, using the rank-sum formula for AUC."""
    return f"""(
    SELECT {group_by}, count(score) AS reviews, max(cut) AS threshold,
        count(*) FILTER (actual AND score > cut) AS tp, count(*) FILTER (NOT actual AND score > cut) AS fp,
        count(*) FILTER (NOT actual AND score <= cut) AS tn, count(*) FILTER (actual AND score <= cut) AS fn,
        {safe_divide("tp + tn", "reviews")} AS accuracy, {safe_divide("tp", "tp + fp")} AS precision,
        {safe_divide("tp", "tp + fn")} AS recall, {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1,
        (recall + {safe_divide("tn", "tn + fp")}) / 2 AS balanced_accuracy,
        (sum(mid_rank) FILTER (actual) - (tp + fn) * (tp + fn + 1) / 2)
            / nullif((tp + fn) * (fp + tn), 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
              + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank FROM {scores_sql})
    GROUP BY {group_by})"""


def _roc_curve(scores_sql: str) -> str:
    return f"""(
    SELECT model, score AS threshold, (sum(cg) OVER falling)::BIGINT AS tp,
        (sum(n - cg) OVER falling)::BIGINT AS fp, sum(cg) OVER (PARTITION BY model) AS positives,
        sum(n - cg) OVER (PARTITION BY model) AS negatives,
        tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
    FROM (SELECT model, score, count(*) AS n, count(*) FILTER (actual) AS cg FROM {scores_sql} GROUP BY ALL)
    WINDOW falling AS (PARTITION BY model ORDER BY score DESC))"""


_ALL_SCORES = _scores(_LABELLED, _MODELS)
_SCORES_WITH_ALL_MODELS = (
    f"(FROM (SELECT unnest({_MODELS}) AS model) LEFT JOIN {_ALL_SCORES} USING (model))"
)

MODEL_COMPARISON = f"SELECT model, reviews, {', '.join(_METRICS)} FROM {_metrics(_SCORES_WITH_ALL_MODELS)}"

CONFUSION_MATRICES = f"""
SELECT model, true_label, prediction, cell AS reviews,
    {safe_divide("cell", "sum(cell) OVER (PARTITION BY model, true_label)")} AS row_share,
    accuracy, {safe_divide("fp + fn", "tp + fp + tn + fn")} AS error_rate
FROM (SELECT *, unnest(['CG', 'CG', 'OR', 'OR']) AS true_label,
          unnest(['CG', 'OR', 'CG', 'OR']) AS prediction, unnest([tp, fn, fp, tn]) AS cell
      FROM {_metrics(_SCORES_WITH_ALL_MODELS)})"""

CROSS_VALIDATION_SUMMARY = f"""
WITH measures AS (
    SELECT model, reviews, unnest({[*_METRICS, "precision_recall_ratio"]}) AS metric,
        unnest([{", ".join(_METRICS)}, precision / nullif(recall, 0)]) AS measure
    FROM {_metrics(_SCORES_WITH_ALL_MODELS, "model, fold")})
SELECT model, metric, (count(measure) FILTER (reviews > 0))::INT AS folds,
    avg(measure) FILTER (reviews > 0) AS mean_value, stddev_pop(measure) FILTER (reviews > 0) AS std_dev,
    CASE WHEN metric <> 'precision_recall_ratio' OR folds = 0 THEN NULL
        WHEN mean_value > 1.3 THEN 'precision_higher' WHEN mean_value < 0.77 THEN 'recall_higher'
        ELSE 'balanced' END AS note
FROM measures GROUP BY model, metric"""

ROC_CURVES = f"SELECT model, threshold, tp, fp, tpr, fpr FROM {_roc_curve(_ALL_SCORES)}"

PRECISION_RECALL_CURVES = f"""
SELECT model, threshold, tp / (tp + fp) AS precision, coalesce(tpr, 0) AS recall,
    {safe_divide("5 * precision * recall", "4 * precision + recall")} AS f2
FROM {_roc_curve(_ALL_SCORES)}"""

BEST_OPERATING_POINT = f"""
WITH best AS (
    SELECT model, auc FROM {_metrics(_scores(_LABELLED, _MEMBERS))} WHERE auc IS NOT NULL
    ORDER BY auc DESC, list_position({_MEMBERS}, model) LIMIT 1)
SELECT model, auc, threshold, fpr, tpr, sqrt(fpr * fpr + (1 - tpr) * (1 - tpr)) AS distance
FROM best JOIN {_roc_curve(_ALL_SCORES)} USING (model)
ORDER BY fp * positives * fp * positives + (positives - tp) * negatives * (positives - tp) * negatives,
    threshold DESC
LIMIT 1"""

ENSEMBLE_WEIGHTS = f"""
WITH quality AS (
    SELECT model, auc, f1, balanced_accuracy, 0.5 * auc + 0.3 * f1 + 0.2 * balanced_accuracy AS score
    FROM {_metrics(_scores(_FULLY_SCORED, _MEMBERS))} WHERE auc IS NOT NULL),
limited AS (
    SELECT *, CASE model WHEN 'net' THEN least(greatest(score / sum(score) OVER (), 0.3), 0.4)
        WHEN 'boosted' THEN least(greatest(score / sum(score) OVER (), 0.35), 0.45) END AS share
    FROM quality)
SELECT * EXCLUDE (share), coalesce(share, 1 - max(share) FILTER (model = 'net') OVER ()
    - max(share) FILTER (model = 'boosted') OVER ()) AS weight
FROM limited"""

_WITH_ENSEMBLE = f"""
WITH weights AS MATERIALIZED ({ENSEMBLE_WEIGHTS}),
ensemble AS MATERIALIZED (
    SELECT 'ensemble' AS model, label = 'CG' AS actual,
        {" + ".join(f"(SELECT weight FROM weights WHERE model = '{m}') * p_{m}" for m in _MEMBERS)}
        AS score
    FROM {_FULLY_SCORED} WHERE EXISTS (FROM weights))"""

THRESHOLD_SWEEP = f"""{_WITH_ENSEMBLE}
SELECT threshold, tp, fp, tn, fn, precision, recall, f1
FROM {_metrics("(SELECT *, unnest(range(3, 8)) / 10 AS cut FROM ensemble)", "cut")}"""

ENSEMBLE_ROC_CURVE = (
    f"{_WITH_ENSEMBLE} SELECT threshold, tp, fp, tpr, fpr FROM {_roc_curve('ensemble')}"
)

TUNE_THRESHOLDS = f"""{_WITH_ENSEMBLE},
curve AS {_roc_curve("ensemble")},
best AS (
    SELECT if(f1 = 0, 0.5, threshold) AS f1_threshold, f1 AS best_f1,
        (SELECT threshold FROM curve ORDER BY tp * negatives - fp * positives DESC, threshold DESC LIMIT 1)
            AS youden_threshold,
        (SELECT threshold FROM curve ORDER BY tp / (4 * positives + tp + fp) DESC, threshold LIMIT 1)
            AS f2_threshold
    FROM {_metrics("(SELECT *, unnest(range(35, 66)) / 100 AS cut FROM ensemble)", "cut")}
    ORDER BY f1 DESC, threshold LIMIT 1)
SELECT *, 0.45 * f1_threshold + 0.35 * youden_threshold + 0.2 * f2_threshold AS blended_threshold
FROM best"""

TUNE_ENSEMBLE = f"""{_WITH_ENSEMBLE},
tuned AS (
    SELECT *, (SELECT blended_threshold FROM ({TUNE_THRESHOLDS})) AS cut FROM ensemble
    UNION ALL BY NAME FROM {_scores(_FULLY_SCORED, _MEMBERS)})
SELECT model, coalesce(weight, 1) AS weight, threshold, {", ".join(_METRICS)}
FROM {_metrics("tuned")} LEFT JOIN (SELECT model, weight FROM weights) USING (model)
WHERE auc IS NOT NULL"""
