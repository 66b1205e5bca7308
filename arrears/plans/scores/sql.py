"""Independent DuckDB reference queries for the expected results of the score jobs."""

from arrears.plans.sql import expand_template

USABLE_SCORES = """(
SELECT *, target_default <> 0 AS y FROM score_log
WHERE target_default IS NOT NULL AND score BETWEEN 0 AND 1)"""

# Aggregate expressions. The input must have y, score and threshold columns.
METRICS = """
    count(*) FILTER (NOT y AND score < threshold) AS tn,
    count(*) FILTER (NOT y AND score >= threshold) AS fp,
    count(*) FILTER (y AND score < threshold) AS fn,
    count(*) FILTER (y AND score >= threshold) AS tp,
    tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, (tp + tn) / count(*) AS accuracy,
    avg(-ln(least(greatest(if(y, score, 1 - score), 2 ^ (-52)), 1 - 2 ^ (-52)))) AS logloss"""


def _auc_sql(group_cols: str) -> str:
    return f"""
    SELECT {group_cols}, count(*) AS n_rows, count(*) FILTER (y) AS n_positive,
        n_positive / n_rows AS positive_rate,
        (sum(midrank) FILTER (y) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * (n_rows - n_positive), 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY score)
            + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2 AS midrank
        FROM {USABLE_SCORES}
    ) GROUP BY {group_cols}"""


SCORE_ROC_AUC_SQL = _auc_sql("model_name, split_name, fold")
AUC_PER_SPLIT_SQL = _auc_sql("model_name, split_name")

SCORE_ROC_CURVE_SQL = f"""
WITH points AS (
    SELECT DISTINCT model_name, dense_rank() OVER down AS point_no, score AS threshold,
        sum(1 - y::INT) OVER down / sum(1 - y::INT) OVER model AS fpr,
        sum(y::INT) OVER down / sum(y::INT) OVER model AS tpr
    FROM {USABLE_SCORES} WHERE split_name = 'test'
    WINDOW model AS (PARTITION BY model_name), down AS (model ORDER BY score DESC)
    QUALIFY min(y) OVER model < max(y) OVER model
)
FROM points UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0 FROM points"""

SCORE_THRESHOLD_METRICS_SQL = f"""
SELECT model_name, split_name, {METRICS}
FROM (SELECT *, 0.5 AS threshold FROM {USABLE_SCORES}) GROUP BY model_name, split_name"""

_SWEEP = f"""(
SELECT *, row_number() OVER (PARTITION BY model_name, split_name ORDER BY f1 DESC, k) = 1 AS is_best
FROM (
    SELECT model_name, split_name, k, threshold, {METRICS}
    FROM (
        SELECT *, 0.1::DOUBLE + k * 0.01::DOUBLE AS threshold
        FROM (SELECT *, unnest(range(81))::INT AS k FROM {USABLE_SCORES})
    ) GROUP BY model_name, split_name, k, threshold
) JOIN ({AUC_PER_SPLIT_SQL}) USING (model_name, split_name))"""

SCORE_THRESHOLD_SWEEP_SQL = f"""
SELECT model_name, k, threshold, tn, fp, fn, tp, precision, recall, f1, is_best
FROM {_SWEEP} WHERE split_name = 'val'"""

SCORE_HOLDOUT_REPORT_SQL = f"""
SELECT model_name, auc, f1 AS best_f1, threshold AS best_thr, precision, recall,
    f1 AS f1_at_best_thr, tn, fp, fn, tp, n_rows AS n_samples
FROM {_SWEEP} WHERE split_name = 'test'
QUALIFY if(max(f1) OVER (PARTITION BY model_name) = 0, threshold = 0.5, is_best)"""

SCORE_TUNED_REPORT_SQL = f"""
WITH sweep AS (
    FROM {_SWEEP} WHERE split_name IN ('val', 'test')
    QUALIFY count(DISTINCT split_name) OVER (PARTITION BY model_name) = 2
)
SELECT model_name, eval_set, threshold, auc, logloss, f1, precision, recall, tn, fp, fn, tp FROM (
    SELECT *, split_name || '@0.5' AS eval_set FROM sweep WHERE threshold = 0.5
    UNION ALL
    SELECT *, split_name || '@bestF1' FROM sweep
    SEMI JOIN (FROM sweep WHERE split_name = 'val' AND is_best) USING (model_name, k)
)"""

SCORE_REPORT_EXPORT_SQL = f"""
SELECT model_name, unnest([1, 2]) AS line_no,
    unnest([printf('best_thr_val_f1=%.4f', threshold), printf('best_f1_val=%.4f', f1)]) AS line_text
FROM ({SCORE_TUNED_REPORT_SQL}) WHERE eval_set = 'val@bestF1'"""

_COMPARED = ["auc", "f1", "precision", "recall", "tn", "fp", "fn", "tp"]
SCORE_MODEL_COMPARISON_SQL = f"""
WITH measured AS (FROM {_SWEEP} WHERE threshold = 0.5)
SELECT model_name, {expand_template("v.# AS val_#", _COMPARED)}, {expand_template("t.# AS test_#", _COMPARED)},
    v.auc IS NOT NULL AND row_number() OVER (ORDER BY v.auc DESC NULLS LAST, model_name) = 1
        AS is_best
FROM (FROM measured WHERE split_name = 'val') v
    FULL JOIN (FROM measured WHERE split_name = 'test') t USING (model_name)"""
