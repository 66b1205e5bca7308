"""Model reports that combine the exact AUC with metrics at fixed and tuned thresholds.

Each report takes scored rows with a model name column, so multiple models are evaluated in the
same passes over the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from arrears.functions.sql import literal, over, quote
from arrears.operators.columns import aggregate, project, with_columns
from arrears.operators.joins import join_summaries
from arrears.operators.roc import roc_auc
from arrears.operators.sampling import SPLIT, filter_splits
from arrears.operators.thresholds import (
    CONFUSION,
    DEFAULT_THRESHOLD,
    ThresholdGrid,
    threshold_metrics,
    threshold_sweep,
)
from arrears.sources.scratch import checkpoint

MODEL = "model_name"
TUNED_ON_VAL = "val@bestF1"
COMPARISON_METRICS = ("auc", "f1", "precision", "recall", *CONFUSION)
TUNED_METRICS = ("threshold", "auc", "logloss", "f1", "precision", "recall", *CONFUSION)


def fixed_threshold_report(
    scored: DataFrame, label: str, group_cols: list[str], strict: bool = False
) -> DataFrame:
    """Compute the AUC and all metrics at threshold 0.5 for each group."""
    auc_df = project(roc_auc(scored, label, group_cols), [*group_cols, "auc"])
    return join_summaries(
        auc_df, threshold_metrics(scored, label, group_cols, strict=strict), group_cols
    )


def holdout_report(
    scored: DataFrame,
    label: str,
    model_col: str = MODEL,
    grid: ThresholdGrid = ThresholdGrid(),
) -> DataFrame:
    """Compute each model's AUC, best F1 threshold and metrics at that threshold.

    The threshold defaults to 0.5 if F1 is 0 everywhere. Tuning and evaluating on the same rows
    biases F1 upward; ``tuned_report`` uses separate splits.
    """
    sweep = threshold_sweep(scored, label, [model_col], grid)
    is_chosen = f"if(max(f1) {over([model_col])} > 0, is_best, k = {_default_threshold_index(grid)})"
    best = with_columns(sweep, {"chosen": is_chosen}).filter("chosen")
    report = join_summaries(roc_auc(scored, label, [model_col]), best, [model_col])
    return report.selectExpr(
        quote(model_col),
        "auc",
        "f1 AS best_f1",
        "threshold AS best_thr",
        "precision",
        "recall",
        "f1 AS f1_at_best_thr",
        *CONFUSION,
        "n_rows AS n_samples",
    )


def tuned_report(
    scored: DataFrame,
    label: str,
    model_col: str = MODEL,
    grid: ThresholdGrid = ThresholdGrid(),
) -> DataFrame:
    """Evaluate the val and test splits at 0.5 and at the best validation F1 threshold.

    Returns four ``eval_set`` rows per model. Models missing either split are omitted.
    """
    holdout = filter_splits(scored, "val", "test")
    group_cols = [model_col, SPLIT]
    sweep = with_columns(
        threshold_sweep(holdout, label, group_cols, grid),
        {
            "tuned_k": f"max(if({SPLIT} = 'val' AND is_best, k, NULL)) {over([model_col])}",
            "tested": f"max({SPLIT} = 'test') {over([model_col])}",
        },
    )
    thresholds_expr = f"stack(2, '0.5', {_default_threshold_index(grid)}, 'bestF1', tuned_k) AS (choice, chosen_k)"
    with_both_splits = sweep.filter("tested AND tuned_k IS NOT NULL")
    metrics = with_both_splits.selectExpr("*", thresholds_expr).filter("k = chosen_k")
    report = metrics.join(roc_auc(holdout, label, group_cols), group_cols)
    eval_set = f"concat({SPLIT}, '@', choice) AS eval_set"
    return report.selectExpr(quote(model_col), eval_set, *TUNED_METRICS)


def compare_models(scored: DataFrame, label: str, model_col: str = MODEL) -> DataFrame:
    """Compute each model's ``val_`` and ``test_`` metrics at threshold 0.5.

    ``is_best`` flags the highest validation AUC, with ties broken by ascending model name. Metrics
    for an empty split are null.
    """
    report = fixed_threshold_report(
        filter_splits(scored, "val", "test"), label, [model_col, SPLIT]
    )
    agg_exprs = {
        f"{split}_{metric}": f"max(if({SPLIT} = '{split}', {metric}, NULL))"
        for split in ("val", "test")
        for metric in COMPARISON_METRICS
    }
    comparison = checkpoint(aggregate(report, [model_col], agg_exprs))
    best = (
        comparison.filter("val_auc IS NOT NULL")
        .orderBy(desc("val_auc"), model_col)
        .first()
    )
    is_best = f"{quote(model_col)} <=> {literal(best[model_col])}" if best else "false"
    return with_columns(comparison, {"is_best": is_best})


def with_threshold_text(report: DataFrame) -> DataFrame:
    """Return the tuned val rows of a ``tuned_report``, with two name=value lines in ``text``."""
    template = literal("best_thr_val_f1=%.4f\nbest_f1_val=%.4f")
    tuned = report.filter(f"eval_set = '{TUNED_ON_VAL}'")
    return with_columns(tuned, {"text": f"format_string({template}, threshold, f1)"})


def _default_threshold_index(grid: ThresholdGrid) -> int:
    if DEFAULT_THRESHOLD not in grid.thresholds:
        raise ValueError(f"the threshold grid must include {DEFAULT_THRESHOLD}")
    return grid.thresholds.index(DEFAULT_THRESHOLD)
