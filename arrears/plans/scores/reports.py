"""Score evaluation jobs. Rows without a label or a score in [0, 1] are excluded."""

from pyspark.sql import DataFrame, SparkSession

from arrears.models.stacking import fit_blend
from arrears.operators import evaluation
from arrears.operators.columns import aggregate, project, with_columns
from arrears.operators.evaluation import MODEL
from arrears.operators.labels import count_classes
from arrears.operators.parallel import run_concurrently
from arrears.operators.roc import (
    approximate_roc_auc,
    roc_auc,
    roc_curve,
    filter_valid_scores,
)
from arrears.operators.sampling import FOLD, SPLIT, filter_splits
from arrears.operators.thresholds import (
    CONFUSION,
    RATES,
    threshold_metrics,
    threshold_sweep,
)
from arrears.sources.output import Output
from arrears.sources.schemas import SCORE_LABEL
from arrears.sources.scratch import checkpoint
from arrears.sources.tables import create_local_df, read_table

_BLENDED = ("boost_a", "boost_b")


def score_roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact area under the ROC curve per model, split and fold."""
    group_cols = [MODEL, SPLIT, FOLD]
    return roc_auc(
        _read_valid_scores(spark, tables), SCORE_LABEL, group_cols
    ).selectExpr(
        *group_cols,
        "n_rows",
        "n_positive",
        "n_positive / n_rows AS positive_rate",
        "auc",
    )


def score_roc_auc_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the AUC per model and split within 0.002, without sorting the scores."""
    return approximate_roc_auc(
        _read_valid_scores(spark, tables), SCORE_LABEL, [MODEL, SPLIT]
    )


def score_roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Return every point of each model's ROC curve on the test split."""
    return roc_curve(
        filter_splits(_read_valid_scores(spark, tables), "test"), SCORE_LABEL, [MODEL]
    )


def score_threshold_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Report confusion counts, rates and log loss per model and split at threshold 0.5."""
    metrics = threshold_metrics(
        _read_valid_scores(spark, tables), SCORE_LABEL, [MODEL, SPLIT]
    )
    return project(metrics, [MODEL, SPLIT, *CONFUSION, *RATES, "logloss"])


def score_threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compute precision, recall and F1 at 81 thresholds on val, and flag each model's best."""
    sweep = threshold_sweep(
        filter_splits(_read_valid_scores(spark, tables), "val"), SCORE_LABEL, [MODEL]
    )
    return sweep.drop("logloss", "accuracy")


def score_holdout_report(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise each model on test: AUC, the best F1 threshold and metrics at that threshold."""
    return evaluation.holdout_report(
        filter_splits(_read_valid_scores(spark, tables), "test"), SCORE_LABEL
    )


def score_tuned_report(spark: SparkSession, tables: str) -> DataFrame:
    """Tune each model's threshold on val, and report val and test at 0.5 and at that threshold."""
    return evaluation.tuned_report(_read_valid_scores(spark, tables), SCORE_LABEL)


def score_model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the models' val and test metrics and select the best model by val AUC."""
    return evaluation.compare_models(_read_valid_scores(spark, tables), SCORE_LABEL)


def score_report_export(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each model's metrics and tuned threshold to files, and read the thresholds back.

    Each model's directory name combines a path-safe prefix of the model name with a hash of the
    full name, so any name works on any file system. The metric files contain the original name.
    A rerun overwrites the files.
    """
    out = Output.at(spark, output, "replace")
    dir_expr = (
        f"concat(regexp_extract({MODEL}, '[A-Za-z0-9_]{{0,40}}', 0), '_', md5({MODEL}))"
    )
    report = checkpoint(
        with_columns(score_tuned_report(spark, tables), {"model": dir_expr})
    )
    thresholds = evaluation.with_threshold_text(report).select("model", MODEL, "text")
    run_concurrently(
        spark,
        lambda: out.file_per_group("metrics_csv", report, "model", "csv"),
        lambda: out.file_per_group("metrics_json", report, "model", "json"),
        lambda: out.file_per_group(
            "thresholds", thresholds.drop(MODEL), "model", "text"
        ),
    )
    contents = spark.read.text(
        out.path("thresholds"), wholetext=True, recursiveFileLookup=True
    )
    lines = contents.selectExpr(
        "regexp_extract(_metadata.file_path, 'model=([^/]+)/[^/]+$') AS model",
        "posexplode(regexp_extract_all(value, '.+', 0)) AS (lines_above, line_text)",
    )
    model_lines = lines.join(thresholds, "model")
    return model_lines.selectExpr(MODEL, "lines_above + 1 AS line_no", "line_text")


def score_stacker_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a logistic stacker on two boosters' out-of-fold scores.

    Returns an empty DataFrame unless both classes are present.
    """
    scores = filter_splits(_read_valid_scores(spark, tables), "train")
    pivot_exprs = {
        name: f"max(if({MODEL} = '{name}', score, NULL))" for name in _BLENDED
    }
    pivot_exprs[SCORE_LABEL] = (
        f"max(if({MODEL} = '{_BLENDED[0]}', {SCORE_LABEL}, NULL))"
    )
    cases = aggregate(
        scores.filter(scores[MODEL].isin(*_BLENDED)), ["case_id"], pivot_exprs
    )
    cases = checkpoint(cases.na.drop())
    counts, terms = count_classes(cases, SCORE_LABEL), {}
    if counts.negatives and counts.positives:
        blend = fit_blend(cases, ["case_id"], _BLENDED, SCORE_LABEL)
        terms = {"intercept": blend.intercept, **blend.coefficients}
    rows = [(term, coefficient, counts.total) for term, coefficient in terms.items()]
    return create_local_df(
        spark, rows, "term string, coefficient double, n_cases bigint"
    )


def _read_valid_scores(spark: SparkSession, tables: str) -> DataFrame:
    return filter_valid_scores(
        read_table(spark, tables, "score_log", [SCORE_LABEL]), SCORE_LABEL
    )
