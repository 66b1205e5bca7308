"""Streaming jobs.

Each job reads a table's files as they arrive and resumes from its checkpoint when rerun with the
same ``output``. It stops once it has caught up, unless ``every`` sets a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from arrears.features.applications import installment_features
from arrears.features.loan_states import with_label
from arrears.operators.cleaning import drop_duplicates_within_batch
from arrears.operators.columns import project
from arrears.operators.evaluation import MODEL
from arrears.operators.roc import filter_valid_scores
from arrears.operators.thresholds import CONFUSION, threshold_metrics, with_prediction
from arrears.plans.cards.inputs import read_stored_forest
from arrears.sources.output import Output
from arrears.sources.schemas import (
    APPLICANT_KEY,
    CARD_KEY,
    LOAN_KEY,
    LOAN_LABEL,
    SCORE_LABEL,
)
from arrears.sources.scratch import self_cleaning
from arrears.sources.tables import read_table_stream
from arrears.streaming.sinks import append_stream, upsert_stream


@self_cleaning
def stream_card_scoring(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score card accounts with the stored forest as they arrive."""
    out = Output.at(spark, output)
    forest = read_stored_forest(spark, tables).prepared()
    accounts = read_table_stream(spark, tables, "card_accounts")

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return with_prediction(forest.score(batch_df, [CARD_KEY]))

    return append_stream(accounts, out, "scores", every, prepare=score_batch)


def stream_loan_labels(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert training labels as loan states arrive, retracting the labels of cured loans.

    Unlabelled states are stored as tombstones, so a late, older state cannot restore the label.
    """
    states = with_label(read_table_stream(spark, tables, "loans_raw"))
    labels = project(states, [LOAN_KEY, "updated_at", LOAN_LABEL])
    out = Output.at(spark, output)
    latest = upsert_stream(
        labels, out, "labels", every, keys=[LOAN_KEY], version="updated_at"
    )
    return latest.filter(f"{LOAN_LABEL} IS NOT NULL")


def stream_installments_rollup(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each applicant's repayment features as payments arrive."""
    features = installment_features(
        read_table_stream(spark, tables, "installments_payments")
    )
    return upsert_stream(
        features, Output.at(spark, output), "features", every, [APPLICANT_KEY]
    )


def stream_score_monitor(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track daily quality metrics per model, handling late and duplicate scores.

    Each case is counted once per model, on its event date, however late it arrives. A watermark
    cannot guarantee this, so the state store retains one key per case and model.
    """
    scores = filter_valid_scores(
        read_table_stream(spark, tables, "score_log"), SCORE_LABEL
    )
    keys = [MODEL, "score_date"]
    dated = project(
        scores, ["case_id", MODEL, SCORE_LABEL, "score"], {keys[1]: "date(scored_at)"}
    )
    deduplicated = drop_duplicates_within_batch(dated).dropDuplicates(
        ["case_id", MODEL]
    )
    report = threshold_metrics(deduplicated, SCORE_LABEL, keys).selectExpr(
        *keys, "n_rows AS n_cases", "mean_score", *CONFUSION, "f1", "logloss"
    )
    return upsert_stream(report, Output.at(spark, output), "daily_quality", every, keys)
