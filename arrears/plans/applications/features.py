"""Jobs that build per-table applicant features and the joined feature matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from arrears.errors import InputError
from arrears.features import applications as applicant
from arrears.operators.columns import aggregate, numeric_columns, union_all
from arrears.operators.deliveries import (
    DEFAULT_NUM_BATCHES,
    content_fingerprint,
    split_into_batches,
)
from arrears.operators.imputation import impute_medians
from arrears.operators.parallel import map_concurrently
from arrears.operators.profiling import approximate_snapshot
from arrears.plans.applications.inputs import (
    NOT_FEATURES,
    read_sources,
    unfilled_matrix,
)
from arrears.sources.merged_table import MergedTable
from arrears.sources.output import Output
from arrears.sources.scratch import self_cleaning
from arrears.sources.tables import read_table

_MONTH = "months_balance"


def merge_card_statements(batches: Sequence[DataFrame], out: Output) -> DataFrame:
    """Merge batches of complete statement months into the stored rollup and return its features.

    The table records each month's row count and fingerprint, so a month redelivered in any batch
    is skipped. A changed month (e.g. from late-arriving statements) cannot be subtracted from the
    stored aggregates. In that case the rollup is rebuilt if the batches contain every stored month
    and none has lost rows; otherwise the job fails before merging anything.
    """
    rollup = applicant.card_balance_rollup(batches[0])
    table = MergedTable(out.spark, out.path("card_balance_rollup"), rollup.combine)
    stored, incoming, deduped_batches = table.merged_batches(), {}, []
    for batch, months in map_concurrently(
        out.spark, _get_month_metadata, batches
    ).items():
        if conflicts := [
            m for m, metadata in months.items() if incoming.get(m, metadata) != metadata
        ]:
            raise InputError(
                f"month {conflicts[0]} differs between batches; give whole months"
            )
        deduped_batches.append(
            (batch, [month for month in months if month not in incoming])
        )
        incoming |= months

    def aggregate_months(batch: DataFrame, months: list[str]) -> DataFrame:
        return rollup.partials(
            batch.filter(batch[_MONTH].isin([int(month) for month in months]))
        )

    if changed := [
        month for month in stored if incoming.get(month, stored[month]) != stored[month]
    ]:
        if any(
            m not in incoming or incoming[m]["n_rows"] < stored[m]["n_rows"]
            for m in stored
        ):
            raise InputError(
                f"month {changed[0]} differs from what was merged; "
                "offer all months in full to have the roll-up rebuilt"
            )
        table.replace(
            union_all(aggregate_months(*entry) for entry in deduped_batches), incoming
        )
        return rollup.finish(table.read())
    for batch, months in deduped_batches:
        if (
            new_months := [month for month in months if month not in stored]
        ) or not stored:
            table.merge(
                aggregate_months(batch, new_months),
                {month: incoming[month] for month in new_months},
            )
    return rollup.finish(table.read())


def _get_month_metadata(batch: DataFrame) -> dict[str, dict]:
    agg_exprs = {
        "record": f"struct(count(*) AS n_rows, {content_fingerprint(batch)} AS fingerprint)"
    }
    metadata_rows = aggregate(batch, [_MONTH], agg_exprs).collect()
    return {str(month): metadata.asDict() for month, metadata in metadata_rows}


def application_features(spark: SparkSession, tables: str) -> DataFrame:
    """Derive age, tenure, rating, ratio, document and encoded category features per application."""
    return applicant.applicant_features(
        read_table(spark, tables, "applications", NOT_FEATURES)
    )


def category_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the string columns' category encodings, assigned by first appearance in key order."""
    sources = {
        name: read_table(spark, tables, name) for name in applicant.ENCODING_ORDER_KEYS
    }
    return applicant.CategoryEncodings.fit(sources).entries()


def rollup_bureau(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate each applicant's credit records with other lenders."""
    return applicant.bureau_features(read_table(spark, tables, "bureau"))


def rollup_previous(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate each applicant's previous applications."""
    return applicant.previous_features(
        read_table(spark, tables, "previous_applications")
    )


def rollup_pos_cash(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate each applicant's monthly point-of-sale and cash loan balances."""
    return applicant.pos_cash_features(read_table(spark, tables, "pos_cash_balance"))


def rollup_card_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate each applicant's monthly card statements."""
    return applicant.card_balance_features(
        read_table(spark, tables, "credit_card_balance")
    )


def rollup_installments(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate each applicant's installment history, including payment delays and ratios."""
    return applicant.installment_features(
        read_table(spark, tables, "installments_payments")
    )


def card_balance_rollup_merge(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Update the card statement features incrementally, without reprocessing earlier months."""
    statements_df = read_table(spark, tables, "credit_card_balance")
    batches = split_into_batches(statements_df, _MONTH, deliveries)
    return merge_card_statements(batches, Output.at(spark, output))


def application_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Join the five history rollups to applications; impute missing values with exact medians."""
    matrix_df, _ = unfilled_matrix(read_sources(spark, tables))
    return impute_medians(matrix_df, numeric_columns(matrix_df, NOT_FEATURES))


@self_cleaning
def application_medians_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each feature's median within a rank error of 0.001 and count its missing values."""
    matrix_df, _ = unfilled_matrix(read_sources(spark, tables))
    medians_df = approximate_snapshot(
        matrix_df, numeric_columns(matrix_df, NOT_FEATURES), percents=[50]
    )
    return medians_df.selectExpr(
        "column_name AS feature", "n_values", "n_missing", "value AS median"
    )
