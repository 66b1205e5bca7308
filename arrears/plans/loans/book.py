"""Load loan exports, upsert them into the loan book, and prepare loans for modelling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from arrears.errors import InputError
from arrears.features.loan_states import (
    STATUS_COLUMN,
    finished_loans,
    labelled_states,
    latest_states,
)
from arrears.functions.rowwise import row_count_if
from arrears.operators.columns import project
from arrears.operators.deliveries import (
    DEFAULT_NUM_BATCHES,
    split_into_batches,
    merge_batches,
)
from arrears.plans.loans.inputs import read_loan_snapshots
from arrears.sources import files
from arrears.sources.csv import DIALECT, nan_to_null, read_csv
from arrears.sources.csv_records import read_records
from arrears.sources.merged_table import MergedTable
from arrears.sources.output import Output
from arrears.sources.schemas import LOAN_KEY, LOAN_LABEL, declared_schema
from arrears.sources.scratch import self_cleaning

_BLOCK_BYTES = 128 << 20
_SOURCE_LINES = ("record_no", "first_line", "n_lines")


def merge_loan_exports(deliveries: Sequence[DataFrame], out: Output) -> DataFrame:
    """Upsert export batches into ``loan_book``. Batches may overlap or arrive out of order."""
    loan_book = MergedTable(out.spark, out.path("loan_book"), latest_states)
    return merge_batches(loan_book, deliveries)


@self_cleaning
def loan_csv_load(
    spark: SparkSession, tables: str, output: str | None = None, line_ending: str = "\n"
) -> DataFrame:
    """Load ``loans_raw.csv`` into ``loans_raw.parquet``, preserving free-text fields.

    Fails if a file's header differs from the declared schema or a row is malformed. The export
    may be one file or a directory of part files; large files are split across tasks either way.
    """
    schema = declared_schema("loans_raw")
    loans = read_csv(spark, f"{tables}/loans_raw.csv", schema, line_ending=line_ending)
    return Output.at(spark, output).table("loans_raw.parquet", loans)


@self_cleaning
def loan_export_records(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    file: str = "loans_raw.csv",
    block_bytes: int | None = None,
) -> DataFrame:
    """Load one export ``file``, adding each record's position and source line range.

    Writes all columns to ``loans_raw.parquet``, plus ``record_no``, ``first_line``, ``n_lines``
    and ``n_missing`` (the number of empty or absent fields). Returns these metadata columns with
    the loan key, update timestamp and free-text fields. The file is read in blocks, by default at
    least one per core. Fails with the line number on an unclosed quote or a record with too many
    fields.
    """
    path = f"{tables}/{file}"
    schema = declared_schema("loans_raw")
    if not files.is_file(spark, path):
        raise InputError(f"{path} is not a file")
    bytes_per_core = (
        files.size(spark, path) // max(spark.sparkContext.defaultParallelism, 2) + 1
    )
    block_bytes = block_bytes or min(bytes_per_core, _BLOCK_BYTES)
    records = read_records(
        spark, path, DIALECT, schema, block_bytes=block_bytes, allow_short=True
    )
    null_checks = (
        f"fields.{name} IS NULL" for name in records.schema["fields"].dataType.names
    )
    flattened_df = records.selectExpr(
        *_SOURCE_LINES, f"{row_count_if(null_checks)} AS n_missing", "fields.*"
    )
    loans = Output.at(spark, output).table(
        "loans_raw.parquet", nan_to_null(flattened_df)
    )
    result_columns = ["n_missing", LOAN_KEY, "updated_at", "emp_title", "loan_desc"]
    return project(loans, [*_SOURCE_LINES, *result_columns])


def loan_book_upsert(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert the export in time-based batches, keeping the latest snapshot of each loan."""
    batches = split_into_batches(
        read_loan_snapshots(spark, tables), "updated_at", deliveries
    )
    return merge_loan_exports(batches, Output.at(spark, output))


def loan_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Label the snapshots that have a terminal loan status and drop the rest."""
    snapshots = labelled_states(read_loan_snapshots(spark, tables))
    return project(snapshots, [LOAN_KEY, "updated_at", STATUS_COLUMN, LOAN_LABEL])


def loan_prepare(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write ``loans_prepared.parquet``: one labelled row per finished loan, no leakage columns."""
    loans = finished_loans(read_loan_snapshots(spark, tables))
    return Output.at(spark, output).table("loans_prepared.parquet", loans)
