"""Input readers for the loan jobs."""

from pyspark.sql import DataFrame, SparkSession

from arrears.features.loan_states import STATUS_COLUMN
from arrears.sources.schemas import LOAN_KEY, LOAN_LABEL
from arrears.sources.tables import read_table


def read_loan_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Read ``loans_raw`` (one row per loan snapshot), requiring the status column."""
    return read_table(spark, tables, "loans_raw", required=[STATUS_COLUMN])


def read_prepared_loans(
    spark: SparkSession, tables: str, label: str = LOAN_LABEL
) -> DataFrame:
    """Read ``loans_prepared``, requiring the key and label columns."""
    return read_table(spark, tables, "loans_prepared", required=[LOAN_KEY, label])
