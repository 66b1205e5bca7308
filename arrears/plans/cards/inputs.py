"""Input readers for the credit card jobs."""

from pyspark.sql import DataFrame, SparkSession

from arrears.models.forest import Forest
from arrears.sources import files
from arrears.sources.card_files import read_lines
from arrears.sources.schemas import CARD_INPUTS, CARD_KEY
from arrears.sources.tables import read_table


def read_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Read the ``card_accounts`` table."""
    return read_table(spark, tables, "card_accounts", required=[CARD_KEY])


def read_card_lines(
    spark: SparkSession, tables: str, ids_from_names: bool = False
) -> DataFrame:
    """Read raw lines from ``card_files``, falling back to the ``card_file_lines`` table."""
    if files.exists(spark, f"{tables}/card_files"):
        return read_lines(spark, f"{tables}/card_files", ids_from_names)
    return read_table(spark, tables, "card_file_lines")


def read_stored_forest(spark: SparkSession, tables: str) -> Forest:
    """Load the model stored in ``card_forest``, which uses the 23 account input columns."""
    return Forest(read_table(spark, tables, "card_forest"), CARD_INPUTS)
