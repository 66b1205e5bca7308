"""Import CSV exports into the input table directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id

from arrears.errors import InputError
from arrears.operators.columns import require_columns, union_all
from arrears.operators.parallel import map_concurrently
from arrears.operators.profiling import column_account
from arrears.sources import files
from arrears.sources.csv import read_csv
from arrears.sources.output import Output
from arrears.sources.scratch import self_cleaning


@self_cleaning
def import_csv(
    spark: SparkSession,
    tables: str,
    source: str,
    name: str,
    key: str | None = None,
    label: str | None = None,
    line_ending: str | None = None,
) -> DataFrame:
    """Import the CSV files at ``source`` as a table with inferred types and lowercase column names.

    Fails if the ``label`` column is missing from the header. If the ``key`` column is missing,
    it is generated as a unique surrogate key.
    """
    df = read_csv(spark, source, line_ending=line_ending)
    df = df.toDF(*(column.lower() for column in df.columns))
    require_columns(df, [label.lower()] if label else [], source)
    if key and key.lower() not in df.columns:
        df = df.select(monotonically_increasing_id().alias(key.lower()), "*")
    return Output(spark, tables).table(f"{name}.parquet", df)


def csv_inferred_import(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    labels: Sequence[str] = (),
    line_ending: str | None = None,
) -> DataFrame:
    """Import each ``<name>.csv`` in a directory with schema inference and profile its columns.

    ``output`` can then be used as an input table directory. ``labels`` lists the required label
    columns as TABLE=COLUMN pairs.
    """
    output_dir = Output.at(spark, output).folder
    label_by_table = dict(pair.split("=") for pair in labels)
    csv_names = (
        name for name in files.list_names(spark, tables) if name.endswith(".csv")
    )
    table_names = [name.removesuffix(".csv") for name in csv_names]
    if not table_names or not label_by_table.keys() <= set(table_names):
        raise InputError(
            f"{tables} must hold CSV exports, among them every labelled table"
        )

    def import_and_profile(name: str) -> DataFrame:
        source = f"{tables}/{name}.csv"
        label = label_by_table.get(name)
        df = import_csv(
            spark, output_dir, source, name, label=label, line_ending=line_ending
        )
        return column_account(df).select(lit(name).alias("table_name"), "*")

    return union_all(map_concurrently(spark, import_and_profile, table_names).values())
