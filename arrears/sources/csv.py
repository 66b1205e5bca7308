"""Read and write RFC 4180 CSV with a header. Quotes in quoted fields are escaped by doubling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructType

from arrears.functions.sql import case_when, literal, quote
from arrears.operators.columns import aggregate, columns_of_type, melt, with_columns
from arrears.sources.csv_records import read_records

DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_HAS_UNBALANCED_QUOTES = (
    """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
)
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"(?i)\A(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|inf|infinity)|nan)\z"
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CSV_WRITE_OPTIONS = DIALECT | {
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
    "timestampFormat": f"{_TIMESTAMP_FORMAT}XXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV directory, preserving precision, microseconds and surrounding whitespace."""
    df.write.options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    free_text: bool | None = None,
    line_ending: str | None = None,
) -> DataFrame:
    """Read CSV files, converting empty fields and NaN to null.

    The reading job fails on a malformed row, or on a header that differs from ``schema`` or from
    the other files' headers. Without a schema, column names are preserved and an extra full scan
    infers each column as bigint, double or string. All-null columns default to double.

    Large files are split across tasks even if they contain ``free_text``: multiline quoted fields,
    which ``read_records`` preserves exactly. By default, these are detected by scanning the lines.
    """
    if free_text is None:
        lines = spark.read.text(path, lineSep=line_ending)
        free_text = not lines.filter(_HAS_UNBALANCED_QUOTES).isEmpty()
    if free_text:
        df = read_records(spark, path, DIALECT, schema, line_ending).select("fields.*")
    else:
        reader = spark.read.options(**DIALECT, enforceSchema=False, mode="FAILFAST")
        df = reader.csv(path, schema=schema, lineSep=line_ending)
    return nan_to_null(_with_inferred_types(df) if schema is None else df)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN, which exports use for missing numbers, with null. Infinities are preserved."""
    double_cols = columns_of_type(df, DoubleType)
    return with_columns(
        df, {name: f"nanvl({quote(name)}, NULL)" for name in double_cols}
    )


def _with_inferred_types(raw_df: DataFrame) -> DataFrame:
    """Cast each column to the narrowest type that fits its values: bigint, double or string.

    Spark's schema inference would convert codes such as '5d', 'true' or '2024-01' to other types.
    """
    is_integer = f"value RLIKE {literal(_INTEGER_PATTERN)} AND try_cast(value AS BIGINT) IS NOT NULL"
    type_rank = case_when(
        [(is_integer, "0"), (f"value RLIKE {literal(_NUMBER_PATTERN)}", "1")], "2"
    )
    values = melt(raw_df, map(quote, raw_df.columns)).filter("value IS NOT NULL")
    max_ranks = dict(
        aggregate(values, ["position"], {"type": f"max({type_rank})"}).collect()
    )
    casts = {
        name: f"{('bigint', 'double', 'string')[max_ranks.get(position, 1)]}({quote(name)})"
        for position, name in enumerate(raw_df.columns)
    }
    return with_columns(raw_df, casts)
