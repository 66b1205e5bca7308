"""Select, validate, project and unpivot the columns of wide DataFrames."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from arrears.errors import InputError
from arrears.functions.sql import (
    array_of,
    literal_array,
    alias_expressions,
    quote,
    disable_codegen_if_large,
)


def columns_of_type(
    df: DataFrame, data_type: type[DataType], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of columns of the given type, in schema order."""
    fields = (field for field in df.schema if isinstance(field.dataType, data_type))
    return [field.name for field in fields if field.name not in exclude]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names, in schema order."""
    return columns_of_type(df, NumericType, exclude)


def string_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the string column names, in schema order."""
    return columns_of_type(df, StringType, exclude)


def columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with ``prefix`` (case-insensitive), in schema order."""
    return [name for name in df.columns if name.lower().startswith(prefix.lower())]


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "the table"
) -> None:
    """Raise ``InputError`` with the table and column names if any required columns are missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise InputError(f"{table_name} lacks the column(s) {', '.join(missing)}")


def project(
    df: DataFrame,
    keep_cols: Iterable[str],
    expressions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select ``keep_cols`` followed by the named scalar SQL expressions."""
    columns = dict(expressions or {})
    computed = {name: expr for name, expr in columns.items() if expr != quote(name)}
    columns |= zip(computed, disable_codegen_if_large(computed.values()))
    return df.selectExpr(*map(quote, keep_cols), *alias_expressions(columns))


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions, in one projection."""
    return project(
        df, [], {name: quote(name) for name in df.columns} | dict(expressions)
    )


def aggregate(
    df: DataFrame, group_cols: Iterable[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by columns and compute named SQL aggregates."""
    return df.groupBy(*map(quote, group_cols)).agg(
        *map(F.expr, alias_expressions(expressions))
    )


def melt(
    df: DataFrame, expressions: Iterable[str], keep_cols: Iterable[str] = ()
) -> DataFrame:
    """Unpivot to one (``position``, ``value``) row per input row and expression.

    A single grouped aggregation can then cover all columns, avoiding a separate pass or a copy of
    the generated code for each column.
    """
    id_cols = list(map(quote, keep_cols))
    exprs = list(expressions)
    # Pack into an array first: Spark skips codegen for a generator with over 100 input columns.
    packed = df.selectExpr(*id_cols, f"{array_of(exprs)} AS _values").filter(
        str(bool(exprs))
    )
    return packed.selectExpr(*id_cols, "posexplode_outer(_values) AS (position, value)")


def map_positions_to_names(
    df: DataFrame, names: Sequence[str], output_col: str
) -> DataFrame:
    """Replace ``position`` in a melted DataFrame with the matching name, as the first column."""
    other_cols = {name: quote(name) for name in df.columns if name != "position"}
    return project(
        df, [], {output_col: f"string({literal_array(names)}[position])"} | other_cols
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
