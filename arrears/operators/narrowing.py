"""Downcast numeric columns to the smallest types that fit their values, to save storage."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegralType

from arrears.functions.sql import quote
from arrears.operators.columns import aggregate, numeric_columns, with_columns
from arrears.operators.statistics import melt_finite

FLOAT_TOLERANCE = 5e-4
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}


class DowncastSpec(NamedTuple):
    """A column's source and target types, and the range of its finite values."""

    column_name: str
    source_type: str
    narrow_type: str
    min_value: float | None
    max_value: float | None


def fit_downcast_types(
    df: DataFrame, tolerance: float = FLOAT_TOLERANCE
) -> list[DowncastSpec]:
    """Choose a target type for each numeric column in one pass.

    Integers use the smallest signed type that fits their range. Doubles become floats if the
    rounding error of every finite value is within ``tolerance``.
    """
    columns = numeric_columns(df)
    melted = melt_finite(df, columns)
    agg_exprs = {
        "low": "min(value)",
        "high": "max(value)",
        "loss": "max(abs(value - float(value)))",
    }
    stats = {
        row[0]: row[1:] for row in aggregate(melted, ["position"], agg_exprs).collect()
    }
    specs = []
    for position, name in enumerate(columns):
        low, high, max_error = stats.get(position, (None, None, None))
        source_type = df.schema[name].dataType
        target_type = source_type.simpleString()
        if isinstance(source_type, IntegralType):
            target_type = _smallest_integer_type(low or 0, high or 0)
        elif isinstance(source_type, DoubleType) and (max_error or 0) <= tolerance:
            target_type = "float"
        specs.append(
            DowncastSpec(name, source_type.simpleString(), target_type, low, high)
        )
    return specs


def downcast_columns(df: DataFrame, specs: Iterable[DowncastSpec]) -> DataFrame:
    """Cast the columns to their target types."""
    casts = {
        s.column_name: f"CAST({quote(s.column_name)} AS {s.narrow_type})" for s in specs
    }
    return with_columns(df, casts)


def _smallest_integer_type(low: float, high: float) -> str:
    for type_name, bits in _INTEGER_BITS.items():
        if -(2 ** (bits - 1)) <= low and high < 2 ** (bits - 1):
            return type_name
    return "bigint"
