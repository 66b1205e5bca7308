"""Deduplicate rows and handle missing or out-of-range values."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType

from arrears.functions.numeric import clip, finite
from arrears.functions.sql import literal, over, quote, struct_of
from arrears.operators.columns import aggregate, columns_of_type, project, with_columns

FEATURE_CLIP_BOUND = 1e9


def nonfinite_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, so missing values have a single representation."""
    fractional_cols = columns_of_type(rows, FractionalType)
    return with_columns(rows, {name: finite(quote(name)) for name in fractional_cols})


def drop_incomplete(rows: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default)."""
    # Use one predicate per column. With the single multi-column predicate from ``na.drop``, the
    # optimizer's work doubles for each of those columns that is renamed downstream.
    names = list(columns or rows.columns)
    fractional_cols = columns_of_type(rows, FractionalType)
    predicates = [f"{quote(name)} IS NOT NULL" for name in names]
    predicates += [
        f"NOT isnan({quote(name)})" for name in names if name in fractional_cols
    ]
    return rows.filter(" AND ".join(predicates))


def drop_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on all non-key columns, keeping the row with the lowest keys."""
    value_cols = [name for name in rows.columns if name not in keys]
    if len(keys) == 1:
        # A scalar min allows hash aggregation; min over a struct requires a sort.
        min_key_exprs = {key: f"min({quote(key)})" for key in keys}
    else:
        min_key_exprs = {key: f"min({struct_of(keys)}).{quote(key)}" for key in keys}
    return project(aggregate(rows, value_cols, min_key_exprs), rows.columns)


def drop_duplicates_within_batch(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    On a stream, ``dropDuplicates`` sends every duplicate of a row to the same task. Running this
    first prevents a row with millions of duplicates from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.column_names).aggregate(
                []
            ).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def keep_latest(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key.

    Spark applies the rank limit in every task before the shuffle, so even a hot key with many
    versions shuffles only one row per task.
    """
    order_by = ", ".join(f"{quote(name)} DESC" for name in version)
    ranked = rows.selectExpr("*", f"row_number() {over(keys, order_by)} AS _age")
    return ranked.filter("_age = 1").drop("_age")


def fill_constant(
    rows: DataFrame, columns: Iterable[str], value: float = 0
) -> DataFrame:
    """Replace nulls in the given columns with a constant."""
    fill_exprs = {
        name: f"coalesce({quote(name)}, {literal(value)})" for name in columns
    }
    return with_columns(rows, fill_exprs)


def clip_columns(
    rows: DataFrame, columns: Iterable[str], bound: float = FEATURE_CLIP_BOUND
) -> DataFrame:
    """Clip the columns to [-bound, bound], returning them as doubles."""
    return with_columns(rows, {name: clip(quote(name), bound) for name in columns})
