"""Backfill a merged table in batches, skipping already merged batches after a restart."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.sql import literal, quote
from arrears.operators.parallel import map_concurrently
from arrears.sources.merged_table import MergedTable

DEFAULT_NUM_BATCHES = 3


def split_into_batches(df: DataFrame, column: str, n_batches: int) -> list[DataFrame]:
    """Split rows into at most ``n_batches`` ranges of a non-null integer or timestamp column."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None:
        return [df]
    starts = sorted({low + (high - low) * i // n_batches for i in range(n_batches)})
    sql_type = df.schema[column].dataType.simpleString()
    bounds = [
        f"{quote(column)} >= CAST({literal(str(start))} AS {sql_type})"
        for start in starts
    ]
    predicates = (
        f"{lower} AND NOT {upper}" for lower, upper in pairwise([*bounds, "false"])
    )
    return [df.filter(predicate) for predicate in predicates]


def content_fingerprint(df: DataFrame) -> str:
    """Build a SQL checksum aggregate that reflects values and duplicates but ignores row order."""
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to an adjacent column.
    hash_args = ", ".join(f"{name}, isnull({name})" for name in map(quote, df.columns))
    return f"count(*) || ':' || coalesce(sum(CAST(xxhash64({hash_args}) AS DECIMAL(38))), 0)"


def merge_batches(
    table: MergedTable,
    batches: Sequence[DataFrame],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Transform and merge each batch whose content fingerprint is new, then return the table."""

    def compute_fingerprint(index: int) -> str:
        return batches[index].selectExpr(content_fingerprint(batches[index])).first()[0]

    for index, fingerprint in map_concurrently(
        table.spark, compute_fingerprint, range(len(batches))
    ).items():
        if fingerprint not in table.merged_batches():
            table.merge(transform(batches[index]), {fingerprint: True})
    return table.read()
