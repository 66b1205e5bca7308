"""Counts, moments and quantiles of many numeric columns at once.

Null, NaN and infinite values are treated as missing. Results contain one entry per column.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil, floor, inf
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from arrears.functions.numeric import finite
from arrears.functions.sql import quote
from arrears.operators.columns import aggregate, melt, with_columns
from arrears.operators.order_statistics import (
    RankSearch,
    find_quantile_buckets,
    find_values_at_ranks,
)


@dataclass(frozen=True)
class ColumnStats:
    """Single-pass summary statistics for a column. ``std`` is the sample standard deviation."""

    n_values: int = 0
    n_missing: int = 0
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    std: float | None = None


class Quantiles(NamedTuple):
    """A column's exact counts and its quantile for each requested probability."""

    n_values: int
    n_missing: int
    values: list[float | None]


def melt_finite(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns as doubles, replacing NaN and infinities with null."""
    values_df = melt(df, [f"double({quote(name)})" for name in columns], id_cols)
    return with_columns(values_df, {"value": finite("value")})


def column_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnStats]:
    """Compute summary statistics for the columns in a single pass."""
    stats = dict.fromkeys(columns, ColumnStats())
    if not columns:
        return stats
    agg_exprs = {
        "n_values": "count(value)",
        "n_missing": "count(*) - count(value)",
        "low": "min(value)",
        "high": "max(value)",
        "mean": "avg(value)",
        "std": "stddev_samp(value) * int(min(value) < max(value))",
    }
    stats_df = aggregate(melt_finite(df, columns), ["position"], agg_exprs)
    for position, *stat_values in stats_df.collect():
        stats[columns[position]] = ColumnStats(*stat_values)
    return stats


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
    only_with_gaps: bool = False,
) -> dict[str, Quantiles]:
    """Compute each column's quantiles, which are None if it has no values.

    With n sorted values indexed from 0, quantile p is interpolated at position p * (n - 1).
    Allowing a ``rank_error``, as a fraction of n, skips the final passes on large tables.
    With ``only_with_gaps``, quantiles are also None for columns with no missing values.
    """
    expressions = [f"double({quote(name)})" for name in columns]
    buckets: list[list[Row]] = [[] for _ in columns]
    for bucket in find_quantile_buckets(df, expressions, probabilities):
        buckets[bucket.position].append(bucket)
    first_pass = [
        _FirstPassStats(*column, probabilities) for column in zip(expressions, buckets)
    ]
    selected = [
        column for column in first_pass if column.n_missing or not only_with_gaps
    ]
    values_by_expr = find_values_at_ranks(
        df, [s for column in selected for s in column.searches(rank_error)]
    )
    return {
        name: c.quantiles(values_by_expr[c.expression])
        for name, c in zip(columns, first_pass)
    }


@dataclass(frozen=True)
class _FirstPassStats:
    """A column's histogram buckets and counts from the first pass."""

    expression: str
    cells: Sequence[Row]
    probabilities: Sequence[float]

    @property
    def n_values(self) -> int:
        return self.cells[0].total if self.cells else 0

    @property
    def n_missing(self) -> int:
        return sum(bucket.size for bucket in self.cells if bucket.low is None)

    @property
    def positions(self) -> list[float]:
        return [probability * (self.n_values - 1) for probability in self.probabilities]

    def searches(self, rank_error: float) -> list[RankSearch]:
        ranks = {
            round_fn(position)
            for position in self.positions
            for round_fn in (floor, ceil)
        }
        tolerance = floor(rank_error * self.n_values)
        full_search = RankSearch(
            self.expression, ranks, self.n_values, -inf, inf, slack=tolerance
        )
        return [
            full_search.within(bucket)
            for bucket in self.cells
            if bucket.low is not None
        ]

    def quantiles(self, values_by_rank: Mapping[int, float]) -> Quantiles:
        values = [_interpolate(values_by_rank, position) for position in self.positions]
        return Quantiles(self.n_values, self.n_missing, values)


def _interpolate(values_by_rank: Mapping[int, float], position: float) -> float | None:
    if not values_by_rank:
        return None
    lower = values_by_rank[floor(position)]
    upper = values_by_rank[ceil(position)]
    weight = position % 1
    return min(max(lower * (1 - weight) + upper * weight, lower), upper)
