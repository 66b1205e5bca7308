"""Order statistics (the value at a given rank), computed with histograms instead of a sort.

Each pass buckets the values in a range and narrows the range to the bucket containing the rank.
Counts are aggregated map-side, so duplicate values cause no skew, and only buckets containing a
target rank are collected. All columns and ranks share the same passes: two for up to a few
million rows, three for up to a hundred billion, and five in the worst case.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import Self

from pyspark.sql import DataFrame, Row

from arrears.functions.numeric import finite, leading_bits
from arrears.functions.sql import array_of, case_when, literal_array, over
from arrears.operators.columns import aggregate, melt, with_columns

MAX_BUCKETS = 1 << 16
_MAGNITUDE_BITS = 6


@dataclass(frozen=True)
class RankSearch:
    """A search for 0-based ``ranks`` among the ``size`` values of ``expression`` in [low, high].

    ``below`` is the number of values less than ``low``. ``slack`` is the allowed error in ranks.
    """

    expression: str
    ranks: Collection[int]
    size: int
    low: float
    high: float
    below: int = 0
    slack: int = 0

    @property
    def is_settled(self) -> bool:
        return self.low == self.high or self.size <= self.slack or not self.ranks

    def within(self, bucket: Row) -> Self:
        """Return this search narrowed to a histogram bucket and the ranks it contains."""
        ranks = [
            rank
            for rank in self.ranks
            if bucket.below <= rank < bucket.below + bucket.size
        ]
        bounds = {name: bucket[name] for name in ("size", "low", "high", "below")}
        return replace(self, ranks=ranks, **bounds)


def find_quantile_buckets(
    df: DataFrame, expressions: Sequence[str], probabilities: Sequence[float]
) -> list[Row]:
    """Bucket doubles by magnitude, as a first pass when their count and range are unknown.

    Returns, per expression ``position``, the buckets around each quantile with the ``total`` count
    of finite values, plus a bucket with null bounds for null and non-finite values.
    """
    values_df = with_columns(melt(df, expressions), {"value": finite("value")})
    counts_df = _count_by_bucket(
        values_df, {"cell": leading_bits("value", _MAGNITUDE_BITS)}
    )
    total_expr = f"sum(if(low IS NULL, 0, size)) {over(['position'])}"
    near_quantile = (
        "p -> p * (total - 1) > below - 1 AND p * (total - 1) < below + size"
    )
    condition = f"low IS NULL OR exists({literal_array(map(float, probabilities))}, {near_quantile})"
    return with_columns(counts_df, {"total": total_expr}).filter(condition).collect()


def find_values_at_ranks(
    df: DataFrame, searches: Sequence[RankSearch], max_buckets: int = MAX_BUCKETS
) -> dict[str, dict[int, float]]:
    """Return the value at each rank, per expression. Values must be all doubles or all bigints."""
    values_by_expr: dict[str, dict[int, float]] = defaultdict(dict)
    while searches:
        for search in searches:
            if search.is_settled:
                values_by_expr[search.expression] |= dict.fromkeys(
                    search.ranks, search.low
                )
        pending = [search for search in searches if not search.is_settled]
        searches = pending and _refine_searches(df, pending, max_buckets)
    return values_by_expr


def _refine_searches(
    df: DataFrame, searches: Sequence[RankSearch], max_buckets: int
) -> list[RankSearch]:
    """Narrow each range in one pass, by equal-width buckets or, once small, by distinct values."""

    def lookup_expr(values: list) -> str:
        return f"{literal_array(values)}[position]"

    is_small = f"{lookup_expr([s.size for s in searches])} <= {max_buckets}"
    # Using the point nearest zero as the origin preserves precision and avoids overflow.
    origin = lookup_expr([min(max(s.low, 0), s.high) for s in searches])
    width = lookup_expr([_bucket_width(s, max_buckets) for s in searches])
    counts_df = _count_by_bucket(
        _values_in_range(df, searches),
        {
            "cell": f"if({is_small}, NULL, floor((value - {origin}) / {width}))",
            "own_cell": f"if({is_small}, value, NULL)",
        },
    )
    buckets_df = with_columns(
        counts_df, {"below": f"below + {lookup_expr([s.below for s in searches])}"}
    )
    ranks = array_of(literal_array(search.ranks) for search in searches)
    matched_df = buckets_df.filter(
        f"exists({ranks}[position], rank -> rank >= below AND rank < below + size)"
    )
    return [searches[bucket.position].within(bucket) for bucket in matched_df.collect()]


def _values_in_range(df: DataFrame, searches: Sequence[RankSearch]) -> DataFrame:
    """Return each value that falls in a search's range, with that search's ``position``.

    Each expression is unpivoted once for all its searches, so their ranges must not overlap.
    """
    positions_by_expr = defaultdict(list)
    for position, search in enumerate(searches):
        positions_by_expr[search.expression].append(position)
    cases = []
    for i in range(max(map(len, positions_by_expr.values()))):
        candidates = [
            positions[i % len(positions)] for positions in positions_by_expr.values()
        ]
        low = literal_array(searches[position].low for position in candidates)
        high = literal_array(searches[position].high for position in candidates)
        in_range = f"value >= {low}[position] AND value <= {high}[position]"
        cases.append((in_range, f"{literal_array(candidates)}[position]"))
    assigned_df = melt(df, positions_by_expr).selectExpr(
        f"{case_when(cases)} AS position", "value"
    )
    return assigned_df.filter("position IS NOT NULL")


def _bucket_width(search: RankSearch, max_buckets: int) -> float:
    """Return a bucket width targeting well under ``max_buckets`` values each, for uniform data."""
    num_buckets = min(16 * search.size // max_buckets + 2, max_buckets)
    return max(
        float((Fraction(search.high) - Fraction(search.low)) / num_buckets), math.ulp(0)
    )


def _count_by_bucket(values_df: DataFrame, bucket_keys: Mapping[str, str]) -> DataFrame:
    agg_exprs = {"size": "count(*)", "low": "min(value)", "high": "max(value)"}
    counts_df = aggregate(
        with_columns(values_df, bucket_keys), ["position", *bucket_keys], agg_exprs
    )
    below_expr = f"sum(size) {over(['position'], 'low NULLS LAST')} - size"
    return with_columns(counts_df, {"below": below_expr})
