"""Row-wise statistics across columns, such as six monthly bills.

These unroll into scalar arithmetic, which Spark compiles; its array functions are interpreted.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations

from arrears.functions.numeric import EPSILON, flag, ratio
from arrears.functions.sql import literal


def _row_sum(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms) or '0'})"


def row_sum(values: Iterable[str]) -> str:
    """Return the sum of the non-null values, or 0 if all are null."""
    return _row_sum(f"coalesce({value}, 0)" for value in values)


def row_count_if(conditions: Iterable[str]) -> str:
    """Count the true conditions, treating null as false."""
    return _row_sum(map(flag, conditions))


def row_count(values: Iterable[str]) -> str:
    """Count the non-null values."""
    return _row_sum(f"int({value} IS NOT NULL)" for value in values)


def row_mean(values: Sequence[str]) -> str:
    """Return the mean of the non-null values, or null if all are null."""
    return ratio(row_sum(f"double({value})" for value in values), row_count(values))


def row_max(values: Sequence[str]) -> str:
    """Return the maximum of the non-null values, or null if all are null."""
    return f"greatest({', '.join(values)})" if len(values) > 1 else values[0]


def row_min(values: Sequence[str]) -> str:
    """Return the minimum of the non-null values, or null if all are null."""
    return f"least({', '.join(values)})" if len(values) > 1 else values[0]


def row_std(values: Sequence[str]) -> str:
    """Return the sample standard deviation of the non-null values.

    The result is null for fewer than two values and 0 if all are equal. Pairwise differences avoid
    rounding error in the mean, so integer amounts with equal variance give identical results.
    """
    sum_squared_diffs = row_sum(
        f"pow({a} - {b}, 2)" for a, b in combinations(values, 2)
    )
    count = row_count(values)
    return f"sqrt({ratio(sum_squared_diffs, f'{count} * ({count} - 1)')})"


def row_slope(values: Sequence[str]) -> str:
    """Return the least-squares slope over equally spaced periods, or null if any value is null."""
    offsets = [period - (len(values) - 1) / 2 for period in range(len(values))]
    numerator = _row_sum(
        f"{value} * {literal(offset)}" for value, offset in zip(values, offsets)
    )
    return f"({numerator} / {literal(sum(offset**2 for offset in offsets) + EPSILON)})"
