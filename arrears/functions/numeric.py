"""Scalar arithmetic that returns null instead of raising, even in ANSI mode."""

from collections.abc import Mapping, Sequence

from arrears.functions.sql import case_when, literal

EPSILON = 1e-6


def finite(value: str) -> str:
    """Cast to double, replacing NaN and infinity with null. Spark orders NaN above infinity."""
    return f"if(abs(double({value})) < double('inf'), double({value}), NULL)"


def clip(value: str, bound: float) -> str:
    """Clip the value to [-bound, bound], preserving nulls."""
    low = literal(-float(bound))
    high = literal(float(bound))
    return case_when([(f"{value} < {low}", low), (f"{value} > {high}", high)], value)


def leading_bits(value: str, bits: int) -> str:
    """Round a double to ``bits`` significant bits, giving order-preserving log-scale buckets.

    Veltkamp splitting takes three operations, which is much cheaper than a logarithm.
    """
    scaled = f"{value} * {literal(2.0 ** (53 - bits) + 1)}"
    return f"nanvl({scaled} - ({scaled} - {value}), {scaled})"


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def recode(value: str, mapping: Mapping[float, float]) -> str:
    """Replace values according to ``mapping``, leaving unmapped values unchanged."""
    cases = [
        (f"{value} = {literal(old)}", literal(new)) for old, new in mapping.items()
    ]
    return case_when(cases, value)


def ratio(numerator: str, divisor: str) -> str:
    """Return the quotient, or null if the divisor is zero."""
    return f"try_divide({numerator}, {divisor})"


def ratio_padded(numerator: str, divisor: str, padding: float = EPSILON) -> str:
    """Return ``numerator / (divisor + padding)``."""
    return ratio(numerator, f"{divisor} + {literal(padding)}")


def ratio_to_size(numerator: str, divisor: str, padding: float = EPSILON) -> str:
    """Return ``numerator / (|divisor| + padding)``, which preserves the numerator's sign."""
    return ratio_padded(numerator, f"abs({divisor})", padding)


def ratio_if_positive(numerator: str, divisor: str) -> str:
    """Return the quotient if the divisor is positive, otherwise null."""
    return f"if({divisor} > 0, {ratio(numerator, divisor)}, NULL)"


def ratio_or_numerator(numerator: str, divisor: str) -> str:
    """Return the quotient if the divisor is positive, otherwise divide by 1."""
    return ratio(numerator, f"if({divisor} > 0, {divisor}, 1)")


def band(value: str, edges: Sequence[float], fill: float) -> str:
    """Return the value's 0-based bin index as a double, given ascending bin edges.

    Bins are right-closed, and the first also includes its lower edge. Null and out-of-range
    values map to ``fill``.
    """
    min_edge, *upper = (literal(float(edge)) for edge in edges)
    fallback = literal(float(fill))
    bin_cases = [
        (f"{value} <= {edge}", literal(float(index)))
        for index, edge in enumerate(upper)
    ]
    return case_when([(f"{value} < {min_edge}", fallback), *bin_cases], fallback)


def correlation(x: str, y: str) -> str:
    """Aggregate two non-null columns to their Pearson correlation; null if either is constant."""
    pearson = ratio(f"covar_pop({x}, {y})", f"stddev_pop({x}) * stddev_pop({y})")
    return f"if(min({x}) < max({x}) AND min({y}) < max({y}), {pearson}, NULL)"
