"""Helpers for rendering identifiers, literals and clauses as Spark SQL."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence

_PLAIN_TEXT = re.compile(r"[\w .,:=@%-]*", re.ASCII)
# Above this total expression length, the generated method may be too large to JIT-compile.
_CODEGEN_TEXT_LIMIT = 1200


def quote(name: str) -> str:
    """Quote a column name so it can safely contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: int | float | str | None) -> str:
    """Render a SQL literal. Floats become full-precision doubles rather than SQL decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Hex literals are unaffected by the session's escape rules and ${...} substitution.
        is_plain = _PLAIN_TEXT.fullmatch(value)
        return f"'{value}'" if is_plain else f"string(X'{value.encode().hex()}')"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def array_of(expressions: Iterable[str]) -> str:
    """Build an array from expressions."""
    return f"array({', '.join(expressions)})"


def literal_array(values: Iterable[int | float | str | None]) -> str:
    """Build an array of literals."""
    return array_of(map(literal, values))


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Render each entry as ``expression AS name``."""
    return [
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    ]


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, result) pairs, evaluated in order."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def struct_of(columns: Iterable[str]) -> str:
    """Build a struct from columns. Struct comparison is field by field and null-safe."""
    return f"struct({', '.join(map(quote, columns))})"


def over(partition_by: Sequence[str], order_by: str | None = None) -> str:
    """Build an OVER clause for the whole partition or, if ordered, up to the current row."""
    partition = (
        f"PARTITION BY {', '.join(map(quote, partition_by))}" if partition_by else ""
    )
    frame = f"ORDER BY {order_by} ROWS UNBOUNDED PRECEDING" if order_by else ""
    return f"OVER ({partition} {frame})"


def disable_codegen_if_large(expressions: Iterable[str]) -> list[str]:
    """Return equivalent expressions that bypass whole-stage codegen if their total size is large.

    Whole-stage codegen would emit a single method, and the JVM interprets methods over 8,000 bytes,
    which is several times slower. A lambda anywhere in a projection makes Spark compile it as
    smaller methods, so the shortest expression is wrapped in an identity lambda.
    """
    exprs = list(expressions)
    if (
        len(exprs) > 1
        and sum(map(len, exprs)) > _CODEGEN_TEXT_LIMIT
        and "->" not in "".join(exprs)
    ):
        shortest_idx = exprs.index(min(exprs, key=len))
        exprs[shortest_idx] = (
            f"transform(array({exprs[shortest_idx]}), same -> same)[0]"
        )
    return exprs
