"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable


def expand_template(template: str, names: Iterable, separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for ``#``, and join the results."""
    return separator.join(template.replace("#", str(name)) for name in names)


def finite_columns(columns: Iterable[str]) -> str:
    """Build a select list that replaces NaN and infinite values with null."""
    return expand_template("CASE WHEN isfinite(#::DOUBLE) THEN # END AS #", columns)


def unpivot_sql(source: str, columns: Iterable[str], id_cols: str = "") -> str:
    """Build a query that unpivots to (column_name, v) rows, where v is a finite double or null."""
    columns = list(columns)
    values = expand_template(
        "CASE WHEN isfinite(#::DOUBLE) THEN #::DOUBLE END", columns
    )
    return f"""
    SELECT {id_cols and id_cols + ","} unnest([{expand_template("'#'", columns)}]) AS column_name,
        unnest([{values}]) AS v
    FROM {source}"""


def feature_auc_sql(source: str, features: Iterable[str], label: str) -> str:
    """Build a query for the AUC of each non-constant feature, using the rank-sum formula."""
    return f"""
    SELECT column_name AS feature,
        (sum(midrank) FILTER (y) - count(*) FILTER (y) * (count(*) FILTER (y) + 1) / 2)
            / (count(*) FILTER (y) * count(*) FILTER (NOT y)) AS auc_raw,
        greatest(auc_raw, 1 - auc_raw) AS auc_sym
    FROM (
        SELECT *, rank() OVER (PARTITION BY column_name ORDER BY v)
            + (count(*) OVER (PARTITION BY column_name, v) - 1) / 2 AS midrank
        FROM ({unpivot_sql(source, features, f"{label} <> 0 AS y")}) WHERE v IS NOT NULL
    )
    GROUP BY column_name HAVING min(v) < max(v) AND min(y) < max(y)"""
