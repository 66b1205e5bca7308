"""Six-month card histories, aggregated from monthly statements or mapped by a column template."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from arrears.errors import InputError
from arrears.features.cards import CardFeatures
from arrears.functions.numeric import finite
from arrears.operators.columns import aggregate, project, require_columns
from arrears.sources.schemas import (
    APPLICANT_KEY,
    CARD_BILLS,
    CARD_PAYMENTS,
    CARD_STATUSES,
)

MONTHS = 6
DAYS_PER_STATUS = 30
# A template lists a table's columns by group. The credit limit is the first base column, and the
# monthly groups are ordered from oldest to newest.
STATEMENT_TEMPLATE = {
    "base_numeric": ["limit_bal"],
    "pay_status_cols": list(CARD_STATUSES),
    "bill_amount_cols": list(CARD_BILLS),
    "payment_amount_cols": list(CARD_PAYMENTS),
}

_AMOUNT_COLUMNS = (
    "sk_dpd",
    "amt_balance",
    "amt_payment_current",
    "amt_credit_limit_actual",
)


def six_month_histories(statements: DataFrame) -> DataFrame:
    """Pivot recent statements into one row per applicant, with the ``STATEMENT_TEMPLATE`` columns.

    The monthly status is the maximum days past due, rounded up to whole months. Bills and payments
    are summed across cards, and the credit limit is the highest monthly total. Statements are
    deduplicated, missing values are ignored, and a metric with no values is null.
    """
    key_cols = ["sk_id_prev", APPLICANT_KEY, "months_balance"]
    require_columns(statements, [*key_cols, *_AMOUNT_COLUMNS], "the statement table")
    recent = statements.filter(f"months_balance BETWEEN {-MONTHS} AND -1")
    deduped = project(
        recent, key_cols, {name: finite(name) for name in _AMOUNT_COLUMNS}
    ).distinct()
    monthly_aggs = {
        "status": f"int(ceil(max(sk_dpd) / {DAYS_PER_STATUS}))",
        "bill": "sum(amt_balance)",
        "payment": "sum(amt_payment_current)",
        "limits": "sum(amt_credit_limit_actual)",
    }
    metric_cols = {
        "status": CARD_STATUSES,
        "bill": CARD_BILLS,
        "payment": CARD_PAYMENTS,
    }
    pivot_aggs = {
        name: f"max(if(months_balance = {month}, {metric}, NULL))"
        for metric, names in metric_cols.items()
        for month, name in enumerate(names, start=-MONTHS)
    }
    monthly = aggregate(deduped, [APPLICANT_KEY, "months_balance"], monthly_aggs)
    return aggregate(
        monthly, [APPLICANT_KEY], {"limit_bal": "max(limits)", **pivot_aggs}
    )


def from_template(
    template: Mapping[str, Any], df: DataFrame, table_name: str
) -> CardFeatures:
    """Build ``CardFeatures`` from a template, resolving column names case-insensitively.

    Raises if the template is incomplete or a column is missing from the table. Extra template keys
    are ignored.
    """
    cols_by_lower = {name.lower(): name for name in df.columns}
    groups = []
    for key, default_cols in STATEMENT_TEMPLATE.items():
        names = template.get(key) if isinstance(template, Mapping) else None
        if not (
            names and isinstance(names, list) and all(isinstance(n, str) for n in names)
        ):
            raise InputError(f"the template must list column names under {key}")
        if len(default_cols) == MONTHS != len(names):
            raise InputError(f"the template must list {MONTHS} months under {key}")
        groups.append([cols_by_lower.get(name.lower(), name) for name in names])
    required_cols = [name for group in groups for name in group]
    if len(set(required_cols)) < len(required_cols):
        raise InputError("the template names a column twice")
    require_columns(df, required_cols, table_name)
    return CardFeatures(*groups, limit=groups[0][0])
