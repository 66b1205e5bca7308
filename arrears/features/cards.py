"""Features derived from a card account's monthly statuses, bills and payments.

All features are computed row-wise, so each feature set is a single projection with no shuffle.
The last column in each group is treated as the most recent month.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from arrears.functions.numeric import flag, ratio_padded, ratio_to_size, recode
from arrears.functions.rowwise import (
    row_count_if,
    row_max,
    row_mean,
    row_min,
    row_slope,
    row_std,
    row_sum,
)
from arrears.functions.sql import case_when, literal, quote
from arrears.operators.cleaning import (
    drop_duplicates,
    drop_incomplete,
    fill_constant,
    nonfinite_to_null,
)
from arrears.operators.columns import project, require_columns
from arrears.sources.schemas import (
    CARD_BILLS,
    CARD_PAYMENTS,
    CARD_PROFILE,
    CARD_STATUSES,
)

VERSIONS = ("v0", "v1", "v2", "v3")
SEVERE_STATUS = 2
CHRONIC_MONTHS = 3
HIGH_UTILIZATION = 0.8
# Status codes for an unused card and for a bill paid in full, both treated as "not overdue".
SETTLED_STATUSES = {-2: 0, -1: 0}
_STACKING_FEATURES = (
    "avg_pay_status",
    "max_pay_status",
    "overdue_count",
    "utilization_ratio",
    "bill_trend",
    "bill_trend_pct",
    "payment_ratio",
    "recent_payment_ratio",
    "pay_trend",
)


def clean_accounts(accounts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop incomplete accounts and deduplicate on non-key columns, keeping the lowest key."""
    return drop_duplicates(drop_incomplete(nonfinite_to_null(accounts)), keys)


@dataclass(frozen=True)
class CardFeatures:
    """Builds card feature sets from configurable input columns.

    Each feature set contains the ``keep`` columns, such as key and label, followed by its features.
    ``always_overdue_recency`` is the months_since_non_overdue of an account that is never on time.
    """

    profile: Sequence[str] = CARD_PROFILE
    statuses: Sequence[str] = CARD_STATUSES
    bills: Sequence[str] = CARD_BILLS
    payments: Sequence[str] = CARD_PAYMENTS
    limit: str = "limit_bal"
    always_overdue_recency: int = 0

    def names(self, version: str) -> list[str]:
        """Return the feature names for a version. Each version extends the previous one."""
        if version == "v0":
            return [*self.profile, *self.statuses]
        return [*self._inputs, *self._formulas(version)]

    def versioned(
        self, accounts: DataFrame, version: str, keep: Sequence[str]
    ) -> DataFrame:
        """Build the feature set for a version.

        'v0' is profile and statuses; 'v1' adds ratios, 'v2' statistics and 'v3' stress indicators.
        """
        if version == "v0":
            return self._select(accounts, keep, self.names(version), {})
        return self._select(accounts, keep, self._inputs, self._formulas(version))

    def stacking(self, accounts: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Build the twenty features for boosted models, dropping accounts missing any of them."""
        formulas = {
            name: self._ratios_and_trends()[name] for name in _STACKING_FEATURES
        }
        features = [*self.names("v0"), *formulas]
        derived_df = self._select(accounts, keep, self._inputs, formulas)
        return drop_incomplete(project(derived_df, [*keep, *features]), features)

    def compact(
        self,
        accounts: DataFrame,
        keep: Sequence[str],
        payments_as_statuses: bool = True,
    ) -> DataFrame:
        """Return the inputs and twelve summary features, filling missing values with zero.

        By default the four status summaries cover all pay_ columns, including payment amounts.
        """
        _, bills, payments = self._months
        status_columns = [
            *self.statuses,
            *(self.payments if payments_as_statuses else ()),
        ]
        statuses = [recode(quote(name), SETTLED_STATUSES) for name in status_columns]
        formulas = {
            "avg_pay_status": row_mean(statuses),
            "max_pay_status": f"double({row_max(statuses)})",
            "overdue_count": _months_overdue(statuses),
            "severe_overdue_count": _months_severely_overdue(statuses),
            "avg_bill_amt": row_mean(bills),
            "max_bill_amt": row_max(bills),
            "min_bill_amt": row_min(bills),
            "bill_amt_trend": f"{bills[-1]} - {bills[0]}",
            "avg_pay_amt": row_mean(payments),
            "max_pay_amt": row_max(payments),
            "limit_utilization": ratio_to_size(
                row_mean(bills), quote(self.limit), padding=1
            ),
            "payment_ratio": ratio_to_size(
                row_mean(payments), row_mean(bills), padding=1
            ),
        }
        features_df = self._select(accounts, keep, self._inputs, formulas)
        return fill_constant(features_df, [*self._inputs, *formulas])

    @property
    def _inputs(self) -> list[str]:
        return [*self.profile, *self.statuses, *self.bills, *self.payments]

    @property
    def _months(self) -> list[list[str]]:
        return [
            list(map(quote, group))
            for group in (self.statuses, self.bills, self.payments)
        ]

    @staticmethod
    def _select(
        accounts: DataFrame,
        keep: Sequence[str],
        inputs: Sequence[str],
        formulas: dict[str, str],
    ) -> DataFrame:
        columns = [*keep, *inputs]
        require_columns(accounts, columns, "the account table")
        return project(nonfinite_to_null(project(accounts, columns)), columns, formulas)

    def _formulas(self, version: str) -> dict[str, str]:
        groups = (
            self._ratios_and_trends(),
            self._period_statistics(),
            self._signs_of_strain(),
        )
        return {
            name: formula
            for group in groups[: VERSIONS.index(version)]
            for name, formula in group.items()
        }

    def _ratios_and_trends(self) -> dict[str, str]:
        statuses, bills, payments = self._months
        return {
            "avg_pay_status": row_mean(statuses),
            "max_pay_status": row_max(statuses),
            "overdue_count": _months_overdue(statuses),
            "total_bill_amt": row_sum(bills),
            "total_pay_amt": row_sum(payments),
            "utilization_ratio": ratio_padded(row_sum(bills), quote(self.limit)),
            "bill_trend": f"{bills[-1]} - {bills[0]}",
            "bill_trend_pct": ratio_to_size(f"{bills[-1]} - {bills[0]}", bills[0]),
            "payment_ratio": ratio_to_size(row_sum(payments), row_sum(bills)),
            "recent_payment_ratio": ratio_to_size(payments[-1], bills[-1]),
            "pay_trend": f"{payments[-1]} - {payments[0]}",
            **_monthly_changes("bill_diff", bills),
        }

    def _period_statistics(self) -> dict[str, str]:
        _, bills, payments = self._months
        payment_diffs = _monthly_changes("pay_amt_diff", payments)
        return {
            **_period_summary("bill", bills),
            **_period_summary("pay_amt", payments),
            **payment_diffs,
            "pay_amt_diff_mean": row_mean(list(payment_diffs)),
            "pay_amt_diff_std": row_std(list(payment_diffs)),
            "bill_trend_slope": row_slope(bills),
        }

    def _signs_of_strain(self) -> dict[str, str]:
        statuses, bills, payments = self._months
        midpoint = len(bills) // 2
        early_mean = row_mean(bills[:midpoint])
        recent_mean = row_mean(bills[midpoint:])
        on_time_cases = [
            (f"{status} <= 0", str(lag))
            for lag, status in enumerate(reversed(statuses))
        ]
        underpaid = (
            f"{payment} < {bill}" for payment, bill in zip(payments, bills, strict=True)
        )
        return {
            "severe_overdue_count": _months_severely_overdue(statuses),
            "chronic_overdue": flag(f"{_months_overdue(statuses)} >= {CHRONIC_MONTHS}"),
            "months_since_non_overdue": case_when(
                on_time_cases, str(self.always_overdue_recency)
            ),
            "debt_acceleration": f"{recent_mean} - {early_mean}",
            "debt_acceleration_pct": ratio_to_size(
                f"{recent_mean} - {early_mean}", early_mean
            ),
            "months_payment_below_bill": row_count_if(underpaid),
            "high_utilization_flag": flag(
                f"utilization_ratio > {literal(HIGH_UTILIZATION)}"
            ),
        }


def _months_overdue(statuses: Sequence[str]) -> str:
    return row_count_if(f"{status} > 0" for status in statuses)


def _months_severely_overdue(statuses: Sequence[str]) -> str:
    return row_count_if(f"{status} >= {SEVERE_STATUS}" for status in statuses)


def _monthly_changes(prefix: str, month_columns: Sequence[str]) -> dict[str, str]:
    return {
        f"{prefix}_{month}_{month + 1}": f"{current} - {previous}"
        for month, (previous, current) in enumerate(pairwise(month_columns), start=1)
    }


def _period_summary(prefix: str, month_columns: Sequence[str]) -> dict[str, str]:
    period = f"{len(month_columns)}m"
    return {
        f"{prefix}_mean_{period}": row_mean(month_columns),
        f"{prefix}_max_{period}": row_max(month_columns),
        f"{prefix}_min_{period}": row_min(month_columns),
        f"{prefix}_std_{period}": row_std(month_columns),
    }
