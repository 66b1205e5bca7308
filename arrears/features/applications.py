"""Applicant features derived from the applications table and five history tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from arrears.features.definitions import Feature, derive_features
from arrears.functions.numeric import ratio
from arrears.functions.rowwise import row_max, row_mean, row_min, row_sum
from arrears.functions.sql import array_of, literal, quote
from arrears.operators.cleaning import nonfinite_to_null
from arrears.operators.columns import (
    columns_with_prefix,
    numeric_columns,
    project,
    union_all,
    with_columns,
)
from arrears.operators.encoding import (
    CategoryCodes,
    encode_categories,
    fit_category_codes,
)
from arrears.operators.parallel import map_concurrently
from arrears.operators.rollup import Rollup
from arrears.sources.schemas import APPLICANT_KEY

DAYS_PER_YEAR = 365.25
EXTERNAL_SCORE_COLUMNS = ("ext_source_1", "ext_source_2", "ext_source_3")
DOCUMENT_PREFIX = "flag_document_"
# For each encoded table, the ID column that sets the order in which category codes are assigned.
ENCODING_ORDER_KEYS = {
    "applications": APPLICANT_KEY,
    "bureau": "sk_id_bureau",
    "previous_applications": "sk_id_prev",
}
_ID_COLUMNS = frozenset(ENCODING_ORDER_KEYS.values())

APPLICATION_FEATURES = (
    Feature("age_years", ["days_birth"], f"-{{0}} / {DAYS_PER_YEAR}"),
    # A non-negative days_employed is a sentinel value for "not employed".
    Feature(
        "employed_years",
        ["days_employed"],
        f"if({{0}} < 0, -{{0}} / {DAYS_PER_YEAR}, NULL)",
    ),
    Feature(
        "ext_sources_mean", EXTERNAL_SCORE_COLUMNS, lambda *scores: row_mean(scores)
    ),
    Feature("ext_sources_min", EXTERNAL_SCORE_COLUMNS, lambda *scores: row_min(scores)),
    Feature("ext_sources_max", EXTERNAL_SCORE_COLUMNS, lambda *scores: row_max(scores)),
    Feature("credit_income_ratio", ["amt_credit", "amt_income_total"], ratio),
    Feature("annuity_income_ratio", ["amt_annuity", "amt_income_total"], ratio),
    Feature("credit_annuity_ratio", ["amt_credit", "amt_annuity"], ratio),
    Feature("credit_goods_ratio", ["amt_credit", "amt_goods_price"], ratio),
)
PAYMENT_FEATURES = (
    Feature(
        "days_payment_diff", ["days_entry_payment", "days_instalment"], "{0} - {1}"
    ),
    Feature("payment_ratio", ["amt_payment", "amt_instalment"], ratio),
)


def applicant_features(applications: DataFrame) -> DataFrame:
    """Encode categories and add age, tenure, external score, ratio and document count features."""
    features = list(APPLICATION_FEATURES)
    if doc_columns := columns_with_prefix(applications, DOCUMENT_PREFIX):
        features.append(
            Feature(
                "doc_count", doc_columns, lambda *flags: f"bigint({row_sum(flags)})"
            )
        )
    encoded_df = encode_categories(
        nonfinite_to_null(applications), ENCODING_ORDER_KEYS["applications"]
    )
    return derive_features(
        _add_missing_columns(encoded_df, EXTERNAL_SCORE_COLUMNS), features
    ).rows


def bureau_features(credits: DataFrame) -> DataFrame:
    """Aggregate credit bureau records per applicant, including encoded categories."""
    encoded_df = encode_categories(credits, ENCODING_ORDER_KEYS["bureau"])
    return _rollup(encoded_df, "bureau", ["mean", "max", "min", "sum"])(encoded_df)


def previous_features(applications: DataFrame) -> DataFrame:
    """Aggregate previous applications per applicant, including encoded categories."""
    encoded_df = encode_categories(
        applications, ENCODING_ORDER_KEYS["previous_applications"]
    )
    return _rollup(encoded_df, "prev", ["mean", "max", "min", "sum"])(encoded_df)


def pos_cash_features(balances: DataFrame) -> DataFrame:
    """Aggregate monthly point-of-sale and cash loan balances per applicant."""
    return _rollup(balances, "pos", ["mean", "max", "sum"])(balances)


def card_balance_rollup(statements: DataFrame) -> Rollup:
    """Build the rollup for a table of monthly card statements."""
    return _rollup(statements, "cc", ["mean", "max", "sum"])


def card_balance_features(statements: DataFrame) -> DataFrame:
    """Aggregate monthly card statements per applicant."""
    return card_balance_rollup(statements)(statements)


def installment_features(payments: DataFrame) -> DataFrame:
    """Aggregate instalment delays and payment ratios per applicant. Supports streaming input."""
    derived_df = derive_features(payments, PAYMENT_FEATURES).rows
    derived_df = _add_missing_columns(
        derived_df, [feature.name for feature in PAYMENT_FEATURES]
    )
    return _rollup(derived_df, "inst", ["mean", "max", "min"])(derived_df)


FEATURES_BY_TABLE = {
    "applications": applicant_features,
    "bureau": bureau_features,
    "previous_applications": previous_features,
    "pos_cash_balance": pos_cash_features,
    "credit_card_balance": card_balance_features,
    "installments_payments": installment_features,
}


@dataclass(frozen=True)
class CategoryEncodings:
    """Fitted category codes per table, used to encode new applications consistently."""

    by_table: Mapping[str, CategoryCodes]

    @classmethod
    def fit(cls, tables: Mapping[str, DataFrame]) -> Self:
        """Fit category codes for each given table that is listed in ``ENCODING_ORDER_KEYS``."""

        def fit_table(name: str) -> CategoryCodes:
            return fit_category_codes(tables[name], ENCODING_ORDER_KEYS[name])

        table_names = [name for name in ENCODING_ORDER_KEYS if name in tables]
        return cls(
            map_concurrently(
                tables["applications"].sparkSession, fit_table, table_names
            )
        )

    @classmethod
    def from_entries(cls, entries: DataFrame) -> Self:
        """Restore the encodings from their saved ``entries``."""
        by_table = {
            name: entries.filter(f"table_name = {literal(name)}")
            for name in ENCODING_ORDER_KEYS
        }
        return cls(
            {
                name: CategoryCodes.from_entries(df.drop("table_name"))
                for name, df in by_table.items()
            }
        )

    def entries(self) -> DataFrame:
        """Return the encodings as rows of (table_name, column_name, category, code, n_rows)."""
        return union_all(
            codes.entries.selectExpr(f"{literal(name)} AS table_name", "*")
            for name, codes in self.by_table.items()
        )

    def apply(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Return the tables with categorical strings replaced by their codes."""
        return {
            **tables,
            **{name: c.apply(tables[name]) for name, c in self.by_table.items()},
        }


def build_feature_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one row of numeric features per application, with nulls for missing history.

    ``tables`` holds the applications and any history tables, keyed by name. History tables are
    aggregated first, so every join is one-to-one and reuses the aggregation's shuffle.
    """
    features_by_table = {
        name: FEATURES_BY_TABLE[name](df) for name, df in tables.items()
    }
    features_df = features_by_table.pop("applications")
    base_columns = numeric_columns(features_df)
    unpack_exprs = {}
    for table, history_df in features_by_table.items():
        # Pack dozens of aggregates into one array so later joins copy them in a single operation.
        columns = numeric_columns(history_df, exclude=[APPLICANT_KEY])
        packed_df = history_df.selectExpr(
            APPLICANT_KEY, f"{array_of(map(quote, columns))} AS _{table}"
        )
        features_df = features_df.join(packed_df.hint("merge"), APPLICANT_KEY, "left")
        unpack_exprs |= {
            name: f"_{table}[{index}]" for index, name in enumerate(columns)
        }
    return project(features_df, base_columns, unpack_exprs)


def _rollup(df: DataFrame, prefix: str, statistics: Sequence[str]) -> Rollup:
    return Rollup(
        APPLICANT_KEY, prefix, numeric_columns(df, exclude=_ID_COLUMNS), statistics
    )


def _add_missing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    missing_columns = [name for name in columns if name not in df.columns]
    return with_columns(df, dict.fromkeys(missing_columns, "double(NULL)"))
