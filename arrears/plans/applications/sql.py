"""DuckDB reference queries that independently validate the application jobs."""

from arrears.plans.sql import expand_template, feature_auc_sql, finite_columns

# Table -> (ordering key, categorical columns to encode).
_CODED = {
    "applications": (
        "sk_id_curr",
        """name_contract_type code_gender flag_own_car name_income_type name_education_type
        name_family_status occupation_type organization_type""".split(),
    ),
    "bureau": ("sk_id_bureau", ["credit_active", "credit_currency", "credit_type"]),
    "previous_applications": (
        "sk_id_prev",
        ["name_contract_type", "name_contract_status", "code_reject_reason"],
    ),
}
# Feature prefix -> (statistics, columns to aggregate).
_ROLLED_UP = {
    "bureau": (
        "mean max min sum",
        """credit_active credit_currency credit_type days_credit credit_day_overdue
        days_credit_enddate amt_credit_max_overdue amt_credit_sum amt_credit_sum_debt
        amt_annuity""",
    ),
    "prev": (
        "mean max min sum",
        """name_contract_type name_contract_status code_reject_reason amt_annuity amt_application
        amt_credit amt_down_payment days_decision cnt_payment""",
    ),
    "pos": (
        "mean max sum",
        "months_balance cnt_instalment cnt_instalment_future sk_dpd sk_dpd_def",
    ),
    "cc": (
        "mean max sum",
        """months_balance amt_balance amt_credit_limit_actual amt_drawings_current
        amt_payment_current cnt_drawings_current sk_dpd""",
    ),
    "inst": (
        "mean max min",
        """num_instalment_version num_instalment_number days_instalment days_entry_payment
        amt_instalment amt_payment days_payment_diff payment_ratio""",
    ),
}
_STATISTICS = {
    "mean": "avg({})",
    "max": "max({})",
    "min": "min({})",
    "sum": "coalesce(sum({}), 0)",
}
_DOUBLES = (
    """cnt_children amt_income_total amt_credit amt_annuity amt_goods_price days_birth
    days_employed days_registration own_car_age region_rating_client ext_source_1 ext_source_2
    ext_source_3""".split()
)
_DOCUMENTS = [f"flag_document_{number}" for number in range(2, 10)]
_DERIVED = {
    "age_years": "-days_birth / 365.25",
    "employed_years": "CASE WHEN days_employed < 0 THEN -days_employed / 365.25 END",
    "ext_sources_mean": "list_avg([ext_source_1, ext_source_2, ext_source_3])",
    "ext_sources_min": "list_min([ext_source_1, ext_source_2, ext_source_3])",
    "ext_sources_max": "list_max([ext_source_1, ext_source_2, ext_source_3])",
    "credit_income_ratio": "amt_credit / nullif(amt_income_total, 0)",
    "annuity_income_ratio": "amt_annuity / nullif(amt_income_total, 0)",
    "credit_annuity_ratio": "amt_credit / nullif(amt_annuity, 0)",
    "credit_goods_ratio": "amt_credit / nullif(amt_goods_price, 0)",
    "doc_count": f"coalesce(list_sum([{expand_template('#', _DOCUMENTS)}]), 0)::BIGINT",
}


def _encode_categories_sql(table: str) -> str:
    order_key, columns = _CODED[table]
    first_seen_sql = expand_template(
        f"if(# IS NULL, NULL, min({order_key}) OVER (PARTITION BY #)) AS #", columns
    )
    codes_sql = expand_template(
        "if(# IS NULL, -1, dense_rank() OVER (ORDER BY #) - 1)::INT AS #", columns
    )
    return f"(SELECT * REPLACE ({codes_sql}) FROM (SELECT * REPLACE ({first_seen_sql}) FROM {table}))"


def _aggregate_exprs(prefix: str) -> dict[str, str]:
    statistics, columns = _ROLLED_UP[prefix]
    return {
        f"{prefix}_{column}_{statistic}": _STATISTICS[statistic].format(
            f"{column}::DOUBLE"
        )
        for column in columns.split()
        for statistic in statistics.split()
    }


def _rollup_sql(prefix: str, source: str) -> str:
    agg_sql = ", ".join(
        f"{expr} AS {name}" for name, expr in _aggregate_exprs(prefix).items()
    )
    return f"""
    SELECT sk_id_curr, {agg_sql}
    FROM (SELECT sk_id_curr, {finite_columns(_ROLLED_UP[prefix][1].split())} FROM {source})
    GROUP BY sk_id_curr"""


CATEGORY_CODES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS category,
        if(category IS NULL, -1,
            row_number() OVER (ORDER BY category IS NULL, min({order_key})) - 1)::INT AS code,
        count(*) AS n_rows
    FROM {table} GROUP BY {column}"""
    for table, (order_key, columns) in _CODED.items()
    for column in columns
)

APPLICATION_FEATURES_SQL = f"""
SELECT *, {", ".join(f"{expr} AS {name}" for name, expr in _DERIVED.items())}
FROM (SELECT * REPLACE ({finite_columns(_DOUBLES)}) FROM {_encode_categories_sql("applications")})"""

_PAYMENT_DOUBLES = [
    "days_instalment",
    "days_entry_payment",
    "amt_instalment",
    "amt_payment",
]
_PAYMENTS = f"""(
SELECT *, days_entry_payment - days_instalment AS days_payment_diff,
    amt_payment / nullif(amt_instalment, 0) AS payment_ratio
FROM (SELECT * REPLACE ({finite_columns(_PAYMENT_DOUBLES)}) FROM installments_payments))"""

ROLLUP_BUREAU_SQL = _rollup_sql("bureau", _encode_categories_sql("bureau"))
ROLLUP_PREVIOUS_SQL = _rollup_sql(
    "prev", _encode_categories_sql("previous_applications")
)
ROLLUP_POS_CASH_SQL = _rollup_sql("pos", "pos_cash_balance")
ROLLUP_CARD_BALANCE_SQL = _rollup_sql("cc", "credit_card_balance")
ROLLUP_INSTALLMENTS_SQL = _rollup_sql("inst", _PAYMENTS)

UNFILLED_MATRIX_SQL = f"""
FROM ({APPLICATION_FEATURES_SQL})
    LEFT JOIN ({ROLLUP_BUREAU_SQL}) USING (sk_id_curr)
    LEFT JOIN ({ROLLUP_PREVIOUS_SQL}) USING (sk_id_curr)
    LEFT JOIN ({ROLLUP_POS_CASH_SQL}) USING (sk_id_curr)
    LEFT JOIN ({ROLLUP_CARD_BALANCE_SQL}) USING (sk_id_curr)
    LEFT JOIN ({ROLLUP_INSTALLMENTS_SQL}) USING (sk_id_curr)"""

_FEATURES = [
    *(*_CODED["applications"][1], *_DOUBLES, "flag_mobil", *_DOCUMENTS, *_DERIVED),
    *(name for prefix in _ROLLED_UP for name in _aggregate_exprs(prefix)),
]
APPLICATION_MATRIX_SQL = f"""
SELECT sk_id_curr, target_default,
    {expand_template("coalesce(#::DOUBLE, median(#::DOUBLE) OVER ()) AS #", _FEATURES)}
FROM ({UNFILLED_MATRIX_SQL})"""

APPLICATION_FEATURE_SELECTION_SQL = f"""
SELECT feature, auc_raw AS auc, auc_sym, auc_sym >= 0.52 AS selected
FROM ({feature_auc_sql(f"({APPLICATION_MATRIX_SQL})", _FEATURES, "target_default")})"""
