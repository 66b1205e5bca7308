"""Independent DuckDB reference queries for the credit card jobs."""

from arrears.features.cards import CardFeatures
from arrears.plans.sql import (
    expand_template,
    feature_auc_sql,
    finite_columns,
    unpivot_sql,
)
from arrears.sources.card_files import HEADER
from arrears.sources.schemas import (
    CARD_BILLS,
    CARD_INPUTS,
    CARD_LABEL,
    CARD_PAYMENTS,
    CARD_PROFILE,
    CARD_STATUSES,
    CARD_TYPES,
)

_ACCOUNTS = f"(SELECT {finite_columns(CARD_TYPES)} FROM card_accounts)"
_VALUES = (*CARD_INPUTS, CARD_LABEL)
_STATUSES = f"[{expand_template('#', CARD_STATUSES)}]"
_BILLS = f"[{expand_template('#', CARD_BILLS)}]"
_PAYMENTS = f"[{expand_template('#', CARD_PAYMENTS)}]"
_PAYMENT_CHANGES = (
    "[" + ", ".join(f"pay_amt_diff_{i}_{i + 1}" for i in range(1, 6)) + "]"
)


def _monthly_deltas_sql(prefix: str, name: str) -> str:
    return ", ".join(
        f"{prefix}{i + 1} - {prefix}{i} AS {name}_{i}_{i + 1}" for i in range(1, 6)
    )


def _std_sql(values: str) -> str:
    """Build sample stddev SQL from min-shifted sums, exact for whole amounts, to preserve ties."""
    n = f"list_count({values})"
    shifted = f"[x - list_min({values}) FOR x IN {values}]"
    numerator = f"{n} * list_sum([d * d FOR d IN {shifted}]) - list_sum({shifted}) ^ 2"
    return f"sqrt(({numerator}) / nullif({n} * ({n} - 1), 0))"


def _v1_features_sql(accounts: str) -> str:
    return f"""
    SELECT *, list_avg({_STATUSES}) AS avg_pay_status, list_max({_STATUSES}) AS max_pay_status,
        len([s FOR s IN {_STATUSES} IF s > 0])::INT AS overdue_count,
        coalesce(list_sum({_BILLS}), 0) AS total_bill_amt,
        coalesce(list_sum({_PAYMENTS}), 0) AS total_pay_amt,
        total_bill_amt / nullif(limit_bal + 1e-6, 0) AS utilization_ratio,
        bill_amt6 - bill_amt1 AS bill_trend,
        bill_trend / (abs(bill_amt1) + 1e-6) AS bill_trend_pct,
        total_pay_amt / (abs(total_bill_amt) + 1e-6) AS payment_ratio,
        pay_amt6 / (abs(bill_amt6) + 1e-6) AS recent_payment_ratio,
        pay_amt6 - pay_amt1 AS pay_trend, {_monthly_deltas_sql("bill_amt", "bill_diff")}
    FROM {accounts}"""


def _v2_features_sql(accounts: str) -> str:
    return f"""
    SELECT *, list_avg({_BILLS}) AS bill_mean_6m, list_max({_BILLS}) AS bill_max_6m,
        list_min({_BILLS}) AS bill_min_6m, {_std_sql(_BILLS)} AS bill_std_6m,
        list_avg({_PAYMENTS}) AS pay_amt_mean_6m, list_max({_PAYMENTS}) AS pay_amt_max_6m,
        list_min({_PAYMENTS}) AS pay_amt_min_6m, {_std_sql(_PAYMENTS)} AS pay_amt_std_6m,
        {_monthly_deltas_sql("pay_amt", "pay_amt_diff")},
        list_avg({_PAYMENT_CHANGES}) AS pay_amt_diff_mean,
        {_std_sql(_PAYMENT_CHANGES)} AS pay_amt_diff_std,
        ({expand_template("bill_amt# * (# - 3.5)", range(1, 7), " + ")}) / (17.5 + 1e-6) AS bill_trend_slope
    FROM ({_v1_features_sql(accounts)})"""


def _v3_features_sql(accounts: str) -> str:
    return f"""
    SELECT *, len([s FOR s IN {_STATUSES} IF s >= 2])::INT AS severe_overdue_count,
        (overdue_count >= 3)::INT AS chronic_overdue,
        coalesce(list_position([s <= 0 FOR s IN list_reverse({_STATUSES})], true) - 1, 0)::INT
            AS months_since_non_overdue,
        list_avg({_BILLS}[4:6]) - list_avg({_BILLS}[1:3]) AS debt_acceleration,
        debt_acceleration / (abs(list_avg({_BILLS}[1:3])) + 1e-6) AS debt_acceleration_pct,
        {expand_template("coalesce(pay_amt# < bill_amt#, false)::INT", range(1, 7), " + ")}
            AS months_payment_below_bill,
        coalesce(utilization_ratio > 0.8, false)::INT AS high_utilization_flag
    FROM ({_v2_features_sql(accounts)})"""


CARD_OVERVIEW_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS position,
        '{"float" if dtype == "double" else "integer"}' AS kind, count(*) AS n_rows,
        {len(CARD_TYPES)} AS n_columns,
        coalesce(list({name}::DOUBLE ORDER BY id)[1:5], []) AS first_values
    FROM {_ACCOUNTS}"""
    for position, (name, dtype) in enumerate(CARD_TYPES.items(), start=1)
)

CARD_CLEAN_SQL = f"""
SELECT min(id) AS id, {expand_template("#", _VALUES)} FROM {_ACCOUNTS}
GROUP BY ALL HAVING {expand_template("# IS NOT NULL", _VALUES, " AND ")}"""

CARD_NULL_REPORT_SQL = f"""
SELECT column_name, count(*) - count(v) AS na_count, count(*) AS n_rows
FROM ({unpivot_sql(f"(SELECT DISTINCT * EXCLUDE (id) FROM {_ACCOUNTS})", _VALUES)}) GROUP BY ALL"""

CARD_OUTLIER_SNAPSHOT_SQL = f"""
SELECT unnest([1, 25, 50, 75, 99]) AS percent,
    unnest(quantile_cont(limit_bal, [0.01, 0.25, 0.5, 0.75, 0.99])) AS limit_bal,
    unnest(quantile_cont(age::DOUBLE, [0.01, 0.25, 0.5, 0.75, 0.99])) AS age
FROM ({CARD_CLEAN_SQL})"""

CARD_CLASS_WEIGHTS_SQL = """
SELECT id, default_next_month, n / (2 * alike) AS weight_balanced,
    if(default_next_month <> 0, (n - alike) / alike, 1) AS weight_ratio,
    if(default_next_month <> 0, 2, 1)::DOUBLE AS weight_explicit
FROM (
    SELECT *, count(*) OVER () AS n, count(*) OVER (PARTITION BY default_next_month <> 0) AS alike
    FROM card_accounts
)"""

CARD_FEATURES_V0_SQL = (
    f"SELECT id, {expand_template('#', CARD_PROFILE + CARD_STATUSES)} FROM {_ACCOUNTS}"
)
CARD_FEATURES_V1_SQL = (
    f"SELECT * EXCLUDE ({CARD_LABEL}) FROM ({_v1_features_sql(_ACCOUNTS)})"
)
CARD_FEATURES_V2_SQL = (
    f"SELECT * EXCLUDE ({CARD_LABEL}) FROM ({_v2_features_sql(_ACCOUNTS)})"
)
CARD_FEATURES_V3_SQL = (
    f"SELECT * EXCLUDE ({CARD_LABEL}) FROM ({_v3_features_sql(_ACCOUNTS)})"
)

CARD_FEATURES_STACKING_SQL = f"""
FROM (
    SELECT id, {expand_template("#", CARD_PROFILE + CARD_STATUSES)}, avg_pay_status, max_pay_status,
        overdue_count, utilization_ratio, bill_trend, bill_trend_pct, payment_ratio,
        recent_payment_ratio, pay_trend, {CARD_LABEL}
    FROM ({_v1_features_sql(_ACCOUNTS)})
) WHERE COLUMNS(*) IS NOT NULL"""

CARD_FEATURES_COMPACT_SQL = f"""
SELECT coalesce(COLUMNS(* EXCLUDE (t)), 0) FROM (
    SELECT *, list_avg(t) AS avg_pay_status, list_max(t) AS max_pay_status,
        len([x FOR x IN t IF x > 0])::INT AS overdue_count,
        len([x FOR x IN t IF x >= 2])::INT AS severe_overdue_count,
        {expand_template(f"list_#({_BILLS}) AS #_bill_amt", ["avg", "max", "min"])},
        bill_amt6 - bill_amt1 AS bill_amt_trend,
        {expand_template(f"list_#({_PAYMENTS}) AS #_pay_amt", ["avg", "max"])},
        avg_bill_amt / (abs(limit_bal) + 1) AS limit_utilization,
        avg_pay_amt / (abs(avg_bill_amt) + 1) AS payment_ratio
    FROM (
        SELECT *, [{expand_template("if(# IN (-2, -1), 0, #)::DOUBLE", CARD_STATUSES + CARD_PAYMENTS)}] AS t
        FROM {_ACCOUNTS}
    )
)"""

_CLEAN_FEATURES = f"({_v3_features_sql(f'({CARD_CLEAN_SQL})')})"

CARD_FEATURE_RANKING_SQL = feature_auc_sql(
    _CLEAN_FEATURES, CardFeatures().names("v3"), CARD_LABEL
)

_EXPORTED = {
    **{
        version: f"SELECT id, {expand_template('#', CardFeatures().names(version))} FROM {_CLEAN_FEATURES}"
        for version in ("v0", "v1", "v2", "v3")
    },
    "compact": CARD_FEATURES_COMPACT_SQL,
}
CARD_FEATURES_EXPORT_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature_set, column_name, count(v) AS n_values, min(v) AS min_value,
        max(v) AS max_value
    FROM (SELECT COLUMNS(*)::DOUBLE FROM ({query}))
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL""" for name, query in _EXPORTED.items())

_INT_FIELDS = [
    i for i, dtype in enumerate(CARD_TYPES.values(), start=1) if dtype == "int"
]
_PARSED = f"""
WITH fields AS (
    SELECT *, [trim(x, ' "' || chr(13)) FOR x IN string_split(line_text, ',')] AS f
    FROM card_file_lines
), headers AS (
    SELECT file_id, bool_or(line_no = 2 AND f = [{expand_template("'#'", HEADER)}]) AS header_ok,
        bool_or(line_no = 2 AND list_contains(f, 'default payment next month')) AS has_label
    FROM fields GROUP BY ALL
)
SELECT *, [try_cast(x AS DOUBLE) FOR x IN f] AS n, CASE
    WHEN line_no <= 2 THEN 'preamble'
    WHEN f = [''] THEN 'blank'
    WHEN NOT header_ok THEN 'bad_header'
    WHEN len(f) <> 25 THEN 'bad_width'
    WHEN f[1] IN ('', 'NA') OR f[25] IN ('', 'NA') THEN 'bad_value'
    WHEN list_bool_and([
        f[i] IN ('', 'NA') OR coalesce(
            regexp_full_match(f[i], '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(n[i])
            AND (i > 1 OR n[i] = floor(n[i]) AND try_cast(f[i] AS BIGINT) IS NOT NULL)
            AND (i NOT IN {_INT_FIELDS} OR n[i] = try_cast(n[i] AS INT)), false)
        FOR i IN range(1, 26)
    ]) THEN 'accepted'
    ELSE 'bad_value' END AS outcome
FROM fields JOIN headers USING (file_id)"""

_TYPED_INPUTS = ", ".join(
    f"n[{position}]::{CARD_TYPES[name]} AS {name}"
    for position, name in enumerate(CARD_INPUTS, start=2)
)
CARD_FILES_INGEST_SQL = f"""
SELECT file_id, line_no, f[1]::BIGINT AS id, {_TYPED_INPUTS}, (n[25] <> 0)::INT AS {CARD_LABEL}
FROM ({_PARSED}) WHERE outcome = 'accepted'"""

CARD_FILES_AUDIT_SQL = f"""
SELECT file_id, header_ok, has_label, count(*) FILTER (line_no > 2) AS n_lines,
    {expand_template("count(*) FILTER (outcome = '#') AS n_#", ["blank", "bad_header", "bad_width"])},
    {expand_template("count(*) FILTER (outcome = '#') AS n_#", ["bad_value", "accepted"])},
    count(*) FILTER (outcome = 'accepted' AND n[25] <> 0) AS n_positive,
    count(DISTINCT try_cast(f[1] AS BIGINT)) FILTER (outcome = 'accepted') AS n_ids
FROM ({_PARSED}) GROUP BY ALL"""

CARD_FILES_UPSERT_SQL = f"""
SELECT * EXCLUDE (file_id, line_no), file_id, line_no FROM ({CARD_FILES_INGEST_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, line_no DESC) = 1"""

CARD_FOREST_SCORES_SQL = f"""
WITH RECURSIVE inputs AS MATERIALIZED ({unpivot_sql("card_accounts", CARD_INPUTS, "id")}),
walk AS (
    SELECT id, unnest((SELECT list(DISTINCT tree_id) FROM card_forest)) AS tree_id,
        0::BIGINT AS node_no
    FROM card_accounts
    UNION ALL
    SELECT walk.id, tree_id, if(coalesce(v, 0) <= threshold, left_no, right_no)
    FROM walk JOIN card_forest USING (tree_id, node_no)
        JOIN inputs ON inputs.id = walk.id AND column_name = feature
    WHERE left_no <> -1
)
SELECT id, avg(weight_1 / (weight_0 + weight_1)) AS score, (score >= 0.5)::INT AS prediction
FROM walk JOIN card_forest USING (tree_id, node_no) WHERE left_no = -1 GROUP BY id"""

FOREST_IMPURITY_IMPORTANCE_SQL = """
WITH nodes AS (
    SELECT *, 2 * weight_0 * weight_1 / (weight_0 + weight_1) AS gini FROM card_forest
), gains AS (
    SELECT n.tree_id, n.feature, n.gini - l.gini - r.gini AS gain,
        sum(gain) OVER (PARTITION BY n.tree_id) AS tree_gain
    FROM nodes n JOIN nodes l ON l.tree_id = n.tree_id AND l.node_no = n.left_no
        JOIN nodes r ON r.tree_id = n.tree_id AND r.node_no = n.right_no
), features AS (
    SELECT feature, count(*) AS n_splits, sum(if(tree_gain > 0, gain / tree_gain, 0))
        / (SELECT count(DISTINCT tree_id) FROM gains WHERE tree_gain > 0) AS importance
    FROM gains GROUP BY feature
)
SELECT feature, row_number() OVER (ORDER BY importance DESC, feature)::INT AS rank, n_splits,
    importance
FROM features"""

_MONTHS_SIDE_BY_SIDE = ", ".join(
    f"any_value({metric}) FILTER (months_balance = {month}) AS {name}"
    for metric, names in (
        ("status", CARD_STATUSES),
        ("bill", CARD_BILLS),
        ("paid", CARD_PAYMENTS),
    )
    for month, name in enumerate(names, start=-6)
)
SIX_MONTH_HISTORIES_SQL = f"""
SELECT sk_id_curr, max(limits) AS limit_bal, {_MONTHS_SIDE_BY_SIDE} FROM (
    SELECT sk_id_curr, months_balance, ceil(max(sk_dpd) / 30)::INT AS status,
        sum(amt_balance) FILTER (isfinite(amt_balance)) AS bill,
        sum(amt_payment_current) FILTER (isfinite(amt_payment_current)) AS paid,
        sum(amt_credit_limit_actual) FILTER (isfinite(amt_credit_limit_actual)) AS limits
    FROM (SELECT DISTINCT * FROM credit_card_balance WHERE months_balance BETWEEN -6 AND -1)
    GROUP BY ALL
) GROUP BY sk_id_curr"""
