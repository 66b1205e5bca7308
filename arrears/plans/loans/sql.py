"""Independent DuckDB reference queries for the loan jobs."""

from collections.abc import Sequence

from arrears.plans.loans.profile import KEY_CATEGORIES
from arrears.plans.sql import (
    expand_template,
    feature_auc_sql,
    finite_columns,
    unpivot_sql,
)
from arrears.sources.schemas import (
    LOAN_ORIGINATION_COLUMNS,
    LOAN_LEAKAGE_COLUMNS,
    LOAN_STRING_COLUMNS,
)

_RAW_DOUBLES = LOAN_ORIGINATION_COLUMNS + LOAN_LEAKAGE_COLUMNS
_INPUTS = (
    """loan_amnt term int_rate installment annual_inc dti delinq_2yrs fico_range_low
    fico_range_high inq_last_6mths mths_since_last_delinq open_acc pub_rec revol_bal revol_util
    total_acc total_rev_hi_lim mort_acc policy_code sec_app_mort_acc emp_years issue_year
    tot_cur_bal""".split()
)
_STRIPPED = r"regexp_replace(loan_status, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"
_LABEL = f"""
CASE {_STRIPPED} WHEN 'Fully Paid' THEN 0 WHEN 'Charged Off' THEN 1 WHEN 'Default' THEN 1 END"""
_LABELLED = f"""
(SELECT *, {_LABEL} AS target_default FROM loans_raw WHERE target_default IS NOT NULL)"""


def _fill_missing_sql(source: str, columns: Sequence[str]) -> str:
    finite_value = "CASE WHEN isfinite(#::DOUBLE) THEN #::DOUBLE END"
    impute_exprs = expand_template(
        f"coalesce({finite_value}, median({finite_value}) OVER ()) AS #", columns
    )
    return f"(SELECT * REPLACE ({impute_exprs}) FROM {source})"


def _add_columns_sql(source: str, expressions: dict[str, str]) -> str:
    new_columns = ", ".join(f"{expr} AS {name}" for name, expr in expressions.items())
    return f"(SELECT *, {new_columns} FROM {source})"


def _bucketize_sql(value: str, edges: Sequence[float], fill: int) -> str:
    bucket_index = expand_template(f"({value} > #::DOUBLE)::INT", edges[1:], " + ")
    return f"if({value} BETWEEN {edges[0]} AND {edges[-1]}, {bucket_index}, {fill})::DOUBLE"


LOAN_BOOK_UPSERT_SQL = """
FROM loans_raw QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1"""

LOAN_LABELS_SQL = f"""
SELECT id, updated_at, {_STRIPPED} AS loan_status, target_default FROM {_LABELLED}"""

CURRENT_LOAN_LABELS_SQL = f"""
SELECT id, updated_at, {_LABEL} AS target_default FROM ({LOAN_BOOK_UPSERT_SQL})
WHERE target_default IS NOT NULL"""

LOAN_PREPARE_SQL = f"""
SELECT id, {_LABEL} AS target_default, try_cast(regexp_extract(term, '[0-9]+') AS DOUBLE) AS term,
    {finite_columns(LOAN_ORIGINATION_COLUMNS)}, grade, purpose
FROM ({LOAN_BOOK_UPSERT_SQL}) WHERE target_default IS NOT NULL"""

_NULL_COUNT = """
SELECT '#' AS column_name, count(*) FILTER (# IS NULL{}) AS null_count FROM loans_raw"""
LOAN_NULL_PROFILE_SQL = f"""
SELECT column_name, row_number() OVER (ORDER BY null_count DESC, column_name)::INT AS rank,
    null_count, null_count / (SELECT count(*) FROM loans_raw) AS null_fraction
FROM (
    {expand_template(_NULL_COUNT.format(""), ("id", "updated_at", *LOAN_STRING_COLUMNS), " UNION ALL ")} UNION ALL
    {expand_template(_NULL_COUNT.format(" OR isnan(#)"), _RAW_DOUBLES, " UNION ALL ")}
) WHERE EXISTS (FROM loans_raw) QUALIFY rank <= 30"""

LOAN_STATUS_COUNTS_SQL = """
SELECT loan_status, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM loans_raw GROUP BY loan_status"""

LOAN_TOP_CATEGORIES_SQL = f"""
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category NULLS LAST)::INT
        AS rank,
    category, count(*) AS n_rows
FROM loans_raw UNPIVOT INCLUDE NULLS (category FOR column_name IN ({expand_template("#", KEY_CATEGORIES)}))
GROUP BY column_name, category QUALIFY rank <= 10"""

LOAN_NUMERIC_SUMMARY_SQL = f"""
SELECT column_name, count(v) AS n_values, avg(v) AS mean, stddev_samp(v) AS std,
    min(v) AS min_value, {expand_template("quantile_cont(v, 0.#) AS p#", [25, 50, 75])}, max(v) AS max_value
FROM ({unpivot_sql("loans_raw", _RAW_DOUBLES)}) GROUP BY ALL"""

LOAN_TARGET_CORRELATION_SQL = f"""
SELECT column_name, count(*) AS n_pairs, abs(corr(v, target_default)) AS abs_corr
FROM ({unpivot_sql(_LABELLED, _RAW_DOUBLES, "target_default")}) WHERE v IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT v) > 1 AND count(DISTINCT target_default) > 1
ORDER BY round(abs_corr, 9) DESC, column_name LIMIT 30"""

LOAN_PROFILE_SQL = f"""
WITH columns AS (FROM (DESCRIBE loans_raw)), statuses AS ({LOAN_STATUS_COUNTS_SQL}), labels AS (
    SELECT target_default::TEXT AS item, count(*) AS n FROM {_LABELLED} GROUP BY ALL
)
SELECT 'shape' AS section, '' AS column_name, 'rows' AS item, count(*)::DOUBLE AS value
    FROM loans_raw
UNION ALL SELECT 'shape', '', 'columns', count(*) FROM columns
UNION ALL SELECT 'types', '', CASE column_type WHEN 'BIGINT' THEN 'integer'
    WHEN 'DOUBLE' THEN 'float' WHEN 'VARCHAR' THEN 'string' ELSE 'timestamp' END, count(*)
    FROM columns GROUP BY ALL
UNION ALL SELECT 'nulls', column_name, 'fraction', null_fraction FROM ({LOAN_NULL_PROFILE_SQL})
UNION ALL SELECT 'status_count', 'loan_status', loan_status, n_rows FROM statuses
UNION ALL SELECT 'status_share', 'loan_status', loan_status, share FROM statuses
UNION ALL SELECT 'category', column_name, category, n_rows FROM ({LOAN_TOP_CATEGORIES_SQL})
UNION ALL SELECT 'numeric', column_name, item, v FROM ({LOAN_NUMERIC_SUMMARY_SQL})
    UNPIVOT INCLUDE NULLS (v FOR item IN (COLUMNS(* EXCLUDE (column_name))))
UNION ALL SELECT 'label_count', 'target_default', item, n FROM labels
UNION ALL SELECT 'label_share', 'target_default', item, n / sum(n) OVER () FROM labels
UNION ALL SELECT 'correlation', column_name, 'abs_corr', abs_corr
    FROM ({LOAN_TARGET_CORRELATION_SQL})"""

_NARROW_TYPE = """
SELECT '#' AS column_name, replace(lower(typeof(min(#))), 'integer', 'int') AS source_type, CASE
    WHEN source_type = 'double' THEN
        if(count(*) FILTER (abs(# - try_cast(# AS FLOAT)) <= 0.0005) = count(*), 'float', 'double')
    WHEN count(try_cast(# AS TINYINT)) = count(*) THEN 'tinyint'
    WHEN count(try_cast(# AS SMALLINT)) = count(*) THEN 'smallint'
    WHEN count(try_cast(# AS INT)) = count(*) THEN 'int' ELSE 'bigint' END AS narrow_type,
    min(#)::DOUBLE AS min_value, max(#)::DOUBLE AS max_value
FROM loans_prepared WHERE isfinite(#::DOUBLE)"""
LOAN_NARROW_TYPES_SQL = expand_template(
    _NARROW_TYPE, ["id", "target_default", *_INPUTS], " UNION ALL "
)

LOAN_IMPUTE_MEDIAN_SQL = f"""
SELECT column_name, count(v) AS n_values, count(*) - count(v) AS n_missing, median(v) AS median
FROM ({unpivot_sql("loans_prepared", _INPUTS)}) GROUP BY ALL"""

_FILLED_INPUTS = _fill_missing_sql("loans_prepared", _INPUTS)
_CLIPPED = "if(abs(#) > 1e9, sign(#) * 1e9, #) AS #"
LOAN_MODEL_MATRIX_SQL = f"""
SELECT id, target_default, {expand_template(_CLIPPED, _INPUTS)} FROM {_FILLED_INPUTS}"""

_LOGS = {
    f"log_{name}": f"CASE WHEN {name} > -1 THEN ln(1 + {name}) END"
    for name in ("loan_amnt", "annual_inc", "revol_bal", "total_rev_hi_lim")
}
_V2 = _LOGS | {
    "fico_mean_v2": "(fico_range_low + fico_range_high) / 2",
    "fico_spread": "fico_range_high - fico_range_low",
    "loan_to_total_rev": "CASE WHEN total_rev_hi_lim > 0 THEN loan_amnt / total_rev_hi_lim END",
    "revol_util_alt_v2": "CASE WHEN total_rev_hi_lim > 0 THEN revol_bal / total_rev_hi_lim END",
    "open_to_total_acc_ratio": "CASE WHEN total_acc > 0 THEN open_acc / total_acc END",
    "delinq_to_total_acc": "delinq_2yrs / if(total_acc > 0, total_acc, 1)",
    "term_x_int_rate": "term * int_rate",
}
_V3 = {
    "fico_band": _bucketize_sql("fico_mean_v2", [0, 640, 680, 720, 760, 900], 0),
    "dti_band": _bucketize_sql("dti", [0, 10, 20, 30, 40, 1000], 0),
}
LOAN_FEATURES_VERSIONED_SQL = "FROM " + _add_columns_sql(
    _fill_missing_sql(_add_columns_sql(_FILLED_INPUTS, _V2), list(_V2)), _V3
)

_VERSIONED = [*_INPUTS, *_V2, *_V3]
LOAN_FEATURE_RANKING_SQL = feature_auc_sql(
    f"(SELECT target_default, {expand_template(_CLIPPED, _VERSIONED)} {LOAN_FEATURES_VERSIONED_SQL})",
    _VERSIONED,
    "target_default",
)

_ADVANCED = _LOGS | {
    "fico_mean": _V2["fico_mean_v2"],
    "fico_spread": _V2["fico_spread"],
    "fico_mean_sq": "fico_mean * fico_mean",
    "fico_band": _bucketize_sql("fico_mean", [0, 640, 680, 720, 760, 900], 2),
    "loan_to_income": "CASE WHEN annual_inc > 0 THEN loan_amnt / annual_inc END",
    "installment_to_income": "CASE WHEN annual_inc > 0 THEN installment / (annual_inc / 12) END",
    "loan_to_total_rev": _V2["loan_to_total_rev"],
    "revol_util_computed": _V2["revol_util_alt_v2"],
    "open_to_total_acc": _V2["open_to_total_acc_ratio"],
    "delinq_to_total_acc": _V2["delinq_to_total_acc"],
    "dti_sq": "dti * dti",
    "int_rate_x_dti": "int_rate * dti",
    "int_rate_x_loan_amnt": "int_rate * loan_amnt",
    "term_x_int_rate": _V2["term_x_int_rate"],
    "dti_band": _bucketize_sql("dti", [0, 10, 20, 30, 40, 1000], 2),
    "loan_to_income_band": _bucketize_sql(
        "loan_to_income", [0, 0.1, 0.2, 0.3, 0.5, 100], 2
    ),
}
LOAN_FEATURES_ADVANCED_SQL = f"""
SELECT *, if(dti > 30, 1, 0) AS high_dti_flag, if(delinq_2yrs > 0, 1, 0) AS delinq_flag,
    if(pub_rec > 0, 1, 0) AS pub_rec_flag, high_dti_flag + delinq_flag + pub_rec_flag AS risk_score
FROM {_fill_missing_sql(_add_columns_sql(_FILLED_INPUTS, _ADVANCED), list(_ADVANCED))}"""

LOAN_CUSTOM_FEATURES_SQL = f"""
WITH derived AS (
    SELECT (fico_range_low + fico_range_high) / 2 AS fico,
        CASE WHEN total_rev_hi_lim > 0 THEN 100 * revol_bal / total_rev_hi_lim END AS used
    FROM (SELECT {finite_columns(_RAW_DOUBLES)} FROM loans_raw)
)
SELECT 'fico_mean' AS feature, 'added' AS outcome, NULL::TEXT AS unusable_input,
    count(fico) AS n_values, avg(fico) AS mean_value FROM derived
UNION ALL SELECT 'fico_mean_sq', 'added', NULL, count(fico), avg(fico * fico) FROM derived
UNION ALL SELECT 'revol_util', 'replaced', NULL, count(used), avg(used) FROM derived
UNION ALL SELECT 'term_x_int_rate', 'skipped', 'term', NULL, NULL
UNION ALL SELECT 'loan_to_income_sq', 'skipped', 'loan_to_income', NULL, NULL"""
