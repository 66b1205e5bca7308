"""Column names and declared schemas of the lender's tables."""

from collections.abc import Iterable

CARD_KEY = "id"
CARD_LABEL = "default_next_month"
CARD_PROFILE = ("limit_bal", "sex", "education", "marriage", "age")
# Months 1 to 6. The first status is named pay_0, and there is no pay_1.
CARD_STATUSES = ("pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6")
CARD_BILLS = tuple(f"bill_amt{month}" for month in range(1, 7))
CARD_PAYMENTS = tuple(f"pay_amt{month}" for month in range(1, 7))
CARD_INPUTS = (*CARD_PROFILE, *CARD_STATUSES, *CARD_BILLS, *CARD_PAYMENTS)

LOAN_KEY = "id"
LOAN_LABEL = "target_default"
LOAN_STRING_COLUMNS = tuple(
    """loan_status term grade sub_grade emp_title emp_length home_ownership verification_status
    issue_d purpose loan_desc addr_state application_type hardship_flag debt_settlement_flag
    """.split()
)
LOAN_ORIGINATION_COLUMNS = tuple(
    """loan_amnt funded_amnt int_rate installment annual_inc dti delinq_2yrs fico_range_low
    fico_range_high inq_last_6mths mths_since_last_delinq mths_since_last_record open_acc pub_rec
    revol_bal revol_util total_acc total_rev_hi_lim tot_cur_bal mort_acc pub_rec_bankruptcies
    tax_liens acc_now_delinq acc_open_past_24mths num_actv_rev_tl pct_tl_nvr_dlq annual_inc_joint
    dti_joint policy_code sec_app_mort_acc
    """.split()
)
# Recorded after origination, so they would cause target leakage.
LOAN_LEAKAGE_COLUMNS = (
    "out_prncp",
    "total_pymnt",
    "recoveries",
    "last_fico_range_high",
)

APPLICANT_KEY = "sk_id_curr"
APPLICATION_LABEL = "target_default"

SCORE_LABEL = "target_default"


def _column_types(columns: Iterable[str], data_type: str) -> dict[str, str]:
    return dict.fromkeys(columns, data_type)


CARD_TYPES = {
    CARD_KEY: "bigint",
    "limit_bal": "double",
    **_column_types(("sex", "education", "marriage", "age", *CARD_STATUSES), "int"),
    **_column_types((*CARD_BILLS, *CARD_PAYMENTS), "double"),
    CARD_LABEL: "int",
}

_TABLE_SCHEMAS = {
    "card_accounts": CARD_TYPES,
    "loans_raw": {
        LOAN_KEY: "bigint",
        "updated_at": "timestamp_ntz",
        **_column_types(LOAN_STRING_COLUMNS, "string"),
        **_column_types((*LOAN_ORIGINATION_COLUMNS, *LOAN_LEAKAGE_COLUMNS), "double"),
    },
    "installments_payments": {
        **_column_types(("sk_id_prev", APPLICANT_KEY), "bigint"),
        "num_instalment_version": "double",
        "num_instalment_number": "int",
        **_column_types(("days_instalment", "days_entry_payment"), "double"),
        **_column_types(("amt_instalment", "amt_payment"), "double"),
    },
    "score_log": {
        "case_id": "bigint",
        **_column_types(("model_name", "split_name"), "string"),
        **_column_types(("fold", SCORE_LABEL), "int"),
        "score": "double",
        "scored_at": "timestamp_ntz",
    },
}


def declared_schema(table: str) -> str:
    """Return the DDL schema of a table ingested from a stream or CSV."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in _TABLE_SCHEMAS[table].items()
    )
