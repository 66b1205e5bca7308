"""Small test cases with hand-computed expected results."""

from math import sqrt

import pyarrow as pa
import pytest
from arrears.features.applications import applicant_features, installment_features
from arrears.plans.loans.profile import loan_status_counts, loan_target_correlation
from arrears.sources.tables import create_local_df
from tests.support import collect_sorted_rows, write_parts


@pytest.fixture
def folder_with(tmp_path):
    def write_table(table_name, **columns):
        write_parts(pa.table(columns), tmp_path, table_name)
        return str(tmp_path)

    return write_table


def make_single_row_df(spark, **values):
    return create_local_df(
        spark, [values.values()], ", ".join(f"{name} double" for name in values)
    )


def assert_row_values(row, **expected):
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_status_counts_and_correlations(spark, folder_with):
    tables_dir = folder_with(
        "loans_raw",
        id=[1, 2, 3, 4, 5],
        updated_at=[0] * 5,
        loan_status=["Fully Paid", "Fully Paid", " Default", "Charged Off", None],
        dti=[1.0, 2, 3, 4, 100],
        total_pymnt=[9.0, None, 1, 1, 0],
        policy_code=[1.0] * 5,
    )
    assert set(collect_sorted_rows(loan_status_counts(spark, tables_dir))) == {
        ("Fully Paid", 2, 0.4),
        (" Default", 1, 0.2),
        ("Charged Off", 1, 0.2),
        (None, 1, 0.2),
    }
    assert collect_sorted_rows(loan_target_correlation(spark, tables_dir)) == [
        ("dti", 4, pytest.approx(2 / sqrt(5))),
        ("total_pymnt", 3, pytest.approx(1)),
    ]


def test_application_ratios_and_document_count(spark):
    amounts = {
        "amt_credit": 600,
        "amt_income_total": 200,
        "amt_annuity": 50,
        "amt_goods_price": 0,
    }
    flags = {
        "flag_document_2": 1,
        "flag_document_3": None,
        "flag_document_9": 1,
        "flag_mobil": 1,
    }
    row = applicant_features(
        make_single_row_df(spark, sk_id_curr=1, **amounts, **flags)
    ).first()
    assert_row_values(
        row, credit_income_ratio=3, annuity_income_ratio=0.25, credit_annuity_ratio=12
    )
    assert_row_values(row, credit_goods_ratio=None, doc_count=2)


def test_payment_delays_and_ratios(spark):
    schema = """sk_id_curr bigint, days_instalment double, days_entry_payment double,
        amt_instalment double, amt_payment double"""
    payments = [(1, -60, -50, 100, 50), (1, -30, -34, 100, 100), (1, -1, None, 0, 20)]
    row = installment_features(create_local_df(spark, payments, schema)).first()
    assert_row_values(row, inst_days_payment_diff_mean=3, inst_days_payment_diff_min=-4)
    assert_row_values(row, inst_payment_ratio_mean=0.75, inst_payment_ratio_max=1)
