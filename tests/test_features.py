from math import inf, log

import pyarrow.parquet as pq
import pytest

from arrears.features.applications import (
    applicant_features,
    installment_features,
    build_feature_table,
)
from arrears.features.cards import VERSIONS, CardFeatures
from arrears.features.definitions import Feature, derive_features
from arrears.features.loan_states import finished_loans, open_loans
from arrears.operators.imputation import impute_medians
from arrears.plans.cards.features import card_features_export, card_features_v3
from arrears.plans.loans.profile import loan_profile
from arrears.plans.loans.sampling import loan_split_three_way
from arrears.sources.schemas import declared_schema
from arrears.sources.tables import create_local_df
from tests.support import (
    assert_results_equal,
    collect_column,
    load_arrow_table,
    physical_plan,
    read_report,
    collect_sorted_rows,
    write_parts,
)


def make_account_df(spark, statuses=(2, 0, -1, 1, 3, 2)):
    row = (1, 1000, 1, 1, 1, 30, *statuses, *range(100, 700, 100), *[100] * 5, 700, 0)
    return create_local_df(spark, [row], declared_schema("card_accounts"))


def assert_values(df, **expected):
    row = df.first()
    assert {name: row[name] for name in expected} == pytest.approx(expected, abs=1e-6)


def test_card_feature_count_per_version():
    assert [len(CardFeatures().names(version)) for version in VERSIONS] == [
        11,
        39,
        55,
        62,
    ]


def test_card_features_match_hand_computed_values(spark):
    assert_values(
        CardFeatures().versioned(make_account_df(spark), "v3", ["id"]),
        avg_pay_status=1.166667,
        overdue_count=4,
        utilization_ratio=2.1,
        payment_ratio=0.571429,
        recent_payment_ratio=1.166667,
        bill_trend_pct=5,
        bill_diff_3_4=100,
        bill_std_6m=187.082869,
        pay_amt_diff_mean=120,
        pay_amt_diff_std=268.328157,
        bill_trend_slope=99.999994,
        severe_overdue_count=3,
        chronic_overdue=1,
        months_since_non_overdue=3,
        debt_acceleration_pct=1.5,
        months_payment_below_bill=4,
        high_utilization_flag=1,
    )


def test_always_overdue_recency_is_configurable(spark):
    overdue_df = make_account_df(spark, statuses=[2] * 6)
    assert_values(
        CardFeatures().versioned(overdue_df, "v3", []), months_since_non_overdue=0
    )
    features = CardFeatures(always_overdue_recency=6)
    assert_values(features.versioned(overdue_df, "v3", []), months_since_non_overdue=6)


def test_compact_features_treat_payments_as_statuses_by_default(spark):
    default_df = CardFeatures().compact(make_account_df(spark), [])
    assert_values(
        default_df, avg_pay_status=100.666667, overdue_count=10, payment_ratio=200 / 351
    )
    statuses_only_df = CardFeatures().compact(
        make_account_df(spark), [], payments_as_statuses=False
    )
    assert_values(
        statuses_only_df,
        avg_pay_status=8 / 6,
        overdue_count=4,
        limit_utilization=350 / 1001,
    )


def test_card_features_avoid_shuffles_and_python_udfs(spark, tables):
    plan = physical_plan(card_features_v3(spark, tables))
    assert "Exchange" not in plan and "Python" not in plan


def test_export_overwrites_output_folders(spark, tiny_tables, tmp_path):
    first_run_df = card_features_export(spark, tiny_tables, str(tmp_path))
    assert_results_equal(
        card_features_export(spark, tiny_tables, str(tmp_path)),
        first_run_df,
        tolerance=0,
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["compact", *VERSIONS]


def test_derive_features_runs_in_order_and_skips_invalid_features_with_warning(
    spark, caplog
):
    df = create_local_df(spark, [(3, "a"), (inf, "b")], "x double, s string")
    derived = derive_features(
        df,
        [
            Feature("old", ["x"], "{0}"),
            Feature("x", ["x"], "{0} + 1"),
            Feature("square", ["x"], "{0} * {0}"),
            Feature("bad", ["x", "s", "absent"], "{0}"),
            Feature("worse", ["bad"], "{0}"),
        ],
    )
    assert collect_sorted_rows(derived.rows) == [
        (4, "a", 3, 16),
        (None, "b", None, None),
    ]
    assert [outcome[1:] for outcome in derived.outcomes] == [
        ("added", None),
        ("replaced", None),
        ("added", None),
        ("skipped", "s"),
        ("skipped", "bad"),
    ]
    assert "Skipping worse" in caplog.text


def test_cured_loan_is_classified_as_open(spark):
    rows = [
        (1, 1, "Default", "36"),
        (1, 2, "Current ", "36"),
        (2, 1, "\tFully Paid", " 60 months"),
    ]
    states_df = create_local_df(
        spark, rows, "id int, updated_at int, loan_status string, term string"
    )
    assert collect_sorted_rows(finished_loans(states_df)) == [(2, 0, 60)]
    assert collect_sorted_rows(open_loans(states_df)) == [(1, "Current ", 36)]


def test_profile_skips_sections_with_missing_columns(spark, tiny_tables, tmp_path):
    write_parts(
        load_arrow_table(tiny_tables, "loans_raw").select(["id", "emp_title"]),
        tmp_path,
        "loans_raw",
    )
    profile_df = loan_profile(spark, str(tmp_path), str(tmp_path / "out"))
    assert set(collect_column(profile_df, "section")) == {"shape", "types", "nulls"}
    assert read_report(tmp_path / "out/first_rows").shape == (5, 2)


def test_application_features_handle_missing_columns(spark):
    schema = (
        "sk_id_curr int, target_default int, ext_source_2 double, days_employed double"
    )
    features_df = applicant_features(
        create_local_df(spark, [(1, 0, 0.5, 365000)], schema)
    )
    assert_values(
        features_df, ext_source_1=None, ext_sources_mean=0.5, employed_years=None
    )
    assert {"age_years", "credit_income_ratio", "doc_count"}.isdisjoint(
        features_df.columns
    )
    payments_df = create_local_df(spark, [(1, 5)], "sk_id_curr int, amt_payment double")
    installment_features_df = installment_features(payments_df)
    assert_values(
        installment_features_df, inst_amt_payment_max=5, inst_payment_ratio_max=None
    )


def test_imputes_median_for_applicants_without_history(spark):
    labels = [(1, 0), (2, 1), (3, 0)]
    applications_df = create_local_df(
        spark, labels, "sk_id_curr int, target_default int"
    )
    history_df = create_local_df(
        spark, [(1, None), (2, 4), (2, 6), (9, 1)], "sk_id_curr int, x double"
    )
    joined_df = build_feature_table(
        {"applications": applications_df, "pos_cash_balance": history_df}
    )
    imputed_df = impute_medians(joined_df, ["pos_x_sum"]).orderBy("sk_id_curr")
    assert collect_column(imputed_df, "pos_x_sum") == [0, 10, 5]
