from dataclasses import replace
from functools import partial

import pytest

from arrears.errors import InputError
from arrears.operators.cleaning import keep_latest
from arrears.operators.deliveries import split_into_batches, merge_batches
from arrears.plans.applications.features import (
    card_balance_rollup_merge,
    merge_card_statements,
)
from arrears.plans.applications.sql import ROLLUP_CARD_BALANCE_SQL
from arrears.plans.loans.book import loan_book_upsert, merge_loan_exports
from arrears.plans.loans.sql import LOAN_BOOK_UPSERT_SQL
from arrears.sources import files
from arrears.sources.merged_table import MergedTable
from arrears.sources.output import Output
from arrears.sources.tables import create_local_df, read_table
from tests.support import (
    assert_results_equal,
    collect_column,
    run_duckdb_query,
    collect_sorted_rows,
    write_parts,
)


@pytest.fixture
def table(spark, tmp_path):
    deduplicate = partial(keep_latest, keys=["id"], version=["at"])
    return MergedTable(spark, str(tmp_path), deduplicate, fan_in=2)


def make_snapshots_df(spark, *rows):
    return create_local_df(spark, rows, "id int, at int")


def test_compaction_preserves_data(spark, table):
    with pytest.raises(InputError, match="nothing has been merged"):
        table.read()
    for version in (3, 1, 5, 2, 4):
        table.merge(
            make_snapshots_df(spark, (0, version), (version, version)),
            {str(version): version},
        )
    assert collect_sorted_rows(table.read()) == [
        (0, 5),
        *((version, version) for version in range(1, 6)),
    ]
    assert table.merged_batches() == {str(version): version for version in range(1, 6)}
    assert table.obsolete_folders() == []


def test_obsolete_folders_from_previous_job_are_listed_but_not_deleted(spark, table):
    table.merge(make_snapshots_df(spark, (0, 0)))
    reopened_table = replace(table)
    for version in (1, 2):
        reopened_table.merge(make_snapshots_df(spark, (0, version)))
    assert len(reopened_table.obsolete_folders()) == 1


def test_interrupted_merge_preserves_last_commit_and_resumes(spark, table, monkeypatch):
    batches = [
        make_snapshots_df(spark, (1, 1)),
        make_snapshots_df(spark, (1, 2), (2, 2)),
    ]
    merge_batches(table, batches[:1])

    def interrupt_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_json", interrupt_commit)
        merge_batches(table, batches)
    assert collect_sorted_rows(table.read()) == [(1, 1)]

    processed_batches = []
    merged_df = merge_batches(
        table, batches, lambda df: processed_batches.append(df) or df
    )
    assert collect_sorted_rows(merged_df) == [(1, 2), (2, 2)]
    assert processed_batches == batches[1:]


@pytest.mark.parametrize("values", [[], [7], [1, 2], [-(2**63), -5, 0, 0, 2**63 - 1]])
def test_batches_contain_each_row_exactly_once(spark, values):
    batches = split_into_batches(
        create_local_df(spark, zip(values), "x bigint"), "x", 3
    )
    assert [
        value for batch_df in batches for value in collect_column(batch_df, "x")
    ] == values


def test_merges_overlapping_and_out_of_order_loan_exports(spark, tables, tmp_path):
    loans_df = read_table(spark, tables, "loans_raw")
    exports = [
        loans_df.filter("month(updated_at) >= 6"),
        loans_df.filter("month(updated_at) <= 8"),
    ]
    loan_book_df = merge_loan_exports(exports, Output(spark, str(tmp_path)))
    assert_results_equal(loan_book_df, run_duckdb_query(tables, LOAN_BOOK_UPSERT_SQL))


def test_replayed_months_are_not_double_counted(spark, tables, tmp_path):
    statements_df = read_table(spark, tables, "credit_card_balance")
    for month_filter in ("months_balance > -15", "months_balance < -5", "true"):
        features_df = merge_card_statements(
            [statements_df.filter(month_filter)], Output(spark, str(tmp_path))
        )
    assert_results_equal(features_df, run_duckdb_query(tables, ROLLUP_CARD_BALANCE_SQL))


def test_upserts_new_export_with_same_row_count_and_dates(spark, tiny_tables, tmp_path):
    for name, id_offset in {"first": 0, "second": 10**12}.items():
        export = run_duckdb_query(
            tiny_tables, f"SELECT * REPLACE (id + {id_offset} AS id) FROM loans_raw"
        )
        write_parts(export, tmp_path / name, "loans_raw")
        loan_book_df = loan_book_upsert(
            spark, str(tmp_path / name), str(tmp_path / "out"), deliveries=2
        )
    assert loan_book_df.count() == 2 * len(
        run_duckdb_query(tiny_tables, LOAN_BOOK_UPSERT_SQL)
    )


def test_late_arriving_statements_are_not_silently_dropped(
    spark, tiny_tables, tmp_path
):
    def merge_statements(name, condition):
        statements = run_duckdb_query(
            tiny_tables, f"FROM credit_card_balance WHERE {condition}"
        )
        write_parts(statements, tmp_path / name, "credit_card_balance")
        return card_balance_rollup_merge(
            spark, str(tmp_path / name), str(tmp_path / "out"), 2
        )

    is_late = "(sk_id_prev + months_balance) % 10 = 0"
    merge_statements("on time", f"NOT {is_late}")
    with pytest.raises(InputError, match="differs from what was merged"):
        merge_statements("late alone", is_late)
    assert_results_equal(
        merge_statements("complete", "true"),
        run_duckdb_query(tiny_tables, ROLLUP_CARD_BALANCE_SQL),
    )
