from math import inf, nan

import pandas as pd
import pytest
from pyspark.sql.functions import desc

from arrears.errors import InputError
from arrears.features.cards import clean_accounts
from arrears.operators.cleaning import drop_duplicates, drop_incomplete, keep_latest
from arrears.operators.columns import (
    columns_with_prefix,
    numeric_columns,
    string_columns,
)
from arrears.operators.joins import lookup_join
from arrears.operators.labels import count_classes
from arrears.operators.running import with_running_totals
from arrears.plans.labels import LABELS, label_validation
from arrears.sources.tables import create_local_df
from tests.support import (
    assert_results_equal,
    collect_column,
    load_arrow_table,
    physical_plan,
    collect_sorted_rows,
    write_parts,
)


def test_selects_columns_by_type_and_prefix(spark):
    df = create_local_df(
        spark, [], "id int, PAY_0 double, pay_note string, paid boolean"
    )
    assert numeric_columns(df, exclude=["id"]) == ["PAY_0"]
    assert string_columns(df) == ["pay_note"]
    assert columns_with_prefix(df, "pay_") == ["PAY_0", "pay_note"]


def test_clean_accounts_drops_incomplete_rows_and_deduplicates_to_lowest_id(spark):
    rows = [
        (3, 0.0, 0),
        (2, -0.0, 0),
        (4, 0.0, 1),
        (5, nan, 0),
        (6, inf, 0),
        (7, 1.0, None),
    ]
    cleaned_df = clean_accounts(
        create_local_df(spark, rows, "id int, x double, y int"), ["id"]
    )
    assert collect_sorted_rows(cleaned_df) == [(2, 0, 0), (4, 0, 1)]


def test_drop_duplicates_keeps_composite_key_intact(spark):
    df = create_local_df(
        spark, [(1, 9, "a"), (2, 1, "a"), (3, 3, None)], "i int, j int, s string"
    )
    assert collect_sorted_rows(drop_duplicates(df, ["i", "j"])) == [
        (1, 9, "a"),
        (3, 3, None),
    ]


def test_drop_incomplete_checks_only_listed_columns(spark):
    df = create_local_df(spark, [(1.0, None), (nan, 1), (None, 2)], "x double, y int")
    assert collect_sorted_rows(drop_incomplete(df, ["x"])) == [(1, None)]


def test_keep_latest_returns_entire_latest_row_per_key(spark):
    rows = [(1, 1, "old"), (1, 2, None), (1, 2, None), (2, 1, "only")]
    latest_df = keep_latest(
        create_local_df(spark, rows, "id int, at int, s string"), ["id"], ["at"]
    )
    assert collect_sorted_rows(latest_df) == [(1, 2, None), (2, 1, "only")]
    assert "row_number(), 1, Partial" in physical_plan(latest_df)


def test_lookup_too_large_to_broadcast_is_salted(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 50, 1)) AS key"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "string(id) AS text")
    joined_df = lookup_join(df, lookup_df, ["key"], ["id"], broadcast_bytes=10)
    assert "_salt" in physical_plan(joined_df)
    assert_results_equal(joined_df, df.join(lookup_df, "key", "left"))


def test_running_totals_span_partitions_and_handle_null_group_keys(spark, many_slices):
    df = spark.range(2000).selectExpr(
        "id", "nullif(least(id % 7, 2), 0) AS g", "id % 5 AS x"
    )
    expected_df = df.selectExpr(
        "*",
        "sum(x) OVER (PARTITION BY g ORDER BY id DESC) AS x_so_far",
        "sum(x) OVER (PARTITION BY g) AS x_total",
    )
    assert_results_equal(
        with_running_totals(df, ["g"], [desc("id")], ["x"]), expected_df
    )


def test_count_classes_rejects_null_labels_and_missing_label_column(spark):
    df = create_local_df(spark, [[0], [-2], [None]], "y int")
    with pytest.raises(InputError, match="null in 1 rows"):
        count_classes(df, "y")
    with pytest.raises(InputError, match="lacks the column"):
        count_classes(df, "label")


def test_label_validation_reports_table_with_missing_label_column(
    spark, tiny_tables, tmp_path
):
    for name, label in LABELS.items():
        table = load_arrow_table(tiny_tables, name)
        write_parts(
            table.drop_columns(label) if name == "applications" else table,
            tmp_path,
            name,
        )
    with pytest.raises(InputError, match="applications lacks .* target_default"):
        label_validation(spark, str(tmp_path))
