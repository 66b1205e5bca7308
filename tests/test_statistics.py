from math import ceil, floor, inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arrears.functions.numeric import leading_bits
from arrears.operators.imputation import (
    fill_with_medians,
    fit_medians,
    impute_medians,
    build_model_matrix,
)
from arrears.operators.narrowing import fit_downcast_types, downcast_columns
from arrears.operators.order_statistics import RankSearch, find_values_at_ranks
from arrears.operators.statistics import column_quantiles
from arrears.plans.applications.features import application_medians_approx
from arrears.plans.applications.sql import UNFILLED_MATRIX_SQL
from arrears.plans.loans.profile import loan_quantiles_approx
from arrears.sources.tables import create_local_df
from tests.support import collect_column, load_arrow_table, run_duckdb_query


def assert_ranks_match_sorting(spark, values, dtype, cells):
    df = create_local_df(spark, [[value] for value in [*values, None]], f"x {dtype}")
    ranks = {0, len(values) // 3, len(values) // 2, len(values) - 1}
    search = RankSearch("x", ranks, len(values), min(values), max(values))
    actual = find_values_at_ranks(df, [search], cells)["x"]
    assert actual == {rank: sorted(values)[rank] for rank in ranks}


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=40)
)
def test_ranks_of_arbitrary_finite_doubles(spark, values):
    assert_ranks_match_sorting(spark, values, "double", cells=4)


def test_ranks_of_clustered_and_tied_values(spark):
    clustered = 1 + np.random.default_rng(0).integers(0, 10**6, 3000) * 2.0**-52
    values = [
        *clustered.tolist(),
        *[float(clustered[0])] * 1500,
        -1e300,
        0.0,
        -0.0,
        1e300,
    ]
    assert_ranks_match_sorting(spark, values, "double", cells=16)


def test_ranks_of_integers_beyond_double_precision(spark):
    values = [-(2**63), *range(2**63 - 300, 2**63)]
    assert_ranks_match_sorting(spark, values, "bigint", cells=16)


def test_leading_bits_buckets_preserve_sort_order(spark):
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 20000).view(float)
    midpoints = np.arange(1, 2000) / 64
    boundary_values = [
        midpoints,
        np.nextafter(midpoints, 0),
        np.nextafter(midpoints, inf),
    ]
    subnormal = np.arange(-999, 999) * 5e-324
    values = np.sort(
        np.concatenate([values[np.isfinite(values)], subnormal, *boundary_values])
    )
    df = create_local_df(spark, zip(values), "x double")
    buckets_df = df.selectExpr(f"{leading_bits('x', 6)} AS cell")
    assert collect_column(buckets_df, "cell") == sorted(
        collect_column(buckets_df, "cell")
    )


@pytest.mark.parametrize("n_rows", [1, 2, 1000, 400_001])
def test_quantiles_match_numpy(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "exp(id % 1001 / 20) * (id % 3 - 1) AS wide",
        "1.7e9 + id / 7 AS crowded",
        "id % 2 AS flag",
    )
    probabilities = [0, 0.01, 0.5, 0.75, 1]
    pdf = df.toPandas()
    for name, actual in column_quantiles(df, df.columns, probabilities).items():
        expected = list(pdf[name].quantile(probabilities))
        assert actual == (n_rows, 0, pytest.approx(expected, rel=1e-13))
    for name, actual in column_quantiles(df, df.columns, probabilities, 0.001).items():
        for estimate, probability in zip(actual.values, probabilities):
            assert_within_rank_error(estimate, n_rows, pdf[name], probability)


def test_model_matrix_imputes_then_clips(spark):
    values = [1, 2, 3, 5e9, None, inf]
    rows = [(key, value, nan, "text") for key, value in enumerate(values)]
    matrix_df = build_model_matrix(
        create_local_df(spark, rows, "id int, x double, y double, s string"), ["id"]
    )
    assert matrix_df.columns == ["id", "x", "y"]
    assert collect_column(matrix_df, "x") == [1, 2, 3, 1e9, 2.5, 2.5]
    assert collect_column(matrix_df, "y") == [None] * 6


def test_fitted_medians_impute_unseen_data(spark):
    medians = fit_medians(
        create_local_df(spark, [[1], [2], [3], [10]], "x bigint"), ["x"]
    )
    unseen_df = create_local_df(spark, [[None], [7]], "x bigint")
    assert collect_column(fill_with_medians(unseen_df, medians), "x") == [2.5, 7]


def test_medians_can_be_fitted_on_row_subset(spark):
    df = create_local_df(
        spark, [(1, 1), (2, 3), (3, 100), (4, None)], "id int, x double"
    )
    assert collect_column(impute_medians(df, ["x"], learn_from="id <= 2"), "x") == [
        1,
        3,
        100,
        2,
    ]


def test_downcasting_at_type_boundaries(spark):
    rows = [
        (-128, 128, 2**31, None, 0.1, 16777217, 1e300),
        (127, 0, 0, None, inf, nan, 0),
    ]
    schema = "a int, b int, c bigint, d bigint, e double, f double, g double"
    df = create_local_df(spark, rows, schema)
    downcast_df = downcast_columns(df, fit_downcast_types(df))
    expected_dtypes = [
        "tinyint",
        "smallint",
        "bigint",
        "tinyint",
        "float",
        "double",
        "double",
    ]
    assert [dtype for _, dtype in downcast_df.dtypes] == expected_dtypes
    assert collect_column(downcast_df, "e") == pytest.approx([0.1, inf])


def assert_within_rank_error(estimate, n_values, values, probability):
    values = np.array(values, dtype=float)
    values = np.sort(values[np.isfinite(values)])
    assert n_values == len(values)
    if n_values == 0:
        assert estimate is None
        return
    min_rank = max(floor((probability - 0.001) * (n_values - 1)) - 1, 0)
    max_rank = min(ceil((probability + 0.001) * (n_values - 1)) + 1, n_values - 1)
    assert values[min_rank] - 1e-6 <= estimate <= values[max_rank] + 1e-6


def test_approximate_loan_quantiles(spark, tables):
    loans = load_arrow_table(tables, "loans_raw")
    quantiles = loan_quantiles_approx(spark, tables).collect()
    assert len(quantiles) == 34 * 5
    for name, percentile, n_values, value in quantiles:
        assert_within_rank_error(value, n_values, loans[name], percentile / 100)


def test_approximate_application_medians(spark, tables):
    matrix = run_duckdb_query(tables, UNFILLED_MATRIX_SQL)
    medians = application_medians_approx(spark, tables).collect()
    assert len(medians) == 176
    for name, n_values, n_missing, median in medians:
        assert n_values + n_missing == len(matrix)
        assert_within_rank_error(median, n_values, matrix[name], 0.5)
