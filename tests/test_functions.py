from math import inf, nan, sqrt

import pytest

from arrears.functions import numeric, rowwise
from arrears.functions.sql import literal, quote
from arrears.sources.tables import create_local_df
from tests.support import collect_column


def evaluate_expr(spark, expression, values, dtype="double"):
    df = create_local_df(spark, [[value] for value in values], f"x {dtype}")
    return collect_column(df.selectExpr(f"{expression} AS y"), "y")


@pytest.mark.parametrize(
    "value",
    [
        0.45000000000000007,
        -1e-300,
        inf,
        -(2**63),
        "",
        "it's \\ ${env:HOME} é\n",
        "a b,c=1",
        None,
    ],
)
def test_literal_round_trips_value(spark, value):
    assert evaluate_expr(spark, literal(value), [0.0]) == [value]


def test_quote_escapes_special_characters(spark):
    name = "a.b `c`"
    assert collect_column(spark.range(1).toDF(name).selectExpr(quote(name)), name) == [
        0
    ]


def test_finite_and_clip(spark):
    values = [1.0, nan, inf, -inf, None, -5e9]
    assert evaluate_expr(spark, numeric.finite("x"), values) == [
        1,
        None,
        None,
        None,
        None,
        -5e9,
    ]
    assert evaluate_expr(spark, numeric.clip("x", 2), [-3.0, 1.0, 3.0, None]) == [
        -2,
        1,
        2,
        None,
    ]


@pytest.mark.parametrize(
    ("guard", "expected"),
    [
        (numeric.ratio, [None, -3, None, 2]),
        (numeric.ratio_if_positive, [None, None, None, 2]),
        (numeric.ratio_or_numerator, [6, 6, 6, 2]),
        (numeric.ratio_padded, [6 / 1e-6, 6 / (-2 + 1e-6), None, 6 / (3 + 1e-6)]),
        (numeric.ratio_to_size, [6 / 1e-6, 6 / (2 + 1e-6), None, 6 / (3 + 1e-6)]),
    ],
)
def test_ratios_handle_zero_negative_and_null_denominators(spark, guard, expected):
    assert evaluate_expr(spark, guard("6", "x"), [0.0, -2.0, None, 3.0]) == expected


def test_ratio_padded_returns_null_when_epsilon_cancels_denominator(spark):
    assert evaluate_expr(spark, numeric.ratio_padded("6", "x"), [-1e-6]) == [None]


def test_band_uses_right_closed_bins(spark):
    band_expr = numeric.band("x", (0, 10, 20, 30, 40, 1000), fill=9)
    assert evaluate_expr(spark, band_expr, [-1, 0, 10, 10.01, 1000, 1001, None]) == [
        9,
        0,
        0,
        1,
        4,
        9,
        9,
    ]


def test_recode_preserves_unmapped_values(spark):
    recode_expr = numeric.recode("x", {-2: 0, -1: 0})
    assert evaluate_expr(spark, recode_expr, [-3, -2, -1, 4, None], "int") == [
        -3,
        0,
        0,
        4,
        None,
    ]


@pytest.mark.parametrize(
    ("statistic", "expected"),
    [
        (rowwise.row_sum, [4, 0, 5, 0.3]),
        (rowwise.row_count, [2, 0, 1, 3]),
        (rowwise.row_mean, [2, None, 5, 0.1]),
        (rowwise.row_min, [1, None, 5, 0.1]),
        (rowwise.row_max, [3, None, 5, 0.1]),
        (rowwise.row_std, [sqrt(2), None, None, 0]),
        (rowwise.row_slope, [None, None, None, 0]),
    ],
)
def test_row_statistics_skip_nulls(spark, statistic, expected):
    rows = [[1, None, 3], [None] * 3, [None, 5, None], [0.1] * 3]
    actual = evaluate_expr(
        spark, statistic(["x[0]", "x[1]", "x[2]"]), rows, "array<double>"
    )
    assert actual == [value and pytest.approx(value, rel=1e-12) for value in expected]
