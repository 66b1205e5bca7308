from dataclasses import replace

import numpy as np
import pytest
from arrears.models.training_set import get_num_partitions
from arrears.plans.scores.reports import score_stacker_fit
from arrears.plans.scores.sql import USABLE_SCORES
from arrears.sources.tables import create_local_df
from tests.support import collect_column, run_duckdb_query, write_parts

FEATURES = ["signal", "noise"]


def make_synthetic_df(spark, seed, n_rows=800):
    """Generate rows whose default probability rises with ``signal``; ``noise`` includes null, NaN and inf."""
    rng = np.random.default_rng(seed)
    signal = rng.random(n_rows)
    noise = [None, np.nan, np.inf, *rng.random(n_rows - 3).tolist()]
    labels = (rng.random(n_rows) < signal**3) * 2
    rows = zip(range(n_rows), signal.tolist(), noise, labels.tolist())
    return create_local_df(spark, rows, "id bigint, signal double, noise double, y int")


@pytest.fixture(scope="module")
def train(spark):
    return make_synthetic_df(spark, seed=0)


@pytest.fixture(scope="module")
def held_out(spark):
    return make_synthetic_df(spark, seed=1)


def test_training_partitions_scale_linearly_with_row_count():
    assert get_num_partitions(10**9, FEATURES) == 100 * get_num_partitions(
        10**7, FEATURES
    )
    assert get_num_partitions(10, FEATURES) > 1


def test_stacker_coefficients_match_newtons_method(spark, tables):
    train_sql = f"(SELECT DISTINCT * FROM {USABLE_SCORES} WHERE split_name = 'train')"
    cases_pdf = run_duckdb_query(
        tables,
        f"""SELECT 1 AS one, a.score AS a, b.score AS b, a.y FROM {train_sql} a JOIN {train_sql} b
        USING (case_id) WHERE a.model_name = 'boost_a' AND b.model_name = 'boost_b'""",
    ).to_pandas()
    x = cases_pdf[["one", "a", "b"]].to_numpy()
    y = cases_pdf.y.to_numpy()
    weights = 0.5 / np.where(y, y.mean(), 1 - y.mean())
    penalty = np.diag([0, 1, 1])
    coefficients = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ coefficients))
        gradient = x.T @ (weights * (p - y)) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            x.T * (weights * p * (1 - p)) @ x + penalty, gradient
        )
    stacker_df = score_stacker_fit(spark, tables)
    assert collect_column(stacker_df, "term") == ["intercept", "boost_a", "boost_b"]
    assert collect_column(stacker_df, "coefficient") == pytest.approx(
        coefficients, abs=1e-4
    )
    assert set(collect_column(stacker_df, "n_cases")) == {len(cases_pdf)}


def test_stacker_returns_empty_result_for_single_class(spark, tiny_tables, tmp_path):
    negatives = run_duckdb_query(tiny_tables, "FROM score_log WHERE target_default = 0")
    write_parts(negatives, tmp_path, "score_log")
    assert score_stacker_fit(spark, str(tmp_path)).isEmpty()
