"""Shared test helpers."""

import io
import math
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

# Table name -> (deduplication key columns, other non-null columns).
KEY_AND_NON_NULL_COLUMNS = {
    "card_accounts": (["id"], ["default_next_month"]),
    "card_file_lines": (["file_id", "line_no"], ["line_text"]),
    "card_forest": (
        ["tree_id", "node_no"],
        ["left_no", "right_no", "feature", "threshold", "weight_0", "weight_1"],
    ),
    "loans_raw": (["id", "updated_at"], []),
    "loans_prepared": (["id"], ["target_default"]),
    "applications": (["sk_id_curr"], ["target_default"]),
    "bureau": (["sk_id_bureau"], ["sk_id_curr"]),
    "previous_applications": (["sk_id_prev"], ["sk_id_curr"]),
    "pos_cash_balance": (["sk_id_prev", "months_balance"], ["sk_id_curr"]),
    "credit_card_balance": (["sk_id_prev", "months_balance"], ["sk_id_curr"]),
    "installments_payments": (["sk_id_prev", "num_instalment_number"], ["sk_id_curr"]),
    "score_log": (["case_id", "model_name"], ["split_name", "scored_at"]),
}
LABELS = ("default_next_month", "target_default")
SHUFFLE_LOSS_INTERVAL_SECONDS = 0.5


def run_duckdb_query(tables_dir, sql):
    """Run DuckDB SQL against the Parquet tables in ``tables_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            if (name := path.stem) in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def load_arrow_table(tables_dir, name):
    """Read the named Parquet table from ``tables_dir`` as an Arrow table."""
    return pq.read_table(Path(tables_dir, f"{name}.parquet"))


def write_parts(table, output_dir, name, parts=1, first_part=0):
    """Write an Arrow table to the Parquet table ``name``, split into ``parts`` files."""
    path = Path(output_dir, f"{name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    for part_number, row_indices in enumerate(
        np.array_split(np.arange(len(table)), parts), start=first_part
    ):
        pq.write_table(table.take(row_indices), path / f"part-{part_number}.parquet")


def shuffle_rows(table, seed=0):
    """Return an Arrow table with its rows randomly permuted."""
    return table.take(np.random.default_rng(seed).permutation(len(table)))


def write_dirty_tables(source_dir, output_dir):
    """Copy all tables, injecting null and invalid values. Duplicate rows are corrupted identically."""
    dirty_values_by_type = {
        pa.float64(): ["NULL", "NULL", "'nan'", "'inf'", "'-inf'", "0", "-1"],
        pa.string(): ["NULL", "NULL", "''", "' '"],
    }
    for name, (key_columns, non_null_columns) in KEY_AND_NON_NULL_COLUMNS.items():
        schema = load_arrow_table(source_dir, name).schema
        select_exprs = []
        for field in schema:
            bucket_expr = (
                f"hash({', '.join(key_columns)}, '{field.name}') // 1000 % 150"
            )
            dirty_values = dirty_values_by_type.get(field.type, ["NULL", "NULL"])
            cases = " ".join(
                f"WHEN {bucket} THEN {value}"
                for bucket, value in enumerate(dirty_values)
            )
            if field.name in LABELS:
                select_exprs.append(
                    f"{field.name} * if({bucket_expr} < 50, -3, 1) AS {field.name}"
                )
            elif field.name in key_columns + non_null_columns:
                select_exprs.append(field.name)
            else:
                select_exprs.append(
                    f"CASE {bucket_expr} {cases} ELSE {field.name} END AS {field.name}"
                )
        dirty_table = run_duckdb_query(
            source_dir, f"SELECT {', '.join(select_exprs)} FROM {name}"
        ).cast(schema)
        write_parts(shuffle_rows(dirty_table), output_dir, name, parts=3)


def collect_sorted_rows(result):
    """Return the rows of a DataFrame or Arrow table as tuples in a canonical order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))

    def sort_key(row):
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | None)
        ]
        return exact_values, [
            f"{value:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_results_equal(actual, expected, tolerance=1e-9):
    """Assert that two results have the same columns, types and rows, with floats within ``tolerance``."""
    actual, expected = (
        r if isinstance(r, pa.Table) else r.toArrow() for r in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        for name, a, b in zip(actual.column_names, actual_row, expected_row):
            assert _is_close(
                a, b, tolerance
            ), f"{name} is {a!r}, not {b!r}, in the row {actual_row[:3]}"


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing every positive example with every negative example."""
    is_positive = np.asarray(labels) != 0
    scores = np.asarray(scores, dtype=float)
    return (np.sign(scores[is_positive][:, None] - scores[~is_positive]).mean() + 1) / 2


def collect_column(df, name):
    """Collect a DataFrame column into a list, preserving row order."""
    return df.toArrow()[name].to_pylist()


def read_report(report_dir, suffix="csv"):
    """Read a single-file CSV or JSON Lines report into a pandas DataFrame."""
    (path,) = Path(report_dir).glob(f"*.{suffix}")
    if suffix == "json":
        return pd.read_json(path, lines=True, precise_float=True)
    return pd.read_csv(path, float_precision="round_trip")


def physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def run_with_shuffle_loss(spark, action):
    """Run ``action`` and return its result, dropping all shuffle output at most once per Spark job."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    affected_job_ids = set()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], 0.02).not_done:
            active_job_ids = status_tracker.getActiveJobsIds()
            if active_job_ids and affected_job_ids.isdisjoint(active_job_ids):
                map_output_tracker.removeOutputsOnHost(
                    spark.conf.get("spark.driver.host")
                )
                affected_job_ids.update(
                    active_job_ids, status_tracker.getActiveJobsIds()
                )
                wait([future], SHUFFLE_LOSS_INTERVAL_SECONDS)
    assert affected_job_ids
    return future.result()
