"""Compare each job that has a reference SQL query against DuckDB, on both regular and dirty data."""

import pytest

from arrears.catalog import discover_jobs
from arrears.plans import labels
from arrears.plans.applications import sql as application_sql
from arrears.plans.cards import sql as card_sql
from arrears.plans.loans import sql as loan_sql
from arrears.plans.scores import sql as score_sql
from tests.support import assert_results_equal, run_duckdb_query

REFERENCE_QUERIES = {
    name: getattr(module, f"{name.upper()}_SQL")
    for name in discover_jobs()
    for module in (labels, card_sql, loan_sql, application_sql, score_sql)
    if hasattr(module, f"{name.upper()}_SQL")
}


@pytest.mark.parametrize("folder", ["tables", "rough_tables"])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    expected = run_duckdb_query(tables_dir, REFERENCE_QUERIES[name])
    assert len(expected) > 0
    assert_results_equal(discover_jobs()[name](spark, tables_dir), expected)
