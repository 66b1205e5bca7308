"""Check physical plan properties that affect performance on large tables."""

import re
from arrears.plans.applications.features import rollup_installments
from arrears.plans.loans.profile import loan_top_categories
from arrears.plans.scores.reports import score_threshold_sweep
from tests.support import physical_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tables, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "2000")
    scan = physical_plan(score_threshold_sweep(spark, tables)).split("PushedFilters")[1]
    assert "EqualTo(split_name,val)" in scan
    assert "case_id" not in scan and "scored_at" not in scan


def test_rollup_uses_partial_aggregation_and_single_shuffle(spark, tables):
    plan = physical_plan(rollup_installments(spark, tables))
    assert plan.count("Exchange") == 1 and "partial_sum" in plan


def test_top_categories_apply_window_group_limit_before_shuffle(spark, tables):
    assert "row_number(), 10, Partial" in physical_plan(
        loan_top_categories(spark, tables)
    )
