"""Jobs return an empty result instead of failing on empty tables or tables with no positive labels."""

import pyarrow.compute as pc
import pytest

from arrears.catalog import discover_jobs
from tests.support import (
    KEY_AND_NON_NULL_COLUMNS,
    LABELS,
    collect_column,
    load_arrow_table,
    write_parts,
)


@pytest.fixture(scope="module")
def folders(tiny_tables, tmp_path_factory):
    root = tmp_path_factory.mktemp("degenerate")
    for name in KEY_AND_NON_NULL_COLUMNS:
        table = load_arrow_table(tiny_tables, name)
        write_parts(table if name == "card_forest" else table[:0], root / "empty", name)
        for label_column in set(LABELS).intersection(table.column_names):
            table = table.filter(pc.field(label_column) == 0)
        write_parts(table, root / "no_defaults", name)
    return root


@pytest.mark.parametrize(
    "name",
    [
        "loan_null_profile",
        "card_balance_rollup_merge",
        "score_report_export",
        "stream_loan_labels",
    ],
)
def test_empty_input_returns_no_rows(spark, folders, name):
    assert discover_jobs()[name](spark, str(folders / "empty")).collect() == []


@pytest.mark.parametrize("name", ["card_feature_ranking", "score_roc_curve"])
def test_single_class_input_returns_no_rows(spark, folders, name):
    assert discover_jobs()[name](spark, str(folders / "no_defaults")).collect() == []


@pytest.mark.parametrize(("folder", "rate"), [("empty", None), ("no_defaults", 0)])
def test_label_validation_reports_unusable_labels_without_raising(
    spark, folders, folder, rate
):
    report = discover_jobs()["label_validation"](spark, str(folders / folder))
    assert collect_column(report, "positive_rate") == [rate] * 3
    assert (
        collect_column(report, "can_train")
        == collect_column(report, "can_stratify")
        == [False] * 3
    )
