import json
from math import ceil

import numpy as np
import pytest

from arrears.errors import InputError
from arrears.features.statements import (
    STATEMENT_TEMPLATE,
    from_template,
    six_month_histories,
)
from arrears.plans.cards.sql import CARD_FEATURES_V3_SQL, SIX_MONTH_HISTORIES_SQL
from arrears.plans.cards.templates import statement_template_model, template_model
from arrears.sources.tables import read_table
from tests.support import (
    assert_results_equal,
    load_arrow_table,
    run_duckdb_query,
    read_report,
    write_parts,
)


@pytest.mark.parametrize("folder", ["tables", "rough_tables"])
def test_histories_match_reference_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    histories_df = six_month_histories(
        read_table(spark, tables_dir, "credit_card_balance")
    )
    assert_results_equal(
        histories_df, run_duckdb_query(tables_dir, SIX_MONTH_HISTORIES_SQL)
    )


def test_statement_model_returns_card_features_scores_and_shapley_values(
    spark, tables, tmp_path
):
    output_dir = tmp_path / "out"
    result_pdf = statement_template_model(
        spark, tables, str(output_dir), data_set="q1", trees=20
    ).toPandas()
    histories_pdf = load_arrow_table(output_dir, "histories").to_pandas()
    placeholders = dict.fromkeys(
        ["sex", "education", "marriage", "age", "default_next_month"], 0
    )
    histories_pdf.assign(id=histories_pdf.sk_id_curr, **placeholders).to_parquet(
        output_dir / "card_accounts.parquet"
    )
    expected_pdf = (
        run_duckdb_query(output_dir, CARD_FEATURES_V3_SQL)
        .to_pandas()
        .set_index("id")
        .sort_index()
    )
    features_pdf = result_pdf.pivot(
        index="sk_id_curr", columns="feature", values="value"
    )
    assert features_pdf.shape == (len(histories_pdf), 58) and features_pdf.isna().any(
        axis=None
    )
    np.testing.assert_allclose(
        features_pdf, expected_pdf[features_pdf.columns].astype(float), atol=1e-6
    )

    is_test = result_pdf.split_name == "test"
    assert (result_pdf.shapley.notna() == is_test).all() and result_pdf.score.between(
        0, 1
    ).all()
    test_groups = result_pdf[is_test].groupby("sk_id_curr")
    assert (
        len(test_groups) == ceil(len(histories_pdf) / 5)
        and result_pdf.base_value.nunique() == 1
    )
    reconstructed_scores = result_pdf.base_value[0] + test_groups.shapley.sum()
    np.testing.assert_allclose(
        reconstructed_scores, test_groups.score.first(), atol=1e-9
    )
    assert len(read_report(output_dir / "shapley_q1_summary")) == 58


def test_template_model_supports_custom_column_names_and_single_class(
    spark, tiny_tables, tmp_path
):
    template = {
        column_group: [f"Our {name}" for name in columns]
        for column_group, columns in STATEMENT_TEMPLATE.items()
    }
    template["base_numeric"].append("OUR AGE")
    (tmp_path / "ours.json").write_text(json.dumps(template))
    accounts = run_duckdb_query(tiny_tables, "SELECT *, 7 AS bad FROM card_accounts")
    renamed = accounts.rename_columns([f"our {name}" for name in accounts.column_names])
    write_parts(renamed, tmp_path, "ours")
    model_kwargs = {
        "template": f"{tmp_path}/ours.json",
        "key": "our id",
        "label": "our bad",
    }
    result_pdf = template_model(spark, str(tmp_path), "ours", **model_kwargs).toPandas()
    assert len(result_pdf) == 59 * len(renamed) and "our age" in set(result_pdf.feature)
    assert (
        set(result_pdf.score) == set(result_pdf.base_value) == {1}
        and not result_pdf.shapley.any()
    )


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"base_numeric": ["credit_line"]}, r"ours lacks the column\(s\) credit_line"),
        ({"base_numeric": "limit_bal"}, "must list column names under base_numeric"),
        ({"pay_status_cols": ["pay_0"]}, "must list 6 months under pay_status_cols"),
        ({"base_numeric": ["limit_bal", "PAY_0"]}, "names a column twice"),
    ],
)
def test_rejects_invalid_template(spark, tiny_tables, change, complaint):
    accounts_df = read_table(spark, tiny_tables, "card_accounts")
    with pytest.raises(InputError, match=complaint):
        from_template(STATEMENT_TEMPLATE | change, accounts_df, "ours")
