"""Apply the card pipeline (v3 features, random forest, Shapley values) to other datasets."""

from pyspark.sql import DataFrame, SparkSession

from arrears.explain.shapley import explain
from arrears.features.cards import VERSIONS
from arrears.features.statements import (
    STATEMENT_TEMPLATE,
    from_template,
    six_month_histories,
)
from arrears.functions.sql import array_of, literal, literal_array, quote
from arrears.models.forest import Forest
from arrears.models.random_forest import CARD_VERSION_FORESTS, ForestSpec
from arrears.models.storage import load_forest, save_forest
from arrears.models.tree_arrays import INPUTS
from arrears.operators.columns import project, with_columns
from arrears.operators.labels import count_classes
from arrears.operators.parallel import run_concurrently
from arrears.operators.sampling import SPLIT, filter_splits, split_holdout
from arrears.plans.modelling import SplitTable
from arrears.sources import files
from arrears.sources.output import Output
from arrears.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION_LABEL,
    CARD_KEY,
    CARD_LABEL,
)
from arrears.sources.scratch import self_cleaning, stage
from arrears.sources.tables import read_table

_UNFILLED = "_unfilled"


@self_cleaning
def template_model(
    spark: SparkSession,
    tables: str,
    table: str,
    template: str,
    output: str | None = None,
    key: str = CARD_KEY,
    label: str = CARD_LABEL,
    data_set: str | None = None,
    trees: int | None = None,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Train a model on a ``table`` of six-month histories, mapped by the JSON file ``template``.

    Returns one row per key and feature with the ``value`` before imputation, the split and the
    ``score``. Test rows also get a ``shapley`` value; a key's Shapley values plus ``base_value``
    sum to its score. The Shapley summary report is named after ``data_set``, which defaults to
    the table name. If the training rows contain only one class, every score equals that class.
    """
    out = Output.at(spark, output)
    histories = read_table(spark, tables, table, [key, label])
    feature_builder = from_template(files.read_json(spark, template), histories, table)
    features = feature_builder.names(VERSIONS[-1])
    features_df = stage(
        feature_builder.versioned(histories, VERSIONS[-1], [key, label])
    )
    split_table = SplitTable(split_holdout(features_df, [key], label), [key], label)
    spec = CARD_VERSION_FORESTS["v1"].sized(trees)
    forest = _train_and_save_forest(
        split_table.capped(max_train_rows), out.child("model"), features, spec
    )

    raw_values = array_of(f"double({quote(name)})" for name in features)
    df = with_columns(split_table.rows, {_UNFILLED: raw_values})
    keep_columns = [key, SPLIT, _UNFILLED]
    explanation = explain(forest, filter_splits(df, "test"), keep_columns).staged()
    vectors_df = explanation.rows.withColumnRenamed("inputs", INPUTS)
    scored_df = forest.score_vectors(
        vectors_df, [*keep_columns, "shapley"]
    ).unionByName(
        forest.score(filter_splits(df, "train"), keep_columns), allowMissingColumns=True
    )
    columns = {
        "feature": f"{literal_array(features)}[position]",
        **{name: name for name in ("value", SPLIT, "score")},
        "base_value": literal(explanation.base_value),
        "shapley": "shapley[position]",
    }
    exploded_df = scored_df.selectExpr(
        "*", f"posexplode({_UNFILLED}) AS (position, value)"
    )
    return run_concurrently(
        spark,
        lambda: out.table("explained_scores", project(exploded_df, [key], columns)),
        lambda: out.report(
            f"shapley_{data_set or table}_summary", explanation.summary()
        ),
    )[0]


def statement_template_model(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    label: str = APPLICATION_LABEL,
    data_set: str = "statements",
    trees: int | None = None,
) -> DataFrame:
    """Run the card pipeline on each applicant's last six months of card statements.

    Writes the ``histories`` table and its ``template.json``, then runs ``template_model`` on them.
    """
    out = Output.at(spark, output)
    key_and_label = [APPLICANT_KEY, label]
    labels = project(
        read_table(spark, tables, "applications", key_and_label), key_and_label
    )
    histories = six_month_histories(read_table(spark, tables, "credit_card_balance"))
    out.table("histories.parquet", labels.join(histories.hint("merge"), APPLICANT_KEY))
    template = out.path("template.json")
    files.create_json(spark, template, STATEMENT_TEMPLATE)
    return template_model(
        spark,
        out.folder,
        "histories",
        template,
        out.folder,
        *key_and_label,
        data_set,
        trees,
    )


def _train_and_save_forest(
    table: SplitTable, out: Output, features: list[str], spec: ForestSpec
) -> Forest:
    counts = count_classes(table.part("train"), table.label)
    if counts.negatives and counts.positives:
        return table.forest(out, features, spec)
    save_forest(
        out,
        Forest.constant(out.spark, features, float(counts.positives > 0)),
        table.label,
    )
    return load_forest(out.spark, out.folder).forest
