"""Validate the class balance of all labelled tables before training."""

from pyspark.sql import DataFrame, SparkSession

from arrears.functions.sql import literal
from arrears.operators.columns import union_all
from arrears.operators.labels import class_balance
from arrears.sources.schemas import APPLICATION_LABEL, CARD_LABEL, LOAN_LABEL
from arrears.sources.tables import read_table

LABELS = {
    "card_accounts": CARD_LABEL,
    "loans_prepared": LOAN_LABEL,
    "applications": APPLICATION_LABEL,
}

LABEL_VALIDATION_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{label}' AS label_name, count(*) AS n_rows,
        count(*) FILTER ({label} = 0) AS n_negative, count(*) FILTER ({label} <> 0) AS n_positive,
        n_positive / nullif(n_rows, 0) AS positive_rate,
        n_negative > 0 AND n_positive > 0 AS can_train,
        n_negative > 1 AND n_positive > 1 AS can_stratify
    FROM {table}""" for table, label in LABELS.items())


def label_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Report each table's class balance and whether it supports training and stratification."""
    return union_all(
        class_balance(
            read_table(spark, tables, table, required=[label]), label
        ).selectExpr(
            f"{literal(table)} AS table_name",
            f"{literal(label)} AS label_name",
            "*",
            "least(n_negative, n_positive) >= 1 AS can_train",
            "least(n_negative, n_positive) >= 2 AS can_stratify",
        )
        for table, label in LABELS.items()
    )
