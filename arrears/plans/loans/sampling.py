"""Deterministic, exact-size splits and samples of the prepared loans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from arrears.operators.columns import project, union_all
from arrears.operators.sampling import (
    MAX_TRAIN_ROWS,
    cap_training_rows,
    sample_exact,
    split_three_way,
)
from arrears.plans.loans.inputs import read_prepared_loans
from arrears.sources.schemas import LOAN_KEY, LOAN_LABEL


def loan_split_three_way(spark: SparkSession, tables: str) -> DataFrame:
    """Create a stratified 70/15/15 split keyed only on loan ID, so all feature sets share it."""
    labels = project(read_prepared_loans(spark, tables), [LOAN_KEY, LOAN_LABEL])
    return split_three_way(labels, [LOAN_KEY], LOAN_LABEL)


def loan_sample(
    spark: SparkSession, tables: str, sizes: Sequence[int] = (1000, 100_000)
) -> DataFrame:
    """Draw a sample of each size: by default, one for model explanation and one for profiling."""
    loans = project(read_prepared_loans(spark, tables), [LOAN_KEY, LOAN_LABEL, "grade"])
    return union_all(
        sample_exact(loans, [LOAN_KEY], size).selectExpr(f"{size} AS sample_size", "*")
        for size in sizes
    )


def loan_cap_training_rows(
    spark: SparkSession, tables: str, caps: Sequence[int] = (MAX_TRAIN_ROWS, 1000)
) -> DataFrame:
    """Downsample the training split to each cap, leaving validation and test unchanged."""
    split_df = loan_split_three_way(spark, tables)
    return union_all(
        cap_training_rows(split_df, [LOAN_KEY], cap).selectExpr(
            f"{cap} AS max_train_rows", "*"
        )
        for cap in caps
    )
