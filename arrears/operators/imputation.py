"""Median imputation, with separate fit and transform steps so new data is imputed consistently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from arrears.functions.numeric import finite
from arrears.functions.sql import literal, quote
from arrears.operators.cleaning import clip_columns
from arrears.operators.columns import numeric_columns, project, with_columns
from arrears.operators.statistics import column_quantiles

Medians = dict[str, float | None]
ALL_ROWS = "true"


def fit_medians(
    df: DataFrame, columns: Sequence[str], only_with_gaps: bool = False
) -> Medians:
    """Return the exact median of each column's finite values, or None if it has none."""
    quantiles = column_quantiles(df, columns, [0.5], only_with_gaps=only_with_gaps)
    return {name: result.values[0] for name, result in quantiles.items()}


def fill_with_medians(df: DataFrame, medians: Medians) -> DataFrame:
    """Cast the columns to double and replace null, NaN and infinities with their medians."""
    fill_exprs = {
        name: f"coalesce({finite(quote(name))}, {literal(median)})"
        for name, median in medians.items()
    }
    return with_columns(df, fill_exprs)


def impute_medians(
    df: DataFrame, columns: Sequence[str], learn_from: str = ALL_ROWS
) -> DataFrame:
    """Impute missing values with medians fitted on rows matching the ``learn_from`` predicate."""
    medians = fit_medians(
        df.filter(learn_from), columns, only_with_gaps=learn_from == ALL_ROWS
    )
    return fill_with_medians(df, medians)


def build_model_matrix(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Select ``keep_cols`` unchanged, plus the other numeric columns imputed and then clipped."""
    features = numeric_columns(df, exclude=keep_cols)
    return project(
        clip_columns(impute_medians(df, features), features), [*keep_cols, *features]
    )
