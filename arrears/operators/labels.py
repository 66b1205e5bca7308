"""Class counts and weights for binary labels. Any non-zero label is positive."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from arrears.errors import InputError
from arrears.functions.sql import literal, quote
from arrears.operators.columns import aggregate, require_columns

Weighting = Literal["balanced", "ratio"] | float


def is_positive(label: str) -> str:
    """Return a SQL predicate that matches the positive class (a loan default)."""
    return f"({quote(label)} != 0)"


def class_count_exprs(label: str) -> dict[str, str]:
    """Return aggregate expressions that count ``positives`` and ``negatives``."""
    positive = is_positive(label)
    return {
        "positives": f"count_if({positive})",
        "negatives": f"count_if(NOT {positive})",
    }


@dataclass(frozen=True)
class ClassCounts:
    """Row counts per class."""

    negatives: int
    positives: int

    @property
    def total(self) -> int:
        return self.negatives + self.positives

    def require_both(self) -> None:
        """Raise ``InputError`` unless both classes are present."""
        if not (self.negatives and self.positives):
            raise InputError(
                "training needs both classes, but there are "
                f"{self.negatives} negative and {self.positives} positive rows"
            )


def count_classes(df: DataFrame, label: str) -> ClassCounts:
    """Count rows per class. Raise ``InputError`` if the label column is missing or has nulls."""
    require_columns(df, [label])
    positive = is_positive(label)
    negatives, positives, null_count = df.selectExpr(
        f"count_if(NOT {positive})",
        f"count_if({positive})",
        f"count_if({positive} IS NULL)",
    ).first()
    if null_count:
        raise InputError(f"the label column {label} is null in {null_count} rows")
    return ClassCounts(negatives, positives)


def class_balance(df: DataFrame, label: str, *group_cols: str) -> DataFrame:
    """Compute the row count, class counts and positive rate, overall or per group."""
    require_columns(df, [label])
    positives = f"count_if({is_positive(label)})"
    agg_exprs = {
        "n_rows": "count(*)",
        "n_negative": f"count_if(NOT {is_positive(label)})",
        "n_positive": positives,
        "positive_rate": f"try_divide({positives}, count(*))",
    }
    return aggregate(df, group_cols, agg_exprs)


def class_weight_expr(label: str, counts: ClassCounts, weighting: Weighting) -> str:
    """Build a SQL expression for each row's training weight using ``compute_class_weights``."""
    negative_weight, positive_weight = compute_class_weights(counts, weighting)
    return f"if({is_positive(label)}, {literal(positive_weight)}, {literal(negative_weight)})"


def compute_class_weights(
    counts: ClassCounts, weighting: Weighting
) -> tuple[float, float]:
    """Return the (negative, positive) class weights.

    "balanced" gives each class a total weight of half the row count. "ratio" scales the positives
    to match the negatives' total weight. A number sets the positive weight, with negatives at 1.
    """
    negatives = max(counts.negatives, 1)
    positives = max(counts.positives, 1)
    if weighting == "balanced":
        return counts.total / (2 * negatives), counts.total / (2 * positives)
    return 1.0, (
        counts.negatives / positives if weighting == "ratio" else float(weighting)
    )
