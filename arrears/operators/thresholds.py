"""Classification metrics at thresholds, per group, from a ``score`` column and a label."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from arrears.functions.sql import literal, literal_array, over
from arrears.operators.columns import aggregate, with_columns
from arrears.operators.labels import class_count_exprs, is_positive

DEFAULT_THRESHOLD = 0.5
CONFUSION = ("tn", "fp", "fn", "tp")
RATES = {
    "precision": "coalesce(try_divide(tp, tp + fp), 0)",
    "recall": "coalesce(try_divide(tp, tp + fn), 0)",
    "f1": "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0)",
    "accuracy": "try_divide(tp + tn, tn + fp + fn + tp)",
}
_MACHINE_EPSILON = 2.0**-52


@dataclass(frozen=True)
class ThresholdGrid:
    """Candidate thresholds ``start + k * step``, computed as doubles without rounding."""

    start: float = 0.1
    step: float = 0.01
    size: int = 81

    @property
    def thresholds(self) -> list[float]:
        return [self.start + k * self.step for k in range(self.size)]

    def reached_by(self, score_expr: str) -> str:
        """Build an expression that counts the thresholds less than or equal to the score."""
        start = literal(self.start)
        step = literal(self.step)
        # Divide to find the nearest threshold, then compare to it exactly to avoid rounding errors.
        nearest_index = f"rint(({score_expr} - {start}) / {step})"
        count_expr = (
            f"{nearest_index} + int({score_expr} >= {start} + {nearest_index} * {step})"
        )
        return f"int(least(greatest({count_expr}, 0), {self.size}))"


def with_prediction(
    scored_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``prediction``: 1 if the score is at or above the threshold, else 0."""
    return with_columns(
        scored_df, {"prediction": f"int(score >= {literal(threshold)})"}
    )


def log_loss(label: str) -> str:
    """Build a per-row log loss expression, clipped to stay finite for scores of 0 and 1."""
    true_class_prob = f"if({is_positive(label)}, score, 1 - score)"
    low = literal(_MACHINE_EPSILON)
    high = literal(1 - _MACHINE_EPSILON)
    return f"-ln(least(greatest({true_class_prob}, {low}), {high}))"


def threshold_metrics(
    df: DataFrame,
    label: str,
    group_cols: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Compute row count, mean score, log loss, confusion matrix and rates per group.

    Works on batch or streaming input. Predicts positive if score >= threshold (> if ``strict``).
    """
    actual = is_positive(label)
    predicted = f"(score {'>' if strict else '>='} {literal(threshold)})"
    agg_exprs = {
        "n_rows": "count(*)",
        "mean_score": "avg(score)",
        "logloss": f"avg({log_loss(label)})",
        "tn": f"count_if(NOT {actual} AND NOT {predicted})",
        "fp": f"count_if(NOT {actual} AND {predicted})",
        "fn": f"count_if({actual} AND NOT {predicted})",
        "tp": f"count_if({actual} AND {predicted})",
    }
    return with_columns(aggregate(df, group_cols, agg_exprs), RATES)


def threshold_sweep(
    df: DataFrame,
    label: str,
    group_cols: Sequence[str] = (),
    grid: ThresholdGrid = ThresholdGrid(),
) -> DataFrame:
    """Compute the confusion matrix, rates and log loss per group and grid threshold ``k``.

    ``is_best`` marks each group's lowest threshold with the highest F1. Rows are scanned once and
    aggregated by how many thresholds they meet; only the aggregates are exploded over the grid.
    """
    counts_df = aggregate(
        with_columns(df, {"reached": grid.reached_by("score")}),
        [*group_cols, "reached"],
        class_count_exprs(label) | {"loss": f"sum({log_loss(label)})"},
    )
    exploded_df = counts_df.selectExpr(
        "*", f"posexplode({literal_array(grid.thresholds)}) AS (k, threshold)"
    )
    agg_exprs = {
        "logloss": "sum(loss) / sum(positives + negatives)",
        "tn": "sum(if(k < reached, 0, negatives))",
        "fp": "sum(if(k < reached, negatives, 0))",
        "fn": "sum(if(k < reached, 0, positives))",
        "tp": "sum(if(k < reached, positives, 0))",
    }
    sweep_df = with_columns(
        aggregate(exploded_df, [*group_cols, "k", "threshold"], agg_exprs), RATES
    )
    return with_columns(
        sweep_df, {"is_best": f"row_number() {over(group_cols, 'f1 DESC, k')} = 1"}
    )
