"""ROC curves and AUC per group, computed from a ``score`` column and a label.

Rows are first counted per distinct score, so ties are aggregated before the shuffle, and
no window ever spans all the scores of a group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from arrears.functions.numeric import leading_bits
from arrears.functions.sql import literal, over, quote, struct_of
from arrears.operators.columns import aggregate, project, with_columns
from arrears.operators.joins import lookup_join
from arrears.operators.labels import class_count_exprs
from arrears.operators.running import (
    RANGE_PARTITION_ID,
    with_running_totals,
    with_range_partition_id,
)
from arrears.sources.scratch import checkpoint

AUC_TOLERANCE = 0.002
SEGMENT_AUC_EXPR = "try_divide(wins, double(positives) * negatives)"
_AUC_METRICS = {
    "n_rows": "positives + negatives",
    "n_positive": "positives",
    "auc": SEGMENT_AUC_EXPR,
}
_TIED_PAIRS_EXPR = "0.5D * positives * negatives"


def filter_valid_scores(df: DataFrame, label: str) -> DataFrame:
    """Return the rows with a non-null label and a score in [0, 1]."""
    return df.filter(f"{quote(label)} IS NOT NULL AND score >= 0 AND score <= 1")


def merge_score_segments(
    segments_df: DataFrame, group_cols: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Merge each group's non-overlapping score segments into a single segment.

    A segment spans ``low`` to ``high`` and counts its ``positives``, ``negatives`` and ``wins``
    (concordant pairs). Merging adds the pairs of its positives with all lower segments' negatives.
    """
    cumulative_df = with_columns(
        segments_df, {"beaten": f"sum(negatives) {over(group_cols, 'low')} - negatives"}
    )
    agg_exprs = {
        "low": "min(low)",
        "high": "max(high)",
        "positives": "sum(positives)",
        "negatives": "sum(negatives)",
        "wins": "sum(wins + double(positives) * beaten)",
    }
    return aggregate(cumulative_df, group_cols, agg_exprs | extra_aggs)


def roc_auc(df: DataFrame, label: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``n_positive`` and the exact ``auc`` per group.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting as half. It is null unless both classes occur. Scores can be any non-null numbers.
    """
    partitioned_df = with_range_partition_id(
        _count_classes_by_score(df, label, group_cols), ["score"]
    )
    scores_df = with_columns(
        partitioned_df, {"low": "score", "high": "score", "wins": _TIED_PAIRS_EXPR}
    )
    # The bucket comes first only because Spark sorts much faster on a high-cardinality first key.
    segments_df = merge_score_segments(
        with_columns(scores_df, {"_cell": _score_bucket_expr(5)}),
        ["_cell", RANGE_PARTITION_ID, *group_cols],
    )
    return project(
        merge_score_segments(segments_df, group_cols), group_cols, _AUC_METRICS
    )


def approximate_roc_auc(
    df: DataFrame,
    label: str,
    group_cols: Sequence[str],
    tolerance: float = AUC_TOLERANCE,
) -> DataFrame:
    """Approximate ``roc_auc``, with ``auc`` guaranteed to be within ``tolerance``.

    A single pass counts the scores in narrow buckets. Only pairs within a bucket of differing
    scores have an unknown order, which bounds the error. Groups whose scores are so clustered that
    the bound exceeds the tolerance fall back to the exact computation.
    """
    agg_exprs = class_count_exprs(label) | {"low": "min(score)", "high": "max(score)"}
    buckets_df = aggregate(
        with_columns(df, {"_cell": _score_bucket_expr(11)}),
        [*group_cols, "_cell"],
        agg_exprs,
    )
    segments_df = with_columns(buckets_df, {"wins": _TIED_PAIRS_EXPR})
    estimates_df = checkpoint(
        merge_score_segments(
            segments_df, group_cols, doubt="sum(if(low < high, wins, 0))"
        )
    )
    within_tolerance = f"doubt <= {literal(tolerance)} * positives * negatives"
    result_df = project(estimates_df.filter(within_tolerance), group_cols, _AUC_METRICS)
    join_key = {"_group": struct_of(group_cols)}
    fallback_groups_df = project(
        estimates_df.filter(f"NOT {within_tolerance}"),
        [],
        join_key | {"_crowded": "true"},
    )
    if not fallback_groups_df.isEmpty():
        scores_df = project(df, [*group_cols, label, "score"], join_key)
        flagged_df = lookup_join(
            scores_df, fallback_groups_df, ["_group"], spread_by=["score"]
        )
        result_df = result_df.unionByName(
            roc_auc(flagged_df.filter("_crowded"), label, group_cols)
        )
    return result_df


def roc_curve(df: DataFrame, label: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute (``point_no``, ``threshold``, ``fpr``, ``tpr``) for each group with both classes.

    Point 0 is the origin, followed by one point per distinct score in descending order.
    """
    scores_df = with_columns(
        _count_classes_by_score(df, label, group_cols), {"points": "1"}
    )
    value_cols = ["points", "positives", "negatives"]
    cumulative_df = with_running_totals(
        scores_df, group_cols, [desc("score")], value_cols
    )
    point_expr = """named_struct('point_no', points_so_far, 'threshold', score,
        'fpr', try_divide(negatives_so_far, negatives_total),
        'tpr', try_divide(positives_so_far, positives_total))"""
    origin_expr = (
        "named_struct('point_no', 0L, 'threshold', NULL, 'fpr', 0D, 'tpr', 0D)"
    )
    inline_expr = f"inline(if(points_so_far = 1, array({origin_expr}, {point_expr}), array({point_expr})))"
    both_classes_df = cumulative_df.filter(
        "positives_total > 0 AND negatives_total > 0"
    )
    return both_classes_df.selectExpr(*map(quote, group_cols), inline_expr)


def _score_bucket_expr(bits: int) -> str:
    return leading_bits("double(score)", bits)


def _count_classes_by_score(
    df: DataFrame, label: str, group_cols: Sequence[str]
) -> DataFrame:
    return aggregate(df, [*group_cols, "score"], class_count_exprs(label))
