"""Running totals and row numbers over groups of any size.

A window over a whole group would put that group in one task. Instead, rows are range-partitioned
evenly, a window runs within each partition, and earlier partitions' totals are added as offsets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from arrears.sources.scratch import checkpoint

RANGE_PARTITION_ID = "_slice"


def with_range_partition_id(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition on ``order_by`` and add the partition ID, which increases in that order.

    Spark resamples the partition boundaries on every evaluation, so a plan may use the result
    only once unless it is checkpointed.
    """
    return df.repartitionByRange(*order_by).withColumn(
        RANGE_PARTITION_ID, spark_partition_id()
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running total ``<col>_so_far`` and the group total ``<col>_total``."""
    partitioned_df = checkpoint(with_range_partition_id(df, [*group_cols, *order_by]))
    # Wrapping the group columns in a struct makes the join below null-safe.
    join_key = struct(*group_cols, RANGE_PARTITION_ID).alias("_part")
    sums_df = partitioned_df.groupBy(*group_cols, RANGE_PARTITION_ID).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    group_window = Window.partitionBy(*group_cols)
    partition_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets, running_totals = [], {}
    for name in value_cols:
        offset = F.sum(name).over(group_window.orderBy(RANGE_PARTITION_ID)) - col(name)
        offsets += [
            offset.alias(f"{name}_so_far"),
            F.sum(name).over(group_window).alias(f"{name}_total"),
        ]
        running_totals[f"{name}_so_far"] = col(f"{name}_so_far") + F.sum(name).over(
            partition_window
        )
    joined_df = partitioned_df.select("*", join_key).join(
        sums_df.select(join_key, *offsets), "_part"
    )
    return joined_df.withColumns(running_totals).drop("_part", RANGE_PARTITION_ID)


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1 in the given order."""
    numbered_df = with_running_totals(
        df.withColumn("_row", lit(1)), group_cols, order_by, ["_row"]
    )
    return numbered_df.withColumnRenamed("_row_so_far", output_col).drop(
        "_row", "_row_total"
    )
