"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from arrears.functions.sql import quote
from arrears.operators.columns import aggregate, numeric_columns, with_columns
from arrears.sources.scratch import checkpoint

BROADCAST_BYTES = 64 << 20
NUM_SALT_BUCKETS = 256


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left-join a lookup table that has one row per join key.

    The lookup is broadcast if its estimated size is within ``broadcast_bytes``. Otherwise the join
    is salted with a hash of ``spread_by``, and each lookup row is replicated for its key's salts.
    """
    lookup = checkpoint(lookup)
    if _estimate_size_bytes(lookup) <= broadcast_bytes:
        return df.join(broadcast(lookup), list(join_keys), "left")
    salt = f"pmod(xxhash64({', '.join(map(quote, spread_by))}), {NUM_SALT_BUCKETS})"
    salted = with_columns(df, {"_salt": salt})
    salted_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup, list(join_keys))
    )
    return salted.join(salted_lookup, [*join_keys, "_salt"], "left").drop("_salt")


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate size as 8 bytes per row and field, plus the string length of non-numeric values."""
    non_numeric = [name for name in df.columns if name not in numeric_columns(df)]
    length_exprs = [
        f"coalesce(octet_length(string({quote(name)})), 0)" for name in non_numeric
    ]
    row_bytes = " + ".join([f"{8 * (len(df.columns) + 1)}L", *length_exprs])
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]


def join_summaries(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Combine two summaries that each have one row per group, treating null keys as equal."""
    combined = left.unionByName(right, allowMissingColumns=True)
    metric_cols = [name for name in combined.columns if name not in group_cols]
    return aggregate(
        combined, group_cols, {name: f"max({quote(name)})" for name in metric_cols}
    )
