"""Build training DataFrames in the format MLlib estimators expect."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from arrears.errors import InputError
from arrears.models.forest import input_vector
from arrears.operators.columns import project
from arrears.operators.labels import ClassCounts, is_positive
from arrears.operators.sampling import sampling_hash_expr

VALUES_PER_PARTITION = 500_000


def get_num_partitions(n_rows: int, features: Sequence[str]) -> int:
    """Return a partition count based on data size, not cluster size, so fits are reproducible."""
    return max(2, math.ceil(n_rows * len(features) / VALUES_PER_PARTITION))


def require_trainable(counts: ClassCounts, features: Sequence[str]) -> None:
    """Raise ``InputError`` unless both classes and at least one feature are present."""
    counts.require_both()
    if not features:
        raise InputError("there are no features to train on")


@contextmanager
def training_set(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    counts: ClassCounts,
    weight: str,
) -> Iterator[DataFrame]:
    """Yield a cached (features, label, weight) DataFrame, partitioned and sorted by key hash.

    The partitions are identical regardless of input order or cluster size, and when they are
    recomputed after an executor is lost.
    """
    require_trainable(counts, features)
    column_exprs = {
        "draw": sampling_hash_expr(rows, keys, "training order"),
        "features": input_vector(features),
        "label": f"double({is_positive(label)})",
        "weight": weight,
    }
    vector_metadata = {"ml_attr": {"num_attrs": len(features)}}
    vector_col = array_to_vector(col("features")).alias(
        "features", metadata=vector_metadata
    )
    train_df = (
        project(rows, [], column_exprs)
        .repartition(get_num_partitions(counts.total, features), "draw")
        .sortWithinPartitions("draw")
        .select(vector_col, "label", "weight")
        .persist()
    )
    try:
        train_df.count()
        yield train_df
    finally:
        train_df.unpersist()
