"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col
from pyspark.sql.types import StructType

from arrears.functions.sql import quote
from arrears.llm.arrays import text_blocks
from arrears.operators.joins import lookup_join
from arrears.operators.parallel import get_shuffle_partitions

WHITE_SPACE = r"\x20\x09-\x0D"
BROADCAST_BYTES = 16 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

TextKernel = Callable[[pa.Array], pa.Array]


def column(name: str) -> Column:
    """Return the column with this exact name, even if the name contains dots."""
    return col(quote(name))


def select_aliased(rows: DataFrame, /, **columns: str | Column) -> DataFrame:
    """Select only the given columns, aliased to their keyword names, to avoid name collisions."""
    expressions = (
        column(value) if isinstance(value, str) else value for value in columns.values()
    )
    return rows.select(
        *(value.alias(name) for name, value in zip(columns, expressions, strict=True))
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = "_" + max(rows.columns, key=len)
    rows = rows.withColumn(temp_col, struct)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({name: column(temp_col)[name] for name in fields}).drop(
        temp_col
    )


def limit_arrow_batch_size() -> None:
    """Cap the Arrow batch size if unset, since several copies of each batch are held in memory."""
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def apply_text_kernel(
    text: str,
    kernel_factory: Callable[[], TextKernel],
    result_type: str,
    block_bytes: int,
) -> Column:
    """Compute one value per text with a kernel created once per task and run on blocks of texts."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            # A reused worker would otherwise retain the peak memory of every kernel it has run.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()
            yield from map(kernel, text_blocks(texts, block_bytes))

    limit_arrow_batch_size()
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(
        column(text).cast("string")
    )


def per_group(
    rows: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply a kernel to groups that are bounded in size but expensive to process."""

    def apply(group: pa.Table) -> pa.Table:
        return kernel(group)

    # Without an explicit partition count, Spark would coalesce these groups into a few tasks.
    repartitioned_df = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *keys
    )
    return repartitioned_df.groupBy(*keys).applyInArrow(apply, schema)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialised fixed-width table and add a broadcast hint if it fits the size limit."""
    is_fixed_width = all(
        dtype in ("boolean", "int", "bigint") for _, dtype in df.dtypes
    )
    if is_fixed_width and df.count() * 8 * (len(df.columns) + 1) <= BROADCAST_BYTES:
        return broadcast(df)
    return df


def look_up(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join a lookup with one row per key: broadcast it if small, otherwise salt every key."""
    return lookup_join(rows, lookup, on, [spread_by], BROADCAST_BYTES)
