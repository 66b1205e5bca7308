"""Split a corpus into shards stratified by source, using proportional interleaving."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from arrears.errors import InputError
from arrears.functions.hashing import SEED, draw
from arrears.llm.frames import column, select_aliased
from arrears.operators.running import with_running_totals
from arrears.sources.scratch import Scratch


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    keep: Sequence[str] = (),
    key: str = "doc_id",
    source: str = "source",
    seed: int = SEED,
) -> DataFrame:
    """Return each row's key and ``keep`` columns with its zero-based ``shard`` and ``slot``.

    Each source is ordered by a seeded hash of the key, and the r-th of its n rows gets fractional
    rank (r - u) / n. The phase u is sampled per source so that small sources spread out instead of
    clustering in the middle. All rows are sorted by that rank and split into contiguous shards
    whose sizes differ by at most one; ``slot`` is the position within the shard. Every rank range
    therefore contains each source in proportion, to within one row. Both rankings use range sorts,
    which distribute a source of any size across the cluster.

    Null is treated as a separate source. Rank ties are broken by the hash. Rows with null or
    duplicate keys each get a slot. With fewer rows than shards, some shards are empty. Columns not
    in ``keep`` are ignored, and kept columns named ``shard`` or ``slot`` are replaced.
    """
    if n_shards < 1:
        raise InputError("there must be at least one shard")
    rows = select_aliased(
        docs,
        id=key,
        source=column(source).cast("string"),
        draw=xxhash64(lit(f"shards {seed}"), column(key)),
        kept=struct(*map(column, dict.fromkeys([key, *keep]))),
        rows=lit(1),
    )
    with Scratch(docs.sparkSession) as scratch:
        ranked = with_running_totals(
            scratch.stage(rows), ["source"], ["draw", "id"], ["rows"]
        )
        phase = f"shiftrightunsigned({draw(['source'], 'shard phase', seed)}, 11) / {1 << 53}D"
        rank = f"(rows_so_far - {phase}) / rows_total AS rank"
        fractional_ranks = ranked.selectExpr(*rows.columns, rank)
        order_by = ["rank", "draw", "id", "source"]
        interleaved = with_running_totals(
            scratch.stage(fractional_ranks), [], order_by, ["rows"]
        )
    position = "(rows_so_far - 1)"
    shard = f"({position} * {n_shards} DIV rows_total)"
    shard_start = f"({shard} * rows_total + {n_shards - 1}) DIV {n_shards}"
    output_row = (
        col("kept")
        .withField("shard", expr(f"int({shard})"))
        .withField("slot", expr(f"{position} - {shard_start}"))
    )
    return interleaved.select(output_row.alias("placed")).select("placed.*")


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    key: str = "doc_id",
    source: str = "source",
    seed: int = SEED,
) -> None:
    """Shard all rows with ``assign_shards`` and write them to new ``shard=N`` Parquet partitions.

    Only keys go through the ranking sorts. A large shard is written by multiple tasks; reading its
    files in filename order yields the rows in ``slot`` order.
    """
    data_columns = [
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    rows = select_aliased(
        docs, id=key, source=source, row=struct(*map(column, data_columns))
    )
    with Scratch(docs.sparkSession) as scratch:
        numbered = scratch.stage(
            rows.withColumn("number", monotonically_increasing_id())
        )
        assignments = assign_shards(numbered, n_shards, ["number"], "id", seed=seed)
        (
            numbered.join(assignments.drop("id"), "number")
            .select("row.*", "shard", "slot")
            .orderBy("shard", "slot")
            .write.partitionBy("shard")
            .parquet(path)
        )
