"""Pack token pieces into training sequences with an island-model grouping genetic algorithm.

Pieces are hash-partitioned into pools of a few thousand. Each pool is a representative sample of
the lengths and packs almost as tightly as the whole corpus would. Several islands, each a Spark
group, evolve packings of a pool. Between epochs, a shuffle migrates each island's best packing to
the next island in the ring. The search uses only lengths; the token ids stay in a staged table.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from arrears.errors import InputError
from arrears.functions.hashing import SEED
from arrears.llm.arrays import to_list_array, counts_to_offsets
from arrears.llm.frames import per_group, select_aliased
from arrears.llm.genetic import Island
from arrears.sources.scratch import stage

_ISLANDS_SCHEMA = (
    "pool long, island long, items array<long>, lengths array<int>, packings array<int>"
)
_PLACEMENTS_SCHEMA = "item long, sequence_id long, offset long"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each island generates up to ``children`` packings per epoch."""

    pool_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 40
    seed: int = SEED


def pack_pieces(
    pieces: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and a contiguous ``offset`` within it.

    No sequence exceeds ``capacity``, and a pool never uses more sequences than best-fit decreasing.
    Every row is placed exactly once, including duplicates. A null length counts as 0, and a length
    below 0 or above the capacity raises ``InputError``. Existing ``sequence_id`` and ``offset``
    columns are replaced, and other columns pass through. Empty input gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = coalesce("length", lit(0))
    item_id = monotonically_increasing_id()
    items = stage(select_aliased(pieces, item=item_id, length=length, row=struct("*")))
    n_items, n_invalid = items.agg(
        count("*"), count_if(~length.between(0, capacity))
    ).first()
    if n_invalid:
        raise InputError(f"{n_invalid} piece(s) are not between 0 and {capacity} long")

    n_pools = max(1, math.ceil(n_items / evolution.pool_pieces))
    pools = items.groupBy(pmod(xxhash64("item"), lit(n_pools)).alias("pool")).agg(
        sort_array(collect_list(expr("struct(int(length) AS length, item)"))).alias(
            "members"
        )
    )
    islands = pools.selectExpr(
        "pool",
        f"explode(sequence(0L, {evolution.islands - 1})) AS island",
        "members.item AS items",
        "members.length AS lengths",
        "CAST(array() AS array<int>) AS packings",
    )
    for epoch in range(evolution.epochs):
        evolve = partial(_evolve_island, capacity, evolution, epoch)
        islands = per_group(islands, ["pool", "island"], evolve, _ISLANDS_SCHEMA)
    placements = per_group(
        islands, ["pool"], partial(_apply_best_packing, capacity), _PLACEMENTS_SCHEMA
    )
    return items.join(placements, "item").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its token ``ids`` and its ``pieces`` for attention masking.

    Every input row is a separate piece, even with a null or duplicate key. Null ids contribute no
    tokens. Other columns are ignored, and empty input gives an empty result.
    """
    piece = struct("offset", "length", key, "piece")
    return packed.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        sort_array(collect_list(piece)).alias("pieces"),
    )


def _evolve_island(
    capacity: int, evolution: EvolutionConfig, epoch: int, rows: pa.Table
) -> pa.Table:
    """Run one epoch. Return a row of survivors and a row migrating the best to the next island."""
    pool_id = rows["pool"][0].as_py()
    island_id = rows["island"][0].as_py()
    items, lengths, population = _decode_pool(rows)
    rng = np.random.default_rng([evolution.seed, pool_id, island_id, epoch])
    island = Island(lengths, capacity, rng)
    population = population or island.founders(evolution.population)
    survivors = island.evolve(population, evolution.population, evolution.children)
    packings = np.concatenate([*survivors, survivors[0]]).astype(np.int32)
    return pa.table(
        {
            "pool": [pool_id, pool_id],
            "island": [island_id, (island_id + 1) % evolution.islands],
            "items": to_list_array([len(items), 0], items),
            "lengths": to_list_array([len(items), 0], lengths.astype(np.int32)),
            "packings": to_list_array(
                [len(packings) - len(items), len(items)], packings
            ),
        }
    )


def _apply_best_packing(capacity: int, rows: pa.Table) -> pa.Table:
    """Place a pool's items using its best packing. Each sequence takes its first item's id."""
    items, lengths, population = _decode_pool(rows)
    best = min(population, key=Island(lengths, capacity, np.random.default_rng(0)).cost)
    order = np.lexsort((-lengths, best))
    first_index = counts_to_offsets(np.bincount(best))[best[order]]
    offsets = counts_to_offsets(lengths[order])[:-1]
    return pa.table(
        {
            "item": items[order],
            "sequence_id": items[order][first_index],
            "offset": offsets - offsets[first_index],
        }
    )


def _decode_pool(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a pool's items, lengths and packings, sorting packings so row order has no effect."""
    items, lengths = (
        max(rows[name], key=len).values.to_numpy() for name in ("items", "lengths")
    )
    packings = rows["packings"].combine_chunks().flatten().to_numpy().astype(np.int64)
    population = sorted(packings.reshape(-1, len(items)), key=np.ndarray.tobytes)
    return items, lengths.astype(np.int64), population
