"""Verify candidate buckets and compute link counts and components without materializing pairs.

Exact duplicates are first collapsed into one weighted node. Similar nodes collide in many buckets,
so nodes are then grouped into *cells*: a node's cell key is the minimum hash among all nodes that
it shares a bucket with, which is nearly always the same for a group of near-duplicates. A node is
a *member* of its own cell and a *guest* in every higher cell that it shares a bucket with.
Comparing each cell's members with each other and with its guests covers every candidate pair
exactly once. *Passive* nodes are known not to link with each other; they have no cell of their own
and only appear as guests.

A large cell is split into blocks, and each pair of blocks is a *tile* of bounded size. A tile
returns one row per linked node, with its link count in that tile and the smallest node it is
connected to. In a cell with many members, those close to its medoid form its *core*. By the
triangle inequality they are all linked with each other, so their links are counted without pairwise
comparison, and a tight cluster of near-duplicates is processed in linear time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    first,
    flatten,
    monotonically_increasing_id,
    nvl,
    struct,
    when,
)

from arrears.functions.sql import case_when
from arrears.llm.components import component_roots, local_roots
from arrears.llm.frames import broadcast_if_small, look_up, per_group
from arrears.operators.columns import aggregate, with_columns
from arrears.sources.scratch import Scratch

FINGERPRINT = ["print_high", "print_low"]
# Upper bound on the floating-point error in a similarity score.
ROUNDING = 1e-9

_MEMBER, _CORE, _GUEST = range(3)
# With fewer blocks of members, looking for a core would cost more than it could save.
_CROWDED_BLOCKS = 4


@dataclass(frozen=True)
class Similarity:
    """A similarity metric and its thresholds.

    ``measure`` maps payloads to their pairwise similarity matrix. Two nodes are linked if they
    score at least ``threshold``, and are assumed to be linked if both score at least ``close``
    against a third node.
    """

    measure: Callable[[pa.Array], np.ndarray]
    threshold: float
    close: float


@dataclass(frozen=True)
class Tiling:
    """Target block size, in nodes or payload bytes, whichever limit is reached first."""

    nodes: int = 512
    payload_bytes: int = 4 << 20


def collapse_duplicates(rows: DataFrame, shared_cols: Sequence[str]) -> DataFrame:
    """Deduplicate rows into one weighted node per fingerprint.

    Each node has a generated ``node`` id, a row count (``weight``), the minimum row id (``least``)
    and the ``shared_cols`` of one duplicate. Row ids may be null or repeated, so they cannot
    identify nodes. The result must be materialized before use.
    """
    agg_exprs = F.min("id").alias("least"), count("*").alias("weight")
    return (
        rows.dropna(subset=FINGERPRINT)
        .groupBy(FINGERPRINT)
        .agg(*agg_exprs, first(struct(*shared_cols)).alias("copy"))
        .select(monotonically_increasing_id().alias("node"), "*", "copy.*")
        .drop("copy")
    )


def verify_buckets(
    scratch: Scratch,
    entries: DataFrame,
    load_payloads: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    tiling: Tiling,
) -> DataFrame:
    """Compare all nodes that share a bucket and return (node, n_links, root) rows.

    ``entries`` is a materialized table of (bucket, node, weight, size, passive). ``load_payloads``
    takes a materialized table of nodes and returns each node's ``payload`` of ``size`` bytes.
    Each link contributes the other node's weight. Counts are partial and must be summed per node.
    """
    cell_assignments = scratch.stage(_assign_cells(scratch, entries))
    payloads = scratch.stage(load_payloads(cell_assignments.select("node")))
    blocks = scratch.stage(_assign_blocks(cell_assignments, tiling))
    core_candidates = blocks.filter(
        f"core_start >= {_CROWDED_BLOCKS} AND block < core_start"
    )
    if not core_candidates.count():
        return scratch.stage(_compare_blocks(blocks, payloads, similarity))

    core = scratch.stage(
        _find_core_members(
            payloads.join(broadcast_if_small(core_candidates), "node"), similarity
        )
    )
    core_roles = broadcast_if_small(core.selectExpr("cell", "node", f"{_CORE} AS mark"))
    reassigned = cell_assignments.join(core_roles, ["cell", "node"], "left").withColumn(
        "role", nvl("mark", "role")
    )
    blocks = scratch.stage(_assign_blocks(reassigned, tiling))
    totals = core.groupBy("cell").agg(
        F.sum("weight").alias("total"), F.min("node").alias("root")
    )
    core_links = look_up(core, totals, ["cell"], "node").selectExpr(
        "node", "total - weight", "root"
    )
    return scratch.stage(
        _compare_blocks(blocks, payloads, similarity).union(core_links)
    )


def assign_components(
    scratch: Scratch, rows: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Add each row's ``n_links`` (including duplicates) and ``root`` (its component's min id)."""
    roots = component_roots(scratch, links.filter("root < node").select("node", "root"))
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("degree"))
    linked_nodes = scratch.stage(
        nodes.join(degrees.join(roots, "node", "left"), "node", "left")
        .filter("weight > 1 OR degree > 0")
        .selectExpr(
            *(*FINGERPRINT, "least"),
            "weight - 1 + coalesce(degree, 0) AS n_links",
            "coalesce(root, node) AS component",
        )
    )
    min_ids = linked_nodes.groupBy("component").agg(F.min("least").alias("root"))
    components = look_up(linked_nodes, min_ids, ["component"], FINGERPRINT[0]).drop(
        "component", "least"
    )
    labeled_rows = look_up(rows, components, FINGERPRINT, "id")
    return with_columns(
        labeled_rows, {"n_links": "coalesce(n_links, 0)", "root": "coalesce(root, id)"}
    )


def _assign_cells(scratch: Scratch, entries: DataFrame) -> DataFrame:
    """Return (cell, node, weight, size, role) for every cell in which a node must be compared."""
    agg_exprs = {"first": "min(if(passive, NULL, xxhash64(node)))", "nodes": "count(*)"}
    bucket_stats = aggregate(entries, ["bucket"], agg_exprs)
    shared_buckets = bucket_stats.filter("nodes > 1 AND first IS NOT NULL").drop(
        "nodes"
    )
    home_cell = when(~col("passive"), F.min("first").over(Window.partitionBy("node")))
    assigned_entries = scratch.stage(
        look_up(entries, shared_buckets, ["bucket"], "node")
        .filter("first IS NOT NULL")
        .withColumn("home", home_cell)
        .drop("first")
    )
    # The collected sets stay small: a larger bucket has a lower minimum hash, so fewer cell keys
    # can fall below it.
    bucket_cells = aggregate(
        assigned_entries,
        ["bucket"],
        {"cells": "collect_set(home)", "met": "bool_or(passive)"},
    )
    return (
        look_up(
            assigned_entries,
            bucket_cells.filter("size(cells) > 1 OR met"),
            ["bucket"],
            "node",
        )
        .groupBy("node", "weight", "size", "home")
        .agg(flatten(collect_list("cells")).alias("cells"))
        .withColumn("cell", expr("explode(array_union(cells, array(home)))"))
        .filter("cell >= coalesce(home, cell)")
        .withColumn("role", expr(f"if(cell = home, {_MEMBER}, {_GUEST})"))
        .drop("cells", "home")
    )


def _assign_blocks(cell_assignments: DataFrame, tiling: Tiling) -> DataFrame:
    """Hash-partition each cell into numbered blocks: non-core members, then core, then guests."""
    block_fraction = (
        f"least(1D, greatest(1D / {tiling.nodes}, size / {tiling.payload_bytes}))"
    )
    block_counts = (
        f"int(ceil(sum(if(role = {role}, {block_fraction}, 0))))"
        for role in (_MEMBER, _CORE, _GUEST)
    )
    cumulative_counts = accumulate(block_counts, "{} + {}".format)
    boundaries = dict(
        zip(["core_start", "guest_start", "n_blocks"], cumulative_counts, strict=True)
    )
    start = "array(0, core_start, guest_start)[role]"
    end = f"array({', '.join(boundaries)})[role]"
    return look_up(
        cell_assignments,
        aggregate(cell_assignments, ["cell"], boundaries),
        ["cell"],
        "node",
    ).selectExpr(
        "cell",
        "node",
        "weight",
        *boundaries,
        f"{start} + pmod(hash(node), {end} - {start}) AS block",
    )


def _compare_blocks(
    blocks: DataFrame, payloads: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare all block pairs within each cell, except core-core and guest-guest pairs."""

    def range_sql(start: str, end: str) -> str:
        return f"slice(sequence({start}, {end}), 1, {end} - {start})"

    member_blocks = range_sql("0", "core_start")
    guest_blocks = range_sql("guest_start", "n_blocks")
    partner_blocks = case_when(
        [
            ("block < core_start", range_sql("0", "n_blocks")),
            ("block < guest_start", f"concat({member_blocks}, {guest_blocks})"),
        ],
        range_sql("0", "guest_start"),
    )
    tiles = (
        payloads.join(broadcast_if_small(blocks), "node")
        .selectExpr("*", f"explode({partner_blocks}) AS partner")
        .selectExpr(
            *(
                "cell",
                "least(block, partner) AS low",
                "greatest(block, partner) AS high",
            ),
            *("block", "node", "weight", "payload"),
        )
    )
    compare = partial(_compare_tile, similarity)
    return per_group(
        tiles, ["cell", "low", "high"], compare, "node long, n_links long, root long"
    )


def _find_core_members(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Return (cell, node, weight) for members close to the medoid of their cell's block 0."""

    def find_medoid(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        return block.take(
            [similarity.measure(block["payload"].combine_chunks()).sum(0).argmax()]
        )

    def filter_near_medoid(block: pa.Table) -> pa.Table:
        is_medoid = block["is_centre"].to_numpy()
        is_close = (
            similarity.measure(block["payload"].combine_chunks())[is_medoid]
            >= similarity.close
        )
        return block.filter(is_close.any(axis=0) & ~is_medoid).select(
            ["cell", "node", "weight"]
        )

    medoids = per_group(
        candidates.filter("block = 0"),
        ["cell"],
        find_medoid,
        candidates.schema.toNullable(),
    )
    replicated_medoids = medoids.withColumn(
        "block", expr("explode(sequence(0, core_start - 1))")
    )
    with_medoids = candidates.selectExpr("*", "false AS is_centre").union(
        replicated_medoids.selectExpr("*", "true")
    )
    return per_group(
        with_medoids,
        ["cell", "block"],
        filter_near_medoid,
        "cell long, node long, weight long",
    )


def _compare_tile(similarity: Similarity, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("node")
    nodes, block_ids, weights = (
        tile[name].to_numpy() for name in ("node", "block", "weight")
    )
    adjacency = (
        similarity.measure(tile["payload"].combine_chunks()) >= similarity.threshold
    )
    adjacency = np.triu(adjacency, 1)
    if tile["low"][0] != tile["high"][0]:
        adjacency &= block_ids[:, None] != block_ids
    n_links = adjacency @ weights + weights @ adjacency
    roots = nodes[local_roots(len(nodes), *adjacency.nonzero())]
    has_links = n_links > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "n_links": n_links[has_links],
            "root": roots[has_links],
        }
    )
