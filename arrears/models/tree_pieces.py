"""Partition trees that are too large for one task into pieces whose results can be summed.

Scores, Shapley values and interactions are all sums over leaves. A contiguous range of nodes in
depth-first order therefore forms a standalone tree once the paths from the root to both ends of
the range are copied into it. Branches off those paths that fall outside the range become leaves
with their original weight and a score of 0.

The ``route`` column encodes a node's path from the root, with 0 for left and 1 for right. Paths
sort in depth-first order, and an ancestor's path is a prefix of its descendants' paths.
"""

import math

from pyspark.sql import DataFrame

from arrears.errors import InputError
from arrears.models.tree_arrays import LEAF
from arrears.operators.columns import aggregate, with_columns
from arrears.operators.joins import lookup_join
from arrears.operators.running import with_row_numbers
from arrears.sources.scratch import Scratch, releasing, stage


def partition_trees(nodes: DataFrame, piece_size: int) -> DataFrame:
    """Assign each node a zero-based ``piece`` index within its tree.

    Nodes must have child references and a ``score``. Each piece gets ``piece_size`` nodes (a
    tree's last piece may get fewer), plus at most four copied boundary nodes per tree level.
    """
    with Scratch(nodes.sparkSession) as scratch:
        with_paths = scratch.stage(
            nodes.join(_compute_node_paths(scratch, nodes), ["tree_id", "node_no"])
        )
        numbered = with_row_numbers(with_paths, ["tree_id"], ["route"], "place")
        assigned = stage(
            with_columns(numbered, {"piece": f"int((place - 1) DIV {piece_size})"})
        )
    boundaries = _get_boundary_nodes(
        assigned.filter(f"piece > 0 AND (place - 1) % {piece_size} = 0")
    )
    copied = with_columns(
        assigned.join(boundaries, ["tree_id", "route"]).filter("piece != borrower"),
        {
            **{
                child: f"if(splits, {child}, {LEAF})"
                for child in ("left_no", "right_no")
            },
            "score": "0D",
            "piece": "borrower",
        },
    )
    return assigned.union(copied.select(assigned.columns)).select(
        *nodes.columns, "piece"
    )


def _compute_node_paths(scratch: Scratch, nodes: DataFrame) -> DataFrame:
    """Compute (tree_id, node_no, route) by pointer jumping, doubling the known path each pass."""
    children = "stack(2, left_no, '0', right_no, '1') AS (node_no, route)"
    edges = nodes.filter(f"left_no != {LEAF}").selectExpr(
        "tree_id", children, "node_no AS above"
    )
    roots = nodes.filter("node_no = 0").selectExpr(
        "tree_id", "node_no", "''", "node_no"
    )
    paths = scratch.stage(edges.union(roots))
    prev_count = math.inf
    while pending_count := (pending := paths.filter("above != 0")).count():
        if pending_count == prev_count:
            raise InputError(
                f"some nodes of tree {pending.first().tree_id} form a circle"
            )
        ancestors = paths.toDF("tree_id", "above", "start", "further")
        with releasing(nodes.sparkSession):
            extended = lookup_join(
                pending, ancestors, ["tree_id", "above"], ["node_no"]
            ).selectExpr("tree_id", "node_no", "start || route", "further")
            paths, prev_count = (
                scratch.stage(paths.filter("above = 0").union(extended)),
                pending_count,
            )
        scratch.release(keep_last=1)
    return paths.drop("above")


def _get_boundary_nodes(start_nodes: DataFrame) -> DataFrame:
    """Return each start node's ancestors and their children, for its piece and the previous one."""
    prefixes_expr = (
        "transform(sequence(0, length(route) - 1), turns -> left(route, turns))"
    )
    stack_expr = "stack(3, above, true, above || '0', false, above || '1', false) AS (route, splits)"
    boundaries = (
        start_nodes.selectExpr(
            "tree_id", "route", "explode(array(piece - 1, piece)) AS borrower"
        )
        .selectExpr("tree_id", "borrower", f"explode({prefixes_expr}) AS above")
        .selectExpr("tree_id", "borrower", stack_expr)
    )
    return aggregate(
        boundaries, ["tree_id", "borrower", "route"], {"splits": "bool_or(splits)"}
    )
