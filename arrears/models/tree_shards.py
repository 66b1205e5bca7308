"""Write trees to shared storage as shards that each task loads one at a time.

Only one summary row per tree is collected to the driver, and nothing is broadcast. A table is
scored in one pass without a shuffle, regardless of the size of the model or any single tree.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from arrears.errors import InputError
from arrears.functions.sql import literal_array
from arrears.models.tree_arrays import INPUTS, LEAF, TOTALS, Kernel, TreeKernelTask
from arrears.models.tree_pieces import partition_trees
from arrears.operators.columns import aggregate, project, with_columns
from arrears.operators.parallel import repartition_across_cores
from arrears.sources.scratch import (
    checkpoint,
    release_shuffles,
    releasing,
    write_temporary,
)

# A task needs about 400 MB of memory to load a shard of this size.
SHARD_NODES = 2_000_000

# Minimum node count at which distributing trees across tasks outweighs the shuffle cost.
_SHARED_NODES = 1 << 18
_BLOCK_ROWS = 1 << 16
_ROW, _TASK = "_row", "_task"


@dataclass(frozen=True)
class TreeShards:
    """A model's shard directories and root scores. A shard holds whole trees or a piece of one."""

    folders: Sequence[str]
    root_scores: Sequence[float]
    tree_ids: Sequence[int]
    n_nodes: int

    @classmethod
    def write(
        cls, nodes: DataFrame, features: Sequence[str], shard_nodes: int = SHARD_NODES
    ) -> Self:
        """Validate and write nodes that have child references, splits, ``weight`` and ``score``."""
        trees = _summarize_trees(nodes, features)
        boundaries = _get_shard_boundaries(trees, shard_nodes)
        oversized_ids = [tree.tree_id for tree in trees if tree.size > shard_nodes]
        node_cols = [
            "tree_id",
            "node_no",
            "left_no",
            "right_no",
            "threshold",
            "weight",
            "score",
        ]
        feature_index = (
            f"int(greatest(array_position({literal_array(features)}, feature) - 1, 0))"
        )
        indexed = project(nodes, node_cols, {"feature": feature_index})
        shard_expr = {
            "shard": f"{_binary_search_expr('tree_id', boundaries, 0, len(boundaries))} - piece"
        }

        def write_shards(path: str) -> None:
            with releasing(nodes.sparkSession):
                sharded = project(
                    _partition_oversized_trees(indexed, oversized_ids, shard_nodes),
                    indexed.columns,
                    shard_expr,
                )
                partitioned = sharded.repartitionById(len(boundaries), "shard")
                ordered = partitioned.sortWithinPartitions(
                    "shard", "tree_id", "node_no"
                )
                ordered.write.partitionBy("shard").parquet(path)

        base_dir = write_temporary(nodes.sparkSession, write_shards)
        if len(boundaries) > 1:
            release_shuffles(nodes.sparkSession)
        shard_dirs = [
            f"{base_dir}/shard={shard_id}" for shard_id in range(len(boundaries))
        ]
        scores = [tree.root_score for tree in trees]
        tree_ids = [tree.tree_id for tree in trees]
        return cls(shard_dirs, scores, tree_ids, sum(tree.size for tree in trees))

    def per_row(
        self, vectors: DataFrame, kernel: Kernel, width: int, divisor: int = 1
    ) -> DataFrame:
        """Append the kernel's ``width`` outputs, summed over trees and divided by ``divisor``."""
        return _with_kernel_totals(
            vectors, TreeKernelTask(self.folders, kernel, width, divisor)
        )

    def per_row_in_blocks(
        self, vectors: DataFrame, kernel: Kernel, width: int, divisor: int = 1
    ) -> DataFrame:
        """Compute ``per_row`` on all cores, for expensive kernels that benefit from large blocks.

        If there are too few rows to give each core a large block, several cores process the same
        block, each with a subset of the trees. The number of replicated rows therefore depends on
        cluster size rather than table size.
        """
        if vectors.isStreaming or self.n_nodes < _SHARED_NODES:
            return self.per_row(
                repartition_across_cores(vectors, always=True), kernel, width, divisor
            )
        task = TreeKernelTask(self.folders, kernel, width, divisor, _BLOCK_ROWS)
        cores = vectors.sparkSession.sparkContext.defaultParallelism
        tree_ids = self.tree_ids
        cores_per_block = _choose_cores_per_block(vectors.count(), cores, len(tree_ids))
        if cores_per_block == 1:
            return _with_kernel_totals(
                repartition_across_cores(vectors, always=True), task
            )

        def evaluate_tree_subset(
            group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            subset_ids = tree_ids[
                group_key[0].as_py() % cores_per_block :: cores_per_block
            ]
            return task._replace(tree_ids=subset_ids).per_row(batches)

        row_id_expr = {_ROW: "monotonically_increasing_id()"}
        indexed = checkpoint(with_columns(vectors.drop(TOTALS), row_id_expr))
        first_task = f"int({_ROW} % {cores // cores_per_block}) * {cores_per_block}"
        task_ids = f"explode(sequence({first_task}, {first_task} + {cores_per_block - 1})) AS {_TASK}"
        replicated = indexed.selectExpr(_ROW, INPUTS, task_ids).repartitionById(
            cores, _TASK
        )
        partials = replicated.groupBy(_TASK).applyInArrow(
            evaluate_tree_subset, _result_schema(replicated)
        )
        # Sum the partial results in a fixed order so floating-point rounding is deterministic.
        sorted_partials = (
            f"sort_array(collect_list(struct({_TASK}, {TOTALS}))).{TOTALS}"
        )
        add_arrays = "(sums, part) -> zip_with(sums, part, (a, b) -> a + b)"
        sum_expr = {
            TOTALS: f"aggregate({sorted_partials}, array_repeat(0D, {width}), {add_arrays})"
        }
        totals = aggregate(partials.repartition(cores, _ROW), [_ROW], sum_expr)
        return indexed.join(totals, _ROW).drop(_ROW)

    def per_position(
        self, vectors: DataFrame, kernel: Kernel, width: int, divisor: int = 1
    ) -> DataFrame:
        """Sum each kernel output (``total``) and its absolute value (``size``) over all rows.

        A ``position`` whose output is always 0 is omitted. Position -1 holds the row count.
        """
        task = TreeKernelTask(self.folders, kernel, width, divisor)
        partials = vectors.mapInArrow(
            task.per_position, "position long, total double, size double"
        )
        return aggregate(
            partials, ["position"], {"total": "sum(total)", "size": "sum(size)"}
        )


def _result_schema(df: DataFrame) -> StructType:
    return StructType([*df.schema, StructField(TOTALS, ArrayType(DoubleType()))])


def _with_kernel_totals(vectors: DataFrame, task: TreeKernelTask) -> DataFrame:
    df = vectors.drop(TOTALS)
    return df.mapInArrow(task.per_row, _result_schema(df))


def _choose_cores_per_block(n_rows: int, cores: int, n_trees: int) -> int:
    """Return the smallest divisor of ``cores`` that makes each block at least half full.

    Only divisors up to ``n_trees`` are considered. Falls back to the largest if none qualifies.
    """
    divisors = [n for n in range(1, min(cores, n_trees) + 1) if cores % n == 0]
    return next(
        (n for n in divisors if 2 * n_rows * n >= _BLOCK_ROWS * cores), divisors[-1]
    )


def _summarize_trees(nodes: DataFrame, features: Sequence[str]) -> list[Row]:
    """Validate the trees and return one summary row for each, sorted by tree ID.

    In a valid tree, every node except the root appears exactly once as a child.
    """
    node, left, right = (
        f"xxhash64(bigint({name}))" for name in ("node_no", "left_no", "right_no")
    )
    agg_exprs = {
        "size": "count(*)",
        "root_score": "max(if(node_no = 0, score, NULL))",
        "loose": f"bit_xor(if(node_no = 0, 0, {node}) ^ if(left_no = {LEAF}, 0, {left} ^ {right}))",
        "tested": f"collect_set(if(left_no = {LEAF}, NULL, feature))",
    }
    trees = sorted(aggregate(nodes, ["tree_id"], agg_exprs).collect())
    if not trees:
        raise InputError("the model has no trees")
    if unknown := {name for tree in trees for name in tree.tested} - set(features):
        raise InputError(
            f"the model tests unknown column(s) {', '.join(sorted(unknown))}"
        )
    if invalid := [
        tree.tree_id for tree in trees if tree.loose or tree.root_score is None
    ]:
        raise InputError(
            f"tree {invalid[0]} lacks its root, a child node or the parent of a node"
        )
    return trees


def _get_shard_boundaries(trees: Sequence[Row], shard_nodes: int) -> list[int]:
    """Return the first tree ID of each shard. An oversized tree gets several dedicated shards."""
    boundaries, capacity = [], 0
    for tree in trees:
        if tree.size > capacity:
            boundaries += [tree.tree_id] * math.ceil(tree.size / shard_nodes)
            capacity = shard_nodes
        capacity -= tree.size
    return boundaries


def _partition_oversized_trees(
    nodes: DataFrame, oversized_ids: Sequence[int], shard_nodes: int
) -> DataFrame:
    """Add each node's ``piece`` index, which is 0 for trees that fit in a single shard."""
    is_oversized = nodes["tree_id"].isin(*oversized_ids)
    unsplit = nodes.filter(~is_oversized).selectExpr("*", "0 AS piece")
    return (
        unsplit.union(partition_trees(nodes.filter(is_oversized), shard_nodes))
        if oversized_ids
        else unsplit
    )


def _binary_search_expr(
    value: str, boundaries: Sequence[int], low: int, high: int
) -> str:
    """Build a SQL binary search for the last index in [low, high) with a boundary <= ``value``."""
    if high - low == 1:
        return str(low)
    mid = (low + high) // 2
    lower = _binary_search_expr(value, boundaries, low, mid)
    upper = _binary_search_expr(value, boundaries, mid, high)
    return f"if({value} < {boundaries[mid]}, {lower}, {upper})"
