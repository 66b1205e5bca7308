"""Load trees from shared storage into flat NumPy arrays and evaluate them within a task."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from arrears.operators.parallel import pickle_module_by_value
from arrears.sources.task_files import resolve_filesystem

pickle_module_by_value(__name__)

LEAF = -1
INPUTS = "_inputs"
TOTALS = "_totals"
_MAX_RESULT_CELLS = 1 << 22
_CHUNK_BYTES = 32 << 20
_TRAVERSAL_BATCH_SIZE = 1 << 14
_LEVELS_PER_STEP = 3


class TreeArrays(NamedTuple):
    """Per-node arrays of children, split feature, threshold, training weight and positive rate.

    Both child indices of a leaf point to the leaf itself. ``roots`` holds each tree's root index.
    """

    roots: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    weight: np.ndarray
    score: np.ndarray


# Maps trees and a (features, rows) input matrix to a (width, rows) matrix summed over the trees.
Kernel = Callable[[TreeArrays, np.ndarray], np.ndarray]


def load_nodes(
    shard_dir: str, tree_ids: Sequence[int] | None = None
) -> dict[str, np.ndarray]:
    """Read node columns sorted by tree_id and node_no, optionally filtered to ``tree_ids``."""
    filesystem, path = resolve_filesystem(shard_dir)
    filters = None if tree_ids is None else [("tree_id", "in", tree_ids)]
    table = pq.read_table(
        path,
        filesystem=filesystem,
        filters=filters,
        partitioning=None,
        use_threads=False,
    )
    columns = {name: table[name].to_numpy() for name in table.column_names}
    order = np.lexsort([columns["node_no"], columns["tree_id"]])
    return {name: values[order] for name, values in columns.items()}


def to_tree_arrays(nodes: dict[str, np.ndarray]) -> TreeArrays:
    """Convert node numbers from ``load_nodes`` to array indices. Features are already indexed."""
    node_ids = nodes["node_no"]
    roots = np.flatnonzero(nodes["node_no"] == 0)
    children = np.where(
        nodes["left_no"] == LEAF, node_ids, [nodes["left_no"], nodes["right_no"]]
    )
    tree_starts = np.flatnonzero(nodes["tree_id"][1:] != nodes["tree_id"][:-1]) + 1
    for start, end in pairwise([0, *tree_starts, len(node_ids)]):
        children[:, start:end] = start + node_ids[start:end].searchsorted(
            children[:, start:end]
        )
    feature = nodes["feature"].astype(np.intp)
    return TreeArrays(
        roots, *children, feature, *map(nodes.get, ("threshold", "weight", "score"))
    )


def iter_leaf_indices(trees: TreeArrays, inputs: np.ndarray) -> Iterator[np.ndarray]:
    """Yield one array per tree containing the leaf index of each row.

    Traversal is vectorized across rows, level by level. Rows that have reached a leaf leave the
    active set once they are the majority, so a few deep paths do not slow down the whole batch.
    """
    n_rows, values = inputs.shape[1], inputs.ravel()
    offsets = trees.feature * n_rows
    is_split = trees.left != trees.right
    children = np.column_stack([trees.left, trees.right]).ravel()
    trees_per_batch = _TRAVERSAL_BATCH_SIZE // (n_rows + 1) + 1
    for start in range(0, len(trees.roots), trees_per_batch):
        roots = trees.roots[start : start + trees_per_batch]
        node = roots.repeat(n_rows)
        row = np.tile(np.arange(n_rows), len(roots))
        leaves = np.empty_like(node)
        output_idx = np.arange(len(node))
        while len(node):
            for _ in range(_LEVELS_PER_STEP):
                goes_right = values.take(
                    offsets.take(node) + row
                ) > trees.threshold.take(node)
                node = children.take(2 * node + goes_right)
            active = np.flatnonzero(is_split.take(node))
            if 2 * len(active) < len(node):
                leaves[output_idx] = node
                node = node.take(active)
                row = row.take(active)
                output_idx = output_idx.take(active)
        yield from leaves.reshape(len(roots), n_rows)


def leaf_scores(trees: TreeArrays, inputs: np.ndarray) -> np.ndarray:
    """Sum each row's leaf scores across all trees. This is the scoring kernel."""
    total = np.zeros((1, inputs.shape[1]))
    for leaves in iter_leaf_indices(trees, inputs):
        total += trees.score[leaves]
    return total


def swapped_scores(trees: TreeArrays, inputs: np.ndarray) -> np.ndarray:
    """Score each row with one feature at a time swapped for a replacement value.

    This kernel takes the original features followed by their replacements, and returns one score
    per swapped feature followed by the baseline score. Each swap is traversed only from the first
    node at which it diverges from the row's original path.
    """
    original, replacement = np.split(inputs, 2)
    rows = np.arange(original.shape[1])
    children = np.column_stack([trees.left, trees.right]).ravel()

    def descend(node: np.ndarray, values: np.ndarray) -> np.ndarray:
        return children[2 * node + (values > trees.threshold[node])]

    total = np.zeros((len(original) + 1, len(rows)))
    for root in trees.roots:
        parent, node, diverged_nodes = (
            None,
            np.full(len(rows), root),
            np.full(total.shape, -1),
        )
        while not np.array_equal(parent, node):
            idx = trees.feature[node], rows
            parent, node, alt_node = (
                node,
                descend(node, original[idx]),
                descend(node, replacement[idx]),
            )
            diverges = (alt_node != node) & (diverged_nodes[idx] < 0)
            diverged_nodes[idx[0][diverges], rows[diverges]] = alt_node[diverges]
        scores = np.tile(trees.score[node], (len(total), 1))
        swapped_feature, row = np.nonzero(diverged_nodes >= 0)
        parent, node = None, diverged_nodes[swapped_feature, row]
        while not np.array_equal(parent, node):
            idx = trees.feature[node], row
            values = np.where(
                idx[0] == swapped_feature, replacement[idx], original[idx]
            )
            parent, node = node, descend(node, values)
        scores[swapped_feature, row] = trees.score[node]
        total += scores
    return total


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches into chunks of ``max_rows`` rows, flushing early at the memory limit."""
    buffer, capacity, n_bytes = [], max_rows, 0
    for batch in batches:
        while batch.num_rows:
            buffer.append(batch[:capacity])
            batch = batch[capacity:]
            capacity = capacity - buffer[-1].num_rows
            n_bytes = n_bytes + buffer[-1].nbytes
            if not capacity or n_bytes >= _CHUNK_BYTES:
                yield pa.concat_batches(buffer)
                buffer, capacity, n_bytes = [], max_rows, 0
    if buffer:
        yield pa.concat_batches(buffer)


def list_array_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix of shape (list length, rows)."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy().reshape(len(array), -1).T.copy()


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array; the inverse of ``list_array_to_matrix``."""
    offsets = np.arange(0, matrix.size + 1, len(matrix), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())


class TreeKernelTask(NamedTuple):
    """A task that sums a kernel's ``width`` outputs across shards and divides by ``divisor``.

    The kernel receives at most ``rows_at_once`` rows per call. If ``tree_ids`` is set, only those
    trees are evaluated.
    """

    shards: Sequence[str]
    kernel: Kernel
    width: int
    divisor: int
    rows_at_once: int = _TRAVERSAL_BATCH_SIZE
    tree_ids: Sequence[int] | None = None

    def per_row(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append each row's kernel outputs as the ``TOTALS`` column."""
        for chunk, results in self._results(batches):
            yield chunk.append_column(TOTALS, matrix_to_list_array(results))

    def per_position(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sum the values and absolute values at each output position.

        Positions that are always zero are omitted. Position -1 holds the row count.
        """
        sums = np.zeros((2, self.width + 1))
        for chunk, results in self._results(batches):
            sums[:, 0] += chunk.num_rows
            sums[:, 1:] += results.sum(axis=1), np.abs(results).sum(axis=1)
        nonzero = np.flatnonzero(sums[1])
        yield pa.record_batch(
            [nonzero - 1, *sums[:, nonzero].copy()], ["position", "total", "size"]
        )

    def _results(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each chunk with its kernel outputs, caching only one shard at a time.

        A single shard is read once, while multiple shards are reloaded for every chunk. Large
        chunks only serve to amortize those reloads, so a single shard uses small chunks.
        """
        load_shard = lru_cache(1)(
            lambda path: to_tree_arrays(load_nodes(path, self.tree_ids))
        )
        chunk_size = max(_MAX_RESULT_CELLS // self.width, 1)
        if len(self.shards) == 1:
            chunk_size = min(chunk_size, self.rows_at_once)
        for chunk in rechunk_batches(batches, chunk_size):
            inputs = list_array_to_matrix(chunk[INPUTS])
            blocks = np.array_split(
                inputs, math.ceil(chunk.num_rows / self.rows_at_once), axis=1
            )
            total = sum(
                np.hstack(
                    [
                        self.kernel(trees, np.ascontiguousarray(block))
                        for block in blocks
                    ]
                )
                for trees in map(load_shard, self.shards)
            )
            yield chunk, total / self.divisor
