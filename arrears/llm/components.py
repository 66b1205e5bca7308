"""Local (single-task) and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from arrears.sources.scratch import Scratch


def local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node from 0 to n - 1 to the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        endpoint_roots = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, endpoint_roots[1], endpoint_roots[0])
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def component_roots(scratch: Scratch, edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's minimum, given (node, root) edges with node > root.

    Alternates the two steps of Kiveris et al., "Connected components in MapReduce and beyond"
    (2014), which take a logarithmic number of passes and never add edges. Minimums are aggregated
    before the shuffle, and joins read staged tables, so Spark can split partitions skewed by
    high-degree nodes.
    """
    while True:
        root_bounds = scratch.stage(
            edges.groupBy("node").agg(
                F.min("root").alias("least"), F.max("root").alias("most")
            )
        )
        parents = root_bounds.selectExpr("node AS root", "least AS above")
        with_parents = root_bounds.join(parents, col("least") == col("root"), "left")
        if not with_parents.filter("least != most OR above IS NOT NULL").count():
            return root_bounds.selectExpr("node", "least AS root")
        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        small = edges.join(root_bounds, "node").selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        )
        small = scratch.stage(small.distinct())
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        parents = small.groupBy(col("node").alias("root")).agg(
            F.min(small.root).alias("above")
        )
        large = small.join(scratch.stage(parents), "root", "left")
        edges = large.selectExpr("node", "coalesce(above, root) AS root")
