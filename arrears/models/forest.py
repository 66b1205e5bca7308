"""A forest model stored as a DataFrame of nodes and evaluated on the executors."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from arrears.functions.numeric import finite
from arrears.functions.sql import array_of, quote, disable_codegen_if_large
from arrears.models.tree_arrays import INPUTS, LEAF, TOTALS, Kernel, leaf_scores
from arrears.models.tree_shards import SHARD_NODES, TreeShards
from arrears.operators.columns import project, require_columns, with_columns
from arrears.operators.parallel import repartition_across_cores
from arrears.sources.tables import create_local_df

_NODES_SCHEMA = """tree_id bigint, node_no bigint, left_no bigint, right_no bigint, feature string,
    threshold double, weight_0 double, weight_1 double"""


def input_vector(features: Sequence[str]) -> str:
    """Build a SQL expression for the feature array, replacing null, NaN and infinities with 0."""
    return array_of(
        disable_codegen_if_large(
            f"coalesce({finite(quote(name))}, 0D)" for name in features
        )
    )


def with_feature_vector(
    df: DataFrame, keep_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and each row's feature vector."""
    require_columns(df, features, "the table to score")
    return project(df, keep_cols, {INPUTS: input_vector(features)})


@dataclass(frozen=True)
class Forest:
    """An ensemble of binary trees over ``features`` that predicts the mean leaf score.

    ``nodes`` has the columns tree_id, node_no (0 at the root), left_no and right_no (-1 at a
    leaf), feature, threshold, and weight_0 and weight_1, the training weight of each class. A row
    goes left when its value is at most the threshold. A leaf's score is weight_1 divided by its
    total weight. Each task loads about ``shard_nodes`` nodes at a time and processes larger trees
    in chunks.
    """

    nodes: DataFrame
    features: Sequence[str]
    shard_nodes: int = SHARD_NODES

    @classmethod
    def constant(
        cls, spark: SparkSession, features: Sequence[str], score: float
    ) -> Self:
        """Create a single-leaf forest that predicts ``score`` for every row."""
        leaf = 1, 0, LEAF, LEAF, "", 0.0, 1 - score, score
        return cls(create_local_df(spark, [leaf], _NODES_SCHEMA), features)

    @property
    def base_value(self) -> float:
        """The mean score of the training rows, using each tree's sample weights."""
        return sum(self._shards.root_scores) / self._n_trees

    def prepared(self) -> Self:
        """Materialise the shards now. They share the lifetime of other data staged at this point."""
        _ = self._shards
        return self

    def vectors(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and each row's feature vector."""
        return with_feature_vector(df, keep_cols, self.features)

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and ``score``, the probability of default, for a batch or stream."""
        return self.score_vectors(
            repartition_across_cores(self.vectors(df, keep_cols)), keep_cols
        )

    def score_vectors(self, vectors: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Like ``score``, for rows that already have a feature vector."""
        means = self.mean_over_trees(vectors, leaf_scores, width=1)
        return project(means, keep_cols, {"score": f"{TOTALS}[0]"})

    def mean_over_trees(
        self, vectors: DataFrame, kernel: Kernel, width: int
    ) -> DataFrame:
        """Add the kernel's ``width`` outputs for each row, averaged over all trees."""
        return self._shards.per_row(vectors, kernel, width, self._n_trees)

    def mean_in_blocks(
        self, vectors: DataFrame, kernel: Kernel, width: int
    ) -> DataFrame:
        """Like ``mean_over_trees``, but distributed using ``TreeShards.per_row_in_blocks``."""
        return self._shards.per_row_in_blocks(vectors, kernel, width, self._n_trees)

    def total_over_rows(
        self, vectors: DataFrame, kernel: Kernel, width: int
    ) -> DataFrame:
        """Sum the per-row means over all rows, in the format of ``TreeShards.per_position``."""
        return self._shards.per_position(vectors, kernel, width, self._n_trees)

    @property
    def _n_trees(self) -> int:
        return len(self._shards.root_scores)

    @cached_property
    def _shards(self) -> TreeShards:
        node_stats = {
            "weight": "weight_0 + weight_1",
            "score": "weight_1 / (weight_0 + weight_1)",
        }
        return TreeShards.write(
            with_columns(self.nodes, node_stats), self.features, self.shard_nodes
        )
