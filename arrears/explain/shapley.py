"""Distributed computation of a forest's exact Shapley values, with summary tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, Row

from arrears.errors import InputError
from arrears.explain import interactions, leaf_games
from arrears.functions.numeric import correlation
from arrears.functions.sql import literal, literal_array, quote
from arrears.models.forest import Forest, input_vector
from arrears.models.tree_arrays import INPUTS, TOTALS
from arrears.operators.columns import aggregate, project
from arrears.operators.parallel import repartition_across_cores
from arrears.operators.statistics import column_quantiles
from arrears.sources.scratch import stage
from arrears.sources.tables import create_local_df

MAX_BACKGROUND_ROWS = 10_000
NEGLIGIBLE_THRESHOLD = 1e-9


@dataclass(frozen=True)
class Explanation:
    """Per-row Shapley values, stored as ``keys`` and two arrays in the order of ``features``.

    ``inputs`` holds the feature values used by the forest and ``shapley`` their contributions.
    A row's score is ``base_value`` plus the sum of its contributions.
    """

    rows: DataFrame
    keys: Sequence[str]
    features: Sequence[str]
    base_value: float

    def staged(self) -> Self:
        """Materialise the values so that multi-pass summaries do not recompute them."""
        return replace(self, rows=stage(self.rows))

    def values(self) -> DataFrame:
        """Return one row per key and feature, with ``value``, ``shapley`` and ``base_value``."""
        columns = {
            "feature": f"{literal_array(self.features)}[position]",
            "value": "value",
            "shapley": "shapley",
            "base_value": literal(self.base_value),
        }
        return project(self._long(), self.keys, columns)

    def importance(self, top_n: int | None = None) -> DataFrame:
        """Return the ``top_n`` features, ranked by mean absolute Shapley value over ``n_rows``."""
        ranking = [
            (self.features[row.position], rank, row.n_rows, row.mean_abs)
            for rank, row in enumerate(self._ranked()[:top_n], start=1)
        ]
        schema = "feature string, rank int, n_rows bigint, mean_abs_shapley double"
        return create_local_df(self.rows.sparkSession, ranking, schema)

    def summary(self, top_n: int | None = None) -> DataFrame:
        """Return ranked features with the min, max and exact quartiles of their Shapley values.

        ``value_corr`` correlates feature values with Shapley values to show the effect's direction.
        """
        ranked = self._ranked(
            low="min(shapley)",
            high="max(shapley)",
            corr=correlation("value", "shapley"),
        )
        by_name = {self.features[row.position]: row for row in ranked[:top_n]}
        columns = {name: f"shapley[{row.position}]" for name, row in by_name.items()}
        quartiles = column_quantiles(
            project(self.rows, [], columns), [*columns], [0.25, 0.5, 0.75]
        )
        summary = [
            (
                name,
                rank,
                row.mean_abs,
                row.low,
                *quartiles[name].values,
                row.high,
                row.corr,
            )
            for rank, (name, row) in enumerate(by_name.items(), start=1)
        ]
        schema = """feature string, rank int, mean_abs_shapley double, min_shapley double,
            p25 double, p50 double, p75 double, max_shapley double, value_corr double"""
        return create_local_df(self.rows.sparkSession, summary, schema)

    def dependence(self, top_n: int = 5) -> DataFrame:
        """Return each row's ``value`` and ``shapley`` for the ``top_n`` features."""
        positions = literal_array(row.position for row in self._ranked()[:top_n])
        rank_expr = f"posexplode(CAST({positions} AS ARRAY<INT>)) AS (above, position)"
        return self.rows.selectExpr("*", rank_expr).selectExpr(
            f"{literal_array(self.features)}[position] AS feature",
            *map(quote, self.keys),
            "above + 1 AS rank",
            "inputs[position] AS value",
            "shapley[position] AS shapley",
        )

    def local(self, n_reasons: int = 3) -> DataFrame:
        """Return each key's score breakdown and its top positive and negative contributors.

        Contributions are compared to twelve decimals, with ties broken by ascending feature name.
        """

        def build_reasons_expr(sign: int) -> str:
            sort_keys = f"transform(shapley, x -> rint(x * {-sign}e12))"
            ranked = f"sort_array(arrays_zip({sort_keys}, {literal_array(self.features)}, shapley))"
            predicate = (
                f"effect -> {sign} * effect.shapley > {literal(NEGLIGIBLE_THRESHOLD)}"
            )
            return f"filter(slice({ranked}, 1, {n_reasons}), {predicate}).`1`"

        columns = {
            "base_value": literal(self.base_value),
            "push_up": "aggregate(shapley, 0D, (total, x) -> total + greatest(x, 0D))",
            "push_down": "aggregate(shapley, 0D, (total, x) -> total + least(x, 0D))",
            "score": "base_value + push_up + push_down",
            "reasons_up": build_reasons_expr(1),
            "reasons_down": build_reasons_expr(-1),
        }
        return project(self.rows, self.keys, columns)

    def _long(self) -> DataFrame:
        long_df = self.rows.selectExpr("*", "posexplode(inputs) AS (position, value)")
        return project(
            long_df, [*self.keys, "position", "value"], {"shapley": "shapley[position]"}
        )

    def _ranked(self, **extra_aggs: str) -> list[Row]:
        aggs = {"n_rows": "count(*)", "mean_abs": "avg(abs(shapley))", **extra_aggs}
        feature_stats = aggregate(self._long(), ["position"], aggs).collect()
        return sorted(
            feature_stats, key=lambda row: (-row.mean_abs, self.features[row.position])
        )


def explain(forest: Forest, df: DataFrame, keys: Sequence[str]) -> Explanation:
    """Compute path-dependent Shapley values, marginalising absent features by training weight."""
    vectors_df = forest.vectors(df, keys)
    means_df = forest.mean_in_blocks(
        vectors_df, leaf_games.path_dependent, len(forest.features)
    )
    return _build_explanation(forest, means_df, keys, forest.base_value)


def explain_with_background(
    forest: Forest, df: DataFrame, keys: Sequence[str], background: DataFrame
) -> Explanation:
    """Compute interventional Shapley values against a small background sample."""
    vectors = background.selectExpr(input_vector(forest.features)).take(
        MAX_BACKGROUND_ROWS + 1
    )
    if not vectors and df.isEmpty():
        return explain(forest, df, keys)
    if not 0 < len(vectors) <= MAX_BACKGROUND_ROWS:
        raise InputError(f"a background must have from 1 to {MAX_BACKGROUND_ROWS} rows")
    vectors.sort()
    sample_df = create_local_df(
        df.sparkSession, vectors, f"{INPUTS} array<double>"
    ).coalesce(1)
    base_value = forest.score_vectors(sample_df, []).selectExpr("avg(score)").first()[0]
    kernel = partial(
        leaf_games.interventional, background=np.array(vectors)[:, 0].T.copy()
    )
    repartitioned_df = repartition_across_cores(forest.vectors(df, keys), always=True)
    means_df = forest.mean_over_trees(repartitioned_df, kernel, len(forest.features))
    return _build_explanation(forest, means_df, keys, base_value)


def interaction_values(forest: Forest, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one Shapley ``interaction`` value per key and pair ``feature_a`` <= ``feature_b``.

    A pair of distinct features holds half of their interaction effect. A feature paired with
    itself holds its main effect, the remainder of its Shapley value.
    """
    pairs = list(combinations_with_replacement(forest.features, 2))
    vectors_df = repartition_across_cores(forest.vectors(df, keys), always=True)
    means_df = forest.mean_over_trees(vectors_df, interactions.pair_values, len(pairs))
    long_df = means_df.selectExpr(
        "*", f"posexplode({TOTALS}) AS (position, interaction)"
    )
    columns = {
        "feature_a": f"{literal_array(map(min, pairs))}[position]",
        "feature_b": f"{literal_array(map(max, pairs))}[position]",
        "interaction": "interaction",
    }
    return project(long_df, keys, columns)


def interaction_matrices(
    forest: Forest, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``value`` and ``interactions`` for each key and feature.

    ``interactions`` is a row of the symmetric matrix, and ``main_effect`` is its diagonal entry.
    """
    n_features = len(forest.features)
    vectors_df = repartition_across_cores(forest.vectors(df, keys), always=True)
    means_df = forest.mean_over_trees(
        vectors_df, interactions.pair_squares, n_features * n_features
    )
    columns = {
        "feature": f"{literal_array(forest.features)}[position]",
        "value": "value",
        "main_effect": f"{TOTALS}[position * {n_features + 1}]",
        "interactions": f"slice({TOTALS}, position * {n_features} + 1, {n_features})",
    }
    long_df = means_df.selectExpr("*", f"posexplode({INPUTS}) AS (position, value)")
    return project(long_df, keys, columns)


def interaction_summary(forest: Forest, df: DataFrame) -> DataFrame:
    """Return the mean and mean absolute interaction of each feature pair over all rows.

    Per-row matrices are aggregated within each task, which emits one total per interacting pair.
    """
    pairs = list(combinations_with_replacement(forest.features, 2))
    vectors_df = repartition_across_cores(forest.vectors(df, []), always=True)
    totals_df = forest.total_over_rows(vectors_df, interactions.pair_values, len(pairs))
    sums = {position: np.array(values) for position, *values in totals_df.collect()}
    means = [
        (*sorted(pair), *(sums.get(position, 0) / sums[-1]).tolist())
        for position, pair in enumerate(pairs if sums else [])
    ]
    schema = """feature_a string, feature_b string, mean_interaction double,
        mean_abs_interaction double"""
    return create_local_df(df.sparkSession, means, schema)


def _build_explanation(
    forest: Forest, means_df: DataFrame, keys: Sequence[str], base_value: float
) -> Explanation:
    shapley_df = project(means_df, keys, {"inputs": INPUTS, "shapley": TOTALS})
    return Explanation(shapley_df, keys, forest.features, base_value)
