"""Near-duplicate detection for embeddings: bucket by spherical-cap filter, then verify pairs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from arrears.errors import InputError
from arrears.functions.hashing import SEED
from arrears.llm.cap_filters import CapFilters, l2_normalise
from arrears.llm.frames import column, select_aliased
from arrears.llm.linking import (
    ROUNDING,
    Similarity,
    Tiling,
    assign_components,
    collapse_duplicates,
    verify_buckets,
)
from arrears.operators.columns import project
from arrears.operators.parallel import repartition_across_cores
from arrears.sources.scratch import Scratch

_VECTORS_PER_BATCH = 512
_VALID_ROW_CONDITION = (
    "label IS NOT NULL AND exists(vector, x -> x != 0)"
    " AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
)


@dataclass(frozen=True)
class CapSearch:
    """Search settings: the cosine similarity threshold and the target recall at that threshold."""

    threshold: float = 0.98
    recall: float = 0.99999
    seed: int = SEED
    tiling: Tiling = Tiling()


def cosine_components(
    vectors: DataFrame,
    search: CapSearch = CapSearch(),
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components by cosine similarity.

    Returns each row's integer key, ``n_links``, ``component_id`` and ``kept`` flag. Vectors with
    the same ``label`` and dimension are linked if their double-precision cosine similarity meets
    the threshold; pass ``label=None`` to compare across labels. ``n_links`` counts direct
    neighbours, including exact duplicates. ``component_id`` is the component's minimum key, and
    every row in the component with that key is marked ``kept``.

    A row has no links if its label is null or its vector is null, empty, all zeros or contains a
    null or non-finite value. Rows with null or duplicate keys are compared and returned as usual,
    with null keys sorting last. Other columns are ignored, and empty input gives an empty result.
    """
    if not (0 < search.threshold <= 1 and 0 < search.recall < 1):
        raise InputError("the threshold and the recall must lie between 0 and 1")
    inputs = select_aliased(
        vectors, id=column(key).cast("long"), label=label or lit(0), vector=vector
    )
    derived_cols = {
        "payload": "struct(label, vector)",
        "size": "8L * size(vector)",
        "print_high": f"if({_VALID_ROW_CONDITION}, xxhash64(1, label, vector), NULL)",
        "print_low": "xxhash64(2, vector, label)",
    }
    fingerprinted = project(inputs, ["id"], derived_cols)
    # By the triangle inequality, two vectors within half the threshold angle of a third are linked.
    half_angle_cosine = math.sqrt((1 + search.threshold) / 2) + ROUNDING
    similarity = Similarity(
        _cosine_similarity_matrix, search.threshold, half_angle_cosine
    )
    with Scratch(vectors.sparkSession) as scratch:
        nodes = scratch.stage(collapse_duplicates(fingerprinted, ["size", "payload"]))
        entries = scratch.stage(_build_bucket_entries(nodes, search))

        def get_payloads(node_ids: DataFrame) -> DataFrame:
            return nodes.join(node_ids, "node", "left_semi").select("node", "payload")

        links = verify_buckets(
            scratch, entries, get_payloads, similarity, search.tiling
        )
        components = assign_components(scratch, fingerprinted, nodes, links)
    return components.select(
        col("id").alias(key),
        "n_links",
        expr("root AS component_id"),
        expr("id <=> root AS kept"),
    )


def _build_bucket_entries(nodes: DataFrame, search: CapSearch) -> DataFrame:
    """Return one row per node and matching filter, bucketed by label, dimension and filter."""
    scoped = repartition_across_cores(nodes).selectExpr(
        "xxhash64(payload.label, size) AS scope",
        "node",
        "weight",
        "size",
        "payload.vector",
    )
    schema = "scope long, node long, weight long, size long, filter long"
    decoded = scoped.mapInArrow(lambda batches: _decode(batches, search), schema)
    bucket_expr = "xxhash64(scope, filter) AS bucket"
    return decoded.selectExpr(bucket_expr, "node", "weight", "size", "false AS passive")


def _decode(
    batches: Iterator[pa.RecordBatch], search: CapSearch
) -> Iterator[pa.RecordBatch]:
    filters_by_dim: dict[int, CapFilters] = {}
    for batch in batches:
        for rows, matrix in _group_by_dimension(batch["vector"]):
            dim = matrix.shape[1]
            if dim not in filters_by_dim:
                filters_by_dim[dim] = CapFilters(
                    dim, search.threshold, search.recall, search.seed
                )
            for start in range(0, len(rows), _VECTORS_PER_BATCH):
                row, filter_ids = filters_by_dim[dim].decode(
                    matrix[start : start + _VECTORS_PER_BATCH]
                )
                entries = batch.drop_columns(["vector"]).take(rows[start + row])
                yield entries.append_column("filter", pa.array(filter_ids))


def _cosine_similarity_matrix(payloads: pa.StructArray) -> np.ndarray:
    """Return a tile's pairwise cosine similarities, with 0 where labels or dimensions differ."""
    similarities = np.zeros((len(payloads), len(payloads)))
    for rows, matrix in _group_by_dimension(payloads.field("vector")):
        similarities[np.ix_(rows, rows)] = matrix @ matrix.T
    labels = payloads.field("label").dictionary_encode().indices.to_numpy()
    return similarities * (labels[:, None] == labels)


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalised float64 vectors for each distinct dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        values = vectors.take(rows).flatten().to_numpy().astype(np.float64)
        yield rows, l2_normalise(values.reshape(-1, dim))
