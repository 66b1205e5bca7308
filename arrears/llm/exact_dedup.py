"""Sort-based exact deduplication of texts.

The normalised bytes are range-partitioned on sampled bounds. Spark's external sort then makes
equal texts adjacent, and duplicates are detected by comparing the full content of adjacent rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
)

from arrears.functions.hashing import SEED
from arrears.functions.sql import array_of, literal_array, quote
from arrears.llm.frames import (
    WHITE_SPACE,
    broadcast_if_small,
    column,
    select_aliased,
    limit_arrow_batch_size,
)
from arrears.operators.parallel import get_shuffle_partitions
from arrears.sources.scratch import stage

SPLITTER_BYTES = 16
SAMPLES_PER_RANGE = 100

# A prefix keeps range bounds short regardless of text length. The content hash spreads texts with
# a common prefix, and the key hash lets a very large duplicate group span several partitions.
_SORT_KEY_TEMPLATE = "struct({} AS head, {} AS hash, {} AS key_hash)"
_ROW_SORT_KEY = _SORT_KEY_TEMPLATE.format(
    f"left(content, {SPLITTER_BYTES})", "xxhash64(content)", "xxhash64(id)"
)


def normalise_whitespace(text: str) -> Column:
    """Collapse whitespace runs to single spaces and return UTF-8 bytes, treating null as empty."""
    # Single spaces need no replacement, so the pattern skips them.
    pattern = rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]"
    return regexp_replace(coalesce(column(text), lit("")), pattern, " ").cast("binary")


def sort_by_content(texts: DataFrame) -> DataFrame:
    """Range-partition and sort (id, text) rows by content, returning (id, content, head, hash)."""
    bounds = _sample_range_bounds(texts, get_shuffle_partitions(texts.sparkSession))
    return (
        _with_sort_key(texts)
        .repartitionById(len(bounds) + 1, _range_partition_id("place", bounds))
        .select("id", "content", "place.head", "place.hash")
        .sortWithinPartitions("head", "hash", "content", asc_nulls_last("id"))
    )


def find_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the key, keep_id, group_size, kept and text_sha256 for each input row.

    Exactly one row is kept per group of equal texts: the one with the smallest key, nulls last.
    Repeated rows count towards the group size but are kept at most once. Null and empty texts
    form one group, and texts are compared in full regardless of length. Other columns are
    ignored, and empty input produces an empty result.
    """
    limit_arrow_batch_size()
    sorted_df = sort_by_content(select_aliased(docs, id=key, text=text)).withColumns(
        {"digest": sha2("content", 256), "row": monotonically_increasing_id()}
    )
    id_type = sorted_df.schema["id"].dataType.simpleString()
    schema = (
        f"id {id_type}, digest string, row long, run long, first_id {id_type}, run_size long,"
        "edge_content binary"
    )
    runs = stage(sorted_df.mapInArrow(_find_duplicate_runs, schema))
    return runs.join(_merge_boundary_runs(runs), "run", "left").select(
        col("id").alias(key),
        coalesce("keeper.first_id", "first_id").alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        (col("row") == coalesce("keeper.run", "run")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all columns and the original text."""
    dedup_results = find_exact_duplicates(select_aliased(docs, id=key, text=text), "id")
    dropped_keys = stage(dedup_results.filter("NOT kept").select("id").distinct())
    join_condition = dropped_keys["id"].eqNullSafe(docs[quote(key)])
    remaining_docs = docs.join(
        broadcast_if_small(dropped_keys), join_condition, "left_anti"
    )
    # A non-unique key can be both dropped and kept, so disambiguate those rows by text hash.
    ambiguous_keys = stage(
        dedup_results.filter("kept")
        .select(struct("id").alias("key"), "text_sha256")
        .join(dropped_keys.select(struct("id").alias("key")), "key", "left_semi")
    )
    if ambiguous_keys.isEmpty():
        return remaining_docs
    hashed_docs = select_aliased(
        docs,
        key=struct(column(key).alias("id")),
        text_sha256=sha2(normalise_whitespace(text), 256),
        row=struct("*"),
    )
    restored_docs = hashed_docs.join(
        ambiguous_keys, ambiguous_keys.columns, "left_semi"
    ).dropDuplicates(ambiguous_keys.columns)
    return remaining_docs.union(restored_docs.select("row.*"))


def _with_sort_key(texts: DataFrame) -> DataFrame:
    return select_aliased(
        texts, id="id", content=normalise_whitespace("text")
    ).withColumn("place", expr(_ROW_SORT_KEY))


def _sample_range_bounds(texts: DataFrame, n_partitions: int) -> list[str]:
    """Return ascending bounds that split the rows evenly, normalising only the sampled texts."""
    fraction = min(SAMPLES_PER_RANGE * n_partitions / max(texts.count(), 1), 1.0)
    sample = _with_sort_key(texts.sample(fraction, SEED)).select("place.*").collect()
    sort_keys = sorted((bytes(prefix), *hashes) for prefix, *hashes in sample)
    bounds = {
        sort_keys[len(sort_keys) * i // n_partitions]
        for i in range(1, n_partitions)
        if sort_keys
    }
    return [
        f"struct(X'{prefix.hex()}', {text_hash}L, {key_hash}L)"
        for prefix, text_hash, key_hash in sorted(bounds)
    ]


def _range_partition_id(sort_key: str, bounds: list[str]) -> Column:
    """Count the bounds less than or equal to the sort key, using binary search."""
    if not bounds:
        return lit(0)
    steps = literal_array(1 << bit for bit in reversed(range(len(bounds).bit_length())))
    bound_reached = f"get({array_of(bounds)}, passed + step - 1) <= {sort_key}"
    return expr(
        f"aggregate({steps}, 0, (passed, step) -> passed + if({bound_reached}, step, 0))"
    )


def _find_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the runs of equal texts in each sorted batch.

    Runs at a batch boundary may continue in another batch or task, so they retain their text.
    """
    for batch in batches:
        content = batch["content"]
        content_changed = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        run_starts = np.flatnonzero(np.concatenate([[True], content_changed]))
        run_sizes = np.diff(run_starts, append=len(batch))
        first_indices = np.repeat(run_starts, run_sizes)
        omit_content = np.ones(len(batch), bool)
        hashes = batch["hash"].to_numpy()
        omit_content[run_starts] = ~np.isin(hashes[run_starts], hashes[[0, -1]])
        yield pa.record_batch(
            {
                "id": batch["id"],
                "digest": batch["digest"],
                "row": batch["row"],
                "run": batch["row"].take(first_indices),
                "first_id": batch["id"].take(first_indices),
                "run_size": np.repeat(run_sizes, run_sizes),
                "edge_content": content.take(
                    pa.array(first_indices, mask=omit_content)
                ),
            }
        )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Return the total group size and the run to keep for each run at a batch boundary."""
    boundary_runs = runs.filter("edge_content IS NOT NULL")
    groups = boundary_runs.groupBy("digest", "edge_content").agg(
        F.min(struct(isnull("first_id").alias("keyless"), "first_id", "run")).alias(
            "keeper"
        ),
        F.sum("run_size").alias("group_size"),
    )
    # Join back on the digest to avoid shuffling all texts of a very large group to one task.
    return (
        boundary_runs.select("digest", "run")
        .join(groups, "digest")
        .drop("digest", "edge_content")
    )
