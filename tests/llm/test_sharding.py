import zlib
from collections import Counter

import pandas as pd
import pytest

from arrears.errors import InputError
from arrears.llm.jobs import stratified_shards
from arrears.llm.sharding import assign_shards, write_shards
from arrears.sources.tables import create_local_df
from tests.llm.support import sorted_tuples, with_conflicting_columns
from tests.support import load_arrow_table

SCHEMA = "doc_id bigint, source string"
SOURCES = ["hot"] * 400 + ["warm"] * 150 + [None] * 50 + ["rare"] * 3


def assert_contiguous_slots(assignments):
    for _, shard in assignments.groupby("shard", observed=True):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_shards_are_stratified_and_independent_of_row_order(spark, small_pieces):
    rows = list(enumerate(SOURCES))
    assignments, reversed_assignments = (
        assign_shards(
            with_conflicting_columns(create_local_df(spark, input_rows, SCHEMA)),
            7,
            ["source"],
        )
        .orderBy("doc_id")
        .toPandas()
        for input_rows in (rows, rows[::-1])
    )
    assert assignments.equals(reversed_assignments) and list(
        assignments.doc_id
    ) == list(range(len(rows)))
    assert_contiguous_slots(assignments)
    counts = pd.crosstab(assignments.shard, assignments.source.fillna("none"))
    assert set(counts.sum(axis=1)) == {86, 87}
    assert (counts - counts.sum() / 7).abs().max(axis=None) < 2
    assert abs(assignments[:400].doc_id.corr(assignments[:400].shard)) < 0.2


def test_small_sources_are_distributed_across_all_shards(spark):
    docs = spark.range(10_000).selectExpr(
        "id AS doc_id", "if(id < 8000, 0, id) AS source"
    )
    assignments = assign_shards(docs, 40, ["source"]).toPandas()
    assert (
        (assignments.source == 0)
        .groupby(assignments.shard)
        .mean()
        .between(0.72, 0.88)
        .all()
    )


def test_assignments_match_global_sort_by_fractional_rank(spark, small_pieces):
    docs = create_local_df(spark, enumerate(SOURCES), SCHEMA)
    hash_exprs = (
        "xxhash64('shards 42', doc_id) AS draw",
        "xxhash64('shard phase:42', source) AS phase",
    )
    shuffled = sorted(
        docs.selectExpr("*", *hash_exprs).collect(), key=lambda row: row.draw
    )
    source_counts, ranked = Counter(), []
    for row in shuffled:
        source_counts[row.source] += 1
        fractional_rank = (
            source_counts[row.source] - row.phase / 2**64 % 1
        ) / SOURCES.count(row.source)
        ranked.append((fractional_rank, row.doc_id))
    shards = [position * 7 // len(ranked) for position in range(len(ranked))]
    expected = [
        (doc_id, shard, position - shards.index(shard))
        for position, ((_, doc_id), shard) in enumerate(zip(sorted(ranked), shards))
    ]
    assert sorted_tuples(assign_shards(docs, 7)) == sorted(expected)


def test_write_shards_preserves_edge_case_rows_in_slot_order(spark, tmp_path):
    rows = [
        (1, "a", "x", 0),
        (1, "a", "x", 0),
        (None, None, None, 0),
        (2, "a", "y" * 10**6, 0),
    ]
    rows += [(None, "b", "", 0)]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, f"{SCHEMA}, text string, shard int")
    )
    write_shards(docs, str(tmp_path / "shards"), 2)
    written = pd.read_parquet(tmp_path / "shards")
    assert list(zip(written.shard, written.slot)) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
    ]
    assert sorted(written.text.str.len().fillna(-1)) == [-1, 0, 1, 1, 10**6]


def test_assign_shards_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_local_df(spark, [], SCHEMA), 3).isEmpty()
    with pytest.raises(InputError, match="at least one shard"):
        assign_shards(create_local_df(spark, [], SCHEMA), 0)


def test_job_produces_forty_balanced_shards(spark, tiny_tables):
    assignments = stratified_shards(spark, tiny_tables).orderBy("doc_id").toPandas()
    texts = (
        load_arrow_table(tiny_tables, "documents").sort_by("doc_id")["text"].to_pylist()
    )
    assert list(assignments.text_crc32) == [zlib.crc32(text.encode()) for text in texts]
    assert list(assignments["size"]) == [len(text.encode()) + 16 for text in texts]
    sizes = assignments.shard.value_counts()
    assert sorted(sizes.index) == list(range(40)) and sizes.max() - sizes.min() <= 1
    assert_contiguous_slots(assignments)
