"""Results must not change when shuffle output is lost mid-job, as happens on executor failure."""

import pytest

import corpus_pipeline
from arrears.llm import jobs
from tests.support import run_with_shuffle_loss


def test_lost_shuffle_output_is_recomputed(spark):
    calls = spark.sparkContext.accumulator(0)

    def count_calls(batches):
        calls.add(1)
        return batches

    shuffled = (
        spark.range(8, numPartitions=1)
        .mapInArrow(count_calls, "id long")
        .repartition(2)
        .rdd
    )
    assert shuffled.count() == 8 and calls.value == 1
    assert (
        run_with_shuffle_loss(spark, lambda: [shuffled.count() for _ in range(5)])
        == [8] * 5
    )
    assert calls.value > 1


@pytest.mark.parametrize(
    "job",
    [
        *(jobs.stratified_shards, jobs.embedding_duplicates, jobs.rotated_chats),
        *(jobs.benchmark_matches, jobs.spelling_variants, jobs.stored_token_ids),
    ],
)
def test_job_output_is_unchanged_after_shuffle_loss(
    spark, tiny_tables, small_pieces, job
):
    def run_job():
        return sorted(job(spark, tiny_tables).collect())

    assert run_job() == run_with_shuffle_loss(spark, run_job)


def test_pipeline_packs_same_chunks_contiguously_after_shuffle_loss(
    spark, tiny_tables, small_pieces
):
    def run_pipeline():
        return corpus_pipeline.run(spark, tiny_tables).toPandas().sort_values("offset")

    baseline = run_pipeline()
    recovered = run_with_shuffle_loss(spark, run_pipeline)
    chunk_columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert sorted(baseline[chunk_columns].values.tolist()) == sorted(
        recovered[chunk_columns].values.tolist()
    )
    end_offsets = recovered.groupby("sequence_id").length.cumsum()
    assert (
        recovered.offset + recovered.length == end_offsets
    ).all() and end_offsets.max() <= 4096
