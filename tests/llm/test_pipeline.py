import zlib

import pandas as pd
import pytest

import corpus_pipeline
from arrears.sources import files
from arrears.sources.scratch import get_shared_folder, stage
from arrears.sources.tables import create_local_df
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import load_arrow_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def iter_stage_outputs(spark, docs):
    for _, transform in corpus_pipeline.STAGES:
        docs = stage(transform(spark, docs, "unused"))
        yield docs.toPandas()


def test_each_stage_transforms_edge_case_rows(spark):
    clean_texts = [
        random_text(60, seed, "abcdef" if seed % 2 else "uvwxyz") for seed in range(20)
    ]
    rows = [
        (n, text, "ab"[n % 2], "st"[n < 4], len(text))
        for n, text in enumerate(clean_texts)
    ]
    rows += [
        (20, None, "a", "s", None),
        (21, "", "a", "s", 0),
        (22, "12 + 3", None, "s", 6),
    ]
    rows += [(23, clean_texts[1].replace(" ", "\n"), "b", "t", 0), rows[2]]
    rows += [
        (24, f"{clean_texts[3]} fab", "b", "s", 0),
        (25, random_text(30_000, 0, "abc"), None, None, 0),
    ]
    rows += [(None, random_text(60, 99, "abcdef"), "b", "s", 0)]
    docs = with_conflicting_columns(create_local_df(spark, rows, SCHEMA))
    *stage_outputs, packed = iter_stage_outputs(spark, docs)
    assert all(list(pdf) == docs.columns for pdf in stage_outputs)

    lang_filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        sorted(pdf.doc_id.fillna(-1)) for pdf in stage_outputs
    )
    assert lang_filtered_ids == sorted([*range(-1, 20), 2, 23, 24, 25])
    assert exact_dedup_ids == [*range(-1, 20), 24, 25]
    assert near_dedup_ids == [*range(-1, 20), 25]
    n_words_before, n_words_after = (
        pdf.text.str.split().map(len).sum() for pdf in stage_outputs[2:]
    )
    assert abs(n_words_after - 1.5 * n_words_before) <= 1.5
    assert sorted(packed.doc_id[packed.piece == 0].fillna(-1)) == mixed_ids
    assert packed.groupby("sequence_id").length.sum().max() == 4096


def test_all_stages_handle_empty_input(spark):
    assert all(
        pdf.empty
        for pdf in iter_stage_outputs(spark, create_local_df(spark, [], SCHEMA))
    )


def test_mixing_updates_n_chars_of_document_truncated_to_budget(spark):
    texts = [random_text(40, seed) for seed in range(3)]
    rows = [(n, text, "a", "s", len(text)) for n, text in enumerate(texts)]
    docs = create_local_df(spark, rows, SCHEMA)
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "unused")
    assert mixed.dtypes == docs.dtypes
    sampled_rows = mixed.collect()
    assert sorted(len(row.text.split()) for row in sampled_rows) == [20, 40, 40, 40, 40]
    assert all(row.n_chars == len(row.text) for row in sampled_rows)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("language_id", [-1, 3, 3]),
        ("exact_dedup", [-1, 1, 3]),
        ("ngram_jaccard_join", [-1, 1, 3, 3]),
        ("best_fit_packing", [-1, 1, 2, 3, 3]),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, name, expected):
    rows = [
        (1, None, None, None, None),
        (2, "", "a", "s", 0),
        (None, random_text(60, 1), "a", "s", 0),
    ]
    rows += [(3, random_text(60, 2), "a", None, 0)] * 2
    docs = with_conflicting_columns(create_local_df(spark, rows, SCHEMA))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused").toPandas()
    assert sorted(result.doc_id.fillna(-1)) == expected


def test_run_writes_sequences_of_deduplicated_documents(spark, tiny_tables, tmp_path):
    existing_names = set(files.list_names(spark, get_shared_folder(spark)))
    packed = corpus_pipeline.run(spark, tiny_tables, str(tmp_path)).toPandas()
    assert (
        len(set(files.list_names(spark, get_shared_folder(spark))) - existing_names)
        == 1
    )
    ids = pd.read_parquet(tmp_path / "sequences").set_index("sequence_id").ids
    assert ids.map(len).sum() == 4 * packed.length.sum()
    for chunk in packed.itertuples():
        chunk_bytes = ids[chunk.sequence_id][
            4 * chunk.offset : 4 * (chunk.offset + chunk.length)
        ]
        assert zlib.crc32(chunk_bytes) == chunk.ids_crc32
    docs = load_arrow_table(tiny_tables, "documents").to_pandas()
    selected_docs = docs[docs.doc_id.isin(packed.doc_id)]
    assert selected_docs.text.is_unique and len(selected_docs) > len(docs) / 2
    assert (packed.offset + packed.length).max() <= 4096
