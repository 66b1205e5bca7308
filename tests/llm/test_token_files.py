import pickle
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from arrears.errors import InputError
from arrears.llm import byte_level
from arrears.llm.jobs import stored_token_ids
from arrears.llm.token_files import (
    TokenFiles,
    TokenPart,
    read_manifest,
    read_token_files,
    write_token_files,
)
from arrears.llm.tokens import tokenizer_file
from arrears.sources.tables import create_local_df
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import load_arrow_table

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
# Synthetic text fragments that exercise token boundaries.
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000à😀aZ1.'\x00",
    "  ",
    "'s",
    "<|endoftext|>",
]


def reference_token_ids(tokenizer_name, texts, end_id):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [(*encoding.ids, end_id) for encoding in encodings]


def write_test_token_files(
    spark, rows, folder, tokenizer_name=BYTE_LEVEL, end_id=2, parts=5
):
    docs = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )
    write_token_files(
        docs.repartition(4), str(folder), tokenizer_file(tokenizer_name), end_id, parts
    )
    return str(folder)


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = tokenizer_file(BYTE_LEVEL).read_text("utf-8")
    assert byte_level.respects_word_boundaries(tokenizer_json)
    return byte_level.ByteLevelEncoder(tokenizer_json), Tokenizer.from_str(
        tokenizer_json
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    ids, offsets = encoders[0].encode(pa.array(texts))
    expected = [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected


def test_word_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(byte_level, "_REMEMBERED_BYTES", 500)
    for text in (random_text(200, seed % 3, "abc") for seed in range(6)):
        assert (
            encoders[0].encode(pa.array([text]))[0].tolist()
            == encoders[1].encode(text).ids
        )


@pytest.mark.parametrize(
    ("name", "end_id", "bits"),
    [(BYTE_LEVEL, 2, 16), (BYTE_LEVEL, 70_000, 32), (WORD_LEVEL, 1, 16)],
)
def test_edge_case_rows_round_trip(spark, small_pieces, tmp_path, name, end_id, bits):
    rows = [(key * 7 % 200 - 50, random_text(key % 9, key)) for key in range(200)]
    rows += [
        (300, None),
        (None, "no key"),
        (None, None),
        (5, "again"),
        *[(301, "copy")] * 100,
    ]
    rows += [(302, "long text. " * 400_000 if end_id == 2 else "x" * 5000)]
    folder = write_test_token_files(spark, rows, tmp_path / "tokens", name, end_id)
    stored_rows = sorted(
        read_token_files(spark, folder).collect(), key=lambda row: row.start
    )

    keys, texts = zip(*rows)
    actual = Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist()))
        for row in stored_rows
    )
    assert actual == Counter(zip(keys, reference_token_ids(name, texts, end_id)))
    assert [row.doc_id for row in stored_rows] == [
        *sorted(k for k in keys if k is not None),
        None,
        None,
    ]
    lengths = [len(row.ids) // 4 for row in stored_rows]
    assert [row.n_tokens for row in stored_rows] == lengths
    assert [row.start for row in stored_rows] == [0, *np.cumsum(lengths)[:-1]]
    assert {row.id_bits for row in read_manifest(spark, folder).collect()} == {bits}


def test_token_files_are_readable_as_raw_arrays(spark, tmp_path):
    texts = [random_text(20, seed) for seed in range(60)]
    folder = write_test_token_files(
        spark, reversed(list(enumerate(texts))), tmp_path / "tokens"
    )
    expected = reference_token_ids(BYTE_LEVEL, texts, 2)
    all_tokens = np.concatenate(
        [np.memmap(path, "<u2") for path in sorted(tmp_path.glob("*/*.ids"))]
    )
    assert all_tokens.tolist() == [token for ids in expected for token in ids]
    manifest = read_manifest(spark, folder).collect()
    assert len(manifest) == 5
    for entry in manifest:
        expected_part = expected[entry.first_doc : entry.first_doc + entry.n_docs]
        offsets = entry.base + np.fromfile(
            f"{folder}/part-{entry.part:06}.offsets", "<u8"
        )
        assert [
            tuple(ids) for ids in np.split(all_tokens, offsets)[1:-1]
        ] == expected_part
        part = TokenPart(folder, entry.part, entry.id_bits)
        assert [tuple(ids) for ids in part] == expected_part and not part[
            -1
        ].flags.owndata


def test_reads_across_parts_by_index_key_and_token_range(spark, tmp_path):
    rows = [(key * 3 - 30, random_text(key % 7, key)) for key in range(50)]
    rows += [(2**63 - 2, None), *[(2**63 - 1, "copy")] * 40, *[(None, "no key")] * 30]
    keys, texts = zip(*rows)
    corpus = pickle.loads(
        pickle.dumps(
            TokenFiles(write_test_token_files(spark, rows, tmp_path / "t", parts=9))
        )
    )
    expected = reference_token_ids(BYTE_LEVEL, texts, 2)
    assert [tuple(ids) for ids in corpus] == expected and tuple(corpus[-1]) == expected[
        -1
    ]
    for key in {*keys, -31, 1, 500}:
        assert list(corpus.find(key)) == [
            i for i, doc_key in enumerate(keys) if doc_key == key
        ]
    all_tokens = [token for ids in expected for token in ids]
    assert corpus.n_tokens == len(all_tokens)
    for start in range(len(all_tokens) + 1):
        for end in (start, min(start + 17, len(all_tokens)), len(all_tokens)):
            assert corpus.tokens(start, end).tolist() == all_tokens[start:end]
    with pytest.raises(IndexError):
        corpus.tokens(0, len(all_tokens) + 1)


@pytest.mark.parametrize("kind", ["ids", "offsets", "keys"])
def test_detects_single_bit_corruption(spark, tmp_path, kind):
    folder = write_test_token_files(
        spark, [(1, "some more words"), (2, "and others")], tmp_path / "t", parts=1
    )
    (path,) = tmp_path.glob(f"t/*.{kind}")
    content = bytearray(path.read_bytes())
    # Flip one bit to simulate corruption.
    content[8] ^= 1
    path.write_bytes(content)
    with pytest.raises(PySparkException, match="does not match the manifest"):
        read_token_files(spark, folder).collect()


def test_duplicate_rows_are_distributed_across_parts(spark, tmp_path):
    folder = write_test_token_files(spark, [(1, "copy")] * 400, tmp_path / "tokens")
    assert max(entry.n_docs for entry in read_manifest(spark, folder).collect()) <= 200


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    folder = write_test_token_files(spark, [], tmp_path / "tokens")
    assert read_token_files(spark, folder).isEmpty()
    corpus = TokenFiles(folder)
    assert len(corpus) == len(corpus.find(1)) == len(corpus.tokens(0, 0)) == 0


def test_rejects_existing_incomplete_and_corrupt_folders(spark, tmp_path):
    with pytest.raises(InputError, match="exists already"):
        write_test_token_files(spark, [], tmp_path)
    with pytest.raises(InputError, match="no complete token files"):
        read_token_files(spark, str(tmp_path))
    with pytest.raises(InputError, match="no complete token files"):
        TokenFiles(str(tmp_path))
    folder = write_test_token_files(spark, [(1, "some words")], tmp_path / "tokens")
    (ids_path,) = tmp_path.glob("tokens/*.ids")
    # Truncate the file to simulate corruption.
    ids_path.write_bytes(ids_path.read_bytes()[:-2])
    with pytest.raises(PySparkException, match="does not match the manifest"):
        read_token_files(spark, folder).collect()


def test_job_matches_reference_tokenizer_for_every_document(spark, tables):
    docs = load_arrow_table(tables, "documents").sort_by("doc_id")
    ids = [
        np.array(doc_tokens, "<u4")
        for doc_tokens in reference_token_ids(BYTE_LEVEL, docs["text"].to_pylist(), 2)
    ]
    keys = docs["doc_id"].to_pylist()
    lengths = list(map(len, ids))
    expected = zip(keys, np.cumsum([0, *lengths]), lengths, map(zlib.crc32, ids))
    result = stored_token_ids(spark, tables)
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted(map(tuple, result.collect())) == list(expected)
