"""Tokenise documents and split the token ids into pieces that fit a training sequence."""

import os
import re
from collections.abc import Callable
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode
from tokenizers import Tokenizer

from arrears.errors import InputError
from arrears.llm.arrays import to_bytes_and_offsets, to_list_array, expand_run_lengths
from arrears.llm.frames import apply_text_kernel, select_aliased
from arrears.operators.parallel import repartition_across_cores

ID_TYPE = np.dtype("<u4")
_BLOCK_BYTES = 2 << 20
_WORD_CACHE_SIZE = 500_000
_WORDS_PER_CALL = 256
_LETTERS = "".join(filter(str.islower, map(chr, [*range(128), *range(223, 256)])))
_PUNCTUATION = ".,;:!?"
_RUN_OF_LETTERS = re.compile(f"[{_LETTERS}]+")
_PLAIN_WORD = rf"\A[A-ZÀ-ÖØ-Þ{_LETTERS}]+[{_PUNCTUATION}]*\z"
_PROBE = "It's  a PROBE:\tof 12 Wörds,\r\n\nwhite\x0bspace?!\x0cand \u0301marks; Été."


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    max_tokens: int,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into pieces of ``max_tokens``.

    The last piece may be shorter. Each row has the key, ``piece`` (zero-based index), ``start``
    (token offset), ``length`` and ``ids`` (little-endian uint32). ``tokenizer_path`` is a
    ``tokenizers`` JSON file and is only needed on the driver.

    A null or empty text encodes to just ``end_id``. All rows are encoded, including those with
    null or duplicate keys. Other columns are ignored.
    """
    if max_tokens < 1:
        raise InputError("a piece must have room for a token")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def create_kernel():
        encoder = Encoder(tokenizer_bc.value)
        return lambda texts: _split_into_pieces(
            *encoder.encode(texts), max_tokens, end_id
        )

    pieces = apply_text_kernel("text", create_kernel, "array<binary>", _BLOCK_BYTES)
    encoded = select_aliased(
        repartition_across_cores(select_aliased(docs, id=key, text=text)),
        id="id",
        pieces=pieces,
    )
    return encoded.select("id", posexplode("pieces").alias("piece", "ids")).select(
        col("id").alias(key),
        "piece",
        (col("piece").cast("long") * max_tokens).alias("start"),
        expr(f"length(ids) DIV {ID_TYPE.itemsize} AS length"),
        "ids",
    )


class Encoder:
    """Encodes blocks of texts within a single task.

    If the tokenizer ignores whitespace and case and uses an end-of-word suffix, a word's ids do
    not depend on context. Each distinct word is then encoded once and cached, which is several
    times faster. Other tokenizers receive the full, unmodified texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Words of only lowercase letters can skip normalisation, which is a third of the work.
        self._for_runs = Tokenizer(self._tokenizer.model)
        self._for_runs.pre_tokenizer = self._tokenizer.pre_tokenizer
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab() if suffix else {}
        self._word_ends = np.array(
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        )
        self._known: dict[str, bytes] = {}
        probe = pa.array([_PROBE, _LETTERS, _LETTERS[:-1].upper()])
        self._by_word = bool(suffix) and _encode_by_word(
            probe, self._words
        ) == self._whole(probe)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their n + 1 boundary offsets."""
        encoded = (
            _encode_by_word(texts, self._words) if self._by_word else self._whole(texts)
        )
        ids, offsets = to_bytes_and_offsets(encoded)
        return ids.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _words(self, words: pa.Array) -> pa.Array:
        """Encode words, normalising 'Word,' to 'word' and ',' to reduce the distinct count."""
        lower = pc.utf8_lower(words)
        parts = pc.ascii_rtrim(lower, _PUNCTUATION), pc.utf8_ltrim(lower, _LETTERS)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        normalised = pc.if_else(
            is_plain, pc.binary_join_element_wise(*parts, " "), words
        )
        return _encode_by_word(normalised, self._remembered)

    def _remembered(self, words: pa.Array) -> pa.Array:
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        words, cache = words.to_numpy(zero_copy_only=False).tolist(), self._known
        uncached = [word for word in words if word not in cache]
        # Encode lowercase words in batches, then split the ids at the end-of-word tokens.
        lowercase_words = list(filter(_RUN_OF_LETTERS.fullmatch, uncached))
        batch_texts = map(" ".join, batched(lowercase_words, _WORDS_PER_CALL))
        ids = b"".join(_ids(self._for_runs, text) for text in batch_texts)
        end_indices = np.flatnonzero(
            np.isin(np.frombuffer(ids, ID_TYPE), self._word_ends)
        )
        if len(end_indices) == len(lowercase_words):
            bounds = pairwise([0, *((end_indices + 1) * ID_TYPE.itemsize).tolist()])
            cache.update(
                zip(
                    lowercase_words,
                    (ids[start:end] for start, end in bounds),
                    strict=True,
                )
            )
        cache.update(
            (word, _ids(self._tokenizer, word))
            for word in uncached
            if word not in cache
        )
        return pa.array([cache[word] for word in words], pa.binary())

    def _whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [_ids(self._tokenizer, text) for text in texts.to_pylist()], pa.binary()
        )


def _ids(tokenizer: Tokenizer, text: str) -> bytes:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, ID_TYPE).tobytes()


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct word once and reassemble each text's token ids as bytes."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    encoded_words = encode(words.dictionary).take(words.indices)
    return pc.binary_join(
        pa.ListArray.from_arrays(word_lists.offsets, encoded_words), b""
    )


def _split_into_pieces(
    ids: np.ndarray, offsets: np.ndarray, max_tokens: int, end_id: int
) -> pa.Array:
    """Append ``end_id`` to each document and return its pieces as a list of binary values."""
    ids = np.insert(ids.astype(ID_TYPE, copy=False), offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    n_pieces = -(-np.diff(offsets) // max_tokens)
    doc_idx, piece_idx = expand_run_lengths(n_pieces)
    byte_offsets = (
        np.append(offsets[doc_idx] + piece_idx * max_tokens, len(ids))
        * ID_TYPE.itemsize
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers)
    return to_list_array(n_pieces, pieces.cast(pa.binary()))
