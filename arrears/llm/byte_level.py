"""Byte-level BPE encoding with a word cache to avoid tokenizing repeated words."""

import json
import os
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from arrears.llm.arrays import to_bytes_and_offsets, counts_to_offsets
from arrears.llm.tokens import ID_TYPE

_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_TEXT = 64
_IS_ASCII_SPACE = np.array([9 <= byte <= 13 or byte == 32 for byte in range(256)])
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_WIDE_SPACE_ENDS = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(128, 0x3001))
    if char.isspace()
]


def respects_word_boundaries(tokenizer_json: str) -> bool:
    """Return whether the tokenizer guarantees that no token spans a word and following whitespace."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(_is_plain_word, config["added_tokens"]))
    )


class ByteLevelEncoder:
    """Per-task encoder for text blocks. The tokenizer must satisfy ``respects_word_boundaries``.

    A word is a run of non-whitespace characters together with its leading whitespace.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # This class caches words itself. The model's cache would outlive the task in the worker.
        self._tokenizer.model._resize_cache(0)
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of n texts and their n + 1 offsets."""
        data, offsets = to_bytes_and_offsets(texts)
        boundaries = _word_boundaries(data, offsets)
        words = _split_bytes(data, boundaries, pa.large_string()).dictionary_encode()
        ids, id_offsets = to_bytes_and_offsets(
            self._remembered(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[boundaries.searchsorted(offsets)] // ID_TYPE.itemsize,
        )

    def _remembered(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as bytes, encoding and storing cache misses."""
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half, since frequent words tend to be seen first.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        word_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, self._encoded(misses)])
        return self._ids.take(cache_idx)

    def _encoded(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating them wherever that preserves the word boundary.

        Token byte lengths are used to split the resulting ids by word.
        """
        data, offsets = to_bytes_and_offsets(words)
        can_concat = np.isin(offsets, _word_boundaries(data, offsets[:0]))
        can_concat[::_WORDS_PER_TEXT] = False
        texts = _split_bytes(data, offsets[~can_concat], pa.large_string()).to_pylist()
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encode([text])[0].ids for text in texts), ID_TYPE
        )
        boundaries = counts_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        return _split_bytes(ids, boundaries * ID_TYPE.itemsize, pa.large_binary())


def _is_plain_word(added_token: dict) -> bool:
    is_context_sensitive = any(
        added_token[flag] for flag in ("single_word", "lstrip", "rstrip")
    )
    return not is_context_sensitive and all(
        "!" <= char <= "~" for char in added_token["content"]
    )


def _word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets where a text starts or ends, or ASCII whitespace follows non-whitespace."""
    is_space = _IS_ASCII_SPACE.take(data)
    word_ends = np.flatnonzero(is_space[1:] > is_space[:-1])
    last_two_bytes = data[word_ends - 1].astype(np.uint16) << 8 | data[word_ends]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[word_ends + 1] = ~np.isin(last_two_bytes, _WIDE_SPACE_ENDS)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _split_bytes(
    data: np.ndarray, boundaries: np.ndarray, kind: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(boundaries) - 1, buffers)
