"""64-bit word shingle hashes, MinHash labels and exact Jaccard similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arrears.llm.arrays import (
    to_bytes_and_offsets,
    counts_to_offsets,
    text_blocks,
    expand_run_lengths,
)

BLOCK_BYTES = 1 << 19
# Number of MinHash values per label. Each takes one byte, starting with the most significant.
LEVELS = 8

_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD_BYTE = np.array([not (9 <= byte <= 13 or byte == 32) for byte in range(256)])
_SHINGLES_PER_PRODUCT = 2048


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles, in order, and the shingle count per text.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than ``width`` words,
    including an empty one, yields a single shingle.
    """
    words, n_words = _word_hashes(pc.utf8_lower(texts))
    padded_starts = counts_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(padded_starts[-1], np.uint64)
    text_ids, positions = expand_run_lengths(n_words)
    padded[padded_starts[text_ids] + positions] = words
    windows = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        windows = windows * _BASE + padded[shift : shift + len(windows)]
    counts = np.diff(padded_starts) - width + 1
    text_ids, positions = expand_run_lengths(counts)
    return splitmix64_mix(windows[padded_starts[text_ids] + positions]), counts


def minhash_labels(
    shingles: np.ndarray, counts: np.ndarray, trees: int, seed: int
) -> np.ndarray:
    """Compute MinHash labels, indexed as ``labels[text, tree]``.

    The labels of two texts with similarity s share d leading bytes with probability s ** d.
    """
    keys = splitmix64_mix(
        np.arange(trees * LEVELS, dtype=np.uint64) * _BASE + np.uint64(seed + 1)
    )
    values = shingles.astype(np.uint32)
    starts = counts_to_offsets(counts)[:-1]
    permuted = np.empty_like(values)
    minhashes = np.empty((len(keys), len(counts)), np.uint32)
    for multiplier, out_row in zip(keys.astype(np.uint32) | 1, minhashes, strict=True):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=out_row
        )
    label_bytes = (minhashes * np.uint32(0x9E3779B1) >> 24).astype(np.uint8)
    return np.ascontiguousarray(label_bytes.T).view(">i8").astype(np.int64)


def jaccard(texts: pa.Array, width: int) -> np.ndarray:
    """Return the pairwise Jaccard similarity matrix for the shingle sets of a tile's texts."""
    blocks = (shingle_hashes(block, width) for block in text_blocks(texts, BLOCK_BYTES))
    shingles, counts = map(np.concatenate, zip(*blocks, strict=True))
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_ids = np.repeat(np.arange(len(texts)), counts)[order]
    is_new_shingle = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    is_distinct = is_new_shingle | (np.diff(text_ids, prepend=-1) != 0)
    text_ids = text_ids[is_distinct]
    starts = np.flatnonzero(is_new_shingle[is_distinct])
    set_sizes = np.bincount(text_ids)
    doc_freqs = np.diff(starts, append=len(text_ids))

    # Order shingles by the first text containing them, so each matrix product involves few texts.
    shared = np.flatnonzero(doc_freqs > 1)
    shared = shared[np.argsort(text_ids[starts[shared]], kind="stable")]
    intersections = np.zeros((len(texts), len(texts)))
    for batch_start in range(0, len(shared), _SHINGLES_PER_PRODUCT):
        batch = shared[batch_start : batch_start + _SHINGLES_PER_PRODUCT]
        cols, positions = expand_run_lengths(doc_freqs[batch])
        batch_text_ids, rows = np.unique(
            text_ids[starts[batch][cols] + positions], return_inverse=True
        )
        incidence = np.zeros((len(batch_text_ids), len(batch)), np.float32)
        incidence[rows, cols] = 1
        intersections[np.ix_(batch_text_ids, batch_text_ids)] += incidence @ incidence.T
    np.fill_diagonal(intersections, set_sizes)
    return intersections / (set_sizes[:, None] + set_sizes - intersections)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash, computed from its 8-byte chunks, and the word count per text."""
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    boundaries = np.flatnonzero(np.diff(_IS_WORD_BYTE.take(data), prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    n_chunks = (lengths + 7) // 8
    word_ids, positions = expand_run_lengths(n_chunks)
    chunks = np.ndarray(len(data), "<u8", data.tobytes() + bytes(7), strides=1)
    excess_bits = (8 * np.maximum(8 * positions + 8 - lengths[word_ids], 0)).astype(
        np.uint64
    )
    masked_chunks = (
        chunks[starts[word_ids] + 8 * positions] << excess_bits >> excess_bits
    )
    chunk_hashes = splitmix64_mix(
        masked_chunks + (positions + 1).astype(np.uint64) * _BASE
    )
    hashes = np.add.reduceat(chunk_hashes, counts_to_offsets(n_chunks)[:-1])
    return hashes, np.diff(np.searchsorted(starts, offsets))
