"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of n non-null strings and their n + 1 offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(texts: pa.Array, block_bytes: int) -> Iterator[pa.Array]:
    """Yield blocks of whole texts, up to ``block_bytes`` each.

    An oversized text gets its own block. Nulls become empty strings.
    """
    if not len(texts):
        return
    texts = texts.fill_null("")
    _, offsets = to_bytes_and_offsets(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + block_bytes, "right") - 1,
        )
        yield texts[start:end]
        start = end


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(counts)[run_idx]


def to_list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split flat values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.record_batch(fields).to_struct_array()
