"""Score one task's documents against a block of items using tiled dense matrix multiplication.

A score is a sum of integer term weights times integer impacts. BLAS uses doubles, which represent
integers exactly up to 2^53, so the terms per tile are capped to keep sums below that limit. An
item's per-tile results are then added as 64-bit integers, so summation order does not matter.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from arrears.llm.arrays import expand_run_lengths

MAX_EXACT_DOUBLE_INT = 1 << 53
# Upper bound on any impact.
IMPACT_SCALE = 1_000_000


@dataclass(frozen=True)
class TileConfig:
    """Block and tile sizes. These affect performance but never the result.

    Each broadcast block of items holds ``block_bytes`` of terms plus at most one extra item.
    ``items``, ``terms`` and ``docs`` are the maximum dimensions of a tile.
    """

    block_bytes: int = 4 << 20
    items: int = 32
    terms: int = 1024
    docs: int = 512

    def exact_terms(self, max_weight: int) -> int:
        """Return the maximum terms per tile that keeps sums exact, given the largest weight."""
        return min(
            self.terms,
            (MAX_EXACT_DOUBLE_INT - 1) // (max(max_weight, 1) * IMPACT_SCALE),
        )


class _Postings(NamedTuple):
    """The (term, document, impact) entries for a batch of documents, sorted by term."""

    term: np.ndarray
    doc: np.ndarray
    impact: np.ndarray
    n_docs: int

    def dense(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return a dense impact matrix of shape (terms, documents) for the given terms."""
        starts, ends = (
            self.term.searchsorted(vocabulary, side) for side in ("left", "right")
        )
        rows, offsets = expand_run_lengths(ends - starts)
        indices = starts[rows] + offsets
        tile = np.zeros((len(vocabulary), self.n_docs))
        tile[rows, self.doc[indices]] = self.impact[indices]
        return tile


class _ItemTile:
    """Weights for a few items, restricted to the terms they use, and their running top-k results."""

    def __init__(
        self, item: np.ndarray, term: np.ndarray, weight: np.ndarray, width: int
    ):
        self.items, rows = np.unique(item, return_inverse=True)
        vocabulary, cols = np.unique(term, return_inverse=True)
        weights = np.zeros((len(self.items), len(vocabulary)))
        weights[rows, cols] = weight
        self._slices = [
            (vocabulary[start : start + width], weights[:, start : start + width])
            for start in range(0, len(vocabulary), width)
        ]
        # Sort keys per item and rank, most significant last: key, null-key flag, negated score.
        self._best = np.zeros((3, len(self.items), 0), np.int64)

    def offer(
        self, postings: _Postings, keys: np.ndarray, null_mask: np.ndarray, k: int
    ) -> None:
        """Score a batch of documents and update each item's top ``k``, breaking ties by key."""
        scores = sum(
            (weights @ postings.dense(vocabulary)).astype(np.int64)
            for vocabulary, weights in self._slices
        )
        # A document that ties with the k-th best score may still win the tie-break on its key.
        threshold = -self._best[2, :, -1:] if self._best.shape[2] == k else 1
        is_candidate = (scores >= np.maximum(threshold, 1)).any(axis=0)
        candidates = np.broadcast_arrays(
            keys[is_candidate], null_mask[is_candidate], -scores[:, is_candidate]
        )
        merged = np.concatenate([self._best, candidates], axis=2)
        self._best = np.take_along_axis(merged, np.lexsort(merged)[None, :, :k], axis=2)

    def results(self) -> pa.RecordBatch:
        """Return (number, doc, score) for the top-k documents with a positive score."""
        is_match = self._best[2] < 0
        keys, null_mask, negated_scores = self._best[:, is_match]
        docs = pa.array(keys, mask=null_mask > 0)
        return pa.record_batch(
            {
                "number": self.items[is_match.nonzero()[0]],
                "doc": docs,
                "score": -negated_scores,
            }
        )


def top_k_documents(
    batches: Iterable[pa.RecordBatch], entries: np.ndarray, k: int, config: TileConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each item's top ``k`` documents from rows of (doc, terms, counts, damping).

    ``entries`` has three rows (item number, term and weight) and must be sorted by item.
    """
    width = config.exact_terms(int(entries[2].max()))
    split_indices = np.unique(entries[0], return_index=True)[1][
        config.items :: config.items
    ]
    item_tiles = [
        _ItemTile(*chunk, width) for chunk in np.split(entries, split_indices, axis=1)
    ]
    for batch in batches:
        for start in range(0, batch.num_rows, config.docs):
            docs = batch.slice(start, config.docs)
            postings = _build_postings(docs)
            keys = docs["doc"].fill_null(0).to_numpy()
            null_mask = docs["doc"].is_null().to_numpy(zero_copy_only=False)
            for tile in item_tiles:
                tile.offer(postings, keys, null_mask, k)
    for tile in item_tiles:
        yield tile.results()


def _build_postings(docs: pa.RecordBatch) -> _Postings:
    doc, _ = expand_run_lengths(docs["terms"].value_lengths().to_numpy())
    term, tf = (
        docs[name].flatten().to_numpy().astype(np.int64) for name in ("terms", "counts")
    )
    impact = 1000 * IMPACT_SCALE * tf // (1000 * tf + docs["damping"].to_numpy()[doc])
    order = np.argsort(term)
    return _Postings(term[order], doc[order], impact[order], docs.num_rows)
