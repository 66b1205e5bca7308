"""Spherical-cap locality-sensitive filters built from random product codes.

See Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with
applications to lattice sieving" (2016). A filter direction concatenates one random codeword per
coordinate block. A few thousand inner products therefore score all ``WORDS ** BLOCKS`` directions
of a code, and list decoding finds those above the cap height without enumerating the rest.
"""

import math

import numpy as np

from arrears.llm.arrays import counts_to_offsets, expand_run_lengths

BLOCKS = 3
WORDS = 512

_MIN_BLOCK_DIMENSIONS = 16
_TRIAL_PAIRS = 1024
# Minimum score margin below a vector's best direction, as a fraction of the typical difference
# between the inner products of two vectors at the similarity threshold.
_REACH = 0.5


class CapFilters:
    """Enough independent codes for a pair at ``threshold`` to collide with probability ``recall``.

    The cap height is set so that a vector matches one direction per code on average. Product codes
    distribute these matches very unevenly, so the height is lowered for vectors whose best score is
    near or below it. This guarantees every vector at least one filter in every code.
    """

    def __init__(self, dimensions: int, threshold: float, recall: float, seed: int):
        self._random = np.random.default_rng([seed, dimensions])
        self._block = max(math.ceil(dimensions / BLOCKS), _MIN_BLOCK_DIMENSIONS)
        padded_dims = BLOCKS * self._block
        # A random isometry spreads even sparse vectors evenly across the blocks.
        isometry = np.linalg.qr(
            self._random.standard_normal((padded_dims, dimensions))
        ).Q
        self._isometry = isometry.T.astype(np.float32)
        self.height = _cap_height(padded_dims, WORDS**-BLOCKS)
        self.reach = _REACH * math.sqrt(2 * (1 - threshold) / padded_dims)
        self.codes = [self._new_code()]
        n_codes = math.log(1 - recall) / math.log(1 - self._meeting_chance(threshold))
        self.codes += [self._new_code() for _ in range(1, math.ceil(n_codes))]

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row, filter) pairs where the row's unit vector lies in the filter's cap."""
        rotated = vectors.astype(np.float32) @ self._isometry
        rows, filter_ids = [], []
        for code_idx, code in enumerate(self.codes):
            row, direction = self.list_decode(self.block_scores(rotated, code))
            rows.append(row)
            filter_ids.append(code_idx * WORDS**BLOCKS + direction)
        return np.concatenate(rows), np.concatenate(filter_ids)

    def block_scores(
        self, rotated: np.ndarray, code: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        """Return inner products as ``scores[block, row, word]``.

        A direction's inner product is the sum of its codewords' scores.
        """
        coordinates, words = code
        return np.stack(
            [rotated[:, dims] @ words[block] for block, dims in enumerate(coordinates)]
        )

    def list_decode(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Extend direction prefixes block by block, pruning those with no completion in the cap."""
        max_scores = scores.max(axis=2)
        slack = np.maximum(max_scores.sum(axis=0) - self.height, self.reach).astype(
            scores.dtype
        )
        row = np.arange(len(slack))
        direction = np.zeros(len(slack), np.int64)
        budget = slack
        for block_scores, block_max in zip(scores, max_scores, strict=True):
            word_row, word = np.nonzero(block_scores >= (block_max - slack)[:, None])
            loss = block_max[word_row] - block_scores[word_row, word]
            n_words = np.bincount(word_row, minlength=len(slack))
            prefix_idx, position = expand_run_lengths(n_words[row])
            candidate_idx = counts_to_offsets(n_words)[row[prefix_idx]] + position
            within_budget = loss[candidate_idx] <= budget[prefix_idx]
            prefix_idx = prefix_idx[within_budget]
            candidate_idx = candidate_idx[within_budget]
            row = row[prefix_idx]
            budget = budget[prefix_idx] - loss[candidate_idx]
            direction = direction[prefix_idx] * scores.shape[2] + word[candidate_idx]
        return row, direction

    def _new_code(self) -> tuple[np.ndarray, np.ndarray]:
        coordinates = self._random.permutation(BLOCKS * self._block).reshape(BLOCKS, -1)
        words = l2_normalise(
            self._random.standard_normal((BLOCKS, WORDS, self._block))
        ) / math.sqrt(BLOCKS)
        return coordinates, np.ascontiguousarray(words.transpose(0, 2, 1), np.float32)

    def _meeting_chance(self, cosine: float) -> float:
        """Return a conservative Monte Carlo estimate of the collision probability for one code.

        By symmetry, the estimate holds for any pair with this cosine similarity.
        """
        first, ortho = l2_normalise(
            self._random.standard_normal((2, _TRIAL_PAIRS, BLOCKS * self._block))
        )
        ortho = l2_normalise(
            ortho - first * np.sum(first * ortho, axis=1, keepdims=True)
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * ortho
        decoded = (
            self.list_decode(self.block_scores(v, self.codes[0]))
            for v in (first, second)
        )
        matches = np.intersect1d(
            *(direction * _TRIAL_PAIRS + row for row, direction in decoded)
        )
        n_collisions = len(np.unique(matches % _TRIAL_PAIRS))
        return max(n_collisions - math.sqrt(n_collisions), 1) / _TRIAL_PAIRS


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _cap_height(dimensions: int, fraction: float) -> float:
    """Return the inner-product threshold of a cap covering ``fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 4001)
    cap_areas = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(np.interp(fraction, cap_areas / cap_areas[-1], heights))
