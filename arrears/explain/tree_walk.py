"""Exact path-dependent Shapley values, computed in a single traversal of each tree's splits.

Let each feature be known with probability t. Shapley values are the integrals over t of the
expected score's partial derivatives (Owen, 1972). These are polynomials, so Gauss-Legendre
quadrature is exact.

Suppose a split sends a fraction a (``part``) of its training weight to its first child, and a
fraction s (``share``) passes the ancestor splits on the same feature. The branch probability of
that child is then a + residual * t / (s * (1 - t) + t). A row's routing *residual* is 1 - a if it
goes to that child, -a if it goes to the other, and 0 if it fails one of those ancestor conditions.
Each split therefore takes constant work per quadrature point at any depth, and leaves take none.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from arrears.models.tree_arrays import LEAF, TreeArrays
from arrears.operators.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

# Quadrature points times rows. With much larger batches, a split's arrays exceed the CPU cache.
_CELLS_PER_BATCH = 1 << 15
# NumPy copies rows that are much shorter than its buffer, which slows an outer product threefold.
_BUFFER_CELLS = 512
_GAUSS_RULES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Split(NamedTuple):
    """An internal tree node with precomputed quadrature coefficients.

    ``first`` and ``second`` index the child splits; the first is a leaf only if both are. Values
    in (``low``, ``high``] satisfy the ancestor conditions on the same feature. At each quadrature
    point, ``pull`` is the residual's coefficient in the first child's branch probability, and
    ``slope`` is its derivative. ``score`` is the second child's score if that child is a leaf. If
    both children are leaves, it is their weighted mean, and ``pull`` and ``slope`` are
    premultiplied by their score difference.
    """

    feature: int
    threshold: float
    low: float
    high: float
    first: int
    second: int
    first_is_right: bool
    part: float
    share: float
    score: float
    pull: np.ndarray
    slope: np.ndarray


class TreeShapTraversal:
    """Accumulates one tree's Shapley values for a batch of rows into ``totals``.

    Path weights and expected subtree values have shape (n_points, n_rows).
    """

    def __init__(self, n_points: int, inputs: np.ndarray, totals: np.ndarray):
        self._t, weights = gauss_rule(n_points)
        self._whole = np.outer(weights, np.ones(inputs.shape[1]))
        self._columns, self._totals = list(inputs), totals
        self._spare: list[np.ndarray] = []

    @classmethod
    def over(cls, trees: TreeArrays, inputs: np.ndarray, width: int) -> np.ndarray:
        """Return ``width`` contributions per input row, summed over all trees."""
        totals = np.zeros((width, inputs.shape[1]))
        for root in trees.roots[trees.left[trees.roots] != trees.roots]:
            splits = _extract_splits(trees, root)
            n_points = len(splits[0].slope)
            n_batches = max(round(n_points * inputs.shape[1] / _CELLS_PER_BATCH), 1)
            for batch in zip(
                *(np.array_split(arr, n_batches, axis=1) for arr in (inputs, totals))
            ):
                with np.errstate():
                    np.setbufsize(_BUFFER_CELLS)
                    cls(n_points, *batch)._settle(splits)
        return totals

    def _settle(self, splits: list[Split]) -> None:
        """Traverse the splits depth-first. A subtree's expected value is ``value + score``."""
        buffer_pool = self._spare
        stack = []
        split = splits[0]
        weight = self._whole
        while True:
            residual, masks = self._lean(split)
            ratio = np.multiply(split.pull, residual, self._array())
            if split.first != LEAF:
                ratio += split.part
                child_weight = np.multiply(weight, ratio, self._array())
                stack.append(
                    (split, residual, masks, weight, ratio, child_weight, None, 0)
                )
                self._enter(split, *masks, True)
                split, weight = splits[split.first], child_weight
                continue
            self._add(split, residual, weight)
            value, score = ratio, split.score
            while stack:
                (
                    split,
                    residual,
                    masks,
                    weight,
                    ratio,
                    child_weight,
                    delta,
                    first_score,
                ) = stack.pop()
                if split.second == LEAF:
                    delta = np.add(value, score - split.score, value)
                    score = split.score
                    ratio *= delta
                elif delta is None:
                    stack.append(
                        (
                            split,
                            residual,
                            masks,
                            weight,
                            ratio,
                            child_weight,
                            value,
                            score,
                        )
                    )
                    self._enter(split, *masks, False)
                    split = splits[split.second]
                    weight = np.subtract(weight, child_weight, child_weight)
                    break
                else:
                    delta -= value
                    delta += first_score - score
                    ratio *= delta
                    ratio += value
                    buffer_pool.append(value)
                delta *= weight
                self._leave(split, masks[1])
                self._add(split, residual, delta)
                buffer_pool += child_weight, delta
                value = ratio
            else:
                return

    def _array(self) -> np.ndarray:
        """Reuse the most recently released buffer for cache locality, or allocate a new one."""
        return self._spare.pop() if self._spare else np.empty_like(self._whole)

    def _lean(self, split: Split) -> tuple[np.ndarray, tuple]:
        """Return routing residuals, plus masks for first-child rows and in-bounds rows."""
        values = self._columns[split.feature]
        in_bounds = None
        goes_first = (
            values > split.threshold
            if split.first_is_right
            else values <= split.threshold
        )
        if split.low > -math.inf:
            in_bounds = values > split.low
        if split.high < math.inf:
            in_bounds = (
                values <= split.high
                if in_bounds is None
                else in_bounds & (values <= split.high)
            )
        residual = goes_first.view(np.uint8).astype(float)
        residual -= split.part
        if in_bounds is not None:
            residual *= in_bounds.view(np.uint8).astype(float)
        return residual, (goes_first, in_bounds)

    def _add(
        self, split: Split, residual: np.ndarray, weighted_delta: np.ndarray
    ) -> None:
        """Integrate a split's slope against ``weighted_delta`` and update its feature's totals."""
        contributions = np.dot(split.slope, weighted_delta)
        feature_totals = self._totals[split.feature]
        contributions *= residual
        feature_totals += contributions

    def _enter(
        self,
        split: Split,
        goes_first: np.ndarray,
        in_bounds: np.ndarray | None,
        is_first: bool,
    ) -> None:
        """Hook called before descending to a child, for subclasses that track the current path."""

    def _leave(self, split: Split, in_bounds: np.ndarray | None) -> None:
        """Hook called after returning from a split's last child."""


def gauss_rule(n_points: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gauss-Legendre quadrature points and weights on [0, 1]."""
    if n_points not in _GAUSS_RULES:
        points, weights = np.polynomial.legendre.leggauss(n_points)
        _GAUSS_RULES[n_points] = (points + 1) / 2, weights / 2
    return _GAUSS_RULES[n_points]


def _extract_splits(trees: TreeArrays, root: int) -> list[Split]:
    """Return the splits of one tree in breadth-first order."""
    nodes = np.concatenate(list(_iter_levels(trees, root)))
    children = np.column_stack([trees.left[nodes], trees.right[nodes]])
    is_internal = trees.left[children] != children
    fractions = trees.weight[children] / trees.weight[children].sum(
        axis=1, keepdims=True
    )
    feature = trees.feature[nodes]
    threshold = trees.threshold[nodes]
    low, high, share, max_path_features = _path_constraints(
        is_internal, feature, threshold, fractions
    )

    first_is_right = is_internal[:, 1] & ~is_internal[:, 0]
    order = np.arange(len(nodes)), np.array([first_is_right, ~first_is_right], np.intp)
    first, second = np.where(is_internal, is_internal.cumsum().reshape(-1, 2), LEAF)[
        order
    ]
    fraction = fractions[order][0]
    scores = np.where(is_internal, 0, trees.score[children])[order]
    scale = np.where(first == LEAF, scores[0] - scores[1], 1)
    score = scores[1] + (first == LEAF) * fraction * scale

    t, _ = gauss_rule((max_path_features + 1) // 2)
    ancestor_prob = np.outer(share, 1 - t) + t
    coef = np.outer(scale, t) / ancestor_prob
    slope = (scale * share)[:, None] / ancestor_prob**2
    fields = (
        feature,
        threshold,
        low,
        high,
        first,
        second,
        first_is_right,
        fraction,
        share,
        score,
    )
    return list(
        map(Split, *(field.tolist() for field in fields), coef[..., None], slope)
    )


def _iter_levels(trees: TreeArrays, root: int) -> Iterator[np.ndarray]:
    level = np.array([root])
    while len(level := level[trees.left[level] != level]):
        yield level
        level = np.column_stack([trees.left[level], trees.right[level]]).ravel()


def _path_constraints(
    is_internal: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    fractions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return per-split ``low``, ``high`` and ``share``, and the max distinct features on a path."""
    low, high, share = (
        np.full(len(is_internal), initial) for initial in (-np.inf, np.inf, 1.0)
    )
    is_new_feature = np.ones(len(is_internal), np.intp)
    for ancestry in _iter_ancestors(is_internal):
        nodes, ancestors, side = ancestry.compress(
            feature[ancestry[0]] == feature[ancestry[1]], axis=1
        )
        low[nodes] = np.maximum(
            low[nodes], np.where(side, threshold[ancestors], -np.inf)
        )
        high[nodes] = np.minimum(
            high[nodes], np.where(side, np.inf, threshold[ancestors])
        )
        share[nodes] *= fractions[ancestors, side]
        is_new_feature[nodes] = 0
    n_features = is_new_feature.copy()
    for nodes, ancestors, _ in _iter_ancestors(is_internal):
        n_features[nodes] += is_new_feature[ancestors]
    return low, high, share, int(n_features.max())


def _iter_ancestors(is_internal: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the splits, their ancestors and the branch taken, for each ancestor distance."""
    parent, side = is_internal.nonzero()
    nodes = children = np.arange(1, len(is_internal))
    while len(nodes):
        ancestors = parent[children - 1]
        yield np.array([nodes, ancestors, side[children - 1]])
        nodes = nodes[ancestors > 0]
        children = ancestors[ancestors > 0]
