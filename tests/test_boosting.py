import tracemalloc
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from arrears.models.binning import cut_points
from arrears.plans.cards.sql import CARD_FEATURES_STACKING_SQL

FEATURES = ["a", "b", "c", "d"]


def make_synthetic_rows(n_rows, seed=0):
    """Generate rows whose default probability depends on ``a`` and the interaction ``b * c``."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.normal(size=(n_rows, 4)).round(1), columns=FEATURES)
    defaults = rng.random(n_rows) < 1 / (1 + np.exp(1 - 2 * pdf.a - pdf.b * pdf.c))
    return pdf.assign(id=range(n_rows), y=3 * defaults, fold=np.arange(n_rows) % 3 + 1)


def verify_boosted_trees(nodes, pdf, label_column, spec):
    """Replay boosting on all rows, check each node's row count, value and gain, and return scores."""
    y = (pdf[label_column] != 0).to_numpy()
    weight = np.where(y, (~y).sum() / y.sum(), 1)
    margin = np.zeros(len(pdf))
    assert sorted(set(nodes.tree_id)) == list(range(1, spec.trees + 1))
    for _, tree in nodes.sort_values("node_no").groupby("tree_id"):
        assert list(tree.node_no) == list(range(len(tree)))
        p = 1 / (1 + np.exp(-margin))
        grad = weight * (p - y)
        hess = weight * p * (1 - p)
        indices_by_node = {0: np.arange(len(pdf))}
        for node in tree.itertuples():
            indices = indices_by_node.pop(node.node_no)
            value = (
                -spec.learning_rate
                * grad[indices].sum()
                / (hess[indices].sum() + spec.l2)
            )
            gain = 0
            if node.left_no != -1:
                left_mask = pdf[node.feature].to_numpy()[indices] <= node.threshold
                indices_by_node |= {
                    node.left_no: indices[left_mask],
                    node.right_no: indices[~left_mask],
                }
                value = 0
                gain = split_gain(grad, hess, indices, left_mask, spec)
                assert node.gain > 0
            assert node.n_rows == len(indices)
            assert abs(node.leaf_value - value) < 1e-8 and abs(node.gain - gain) < 1e-6
            margin[indices] += value
    return 1 / (1 + np.exp(-margin))


def split_gain(grad, hess, indices, left_mask, spec):
    row_groups = indices, indices[left_mask], indices[~left_mask]
    parent_score, *child_scores = (
        grad[rows].sum() ** 2 / (hess[rows].sum() + spec.l2) for rows in row_groups
    )
    return sum(child_scores) - parent_score


def exhaustive_leaves(features, grad, hess, spec):
    """Return (row indices, depth) per leaf, trying every split of every sampled feature at each step."""
    sampled_features = features[spec.features_of(1, len(features))]
    split_masks = [
        values <= threshold
        for values in sampled_features
        for threshold in np.unique(values)
    ]

    def evaluate_split(leaf, mask):
        indices, depth = leaf
        can_split = (
            min(mask[indices].sum(), (~mask[indices]).sum()) >= spec.min_leaf
            and depth != spec.depth
        )
        return (
            max(split_gain(grad, hess, indices, mask[indices], spec), 0)
            if can_split
            else 0
        )

    leaves = [(np.arange(len(grad)), 0)]
    for _ in range(spec.leaves - 1 if spec.leaves else spec.depth):
        gains = np.array(
            [[evaluate_split(leaf, mask) for mask in split_masks] for leaf in leaves]
        )
        if spec.leaves:
            gains *= np.arange(gains.size).reshape(gains.shape) == gains.argmax()
        best_split = gains.sum(axis=0).argmax()
        for leaf_index in np.flatnonzero(gains[:, best_split] > 1e-9):
            indices, depth = leaves[leaf_index]
            leaves[leaf_index] = indices[split_masks[best_split][indices]], depth + 1
            leaves.append((indices[~split_masks[best_split][indices]], depth + 1))
    return leaves


def test_cut_points_use_midpoints_or_quantiles_by_cardinality():
    assert cut_points(np.array([3.0, 1, 1, 2]), 3).tolist() == [1.5, 2.5]
    assert cut_points(np.arange(100.0), 4).tolist() == [24.5, 49.5, 74.5]
    assert cut_points(np.ones(5), 4).tolist() == []
    extremes = np.array(
        [-1.7e308, 1, np.nextafter(1, 2), np.nextafter(1, 2) + 2e-16, 1.7e308]
    )
    assert cut_points(extremes, 8).searchsorted(extremes).tolist() == [0, 1, 2, 3, 4]
