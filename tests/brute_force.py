"""Brute-force reference implementations of forest scores and Shapley values for small inputs."""

from itertools import combinations
from math import factorial

import numpy as np

NODE_SCHEMA = """tree_id bigint, node_no bigint, left_no bigint, right_no bigint, feature string,
    threshold double, weight_0 double, weight_1 double"""


def random_nodes(features, trees, depth, seed=0):
    """Generate node rows for one single-leaf tree and unbalanced trees that reuse features."""
    rng, nodes = np.random.default_rng(seed), []

    def build_subtree(tree_id, node_no, remaining_depth):
        if remaining_depth == 0 or (node_no > 0 and rng.random() < 0.15):
            weights = rng.integers(1, 30, 2).astype(float)
            nodes.append((tree_id, node_no, -1, -1, "", 0.0, *weights.tolist()))
        else:
            children = 2 * node_no + 1, 2 * node_no + 2
            weights = sum(
                build_subtree(tree_id, child, remaining_depth - 1) for child in children
            )
            split = str(rng.choice(features)), float(rng.integers(-2, 3))
            nodes.append((tree_id, node_no, *children, *split, *weights.tolist()))
        return weights

    for tree_index in range(trees):
        build_subtree(10 * tree_index - 10, 0, depth if tree_index else 0)
    return nodes


class ReferenceForest:
    """Reference forest model evaluated by recursive tree traversal."""

    def __init__(self, nodes):
        self.nodes = {(node[0], node[1]): node[2:] for node in nodes}
        self.trees = sorted({node[0] for node in nodes})

    def worth(self, observed):
        """Return the expected score given only the feature values in the ``observed`` dict."""
        return np.mean([self._expected(tree_id, 0, observed) for tree_id in self.trees])

    def _expected(self, tree_id, node_no, observed):
        left, right, feature, threshold, weight_0, weight_1 = self.nodes[
            tree_id, node_no
        ]
        if left == -1:
            return weight_1 / (weight_0 + weight_1)
        if feature in observed:
            return self._expected(
                tree_id, left if observed[feature] <= threshold else right, observed
            )
        weights = [sum(self.nodes[tree_id, child][-2:]) for child in (left, right)]
        return np.average(
            [self._expected(tree_id, c, observed) for c in (left, right)],
            weights=weights,
        )


def subsets(players):
    """Return all subsets of the players."""
    return [
        frozenset(s)
        for size in range(len(players) + 1)
        for s in combinations(players, size)
    ]


def shapley_value(payoffs, players, player):
    """Compute a player's Shapley value, given the payoff of every coalition."""
    n = len(players)
    return sum(
        factorial(len(s))
        * factorial(n - len(s) - 1)
        * (payoffs[s | {player}] - payoffs[s])
        for s in subsets(set(players) - {player})
    ) / factorial(n)


def interaction_value(payoffs, players, a, b):
    """Compute the Shapley interaction value of two players, or the main effect if ``a == b``."""
    if a == b:
        interaction_sum = sum(
            interaction_value(payoffs, players, a, other)
            for other in set(players) - {a}
        )
        return shapley_value(payoffs, players, a) - interaction_sum
    n = len(players)
    return sum(
        factorial(len(s))
        * factorial(n - len(s) - 2)
        * (payoffs[s | {a, b}] - payoffs[s | {a}] - payoffs[s | {b}] + payoffs[s])
        for s in subsets(set(players) - {a, b})
    ) / (2 * factorial(n - 1))
