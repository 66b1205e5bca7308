"""Compute candidate split thresholds for tree features."""

import numpy as np

from arrears.operators.parallel import pickle_module_by_value

pickle_module_by_value(__name__)


def cut_points(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return up to ``max_bins - 1`` ascending thresholds, each midway between adjacent values.

    Each distinct value gets its own bin if there are at most ``max_bins``; otherwise thresholds
    lie at evenly spaced quantiles. A value's bin index is the number of thresholds below it.
    """
    distinct, counts = np.unique(values, return_counts=True)
    lower_idx = np.arange(len(distinct) - 1)
    if len(distinct) > max_bins:
        ranks = np.arange(1, max_bins) * len(values) / max_bins
        lower_idx = np.unique(
            np.minimum(counts.cumsum().searchsorted(ranks), lower_idx[-1])
        )
    low = distinct[lower_idx]
    high = distinct[lower_idx + 1]
    midpoints = low / 2 + high / 2
    return np.where((low <= midpoints) & (midpoints < high), midpoints, low)
