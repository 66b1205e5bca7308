"""Helpers for the corpus tests. All test texts are synthetic."""

from itertools import combinations
from operator import eq

import numpy as np
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "size",
    "name",
    "draw",
    "node",
    "content",
    "part",
    "score",
    "kept",
    "a.b",
)


def random_text(n_words, seed, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate a text of random words, each three to twelve letters long."""
    rng = np.random.default_rng(seed)
    words = rng.choice(list(alphabet), (n_words, 12)).tolist()
    return " ".join(
        "".join(word[:n]) for word, n in zip(words, rng.integers(3, 13, n_words))
    )


def with_conflicting_columns(df):
    """Add extra columns whose names may collide with the operators' internal columns."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def brute_force_components(rows, is_linked):
    """Find the connected components of (key, item) rows by comparing all pairs.

    Returns sorted (key, n_links, smallest key in the component, kept) tuples.
    """
    keys, items = zip(*rows)
    n_links, components = [0] * len(keys), {i: {i} for i in range(len(keys))}
    for a, b in combinations(range(len(keys)), 2):
        if is_linked(items[a], items[b]):
            n_links[a] += 1
            n_links[b] += 1
            if components[a] is not components[b]:
                components |= dict.fromkeys(
                    merged := components[a] | components[b], merged
                )
    min_keys = [
        min((keys[i] for i in members), key=nulls_last)
        for members in components.values()
    ]
    return sort_rows(zip(keys, n_links, min_keys, map(eq, keys, min_keys)))


def nulls_last(value):
    return value is None, value


def sort_rows(rows):
    return sorted(map(tuple, rows), key=lambda row: list(map(nulls_last, row)))


def sorted_tuples(df):
    """Collect a DataFrame as a sorted list of tuples, with nulls last."""
    return sort_rows(df.collect())
