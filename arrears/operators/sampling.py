"""Seeded splits and samples of exact sizes.

Rows are ranked by a hash of their unique key, and each split is a contiguous range of ranks. Only
the hashes at the split boundaries are looked up, so the result is a projection or filter of the
input: it needs no sort or shuffle of the table and does not depend on row order.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from arrears.functions.hashing import SEED, draw
from arrears.functions.sql import case_when, literal, literal_array, over, quote
from arrears.operators.columns import columns_of_type, with_columns
from arrears.operators.labels import ClassCounts, count_classes, is_positive
from arrears.operators.order_statistics import RankSearch, find_values_at_ranks
from arrears.operators.parallel import get_shuffle_partitions

SPLIT = "split_name"
FOLD = "fold"
MAX_TRAIN_ROWS = 300_000
_HASH_RANGE = (-(2**63), 2**63 - 1)


def sampling_hash_expr(
    rows: DataFrame, keys: Sequence[str], purpose: str, seed: int = SEED
) -> str:
    """Build a seeded hash expression over the keys that is independent of integer type width."""
    integer_cols = columns_of_type(rows, IntegralType)
    key_exprs = [
        f"bigint({quote(key)})" if key in integer_cols else quote(key) for key in keys
    ]
    return draw(key_exprs, purpose, seed)


def filter_splits(rows: DataFrame, *split_names: str) -> DataFrame:
    """Return the rows in the given splits."""
    return rows.filter(f"{SPLIT} IN ({', '.join(map(literal, split_names))})")


def split_holdout(
    rows: DataFrame,
    keys: Sequence[str],
    label: str,
    test_share: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified ``split_name``, assigning ``test_share`` of rows (rounded up) to 'test'."""
    test_counts, train_counts = _split_class_counts(
        count_classes(rows, label), test_share
    )
    split_counts = {"test": test_counts, "train": train_counts}
    split_expr = _split_assignment_expr(
        rows, sampling_hash_expr(rows, keys, "holdout", seed), label, split_counts
    )
    return with_columns(rows, {SPLIT: split_expr})


def split_three_way(
    rows: DataFrame,
    keys: Sequence[str],
    label: str,
    held_share: float = 0.3,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified ``split_name``, dividing ``held_share`` evenly between 'test' and 'val'."""
    holdout_counts, train_counts = _split_class_counts(
        count_classes(rows, label), held_share
    )
    test_counts, val_counts = _split_class_counts(holdout_counts, 0.5)
    split_counts = {"test": test_counts, "val": val_counts, "train": train_counts}
    split_expr = _split_assignment_expr(
        rows, sampling_hash_expr(rows, keys, "three-way", seed), label, split_counts
    )
    return with_columns(rows, {SPLIT: split_expr})


def split_folds(
    rows: DataFrame, keys: Sequence[str], label: str, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold``. Fold sizes differ by at most one row, overall and per class."""
    counts = count_classes(rows, label)
    fold_counts = {}
    for fold in range(folds):
        # Size the folds as if assigning the negatives and then the positives round-robin.
        negatives, total = (
            len(range(fold, n, folds)) for n in (counts.negatives, counts.total)
        )
        fold_counts[fold + 1] = ClassCounts(negatives, total - negatives)
    fold_expr = _split_assignment_expr(
        rows, sampling_hash_expr(rows, keys, "folds", seed), label, fold_counts
    )
    return with_columns(rows, {FOLD: fold_expr})


def sample_exact(
    rows: DataFrame,
    keys: Sequence[str],
    size: int | None,
    seed: int = SEED,
    purpose: str = "sample",
) -> DataFrame:
    """Sample exactly min(size, row count) rows uniformly without replacement; None keeps all."""
    return rows.filter(exact_sample_condition(rows, keys, size, seed, purpose))


def exact_sample_condition(
    rows: DataFrame,
    keys: Sequence[str],
    size: int | None,
    seed: int = SEED,
    purpose: str = "sample",
) -> str:
    """Build the SQL predicate that selects the rows of ``sample_exact``."""
    if size is None or size >= (total := rows.count()):
        return "true"
    if size < 0:
        raise ValueError(f"a sample cannot have {size} rows")
    hash_expr = sampling_hash_expr(rows, keys, purpose, seed)
    cutoffs = find_values_at_ranks(
        rows, [RankSearch(hash_expr, [size], total, *_HASH_RANGE)]
    )
    return f"{hash_expr} < {cutoffs[hash_expr][size]}"


def fraction_sample_condition(
    rows: DataFrame,
    keys: Sequence[str],
    fraction: float,
    purpose: str,
    seed: int = SEED,
) -> str:
    """Build a SQL predicate that selects about ``fraction`` of the rows, without scanning them."""
    return f"{sampling_hash_expr(rows, keys, purpose, seed)} <= {hash_cutoff_for_fraction(fraction)}"


def hash_cutoff_for_fraction(fraction: float) -> int:
    """Return the inclusive upper bound that covers about ``fraction`` of the hash range."""
    min_hash, max_hash = _HASH_RANGE
    return min(min_hash + int(fraction * 2**64), max_hash)


def cap_training_rows(
    rows: DataFrame,
    keys: Sequence[str],
    max_rows: int | None = MAX_TRAIN_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Downsample the train split to ``max_rows``, unstratified. Other splits are unchanged."""
    in_sample = exact_sample_condition(
        filter_splits(rows, "train"), keys, max_rows, seed, purpose="training cap"
    )
    return rows.filter(f"{SPLIT} != 'train' OR {in_sample}")


def with_random_row_number(
    rows: DataFrame, keys: Sequence[str], purpose: str, seed: int = SEED
) -> DataFrame:
    """Add ``number``, a 1-based row number in a uniformly random order.

    The leading hash bits divide the rows into evenly sized buckets, which are numbered separately.
    """
    bits = min((8 * get_shuffle_partitions(rows.sparkSession)).bit_length(), 16)
    hash_expr = sampling_hash_expr(rows, keys, purpose, seed)
    bucketed_df = with_columns(
        rows, {"_slice": f"int(shiftrightunsigned({hash_expr}, {64 - bits}))"}
    )
    bucket_sizes = dict(bucketed_df.groupBy("_slice").count().collect())
    offsets = literal_array(
        accumulate((bucket_sizes.get(i, 0) for i in range(1 << bits)), initial=0)
    )
    row_number_expr = (
        f"bigint({offsets}[_slice]) + row_number() {over(['_slice'], hash_expr)}"
    )
    return bucketed_df.selectExpr("*", f"{row_number_expr} AS number").drop("_slice")


def _split_class_counts(
    counts: ClassCounts, fraction: float
) -> tuple[ClassCounts, ClassCounts]:
    """Return class counts for a stratified ``fraction`` of rows (rounded up) and the remainder."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie from 0 to 1, not at {fraction}")
    size = math.ceil(Fraction(str(fraction)) * counts.total)
    positives = round(Fraction(size * counts.positives, max(counts.total, 1)))
    selected = ClassCounts(size - positives, positives)
    return selected, ClassCounts(
        counts.negatives - selected.negatives, counts.positives - positives
    )


def _split_assignment_expr(
    rows: DataFrame,
    hash_expr: str,
    label: str,
    split_counts: Mapping[str | int, ClassCounts],
) -> str:
    """Build an expression that assigns each row to a split, given the class counts per split."""
    sizes_by_class = {
        f"if({is_positive(label)}, NULL, {hash_expr})": [
            counts.negatives for counts in split_counts.values()
        ],
        f"if({is_positive(label)}, {hash_expr}, NULL)": [
            counts.positives for counts in split_counts.values()
        ],
    }
    last_ranks = {
        class_hash: {
            name: end - 1
            for name, size, end in zip(split_counts, sizes, accumulate(sizes[:-1]))
            if size
        }
        for class_hash, sizes in sizes_by_class.items()
    }
    searches = [
        RankSearch(
            class_hash,
            list(ranks.values()),
            sum(sizes_by_class[class_hash]),
            *_HASH_RANGE,
        )
        for class_hash, ranks in last_ranks.items()
    ]
    cutoffs = find_values_at_ranks(rows, searches)
    cases = [
        (f"{class_hash} <= {cutoffs[class_hash][rank]}", literal(name))
        for class_hash, ranks in last_ranks.items()
        for name, rank in ranks.items()
    ]
    return case_when(cases, otherwise=literal(list(split_counts)[-1]))
