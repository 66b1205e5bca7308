from collections import Counter
from math import ceil, sqrt

import numpy as np
import pytest

from arrears.operators.sampling import (
    sample_exact,
    split_folds,
    split_holdout,
    split_three_way,
)
from arrears.plans.loans.sampling import (
    loan_cap_training_rows,
    loan_sample,
    loan_split_three_way,
)
from tests.support import (
    collect_column,
    load_arrow_table,
    physical_plan,
    collect_sorted_rows,
)


def make_labelled_df(spark, n_negatives, n_positives):
    return spark.range(n_negatives + n_positives).selectExpr(
        "id", f"if(id < {n_positives}, 7, 0) AS y"
    )


def sizes(split_df):
    return Counter(
        (split_name, label != 0)
        for _, label, split_name in collect_sorted_rows(split_df)
    )


@pytest.mark.parametrize(
    ("negatives", "positives", "test"),
    [
        (8, 3, (2, 1)),
        (12, 3, (2, 1)),
        (9, 1, (2, 0)),
        (0, 6, (0, 2)),
        (1, 0, (1, 0)),
        (0, 0, (0, 0)),
    ],
)
def test_holdout_sizes(spark, negatives, positives, test):
    counts = sizes(
        split_holdout(make_labelled_df(spark, negatives, positives), ["id"], "y")
    )
    assert (counts["test", False], counts["test", True]) == test
    assert counts.total() == negatives + positives


@pytest.mark.parametrize(
    ("negatives", "positives"), [(1, 1), (8, 2), (80, 23), (150_000, 70_001)]
)
def test_three_way_sizes(spark, negatives, positives):
    split_df = split_three_way(
        make_labelled_df(spark, negatives, positives), ["id"], "y"
    )
    group_counts = split_df.groupBy("split_name", "y").count().collect()
    counts = Counter(
        {(split_name, label): n_rows for split_name, label, n_rows in group_counts}
    )
    total = negatives + positives
    n_holdout = -(-3 * total // 10)
    n_holdout_positives = counts["val", 7] + counts["test", 7]
    assert counts["train", 0] + counts["train", 7] == total - n_holdout
    assert counts["test", 0] + counts["test", 7] == ceil(n_holdout / 2)
    assert abs(n_holdout_positives - n_holdout * positives / total) <= 0.5
    assert (
        abs(counts["test", 7] - ceil(n_holdout / 2) * n_holdout_positives / n_holdout)
        <= 0.5
    )


@pytest.mark.parametrize(
    ("negatives", "positives"), [(13, 9), (2, 1), (101, 0), (504, 128)]
)
def test_fold_sizes_differ_by_at_most_one(spark, negatives, positives):
    counts = sizes(
        split_folds(make_labelled_df(spark, negatives, positives), ["id"], "y")
    )
    assert counts.total() == negatives + positives
    for classes in ([False], [True], [False, True]):
        assert (
            np.ptp([sum(counts[fold, c] for c in classes) for fold in range(1, 6)]) <= 1
        )


@pytest.mark.parametrize("split", [split_holdout, split_three_way, split_folds])
def test_splits_depend_only_on_keys_and_seed(spark, split):
    df = make_labelled_df(spark, 400, 100)
    repartitioned_df = df.selectExpr("int(id) AS id", "y").orderBy(df.y).repartition(5)
    assert collect_sorted_rows(
        split(repartitioned_df, ["id"], "y")
    ) == collect_sorted_rows(split(df, ["id"], "y"))
    assert collect_sorted_rows(split(df, ["id"], "y", seed=1)) != collect_sorted_rows(
        split(df, ["id"], "y")
    )


def test_splitting_does_not_shuffle_the_table(spark, tables):
    assert "Exchange" not in physical_plan(loan_split_three_way(spark, tables))


@pytest.mark.parametrize("size", [0, 1, 99, 100, 101, None])
def test_sample_sizes(spark, size):
    assert sample_exact(spark.range(100), ["id"], size).count() == len(
        range(100)[:size]
    )


def test_loan_samples_are_exact_and_unbiased(spark, tables):
    ids = load_arrow_table(tables, "loans_prepared")["id"].to_numpy()
    samples_df = loan_sample(spark, tables)
    sampled_ids = collect_column(samples_df.filter("sample_size = 1000"), "id")
    assert len(set(sampled_ids)) == len(sampled_ids) == 1000
    assert abs(np.mean(sampled_ids < np.median(ids)) - 0.5) < 5 * 0.5 / sqrt(1000)
    assert sorted(
        collect_column(samples_df.filter("sample_size = 100000"), "id")
    ) == sorted(ids)


def test_row_cap_applies_only_to_train_split(spark, tables):
    split_rows = set(collect_sorted_rows(loan_split_three_way(spark, tables)))
    capped_rows = collect_sorted_rows(loan_cap_training_rows(spark, tables))
    assert {row[1:] for row in capped_rows if row[0] == 300_000} == split_rows
    retained_rows = {row[1:] for row in capped_rows if row[0] == 1000}
    assert retained_rows < split_rows
    assert {split_name for _, _, split_name in split_rows - retained_rows} == {"train"}
    assert sum(split_name == "train" for _, _, split_name in retained_rows) == 1000
