from dataclasses import replace

import numpy as np
import pytest

from arrears.errors import InputError
from arrears.explain.shapley import explain, explain_with_background, interaction_values
from arrears.models.forest import Forest
from arrears.models.tree_arrays import INPUTS, TOTALS, swapped_scores
from arrears.models.tree_pieces import partition_trees
from arrears.sources import files
from arrears.sources.scratch import get_shared_folder
from arrears.sources.tables import create_local_df
from tests.brute_force import NODE_SCHEMA, ReferenceForest, random_nodes
from tests.support import assert_results_equal, physical_plan

FEATURES = ["a", "b", "c", "d", "e"]
NODES_PER_PARTITION = 12


def make_stump(tree_id):
    root = tree_id, 0, 1, 2, "a", 0.0, 4.0, 4.0
    return [
        root,
        (tree_id, 1, -1, -1, "", 0.0, 3.0, 1.0),
        (tree_id, 2, -1, -1, "", 0.0, 1.0, 3.0),
    ]


def make_chain_tree(tree_id, depth):
    """Build an unbalanced tree that splits off one leaf per level, alternating sides."""
    nodes = [(tree_id, 2 * depth, -1, -1, "", 0.0, 1.0, 0.0)]
    for level in range(depth):
        leaf = 2 * level + 1
        remaining_depth = float(depth - level)
        split = (
            (leaf, leaf + 1, "a", level - 40.0)
            if level % 2
            else (leaf + 1, leaf, "b", remaining_depth)
        )
        nodes.append((tree_id, 2 * level, *split, 1.0, remaining_depth))
        nodes.append((tree_id, leaf, -1, -1, "", 0.0, 0.0, 1.0))
    return nodes


NODES = [
    *make_stump(-5),
    *random_nodes(FEATURES, trees=2, depth=6),
    *make_stump(50),
    *make_chain_tree(60, depth=40),
]
FEATURE_ROWS = (
    np.random.default_rng(0).integers(-3, 4, (40, len(FEATURES))).astype(float).tolist()
)


@pytest.fixture(scope="module")
def whole(spark):
    return Forest(create_local_df(spark, NODES, NODE_SCHEMA), FEATURES)


@pytest.fixture(scope="module")
def in_pieces(spark, whole):
    initial_entries = files.list_names(spark, get_shared_folder(spark))
    forest = replace(whole, shard_nodes=NODES_PER_PARTITION).prepared()
    assert (
        len(files.list_names(spark, get_shared_folder(spark)))
        == len(initial_entries) + 1
    )
    return forest


@pytest.fixture(scope="module")
def rows(spark):
    schema = ", ".join(["id bigint", *(f"{name} double" for name in FEATURES)])
    return create_local_df(
        spark, [(key, *values) for key, values in enumerate(FEATURE_ROWS)], schema
    )


def test_partitions_are_bounded_valid_trees_that_score_each_leaf_once(whole):
    partitions_pdf = partition_trees(
        whole.nodes.selectExpr("*", "1D AS score"), NODES_PER_PARTITION
    ).toPandas()
    for (tree_id, _), partition in partitions_pdf.groupby(["tree_id", "piece"]):
        split_nodes = partition[partition.left_no != -1]
        assert sorted(partition.node_no) == sorted(
            [0, *split_nodes.left_no, *split_nodes.right_no]
        )
        assert 0 < partition.score.sum() <= NODES_PER_PARTITION
        assert len(partition) <= NODES_PER_PARTITION + 4 * (40 if tree_id == 60 else 6)
    scored_nodes = partitions_pdf[partitions_pdf.score == 1].drop(
        columns=["score", "piece"]
    )
    assert sorted(scored_nodes.itertuples(index=False, name=None)) == sorted(
        map(tuple, NODES)
    )


def test_partitioned_scores_match_reference_forest(in_pieces, rows):
    reference_forest = ReferenceForest(NODES)
    vectors_df = in_pieces.vectors(rows, ["id"])
    scores_df = in_pieces.score_vectors(vectors_df, ["id"])
    assert "Exchange" not in physical_plan(scores_df)
    for key, score in scores_df.collect():
        assert score == pytest.approx(
            reference_forest.worth(dict(zip(FEATURES, FEATURE_ROWS[key]))), abs=1e-12
        )


@pytest.mark.parametrize(
    "explained",
    [
        lambda forest, df: explain(forest, df, ["id"]).values(),
        lambda forest, df: explain_with_background(
            forest, df, ["id"], df.where("id < 5")
        ).values(),
        lambda forest, df: interaction_values(forest, df, ["id"]),
    ],
    ids=["by training weights", "against a background", "interactions"],
)
def test_partitioned_explanations_match_unpartitioned(
    whole, in_pieces, rows, explained
):
    assert_results_equal(explained(in_pieces, rows), explained(whole, rows))


def test_partitioned_swapped_scores_match_unpartitioned(spark, whole, in_pieces):
    pairs = [
        [row + swap_row] for row, swap_row in zip(FEATURE_ROWS, reversed(FEATURE_ROWS))
    ]
    vectors_df = create_local_df(spark, pairs, f"{INPUTS} array<double>")
    actual, expected = (
        forest.mean_over_trees(vectors_df, swapped_scores, len(FEATURES) + 1)
        .select(TOTALS)
        .collect()
        for forest in (in_pieces, whole)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_rejects_tree_with_cycle(spark):
    cycle_nodes = [(1, 3, 4, 5, "a", 0.0, 1.0, 1.0), (1, 4, 3, 6, "a", 0.0, 1.0, 1.0)]
    leaves = [(1, node_no, -1, -1, "", 0.0, 1.0, 1.0) for node_no in (5, 6)]
    nodes_df = create_local_df(
        spark, [*make_stump(1), *cycle_nodes, *leaves], NODE_SCHEMA
    )
    with pytest.raises(InputError, match="tree 1 form a circle"):
        Forest(nodes_df, FEATURES, shard_nodes=4).prepared()
