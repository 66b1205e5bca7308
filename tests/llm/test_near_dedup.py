import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arrears.errors import InputError
from arrears.llm import linking, prefix_filter
from arrears.llm.components import component_roots, local_roots
from arrears.llm.jobs import near_duplicates
from arrears.llm.linking import Tiling
from arrears.llm.near_dedup import LshForest, drop_near_duplicates, jaccard_components
from arrears.llm.shingles import jaccard, minhash_labels, shingle_hashes
from arrears.sources.scratch import Scratch
from arrears.sources.tables import create_local_df
from tests.llm.support import (
    brute_force_components,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)
from tests.support import load_arrow_table

SCHEMA = "doc_id bigint, text string"


def shingle_set(text, width=5):
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}


def jaccard_similarity(a, b):
    n_common = len(a & b)
    return n_common / (len(a) + len(b) - n_common)


def expected_components(rows):
    shingle_sets = [
        (doc_id, set(map(hash, shingle_set(text)))) for doc_id, text in rows
    ]
    return brute_force_components(
        shingle_sets, lambda a, b: jaccard_similarity(a, b) >= 0.8
    )


def apply_random_edits(text, n_edits, seed):
    words = text.split()
    for i in np.random.default_rng(seed).integers(len(words), size=n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@settings(deadline=None)
@given(st.lists(st.text("aAé \n\xa0", max_size=40), min_size=1, max_size=6))
def test_jaccard_matches_shingle_set_similarity(texts):
    shingle_sets = [shingle_set(text, 2) for text in texts]
    assert jaccard(pa.array(texts), 2).tolist() == [
        [jaccard_similarity(a, b) for b in shingle_sets] for a in shingle_sets
    ]


def test_minhash_prefix_collision_rate_matches_theory():
    texts = [random_text(104, seed).split() for seed in range(300)]
    left_labels, right_labels = (
        minhash_labels(
            *shingle_hashes(pa.array([" ".join(t[window]) for t in texts]), 5), 40, 0
        )
        for window in (slice(0, 94), slice(10, 104))
    )
    for depth in (2, 6, 8):
        matched = (left_labels ^ right_labels).view(np.uint64) >> 8 * (8 - depth) == 0
        assert matched.mean() == pytest.approx(0.8**depth, abs=0.02)


def test_ascend_reduces_prefix_depth_only_as_needed():
    forest, n_hashes = LshForest(), 320
    assert forest.ascend({n_hashes: 1000, n_hashes // 2: 10**6}) == 8
    assert forest.ascend({n_hashes: 1000, n_hashes * 4 // 5: 50}) == 7
    assert (
        forest.ascend({n_hashes * 4 // 5: 50})
        == forest.ascend({})
        == forest.safe_depth
        == 6
    )
    with pytest.raises(InputError, match="too few"):
        LshForest(threshold=0.1).ascend({})


def test_components_match_brute_force_on_skewed_data(
    spark, small_pieces, nothing_broadcast
):
    base_text = random_text(150, 0)
    long_text = random_text(60_000, 1)
    chain_words = random_text(400, 2).split()
    texts = [
        apply_random_edits(base_text, 1 + seed % 3, seed) for seed in range(70)
    ] + [base_text] * 20
    texts += [" ".join(chain_words[i : i + 94]) for i in range(0, 300, 10)]
    texts += [f"{base_text} {random_text(40, seed)}" for seed in range(10, 30)]
    texts += [
        long_text,
        apply_random_edits(long_text, 500, 0),
        f"{long_text} {random_text(20_000, 3)}",
        base_text.upper(),
    ]
    texts += [None, "", " \n", "too short", "Too  short", "too short too"]
    rows = list(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))
    rows += [
        rows[0],
        (None, base_text),
        (None, random_text(50, 7)),
        (0, random_text(99, 8)),
        (999, random_text(100, 8)),
    ]
    docs = with_conflicting_columns(create_local_df(spark, rows, SCHEMA))
    components = jaccard_components(docs, LshForest(tiling=Tiling(nodes=16)))
    assert sorted_tuples(components) == expected_components(rows)


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    compare_blocks = linking._compare_blocks
    n_compared = []

    def spy_compare_blocks(blocks, *args):
        n_compared.append(blocks.filter("block < core_start").count())
        return compare_blocks(blocks, *args)

    monkeypatch.setattr(linking, "_compare_blocks", spy_compare_blocks)
    docs = create_local_df(
        spark, [(n, f"{random_text(200, 0)} copy{n}") for n in range(300)], SCHEMA
    )
    forest = LshForest(tiling=Tiling(nodes=16))
    assert sorted_tuples(jaccard_components(docs, forest)) == [
        (n, 299, 0, n == 0) for n in range(300)
    ]
    deduplicated = drop_near_duplicates(
        docs.toDF("doc.id", "text"), forest, key="doc.id"
    )
    assert [row["doc.id"] for row in deduplicated.collect()] == [0]
    assert n_compared == [0, 0]


def make_templated_texts(n_docs):
    """Build rows whose texts share only a template (Jaccard 0.68), plus a near duplicate of every tenth."""
    texts = [
        f"{random_text(174, 0)} {random_text(40, seed)}"
        for seed in range(1, n_docs + 1)
    ]
    return list(enumerate(texts + [f"{text} again" for text in texts[::10]]))


def test_texts_that_only_share_a_template_are_not_compared(spark, monkeypatch):
    per_group, row_counts = linking.per_group, []

    def spy_per_group(tiles, *args):
        row_counts.append(tiles.count())
        return per_group(tiles, *args)

    monkeypatch.setattr(linking, "per_group", spy_per_group)
    rows = make_templated_texts(600)
    assert sorted_tuples(
        jaccard_components(create_local_df(spark, rows, SCHEMA))
    ) == expected_components(rows)
    assert row_counts == [2 * 60]


def test_template_lookup_is_limited_to_texts_with_few_unique_shingles(
    spark, monkeypatch
):
    look_up = prefix_filter.look_up
    lookup_nodes = set()

    def spy_look_up(df, *args):
        lookup_nodes.update(node for (node,) in df.select("node").distinct().collect())
        return look_up(df, *args)

    monkeypatch.setattr(prefix_filter, "look_up", spy_look_up)
    # With 170 template shingles, 43 unique shingles exceed 1/5 of a text's total.
    rows = [(n, f"{random_text(174, 0)} {random_text(n, n)}") for n in range(40, 50)]
    texts = create_local_df(spark, rows, "node bigint, payload string")
    with Scratch(spark) as scratch:
        prefixes = prefix_filter._shared_prefixes(scratch, texts, 0.8, 5).collect()
    assert lookup_nodes == {row.node for row in prefixes} == {40, 41, 42}


def test_pruning_adds_no_buckets_when_hot_buckets_are_retained(spark):
    # With 170 template shingles, 22 unique shingles exceed 1/9 of a text's total.
    rows = [(n, f"{random_text(174, 0)} {random_text(n, n)}") for n in range(15, 30)]
    texts = create_local_df(spark, rows, "node bigint, payload string")
    nodes = spark.range(15, 31).selectExpr("id AS node", "1L AS weight", "1L AS size")
    entries = nodes.selectExpr(
        "explode(array(1L, 2L, 3L)) AS bucket", "*", "false AS passive"
    )
    entries = entries.filter("node < 30 OR bucket < 3")
    hot_bucket_nodes = nodes.filter("node < 30")
    with Scratch(spark) as scratch:
        pruned = prefix_filter.prune_bucket_entries(
            scratch, entries, hot_bucket_nodes, texts, 0.8, 5
        )
        actual = sorted_tuples(pruned.select(entries.columns))
    assert actual == sorted_tuples(
        entries.withColumn("passive", entries.node.between(22, 29))
    )


def test_hot_bucket_with_hub_nodes_preserves_all_edges(spark):
    rows = [
        (n, f"{random_text(174, 0)} {random_text(10 + n % 25, 100 + n)}")
        for n in range(150)
    ]
    components = jaccard_components(
        create_local_df(spark, rows, SCHEMA), LshForest(tiling=Tiling(nodes=64))
    )
    assert sorted_tuples(components) == expected_components(rows)


def test_prefix_filter_on_hot_bucket_preserves_all_edges(spark):
    # Unique suffixes of 0 to 59 words: texts with short suffixes match each other and some longer texts.
    rows = make_templated_texts(60) + [
        (100 + n, f"{random_text(174, 0)} {random_text(n, 100 + n)}") for n in range(60)
    ]
    components = jaccard_components(
        create_local_df(spark, rows, SCHEMA), LshForest(tiling=Tiling(nodes=64))
    )
    assert sorted_tuples(components) == expected_components(rows)


def test_empty_input_has_no_components(spark):
    assert jaccard_components(create_local_df(spark, [], SCHEMA)).isEmpty()


def test_connected_components_of_path_and_star_graphs(spark):
    rng = np.random.default_rng(0)
    path = rng.permutation(40)
    src = np.concatenate([path[1:], np.full(30, 99), [45]])
    dst = np.concatenate([path[:-1], np.arange(50, 80), [44]])
    expected = (
        dict.fromkeys(range(1, 40), 0)
        | dict.fromkeys([*range(51, 80), 99], 50)
        | {45: 44}
    )
    assert local_roots(100, src, dst).tolist() == [
        expected.get(n, n) for n in range(100)
    ]
    edges = zip(np.maximum(src, dst).tolist(), np.minimum(src, dst).tolist())
    with Scratch(spark) as scratch:
        roots = component_roots(
            scratch, create_local_df(spark, edges, "node bigint, root bigint")
        )
        assert dict(roots.collect()) == expected


def test_job_matches_brute_force(spark, tiny_tables):
    docs = load_arrow_table(tiny_tables, "documents").to_pydict()
    expected = expected_components(zip(docs["doc_id"], docs["text"]))
    assert sorted_tuples(near_duplicates(spark, tiny_tables)) == expected
