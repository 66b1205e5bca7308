"""Jaccard similarity self-join on word shingles, using a MinHash LSH forest.

Every document has a label in each tree (Bawa, Condie and Ganesan, "LSH forest", 2005). A tree is
stored as its sorted leaves, so each node of the prefix trie is a contiguous range. Starting from
the full label, all trees ascend together, one level at a time, until the recall estimated on the
corpus's own similar pairs reaches the target. Documents under the same trie node at that depth are
candidates, and are verified against their full shingle sets.

Texts that only share boilerplate collide in the same trie nodes at any depth. For these, a lossless
prefix filter on their rarest shingles prunes the candidates before any text is compared.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, xxhash64

from arrears.errors import InputError
from arrears.functions.hashing import SEED
from arrears.llm.arrays import to_list_array, counts_to_offsets, to_struct_array
from arrears.llm.frames import (
    broadcast_if_small,
    column,
    look_up,
    apply_text_kernel,
    select_aliased,
    with_struct_fields,
)
from arrears.llm.linking import (
    ROUNDING,
    Similarity,
    Tiling,
    assign_components,
    collapse_duplicates,
    verify_buckets,
)
from arrears.llm.prefix_filter import prune_bucket_entries
from arrears.llm.shingles import (
    BLOCK_BYTES,
    LEVELS,
    jaccard,
    minhash_labels,
    shingle_hashes,
)
from arrears.operators.columns import aggregate
from arrears.operators.parallel import repartition_across_cores
from arrears.sources.scratch import Scratch, stage

_ROW_HASH_COLUMNS = ["handle_key", "handle_text"]
_SKETCH_SCHEMA = "struct<print_high: long, print_low: long, labels: array<long>>"
_LEAVES_SCHEMA = "tree int, label long, node long, weight long, size long, neighbour long, matched long"


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters, including the similarity threshold and target recall."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    trees: int = 40
    seed: int = SEED
    tiling: Tiling = Tiling()

    def miss_chance(self, similarity: float, depth: int) -> float:
        """Return the probability that a pair shares no prefix of length ``depth`` in any tree."""
        return (1 - similarity**depth) ** self.trees

    @property
    def safe_depth(self) -> int:
        """The maximum depth that meets the target recall even if every pair is at the threshold."""
        for depth in range(LEVELS, 0, -1):
            if self.miss_chance(self.threshold, depth) <= 1 - self.recall:
                return depth
        raise InputError(
            f"{self.trees} trees are too few for this threshold and recall"
        )

    def ascend(self, pairs_by_agreement: Mapping[int, int]) -> int:
        """Return the longest prefix length that is expected to meet the target recall.

        ``pairs_by_agreement`` counts sampled pairs by their number of matching MinHash values.
        Each pair's similarity is conservatively set to the lower bound of its estimate.
        """
        n_hashes = self.trees * LEVELS
        margin = 3 * math.sqrt(self.threshold * (1 - self.threshold) / n_hashes)
        histogram = [
            (max(n_matches / n_hashes - margin, self.threshold), n_pairs)
            for n_matches, n_pairs in pairs_by_agreement.items()
            if n_matches / n_hashes + margin >= self.threshold
        ]
        allowed_misses = (1 - self.recall) * sum(n_pairs for _, n_pairs in histogram)
        for depth in range(LEVELS, self.safe_depth, -1):
            expected_misses = sum(
                n_pairs * self.miss_chance(similarity, depth)
                for similarity, n_pairs in histogram
            )
            if expected_misses < allowed_misses:
                return depth
        return self.safe_depth

    def sketch(self, text: str) -> Column:
        """Compute a 128-bit fingerprint of a text's word sequence, and its label in each tree."""
        kernel = partial(_compute_sketches, self.shingle_words, self.trees, self.seed)
        return apply_text_kernel(text, lambda: kernel, _SKETCH_SCHEMA, BLOCK_BYTES)


def jaccard_components(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the integer key, ``n_links``, ``class_id`` and ``kept`` flag for every row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at or above the
    threshold. ``n_links`` counts the other directly linked documents, including exact duplicates.
    ``class_id`` is the smallest key in the connected component, and all rows in the component with
    that key are kept.

    Texts are never truncated. A text shorter than one shingle links only to texts with the same
    words, and null, empty and blank texts link to each other. Rows with null or duplicate keys are
    compared and returned like any other, with null keys sorting last. Other columns are ignored,
    and empty input gives an empty result.
    """
    # Jaccard distance is a metric, so by the triangle inequality two texts within half the
    # threshold distance of a third are linked.
    components = _similarity_join(
        docs, forest, key, text, close=(1 + forest.threshold) / 2 + ROUNDING
    )
    is_kept = F.expr("id <=> root AS kept")
    return components.select(
        col("id").alias(key), "n_links", F.expr("root AS class_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the documents that ``jaccard_components`` marks as kept, with all their columns."""
    # Link counts are not needed here, so skip comparing two texts that both link to a third.
    components = _similarity_join(docs, forest, key, text, close=forest.threshold)
    duplicates = stage(
        components.filter("NOT id <=> root").select(_ROW_HASH_COLUMNS).distinct()
    )
    join_conditions = [
        duplicates[name] == expr for name, expr in _row_hashes(key, text).items()
    ]
    return docs.join(broadcast_if_small(duplicates), join_conditions, "left_anti")


def _row_hashes(key: str, text: str) -> dict[str, Column]:
    """Return two join keys that identify a row by its key and text and are stable across scans."""
    numeric_key = column(key).cast("long")
    hash_exprs = coalesce(numeric_key, lit(0)), xxhash64(column(text), numeric_key)
    return dict(zip(_ROW_HASH_COLUMNS, hash_exprs, strict=True))


def _similarity_join(
    docs: DataFrame, forest: LshForest, key: str, text: str, close: float
) -> DataFrame:
    text_or_empty = coalesce(column(text), lit(""))
    texts = select_aliased(
        docs, id=column(key).cast("long"), text=text_or_empty, **_row_hashes(key, text)
    )
    with_sizes = repartition_across_cores(texts).withColumn(
        "size", octet_length("text").cast("long")
    )
    sketches = stage(with_struct_fields(with_sizes, forest.sketch("text")).drop("text"))
    similarity = Similarity(
        partial(jaccard, width=forest.shingle_words), forest.threshold, close
    )
    with Scratch(docs.sparkSession) as scratch:
        nodes = scratch.stage(
            collapse_duplicates(sketches, ["size", "labels", *_ROW_HASH_COLUMNS])
        )

        def fetch_texts(requested_nodes: DataFrame) -> DataFrame:
            row_hashes = nodes.join(requested_nodes, "node", "left_semi").select(
                "node", *_ROW_HASH_COLUMNS
            )
            matched = texts.join(
                broadcast_if_small(scratch.stage(row_hashes)), _ROW_HASH_COLUMNS
            )
            return matched.selectExpr("node", "text AS payload").dropDuplicates(
                ["node"]
            )

        leaves = scratch.stage(_candidate_leaves(nodes, forest.safe_depth))
        depth = forest.ascend(_neighbour_agreement(leaves, nodes))
        bucket = f"xxhash64(tree, shiftrightunsigned(label, {8 * (LEVELS - depth)})) AS bucket"
        entries = leaves.selectExpr(
            bucket, "node", "weight", "size", "false AS passive"
        )
        prunable_nodes = scratch.stage(
            _low_similarity_bucket_nodes(entries, nodes, forest)
        )
        if not prunable_nodes.isEmpty():
            filter_args = forest.threshold, forest.shingle_words
            entries = prune_bucket_entries(
                scratch,
                entries,
                prunable_nodes,
                fetch_texts(prunable_nodes),
                *filter_args,
            )
        links = verify_buckets(scratch, entries, fetch_texts, similarity, forest.tiling)
        return assign_components(scratch, sketches, nodes, links)


def _compute_sketches(width: int, trees: int, seed: int, texts: pa.Array) -> pa.Array:
    shingles, counts = shingle_hashes(texts, width)
    digests = map(
        xxhash.xxh3_128_digest, np.split(shingles, counts_to_offsets(counts)[1:-1])
    )
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    labels = minhash_labels(shingles, counts, trees, seed).ravel()
    return to_struct_array(
        print_high=high,
        print_low=low,
        labels=to_list_array([trees] * len(texts), labels),
    )


def _candidate_leaves(nodes: DataFrame, depth: int) -> DataFrame:
    """Sort all trees and keep the leaves that may share a prefix of ``depth`` levels."""
    leaves = nodes.selectExpr(
        "posexplode(labels) AS (tree, label)", "node", "weight", "size"
    )
    ordered = leaves.orderBy("tree", "label", "node")
    return ordered.mapInArrow(
        lambda batches: _match_neighbours(batches, depth), _LEAVES_SCHEMA
    )


def _match_neighbours(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Add each leaf's predecessor and their common prefix length, and drop unmatched leaves.

    The first and last rows of a batch are always kept, as they may match in an adjacent batch.
    """
    for batch in batches:
        tree = batch["tree"].to_numpy()
        node = batch["node"].to_numpy()
        label = batch["label"].to_numpy().view(np.uint64)
        label_xor = label[1:] ^ label[:-1]
        common_levels = sum(label_xor >> 8 * level == 0 for level in range(LEVELS))
        prefix_lengths = np.concatenate(
            [[0], np.where(tree[1:] == tree[:-1], common_levels, 0)]
        )
        matches_previous = prefix_lengths >= depth
        is_candidate = matches_previous | np.append(matches_previous[1:], True)
        is_candidate[0] = True
        batch = batch.append_column(
            "neighbour", pa.array(np.roll(node, 1), mask=~matches_previous)
        )
        yield batch.append_column("matched", pa.array(prefix_lengths)).filter(
            is_candidate
        )


def _neighbour_agreement(leaves: DataFrame, nodes: DataFrame) -> dict[int, int]:
    """Pair each node with its shortest-prefix neighbour and count pairs by MinHash matches."""
    weakest_match = F.min(struct("matched", "neighbour"))["neighbour"].alias(
        "neighbour"
    )
    pairs = leaves.filter("neighbour IS NOT NULL").groupBy("node").agg(weakest_match)
    return dict(_with_agreement(pairs, nodes).groupBy("agreed").count().collect())


def _low_similarity_bucket_nodes(
    entries: DataFrame, nodes: DataFrame, forest: LshForest
) -> DataFrame:
    """Return (node, weight, size) for nodes whose large buckets mostly have low similarity.

    Similarity is estimated from two sampled members per bucket. The sample only determines which
    nodes are worth filtering and does not affect the resulting links.
    """
    samplers = {"node": "min_by", "neighbour": "max_by"}
    sample_aggs = {
        name: f"{func}(node, xxhash64(bucket, node))" for name, func in samplers.items()
    }
    buckets = aggregate(entries, ["bucket"], {**sample_aggs, "members": "count(*)"})
    pairs = _with_agreement(
        buckets.filter(f"members > {forest.tiling.nodes // 4}"), nodes
    )
    is_dissimilar = col("agreed") < forest.threshold * forest.trees * LEVELS
    flagged = look_up(
        entries,
        pairs.select("bucket", is_dissimilar.alias("loose")),
        ["bucket"],
        "node",
    )
    ratio_agg = {"share": "avg(int(loose))"}
    node_stats = aggregate(
        flagged.filter("loose IS NOT NULL"), ["node", "weight", "size"], ratio_agg
    )
    return node_stats.filter("share > 0.5").drop("share")


def _with_agreement(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``agreed``, the number of MinHash values that match between a node and its neighbour."""
    with_labels = pairs.join(nodes.select("node", "labels"), "node").join(
        nodes.selectExpr("node AS neighbour", "labels AS others"), "neighbour"
    )
    byte_matches = " + ".join(
        f"int(shiftright(a ^ b, {8 * level}) & 255 = 0)" for level in range(LEVELS)
    )
    total_matches = f"aggregate(zip_with(labels, others, (a, b) -> {byte_matches}), 0, (sum, n) -> sum + n)"
    return with_labels.withColumn("agreed", F.expr(total_matches))
