"""Lossless prefix filtering of candidates that overlap but mostly fall below the threshold.

Shingles are globally ordered by ascending document frequency. If two sets have Jaccard similarity
of at least t, their first common shingle lies within the first 1 - t of both, and within the first
(1 - t) / (1 + t) of the smaller (Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008). These are the long and short prefixes. Shingles unique to a text sort first, so
shared boilerplate alone does not make two texts candidates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from arrears.functions.sql import literal, over
from arrears.llm.arrays import to_list_array, counts_to_offsets
from arrears.llm.frames import look_up, apply_text_kernel
from arrears.llm.linking import ROUNDING
from arrears.llm.shingles import BLOCK_BYTES, shingle_hashes
from arrears.operators.columns import aggregate, union_all
from arrears.operators.parallel import repartition_across_cores
from arrears.sources.scratch import Scratch


def prune_bucket_entries(
    scratch: Scratch,
    entries: DataFrame,
    prunable_nodes: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
) -> DataFrame:
    """Prune bucket ``entries`` without losing any links.

    ``prunable_nodes`` holds (node, weight, size), and ``texts`` holds their ``payload``. Buckets
    containing only these nodes are replaced by rare-shingle buckets. A node whose short prefix has
    only unique shingles cannot be the smaller of two linked prunable nodes, and is marked passive.

    A node is *exempt* if most of its buckets must be retained because they contain non-prunable
    nodes. Shingle buckets would only add candidates for it, so it keeps all its existing buckets
    and gets no new ones.
    """
    mixed_ratios = aggregate(
        _with_mixed_flag(entries, prunable_nodes),
        ["node"],
        {"share": "count(mixed) / count(*)"},
    )
    exempt_nodes = scratch.stage(mixed_ratios.filter("share > 0.5").select("node"))
    prefixes = scratch.stage(
        _shared_prefixes(scratch, texts, threshold, shingle_words, exempt_nodes)
    )
    short_prefixes = prefixes.filter("leading")
    active_buckets = short_prefixes.selectExpr("bucket", "true AS opened").distinct()
    shingle_entries = look_up(prefixes, active_buckets, ["bucket"], "node").filter(
        "opened"
    )
    mixed_entries = _with_mixed_flag(
        entries, prunable_nodes.join(exempt_nodes, "node", "left_anti")
    ).filter("mixed")
    parts = (
        mixed_entries,
        entries.join(exempt_nodes, "node", "left_semi"),
        shingle_entries,
    )
    active_nodes = short_prefixes.select("node", "leading").distinct()
    flagged = prunable_nodes.join(active_nodes, "node", "left").withColumn(
        "passive", isnull("leading")
    )
    pruned_entries = union_all(part.select("bucket", "node") for part in parts).join(
        flagged, "node"
    )
    other_entries = entries.join(prunable_nodes, "node", "left_anti")
    return scratch.stage(other_entries.unionByName(pruned_entries.drop("leading")))


def _with_mixed_flag(entries: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return entries for ``nodes``; ``mixed`` is true if the bucket has other nodes, else null."""
    node_entries, other_entries = (
        entries.join(nodes, "node", how) for how in ("left_semi", "left_anti")
    )
    mixed_flags = other_entries.selectExpr("bucket", "true AS mixed").distinct()
    return look_up(node_entries, mixed_flags, ["bucket"], "node")


def _shared_prefixes(
    scratch: Scratch,
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
    exempt_nodes: DataFrame | None = None,
) -> DataFrame:
    """Return (node, bucket, leading) for each long-prefix shingle that also occurs in another text.

    ``leading`` marks shingles in the short prefix. A node in ``exempt_nodes`` gets only a single
    row with a null bucket, and only if any of its shingles would be ``leading``.
    """
    kernel = partial(_distinct_shingles, shingle_words)
    shingles = apply_text_kernel(
        "payload", lambda: kernel, "array<long>", BLOCK_BYTES
    ).alias("shingles")
    shingle_sets = scratch.stage(
        repartition_across_cores(scratch.stage(texts)).select("node", shingles)
    )
    long_fraction = 1 - threshold + ROUNDING
    short_fraction = (1 - threshold) / (1 + threshold) + ROUNDING
    explode_exprs = "node", "size(shingles) AS n", "explode(shingles) AS bucket"
    aggs = {"holders": "count(*)", "node": "min(node)", "n": "min(n)"}
    doc_freqs = scratch.stage(
        aggregate(shingle_sets.selectExpr(*explode_exprs), ["bucket"], aggs)
    )
    # If unique shingles fill a text's long prefix, skip the lookup of its boilerplate shingles.
    unique_counts = aggregate(
        doc_freqs.filter("holders = 1"), ["node", "n"], {"own": "count(*)"}
    )
    isolated_nodes = unique_counts.filter(f"own / n > {literal(long_fraction)}").select(
        "node"
    )
    exempt_nodes = isolated_nodes.limit(0) if exempt_nodes is None else exempt_nodes
    active_exempt = exempt_nodes.join(
        unique_counts.filter(f"own / n > {literal(short_fraction)}"),
        "node",
        "left_anti",
    )
    exploded = shingle_sets.join(
        isolated_nodes.union(exempt_nodes), "node", "left_anti"
    ).selectExpr(*explode_exprs)
    shared_shingles = doc_freqs.filter("holders > 1").select("bucket", "holders")
    reverse_rank = f"row_number() {over(['node'], 'holders DESC, bucket')}"
    return (
        look_up(exploded, shared_shingles, ["bucket"], "node")
        .filter("holders IS NOT NULL")
        .selectExpr("node", "bucket", f"(n - {reverse_rank}) / n AS before")
        .filter(f"before <= {literal(long_fraction)}")
        .selectExpr("node", "bucket", f"before <= {literal(short_fraction)} AS leading")
        .union(active_exempt.selectExpr("node", "bigint(NULL)", "true"))
    )


def _distinct_shingles(width: int, texts: pa.Array) -> pa.Array:
    shingles, counts = shingle_hashes(texts, width)
    shingle_sets = list(
        map(
            np.unique,
            np.split(shingles.view(np.int64), counts_to_offsets(counts)[1:-1]),
        )
    )
    return to_list_array(list(map(len, shingle_sets)), np.concatenate(shingle_sets))
