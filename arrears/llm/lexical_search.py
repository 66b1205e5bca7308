"""BM25 search that scores all documents for each query item using blocked dense matrix products.

Scores are integers, so they are reproducible on any cluster. Items are broadcast in blocks of
bounded size. For each block, one scan reduces the documents to counts of that block's terms, and
corpus statistics and scores are computed from this small table. Only the top hits are shuffled.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    xxhash64,
)

from arrears.errors import InputError
from arrears.llm.arrays import (
    to_bytes_and_offsets,
    to_list_array,
    counts_to_offsets,
    to_struct_array,
)
from arrears.llm.frames import (
    column,
    apply_text_kernel,
    select_aliased,
    with_struct_fields,
)
from arrears.llm.impact_tiles import TileConfig, top_k_documents
from arrears.operators.columns import union_all
from arrears.operators.parallel import repartition_across_cores
from arrears.operators.running import with_running_totals
from arrears.sources.scratch import Scratch, stage
from arrears.sources.tables import create_local_df

_BLOCK_BYTES = 2 << 20
# Overhead of each (item, term) entry in a block, excluding the term's own bytes.
_ENTRY_BYTES = 24
# Number of intermediate groups that merge an item's per-task top hits before the final merge.
_MERGE_GROUPS = 64
# Lookup table that lowercases term bytes and maps ASCII delimiters to 0.
_TERM_BYTES = np.frombuffer(
    bytes(
        byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
    ).lower(),
    np.uint8,
)
_COUNTS_SCHEMA = "struct<n: long, terms: array<int>, counts: array<int>>"
_HITS_SCHEMA = "number long, doc long, score long"


@dataclass(frozen=True)
class RankingConfig:
    """Number of results per item, and the BM25 parameters k1 (in tenths) and b (in hundredths).

    N is the number of documents with at least one term, L their total length in terms, and n the
    length of one document. A term with document frequency df has weight
    floor(1000 ln((2N + 2) / (2df + 1))). With term frequency tf, its impact in a document is
    10^9 tf div (1000 tf + k1 m), where m = 100 - b + (b n N div L). The score is the sum of
    weight times impact over the item's distinct terms.
    """

    top: int = 50
    k1_tenths: int = 20
    b_hundredths: int = 50


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    ranking: RankingConfig = RankingConfig(),
    tile_config: TileConfig = TileConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
    item_key_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return each item's top documents: item key, 1-based ``rank``, integer doc key and ``score``.

    Terms are maximal runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Texts are not truncated. Only positive scores are returned, with ties broken by ascending
    document key, nulls last. A null or empty text has no terms: such a document is excluded from
    results and corpus statistics, and such an item produces no rows.

    Documents are not deduplicated. Items are deduplicated by key and terms; the remaining items
    are ranked separately, even if their keys are equal or null. Other columns are ignored. The
    result is empty if either input is empty.
    """
    if ranking.top < 1 or ranking.k1_tenths < 0 or not 0 <= ranking.b_hundredths <= 100:
        raise InputError(
            "a ranking needs top >= 1, k1 >= 0 and b from 0 to 100 hundredths"
        )
    spark = docs.sparkSession
    texts = repartition_across_cores(
        select_aliased(docs, doc=column(key_col).cast("long"), text=text_col)
    )
    item_blocks = stage(
        _assign_item_blocks(
            select_aliased(items, id=item_key_col, text=item_text_col),
            tile_config.block_bytes,
        )
    )
    block_ids = [row.block for row in item_blocks.select("block").distinct().collect()]
    block_hits = [
        _search_block(
            texts, item_blocks.filter(f"block = {block_id}"), ranking, tile_config
        )
        for block_id in block_ids
    ]
    hits = union_all(block_hits or [create_local_df(spark, [], _HITS_SCHEMA)])
    salted = hits.withColumn("group", pmod(F.hash("doc", "score"), lit(_MERGE_GROUPS)))
    ranked = _best(
        _best(salted, ["number", "group"], ranking.top), ["number"], ranking.top
    )
    return ranked.join(item_blocks.select("number", "id"), "number").select(
        col("id").alias(item_key_col), "rank", col("doc").alias(key_col), "score"
    )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into UTF-8 terms; return the terms in order and the count per text."""
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    data = _TERM_BYTES.take(data)
    in_term = data > 0
    starts, ends = np.flatnonzero(np.diff(in_term, prepend=False)).reshape(-1, 2).T
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(ends - starts)),
        pa.py_buffer(data[in_term]),
    ]
    terms = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return terms, np.diff(np.searchsorted(starts, offsets))


def _assign_item_blocks(items: DataFrame, block_bytes: int) -> DataFrame:
    """Return (id, terms, number, block) for each distinct item with at least one term."""
    # Use strings because Spark deduplicates binary arrays by comparing all pairs.
    terms = apply_text_kernel(
        "text", lambda: _term_lists, "array<string>", _BLOCK_BYTES
    )
    deduped = select_aliased(
        items, id="id", terms=sort_array(array_distinct(terms))
    ).distinct()
    size_expr = f"aggregate(terms, 0L, (sum, term) -> sum + octet_length(term) + {_ENTRY_BYTES})"
    sized = deduped.filter("size(terms) > 0").selectExpr(
        "*", f"{size_expr} AS bytes", "1 AS items"
    )
    cumulative = with_running_totals(
        sized, [], [xxhash64("id", "terms")], ["bytes", "items"]
    )
    block_expr = f"(bytes_so_far - bytes) DIV {block_bytes} AS block"
    return cumulative.selectExpr("id", "terms", "items_so_far AS number", block_expr)


def _search_block(
    texts: DataFrame, block: DataFrame, ranking: RankingConfig, tile_config: TileConfig
) -> DataFrame:
    """Return the per-task top documents for each item in a block."""
    spark = texts.sparkSession
    items = block.select("number", "terms").toArrow().sort_by("number")
    term_lists = items["terms"].combine_chunks()
    encoded = term_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary_bc = spark.sparkContext.broadcast(encoded.dictionary)
    counts = apply_text_kernel(
        "text",
        lambda: partial(_count_terms, vocabulary_bc.value),
        _COUNTS_SCHEMA,
        _BLOCK_BYTES,
    )
    with Scratch(spark) as scratch:
        term_counts = scratch.stage(
            with_struct_fields(texts, counts).drop("text").filter("n > 0")
        )
        vocabulary_bc.unpersist()
        n_docs, n_terms = term_counts.agg(count("*"), F.sum("n")).first()
        term_ids = encoded.indices.to_numpy()
        item_numbers = items["number"].take(term_lists.value_parent_indices())
        weights = _term_weights(term_counts, n_docs, len(encoded.dictionary))[term_ids]
        if not weights.any():
            return create_local_df(spark, [], _HITS_SCHEMA)
        entries_bc = spark.sparkContext.broadcast(
            np.array([item_numbers, term_ids, weights])[:, weights > 0]
        )
        candidates = term_counts.filter("size(terms) > 0").select(
            "doc",
            "terms",
            "counts",
            _length_norm(ranking, n_docs, n_terms).alias("damping"),
        )
        hits = stage(
            candidates.mapInArrow(
                lambda batches: top_k_documents(
                    batches, entries_bc.value, ranking.top, tile_config
                ),
                _HITS_SCHEMA,
            )
        )
        entries_bc.unpersist()
        return hits


def _term_weights(term_counts: DataFrame, n_docs: int, vocab_size: int) -> np.ndarray:
    """Return the IDF weight of each term in a block, or 0 if no document contains it."""
    doc_freqs = (
        term_counts.select(explode("terms").alias("term")).groupBy("term").count()
    )
    idf_expr = f"floor(1000 * ln({2 * n_docs + 2}D / (2 * count + 1))) AS weight"
    idf = doc_freqs.selectExpr("term", idf_expr).toArrow()
    weights = np.zeros(vocab_size, np.int64)
    weights[idf["term"].to_numpy()] = idf["weight"].to_numpy()
    return weights


def _length_norm(ranking: RankingConfig, n_docs: int, n_terms: int) -> Column:
    """Return the BM25 length norm k1 * m. Decimals avoid 64-bit overflow on large inputs."""
    b = ranking.b_hundredths
    relative_length = f"CAST(n AS decimal(10)) * {b * n_docs}BD DIV {n_terms}BD"
    return expr(f"{ranking.k1_tenths} * ({100 - b} + {relative_length})")


def _best(hits: DataFrame, group_cols: list[str], top_k: int) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(
        desc("score"), asc_nulls_last("doc")
    )
    return hits.withColumn("rank", row_number().over(window)).filter(f"rank <= {top_k}")


def _term_lists(texts: pa.Array) -> pa.Array:
    terms, counts = split_terms(texts)
    return to_list_array(counts, terms.cast(pa.string()))


def _count_terms(vocabulary: pa.Array, texts: pa.Array) -> pa.Array:
    """Return each text's total term count, its in-vocabulary term ids and their frequencies."""
    terms, doc_lengths = split_terms(texts)
    vocab_idx = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    flat_idx = (
        np.repeat(np.arange(len(texts)) * len(vocabulary), doc_lengths) + vocab_idx
    )
    flat_idx, counts = np.unique(flat_idx[vocab_idx >= 0], return_counts=True)
    doc_idx, term_ids = np.divmod(flat_idx, len(vocabulary))
    sizes = np.bincount(doc_idx, minlength=len(texts))
    terms, counts = (
        to_list_array(sizes, values.astype(np.int32)) for values in (term_ids, counts)
    )
    return to_struct_array(n=doc_lengths, terms=terms, counts=counts)
