import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arrears.errors import InputError
from arrears.llm.impact_tiles import (
    MAX_EXACT_DOUBLE_INT,
    IMPACT_SCALE,
    TileConfig,
    top_k_documents,
)
from arrears.llm.jobs import benchmark_matches
from arrears.llm.lexical_search import RankingConfig, rank_documents, split_terms
from arrears.llm.sql import BENCHMARK_MATCHES_SQL
from arrears.sources.tables import create_local_df
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import assert_results_equal, run_duckdb_query

# All test texts are synthetic.
TERM_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL_TILES = TileConfig(block_bytes=1500, items=3, terms=4, docs=16)


def extract_terms(text):
    return [term.encode().lower() for term in TERM_PATTERN.findall(text or "")]


def brute_force_search(docs, items, ranking):
    term_counts = [
        (key, Counter(extract_terms(text))) for key, text in docs if extract_terms(text)
    ]
    n_docs = len(term_counts)
    n_terms = sum(counts.total() for _, counts in term_counts)
    doc_freq = Counter(term for _, counts in term_counts for term in counts)

    def bm25_score(terms, counts):
        b = ranking.b_hundredths
        length_norm = 100 - b + b * counts.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (
                10**9
                * counts[term]
                // (1000 * counts[term] + ranking.k1_tenths * length_norm)
            )
            for term in terms & counts.keys()
        )

    rows = []
    for item_id, terms in {
        (item_id, frozenset(extract_terms(text))) for item_id, text in items
    }:
        hits = [
            (key, score)
            for key, counts in term_counts
            if (score := bm25_score(terms, counts))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        rows += [
            (item_id, rank, *hit)
            for rank, hit in enumerate(hits[: ranking.top], start=1)
        ]
    return Counter(rows)


def run_search(spark, docs, items, ranking=RankingConfig(), tiles=TileConfig()):
    input_dfs = (
        with_conflicting_columns(
            create_local_df(spark, rows, f"{key} bigint, text string")
        )
        for rows, key in ((docs, "doc_id"), (items, "item_id"))
    )
    return Counter(map(tuple, rank_documents(*input_dfs, ranking, tiles).collect()))


@settings(deadline=None)
@given(st.lists(st.text("aZ9 _\x00\x7f\x80Éß😀 "), min_size=1))
def test_split_terms_matches_reference_regex(texts):
    terms, counts = split_terms(pa.array(texts))
    assert terms.to_pylist() == [term for text in texts for term in extract_terms(text)]
    assert counts.tolist() == [len(extract_terms(text)) for text in texts]


@pytest.mark.parametrize(
    ("ranking", "tiles"),
    [(RankingConfig(), TileConfig()), (RankingConfig(7, 12, 75), SMALL_TILES)],
)
def test_rankings_match_brute_force_under_any_tiling(
    spark, small_pieces, ranking, tiles
):
    texts = [random_text(3 + seed % 40, seed, "ab") for seed in range(150)]
    keys = np.random.default_rng(0).permutation(400).tolist()
    # A third of the rows are duplicates, so the top-k cutoff falls in a tie that spans all tiles.
    docs = list(zip(keys, texts + [texts[1]] * 80))
    items = [
        (1, texts[1]),
        *((seed, random_text(8, seed, "ab").upper()) for seed in range(900, 912)),
    ]
    assert run_search(spark, docs, items, ranking, tiles) == brute_force_search(
        docs, items, ranking
    )


def test_handles_null_duplicate_long_and_non_ascii_rows(spark):
    long_text = f"{random_text(200_000, 0)} needle"
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (None, "Needle"),
        (2**63 - 1, "needle"),
    ]
    docs += [(5, "hay"), (5, "hay"), (5, "hay, ÉTÉ"), (-6, "été")]
    items = [
        (1, "needle needle"),
        (2, None),
        (3, ""),
        (4, "absent"),
        (None, "hay"),
        (5, long_text),
    ]
    items += [(6, "été"), (6, "été"), (6, "ÉtÉ")]
    actual = run_search(spark, docs, items)
    assert actual == brute_force_search(docs, items, RankingConfig())
    assert [key for _, _, key, _ in sorted(r for r in actual if r[0] == 1)] == [
        2**63 - 1,
        None,
        4,
    ]


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, "a")], [(1, "b")])]
)
def test_empty_or_unmatched_input_returns_no_results(spark, docs, items):
    assert not run_search(spark, docs, items)


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    assert not run_search(spark, [(key, "same") for key in range(600)], [(1, "same")])


def test_scores_stay_exact_beyond_double_precision():
    weights = np.random.default_rng(0).integers(10**9, 2 * 10**9, 64)
    assert 1 < TileConfig().exact_terms(weights.max()) < len(weights)
    entries = np.array([np.zeros(64, int), np.arange(64), weights])
    doc = {"doc": [1], "terms": [list(range(64))], "counts": [[3] * 64], "damping": [1]}
    (actual,) = top_k_documents([pa.record_batch(doc)], entries, 1, TileConfig())
    expected = sum(weights.tolist()) * (3000 * IMPACT_SCALE // 3001)
    assert actual["score"].to_pylist() == [expected] and expected > MAX_EXACT_DOUBLE_INT


def test_rejects_invalid_ranking_config(spark):
    with pytest.raises(InputError, match="top >= 1"):
        run_search(spark, [], [], RankingConfig(top=0))


def test_job_matches_reference_sql(spark, tables):
    assert_results_equal(
        benchmark_matches(spark, tables),
        run_duckdb_query(tables, BENCHMARK_MATCHES_SQL),
    )
