from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from arrears.errors import InputError
from arrears.llm.jobs import spelling_variants
from arrears.llm.spelling import (
    MAX_UNHASHED_LETTERS,
    VariantConfig,
    group_spellings,
    word_occurrences,
)
from arrears.llm.sql import SPELLING_VARIANTS_SQL
from arrears.sources.tables import create_local_df
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import assert_results_equal, run_duckdb_query


def are_near(first, second):
    if first == second or abs(len(first) - len(second)) > 1:
        return False
    prefix_length = len(commonprefix([first, second]))
    first = first[prefix_length:]
    second = second[prefix_length:]
    return first[1:] in (second, second[1:]) or first == second[1:]


def brute_force_groups(counts, config):
    freq = {
        word: count
        for word, count in counts.items()
        if word is not None
        and len(word) >= config.min_length
        and count >= config.min_count
    }
    neighbours = {
        word: [other for other in freq if are_near(word, other)] for word in freq
    }
    top_neighbour = {
        word: min(neighbours[word], key=lambda w: (-freq[w], w))
        for word in freq
        if neighbours[word]
    }
    parent = {
        w: other
        for w, other in top_neighbour.items()
        if freq[other] >= config.form_ratio * freq[w]
    }

    def find_root(word):
        return find_root(parent[word]) if word in parent else word

    return {
        w: (
            parent.get(w),
            find_root(w),
            freq[w],
            len(neighbours[w]),
            freq.get(parent.get(w)),
        )
        for w in freq
    }


def run_spelling_grouping(spark, counts, config=VariantConfig()):
    """Run ``group_spellings`` on synthetic words with the given counts and return results by word."""
    words = create_local_df(spark, counts.items(), "word string, n int")
    occurrences = with_conflicting_columns(
        words.selectExpr("*", "explode(sequence(1, n)) AS rank")
    )
    rows = group_spellings(occurrences, config).collect()
    assert len(rows) == len({row.word for row in rows})
    return {row.word: tuple(row)[1:] for row in rows}


def test_dense_neighbourhoods_match_brute_force(spark, small_pieces, nothing_broadcast):
    rng = np.random.default_rng(0)
    words = {
        word[:size]
        for word in random_text(200, 0, "abé😀$").split()
        for size in range(7)
    }
    counts = {word: int(2 ** rng.integers(0, 7)) for word in sorted(words)}
    config = VariantConfig(min_length=0, min_count=2)
    assert run_spelling_grouping(spark, counts, config) == brute_force_groups(
        counts, config
    )


def test_grouping_handles_ties_repeated_letters_and_variant_chains(spark):
    counts = {
        "hello": 6,
        "hallo": 6,
        "helllo": 3,
        "hullo": 3,
        "hellos": 4,
        "hell": 99,
        "jello": 2,
    }
    chain_counts = {"x" * size: 3 << size - 5 for size in range(5, 12)}
    actual = run_spelling_grouping(spark, {**counts, **chain_counts, None: 9, "": 9})
    assert actual == brute_force_groups(counts | chain_counts, VariantConfig())
    assert actual["hullo"] == ("hallo", "hallo", 3, 2, 6)
    assert actual["helllo"] == ("hello", "hello", 3, 1, 6)
    assert actual["hellos"] == (None, "hellos", 4, 1, None)
    assert actual["xxxxx"] == ("xxxxxx", "x" * 11, 3, 1, 6)


def test_finds_neighbours_at_and_above_unhashed_length_limit(spark):
    counts = {}
    for size in (
        MAX_UNHASHED_LETTERS,
        MAX_UNHASHED_LETTERS + 1,
        MAX_UNHASHED_LETTERS + 2,
        30_000,
    ):
        word = "".join(random_text(size, size, "abé").split())[:size]
        counts[word] = 9
        for i in (0, size // 2, size - 1):
            counts |= {
                f"{word[:i]}{replacement}{word[i + 1 :]}": 3
                for replacement in ("", "z")
            }
    assert run_spelling_grouping(spark, counts) == brute_force_groups(
        counts, VariantConfig()
    )


def test_word_occurrences_handles_edge_case_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?"),
        (None, "ÉTÉ'S a×b œuf"),
        (4, "Go"),
        (4, "Go"),
    ]
    rows.append((5, "word " * 200_000))
    docs = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )
    word_counts = (
        word_occurrences(docs.selectExpr("*", "1 AS word"))
        .groupBy("doc_id", "word")
        .count()
    )
    expected = Counter({(None, word): 1 for word in ("ÉtÉ", "s", "a×b", "uf")})
    expected += {(4, "go"): 2, (5, "word"): 200_000}
    assert {
        (doc_id, word): count for doc_id, word, count in word_counts.collect()
    } == expected


def test_grouping_handles_empty_input_and_rejects_invalid_form_ratio(spark):
    docs = create_local_df(spark, [], "doc_id bigint, text string")
    assert group_spellings(word_occurrences(docs)).isEmpty()
    with pytest.raises(InputError, match="more frequent"):
        group_spellings(word_occurrences(docs), VariantConfig(form_ratio=1))


def test_job_matches_reference_sql(spark, tables):
    assert_results_equal(
        spelling_variants(spark, tables),
        run_duckdb_query(tables, SPELLING_VARIANTS_SQL),
    )
