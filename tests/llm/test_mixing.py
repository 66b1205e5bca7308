from collections import Counter
from itertools import cycle, islice

import pytest
from pyspark.sql.functions import lit, xxhash64

from arrears.errors import InputError
from arrears.llm.jobs import source_mix
from arrears.llm.mixing import mix_sources
from arrears.sources.tables import create_local_df
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)
from tests.support import load_arrow_table

SCHEMA = "doc_id bigint, text string, source string"


def count_words(text):
    return len((text or "").encode().split())


def expected_token_budgets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    weights = dict(
        zip(sorted(sizes, key=lambda s: (s is None, s or "")), cycle([5, 2, 1]))
    )
    targets, remaining = {}, 1.5 * sizes.total()
    while True:
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        if not (
            over_cap := [
                source for source in shares if shares[source] > 2 * sizes[source]
            ]
        ):
            return targets | shares
        targets[over_cap[0]] = 2 * sizes[over_cap[0]]
        remaining -= targets[over_cap[0]]
        del weights[over_cap[0]]


def assert_exact_budgets(allocations, rows):
    targets = expected_token_budgets(rows)
    sampled_words = Counter()
    for (key, text, source), (actual_key, size, _, target, n_sampled) in zip(
        rows, allocations, strict=True
    ):
        assert (actual_key, size, target) == (
            key,
            count_words(text),
            pytest.approx(targets[source]),
        )
        assert 0 <= n_sampled <= 2 * size
        sampled_words[source] += n_sampled
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_mixture_meets_budgets_and_documents_match_allocations(
    spark, small_pieces, nothing_broadcast
):
    sources = ["hot"] * 200 + ["Z"] * 9 + ["é"] * 30 + [""] * 20 + [None] * 40
    rows = [
        (n, random_text(n % 40, n).replace("e ", "e \n"), source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (900, None, "hot"),
        (901, None, "silent"),
        (902, random_text(20_000, 1), "hot"),
    ]
    mixture, reversed_mixture = (
        mix_sources(
            with_conflicting_columns(create_local_df(spark, input_rows, SCHEMA)),
            (5, 2, 1),
            1.5,
            2,
        )
        for input_rows in (rows, rows[::-1])
    )
    allocations = sorted_tuples(mixture.accounts())
    assert_exact_budgets(allocations, rows)

    mixed_docs = reversed_mixture.documents()
    texts = {row[0]: row[1] for row in rows}
    sampled_words = Counter()
    assert mixed_docs.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    for row in mixed_docs.collect():
        assert (texts[row.doc_id] or "").startswith(row.text or "")
        sampled_words[row.doc_id] += count_words(row.text)
    assert sampled_words == Counter(
        {allocation[0]: allocation[-1] for allocation in allocations}
    )


def test_budget_cutoff_matches_sequential_scan_of_shuffled_documents(
    spark, small_pieces
):
    rows = [
        (key, random_text(1 + key % 17, key), "abc"[key % 7 % 3]) for key in range(150)
    ]
    docs = create_local_df(spark, rows, SCHEMA)
    shuffled = docs.orderBy(xxhash64(lit("mixture 42"), "doc_id")).collect()
    expected = Counter()
    for source, target in expected_token_budgets(rows).items():
        word_doc_ids = (
            key
            for key, text, doc_source in shuffled
            if doc_source == source
            for _ in text.split()
        )
        expected.update(islice(cycle(word_doc_ids), int(target + 0.5)))
    allocations = mix_sources(docs, (5, 2, 1), 1.5, 2).accounts().collect()
    assert Counter({row.doc_id: row.taken for row in allocations}) == expected


def test_supports_named_weights_and_duplicate_keys(spark):
    rows = [
        (None, "a b c d", None),
        (None, "a b c d", None),
        (1, "e f", "x"),
        (2, "g h", "other"),
    ]
    mixture = mix_sources(
        create_local_df(spark, rows, SCHEMA), {None: 2, "x": 1}, total_share=1.5
    )
    assert Counter(row.text for row in mixture.documents().collect()) == {
        "a b c d": 2,
        "a b": 2,
        "e f": 3,
    }


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(create_local_df(spark, [], SCHEMA), [1]).accounts().isEmpty()
    with pytest.raises(InputError, match="needs weights"):
        mix_sources(create_local_df(spark, [], SCHEMA), [-1])


def test_job_meets_every_source_budget(spark, tiny_tables):
    docs = load_arrow_table(tiny_tables, "documents").sort_by("doc_id").to_pydict()
    rows = list(zip(docs["doc_id"], docs["text"], docs["source"]))
    assert_exact_budgets(sorted_tuples(source_mix(spark, tiny_tables)), rows)
