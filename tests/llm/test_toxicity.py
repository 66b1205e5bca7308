import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arrears.errors import InputError
from arrears.llm.folding import folded_words, skeleton
from arrears.llm.jobs import toxicity_scores
from arrears.llm.lexicon_training import LexiconTrainingConfig, fit_lexicon
from arrears.llm.toxicity import Lexicon, Matcher
from arrears.sources.tables import create_local_df
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import load_arrow_table, pairwise_auc, run_duckdb_query, write_parts

# The insults and their obfuscated spellings are synthetic test data.
LEXICON = Lexicon.of(
    {"fool": 1.0, "dolt*": 0.5, "utter fool": 2.0}, ["april fool", "fool proof"]
)
SCHEMA = "doc_id bigint, text string, toxic int"


def score_texts(spark, lexicon, texts):
    docs = with_conflicting_columns(
        create_local_df(spark, enumerate(texts), "n int, text string")
    )
    return sorted(lexicon.score(docs).drop("text").collect())


@pytest.mark.parametrize(
    "disguise",
    [
        "FOOL!",
        "f00l",
        "f0o1",
        "fооl",
        "ｆｏｏｌ",
        "föól",
        "fo\u200bol",
        "𝐟𝐨𝐨𝐥",
        "fool$$$",
    ],
)
def test_obfuscated_spellings_normalize_to_same_word(disguise):
    assert folded_words(f"a {disguise}") == folded_words("A fool")


def test_leading_and_inner_symbols_normalize_to_letters_by_default():
    assert folded_words("me$$ @lly w!g$$ so!") == folded_words("me ally wig so")
    assert folded_words("me$$y") == folded_words("messy")


@pytest.mark.parametrize(
    ("text", "n_hits"),
    [
        ("you fool!Go away", 1),
        ("what a me$$", 1),
        ("me$$!Go d!m!fool|", 3),
        ("so!! dim !!! one", 1),
        ("$oo! !! d!m!", 2),
        ("april! fool! fool", 1),
        ("!!! messy", 0),
    ],
)
def test_symbols_match_as_letters_or_punctuation_without_double_counting(text, n_hits):
    terms = dict.fromkeys(["fool", "mess", "dim", "soo dim", "ill"], 1.0)
    lexicon = Lexicon.of(terms, ["april fool"])
    matcher = Matcher({**lexicon.patterns, **dict.fromkeys(lexicon.exceptions, -1.0)})
    assert matcher.weigh(skeleton(text))[1] == n_hits


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from("fool f00l foolish dolt dolts utter april proof so".split())
    )
)
def test_density_matches_brute_force(words):
    normalized_words = folded_words(" ".join(words))
    total_weight = 0

    def find_match_end(pattern, start):
        return (
            start + len(pattern.split())
            if f" {' '.join(normalized_words[start:])} ".startswith(pattern)
            else 0
        )

    for start in range(len(normalized_words)):
        exception_end = max(
            find_match_end(phrase, i)
            for phrase in LEXICON.exceptions
            for i in range(start + 1)
        )
        total_weight += max(
            w * (find_match_end(pattern, start) > exception_end)
            for pattern, w in LEXICON.patterns.items()
        )
    matcher = Matcher({**LEXICON.patterns, **dict.fromkeys(LEXICON.exceptions, -1.0)})
    density, _ = matcher.weigh(skeleton("! ".join(words)))
    assert density == pytest.approx(100 * total_weight / (len(words) + 100))


def test_matching_respects_word_boundaries_stems_and_exceptions(spark):
    expected_hits = {
        "You f00l, you FOOL.": 2,
        "foolish tomfool": 0,
        "d0ltish dolts": 2,
        "An April  fool is fool-proof": 0,
        "april fool, fool": 1,
        f"{random_text(200_000, 0, 'xyz')} fool": 1,
        "": 0,
        None: 0,
    }
    assert [row.n_hits for row in score_texts(spark, LEXICON, expected_hits)] == list(
        expected_hits.values()
    )


def test_scores_increase_with_weight_and_decrease_with_length(spark):
    texts = [None, f"fool {random_text(899, 0, 'xyz')}", "dolt", "fool", "utter fool"]
    rows = score_texts(spark, LEXICON, texts)
    assert [row.density for row in rows] == pytest.approx(
        [0, 0.1, 50 / 101, 100 / 101, 300 / 102]
    )
    scores = [row.score for row in rows]
    assert 0 < scores[0] and scores == sorted(set(scores)) and scores[-1] < 1


def test_fit_lexicon_learns_stems_and_exceptions_and_ignores_duplicates(spark):
    filler = [random_text(40, seed, "bcdhkmnpqvwxy") for seed in range(260)]
    labelled = [(f"{text} grot{text[:3]} fuzz {text[:20]}", 1) for text in filler[:30]]
    labelled += [(f"{text} peach fuzz", 0) for text in filler[30:34]]
    labelled += [(text, 0) for text in filler[34:]] + [labelled[0]] * 20
    labelled += [(None, 1), ("unlabelled", None), ("", 0)]
    rows = [
        *((doc_id, *row) for doc_id, row in enumerate(labelled)),
        (0, *labelled[0]),
        (None, "x", 1),
    ]
    docs = with_conflicting_columns(create_local_df(spark, rows, SCHEMA))
    texts = ["gr0tesque fuzz", "peach fuzz", filler[0]]
    unseen_row, exception_row, duplicate_row = score_texts(
        spark, fit_lexicon(docs, docs), texts
    )
    assert (unseen_row.n_hits, exception_row.n_hits, duplicate_row.n_hits) == (2, 0, 0)
    assert unseen_row.score > 0.7 > duplicate_row.score
    with pytest.raises(InputError, match="raise max_entries"):
        fit_lexicon(docs, docs, training=LexiconTrainingConfig(max_entries=1))


def test_fit_lexicon_handles_empty_input(spark):
    empty_df = create_local_df(spark, [], SCHEMA)
    lexicon = fit_lexicon(empty_df, empty_df)
    assert lexicon.score(empty_df).isEmpty()
    assert score_texts(spark, lexicon, ["fool"])[0].score < 0.1


def test_job_detects_toxic_documents_without_label_leakage(spark, tables, tmp_path):
    scored = toxicity_scores(spark, tables).orderBy("doc_id").toPandas()
    assert (
        len(scored) == len(load_arrow_table(tables, "documents"))
        and scored.score.between(0, 1).all()
    )
    held_out = scored[scored.held_out].merge(
        load_arrow_table(tables, "labels").to_pandas()
    )
    assert pairwise_auc(held_out.toxic, held_out.score) > 0.9
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.8
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.02

    flipped_label_expr = (
        f"if(doc_id IN {held_out.doc_id.tolist()}, 1 - toxic, toxic) AS toxic"
    )
    write_parts(
        run_duckdb_query(
            tables, f"SELECT * REPLACE ({flipped_label_expr}) FROM labels"
        ),
        tmp_path,
        "labels",
    )
    write_parts(load_arrow_table(tables, "documents"), tmp_path, "documents")
    assert (
        toxicity_scores(spark, str(tmp_path))
        .orderBy("doc_id")
        .toPandas()
        .equals(scored)
    )
