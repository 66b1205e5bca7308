import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arrears.llm.html_blocks import BOILERPLATE_WORDS
from arrears.llm.html_extraction import (
    PRIOR_WEIGHTS,
    fit_block_classifier,
    extract_main_text,
)
from arrears.llm.jobs import page_texts
from arrears.llm.min_cut import solve_min_cut
from arrears.sources.tables import create_local_df, read_table
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import load_arrow_table

# All test pages are synthetic.
ONE, TWO, OTHER = (f"{random_text(40, seed)}." for seed in range(3))
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}<p>Yes.<p>{TWO}"
ARTICLE_TEXT = f"Title\n\n{ONE}\n\nYes.\n\n{TWO}"
FRAGMENTS = "< > <! <![ <!-- </ <p> </p> <a> </a> <td> <h1> &# x . <br>".split()
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{ARTICLE_HTML}
        <div class="ad-slot">{OTHER}</div></article><aside><p>{OTHER}</aside></main>
        <form><label>Mail</label><button>Send</button></form><footer>{OTHER}</footer>""",
    "classes": f"""<div class="page has-sidebar"><div id="cookieNotice">{OTHER}</div>
        <div class="post-body">{ARTICLE_HTML}</div><div class="sidebar"><p>{OTHER}</div></div>""",
    "long comments": f"""<article>{ARTICLE_HTML}</article><section id="comments"><h2>Comments</h2>
        {f'<article><div class="content"><p>{OTHER}</div></article>' * 9}</section>""",
    "no marks": f"""<div><ul>{LINKS}</ul></div><div><div>{ARTICLE_HTML}</div></div>
        <div><div><b>Ann</b><p>{OTHER}</div><div><b>Bo</b><p>{OTHER}</div></div><div>© Us</div>""",
    "flat": f"<div>{OTHER}</div><ul>{LINKS}</ul>{ARTICLE_HTML}<div><div>{OTHER}</div><div>© Us</div>",
    "loose title": f"<h1>Title</h1><div><p>{ONE}<p>Yes.<p>{TWO}</div><div>Write to us.</div>",
    "in parts": f"""<div id="main-with-sidebar"><div><div class="story"><h1>Title</h1><p>{ONE}</div>
        <div class="promo">{OTHER}</div><div class="story"><p>Yes.<p>{TWO}</div></div>
        <div><div><p>{OTHER}</div></div></div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td>All rights reserved</table>",
    "wrapping form": f"<form><ul>{LINKS}</ul><div>{ARTICLE_HTML}</div></form>",
    "article header": f"""<article><header><h1>Title</h1><p>By Ann</header>
        <p>{ONE}<p>Yes.<p>{TWO}<ul>{LINKS}</ul><footer>Filed under: news</footer></article>""",
    "state in a class": f'<article class="post comments-open">{ARTICLE_HTML}</article>',
    "topic in a class": f'<main><article class="post topic-social">{ARTICLE_HTML}</article></main>',
    "topics in ids": f"""<article><h1>Title</h1><section id="side-effects"><p>{ONE}<p>Yes.</section>
        <div id="binary-search"><p>{TWO}</div></article>""",
    "lead in the header": f"""<article><header><h1>Title</h1><p>{ONE}</header>
        <p>Yes.<p>{TWO}</article>""",
    "compound names": f"""<article><h1>Title</h1><p>{ONE}<p>Yes.<div class="advertising">{OTHER}
        </div><p>{TWO}<ol class="commentlist">{f"<li><p>{OTHER}" * 3}</ol></article>""",
    "endless comments": f"""<div>{ARTICLE_HTML}</div>
        <div id="comments"><h2>Comments</h2>{f"<p>{OTHER}" * 200}</div>""",
    "line breaks": f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1>{ONE}<br><br>Yes.<br> <br>{TWO}",
}


@pytest.fixture(scope="module")
def classifier(spark, tiny_tables):
    return fit_block_classifier(read_table(spark, tiny_tables, "pages"))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_returns_lowest_cost_labelling(terminal_weights, edges):
    def cost(labels):
        unary_cost = sum(
            abs(t) for t, label in zip(terminal_weights, labels) if label != (t > 0)
        )
        return unary_cost + sum(c for a, b, c in edges if labels[a] != labels[b]), sum(
            labels
        )

    assert cost(solve_min_cut(terminal_weights, edges)) == min(
        map(cost, product([False, True], repeat=7))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(classifier, layout):
    assert classifier.weights != PRIOR_WEIGHTS
    page = f"<html><head><title>Tab</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert (
        extract_main_text(page)
        == extract_main_text(page, classifier.weights)
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("wrapper", ['div class="content-sidebar-wrap"', "form"])
@pytest.mark.parametrize("holder", ["article", "div"])
def test_extracts_article_with_h2_title_inside_boilerplate_wrapper(
    classifier, wrapper, holder
):
    content = f"<{holder}>{ARTICLE_HTML.replace('h1', 'h2')}</{holder}><aside><p>{OTHER}</aside>"
    page = f"<body><header><h1>Site</h1></header><{wrapper}>{content}</body>"
    assert (
        extract_main_text(page)
        == extract_main_text(page, classifier.weights)
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "holder", ['article class="{}"', 'div class="post {}-x"', 'div id="{}"']
)
def test_extracts_article_despite_boilerplate_word_in_class_or_id(classifier, holder):
    for word in BOILERPLATE_WORDS:
        content = f"<{holder.format(word)}>{ARTICLE_HTML}</{holder.split()[0]}>"
        page = (
            f"<body><nav><ul>{LINKS}</ul></nav>{content}<footer>{OTHER}</footer></body>"
        )
        assert (
            extract_main_text(page)
            == extract_main_text(page, classifier.weights)
            == ARTICLE_TEXT
        ), word


def test_drops_boilerplate_when_article_is_short_or_missing(classifier):
    template = f'<div class="cookie-notice">{OTHER}</div>{{}}<footer>{OTHER}</footer>'
    for content, expected in (
        ("", ""),
        ("<article><h1>Hi</h1><p>Yes.</article>", "Hi\n\nYes."),
    ):
        page = template.format(content)
        assert (
            extract_main_text(page)
            == extract_main_text(page, classifier.weights)
            == expected
        )


def test_link_block_classification_depends_on_context():
    link = '<p><a href="/more">the full report</a>'
    assert extract_main_text(f"<div><p>{ONE}{link}<p>{TWO}</div>") == f"{ONE}\n\n{TWO}"
    assert "the full report" in extract_main_text(
        f"<article><p>{ONE}{link}<p>{TWO}</article>"
    )
    assert (
        extract_main_text(f"<article><p>{ONE}</p><div>{link * 4}</div></article>")
        == ONE
    )


def test_strips_markup_and_hidden_text():
    page = """<article><p>  A&amp;B &lt;i&gt; &#233;&eacute;\n in<b>line</b><br>next<!-- <p>no -->
        <script>let t = "</p>no";</script><style>p {}</style><span hidden>no</span><![odd]>
        <i style="display: none">no</i> end.<p><b>Open<p>on</b> and on.<p>Cut<a href="/x"""
    assert (
        extract_main_text(page)
        == "A&B <i> éé inline next end.\n\nOpen\n\non and on.\n\nCut"
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_markup_never_raises(fragments):
    assert isinstance(extract_main_text("".join(fragments)), str)


def test_handles_null_empty_long_and_deeply_nested_pages(spark):
    long_page = f"<article>{f'<p>{ONE}' * 3000}"
    nested_page = f"{'<div>' * 5000}😀 {ONE}"
    rows = [
        (1, None),
        (2, ""),
        (None, "<nav>Menu</nav>"),
        (3, long_page),
        (4, nested_page),
        (4, nested_page),
    ]
    pages = with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, html string")
    )
    actual = (
        fit_block_classifier(pages)
        .extract(pages.withColumn("text", pages.page_id))
        .collect()
    )
    expected = ["", "", "", "\n\n".join([ONE] * 3000), f"😀 {ONE}", f"😀 {ONE}"]
    assert sorted((row.text, row.n_chars) for row in actual) == [
        (t, len(t)) for t in expected
    ]
    unfitted = fit_block_classifier(pages.limit(0))
    assert (
        unfitted.weights == PRIOR_WEIGHTS and unfitted.extract(pages.limit(0)).isEmpty()
    )


def test_job_extracts_article_from_every_page(spark, tables):
    def extract_article_text(page):
        blocks = re.split(
            "<p>|</p>|</h1>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in load_arrow_table(tables, "pages").to_pylist()
    }
    assert {
        row.page_id: row.text for row in page_texts(spark, tables).collect()
    } == expected
