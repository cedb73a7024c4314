"""Tests for HTML main content extraction. All pages built here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from grantlake.llm import queries
from grantlake.llm.html_extraction import (
    ContentModel,
    find_max_score_region,
    extract_marked_text,
)
from tests.llm.corpus import generate_text
from tests.support import physical_plan, rows

PAGE_SCHEMA = "page_id bigint, html string, label string"
FIRST = generate_text(1, 40)
SECOND = generate_text(2, 30)
NOISE = generate_text(3, 35)
LINKS_HTML = "".join(
    f'<li><a href="/{i}">{generate_text(i, 2)}</a></li>' for i in range(8)
)
ARTICLE_HTML = f"<h1 id=social-life>The headline</h1><p>{FIRST}<p>{SECOND}</p>"

LAYOUTS = [
    f"<header><nav>{LINKS_HTML}</nav></header><main>{ARTICLE_HTML}</main><aside><p>{NOISE}</aside>",
    f"<div><p>{NOISE}</p></div><article>{ARTICLE_HTML}</article><div><p>{NOISE}</p></div>",
    f"<div id=cookieBar>{NOISE}</div><div>{ARTICLE_HTML}</div><ol class='comment-list'><li><p>{NOISE * 9}",
    f"<div><ul>{LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div></div><div><ul>{LINKS_HTML}</ul>© us</div>",
    f"<main><div><p>{NOISE}</div><article>{ARTICLE_HTML}</article><article><p>{NOISE}</article></main>",
    f"<div>{ARTICLE_HTML}</div><div><ul>{LINKS_HTML}</ul><article><a href=/next>Read on</a></article></div>",
    f"<table><tr><td><ul>{LINKS_HTML}</ul></td><td>{ARTICLE_HTML}</td></tr></table>",
    f"<body class='has-sidebar'><form><div class='with-sidebar'>{ARTICLE_HTML}</div></form>",
    f"<article>{ARTICLE_HTML}<section id=comments><article><p>{NOISE}</article></section></article>",
    f"<article><h1>The headline</h1><p>{FIRST}</p><div class='ad-slot'><p>{NOISE}</div>"
    f"<form><label>Mail<input></label></form><p hidden>{NOISE}<p>{SECOND}</p></article>",
]


@pytest.fixture(scope="module")
def model(table):
    return ContentModel.fit(table("pages"), extract_marked_text("html"))


def extract_reference_article(page):
    inner_html = page.partition("<article>")[2].partition("</article>")[0]
    parts = (
        re.sub("<[^>]*>", "", part) for part in re.split("</?(?:p|h1)>", inner_html)
    )
    return "\n\n".join(
        filter(None, (" ".join(html.unescape(part).split()) for part in parts))
    )


@settings(deadline=None)
@given(st.lists(st.integers(-5, 5)))
def test_max_score_region_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[find_max_score_region(scores)]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


def test_query_extracts_articles_without_shuffle(spark, data_dir, table):
    texts = queries.page_texts(spark, data_dir)
    assert "Exchange" not in physical_plan(texts)
    assert rows(texts) == [
        (
            page_id,
            url,
            extract_reference_article(page),
            len(extract_reference_article(page)),
        )
        for page_id, url, page in rows(table("pages"))
    ]


def test_fitted_model_extracts_article_without_semantic_markup(model, table):
    pages = [page for (page,) in rows(table("pages"), "html")]
    plain_pages = (
        re.sub(r"(?<=[</])(article|nav|footer|div [^>]*)>", "div>", page)
        for page in pages
    )
    actual = [set(model.main_text(page).split("\n\n")) for page in plain_pages]
    expected = [set(extract_reference_article(page).split("\n\n")) for page in pages]
    matched_chars, extracted_chars, expected_chars = (
        sum(len(block) for blocks in block_sets for block in blocks)
        for block_sets in (map(set.intersection, actual, expected), actual, expected)
    )
    assert (
        matched_chars / expected_chars > 0.99 and matched_chars / extracted_chars > 0.95
    )


@pytest.mark.parametrize("page", LAYOUTS, ids=range(len(LAYOUTS)))
def test_removes_boilerplate_across_layouts(model, page):
    for extractor in (model, ContentModel()):
        assert extractor.main_text(page) == f"The headline\n\n{FIRST}\n\n{SECOND}"


@pytest.mark.parametrize(
    "layout",
    [
        "<article><h1>{}</h1><p>{}</p></article><article><p>{}</p><p>{}</p></article>",
        "<article><h1>{}</h1><p>{}</p></article><div><p>{}</p><p>{}</p></div>",
        "<div><p>{}</p><p>{}</p><p>{}</p></div><article><p>{}</p></article>",
    ],
)
def test_extracts_full_article_spanning_two_elements(model, layout):
    blocks = ["The headline", SECOND, generate_text(4, 90), generate_text(5, 110)]
    page = f"<div><ul>{LINKS_HTML}</ul></div>{layout.format(*blocks)}<footer>{NOISE}</footer>"
    for extractor in (model, ContentModel()):
        assert extractor.main_text(page) == "\n\n".join(blocks)


def test_decodes_entities_and_normalizes_whitespace(model):
    page = (
        "<title>no</title><article><!-- <p>no --><script>a='</p>'</script><style>p{}</style>"
        "<p title='a>b'> un<b>bro</b>ken &amp;lt;\n\t&#233;&nbsp;1 < 2<br>next</p><ul><li>x<li>y"
    )
    assert model.main_text(page) == "unbroken &lt; é 1 < 2 next\n\nx\n\ny"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/='\"&#9 ", "<p", "<a", "</a>", "<!--", "nav", "<script"])
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = ContentModel().main_text("".join(fragments))
    assert text == text.strip()


def test_fit_learns_weights_from_labels(frame):
    page = f"<p>{FIRST}</p><blockquote>{SECOND}</blockquote>"
    pages = frame(PAGE_SCHEMA, *((page_id, page, FIRST) for page_id in range(50)))
    assert ContentModel().main_text(page) == f"{FIRST}\n\n{SECOND}"
    assert ContentModel.fit(pages, col("label")).main_text(page) == FIRST


def test_handles_edge_case_pages_and_empty_input(frame):
    long_text = generate_text("long", 200_000)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "<p>a"),
        (3, "<p>a"),
        (4, "<div>" * 20_000 + long_text),
        (None, "b"),
    ]
    pages = frame(
        PAGE_SCHEMA,
        *((*row, "clash") for row in edge_cases),
        (5, f"&#{'9' * 5000};", None),
    )
    extracted = ContentModel.fit(pages, extract_marked_text("html")).extract("html")
    expected = [
        (1, ""),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (4, long_text),
        (5, "�"),
        (None, "b"),
    ]
    assert rows(pages, "page_id", extracted) == expected
    assert ContentModel.fit(frame(PAGE_SCHEMA), col("label")) == ContentModel()
