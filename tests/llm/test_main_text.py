"""Tests for main text extraction on synthetic HTML and the pages dataset."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plotworth.llm import queries
from plotworth.llm.main_text import find_max_subarray, extract_main_text, fit_weights
from plotworth.llm.markup import tokenize_page
from tests.llm.support import random_text
from tests.support.rows import assert_rows_match, make_df

ONE = random_text(1, 40)
TWO = random_text(2, 30)
NOISE = random_text(3, 90)
NAV_LINKS_HTML = "<ul>" + "<li><a href='/x'>some link</a></li>" * 6 + "</ul>"
PAGE_TEMPLATE = f"<html><head><title>Site</title><script>let p = '</p><p>';</script></head><body><nav>{NAV_LINKS_HTML}</nav>%s"

CASES = {
    PAGE_TEMPLATE
    % f"<article><h1>Title</h1><p>{ONE}<p>{TWO}<p>End.</article><footer>{NOISE}": f"Title {ONE} {TWO} End.",
    PAGE_TEMPLATE
    % f"<article><p>{ONE}</p><div class='ad-slot'>{NAV_LINKS_HTML}{NOISE}</div><p>End.</p></article>": f"{ONE} End.",
    PAGE_TEMPLATE
    % f"<main><article><p>{TWO}</article><section id=comments><article><p>{NOISE}</article></section>": TWO,
    PAGE_TEMPLATE
    % f"<div>{NAV_LINKS_HTML}</div><div><p>{ONE}</p><p>{TWO}</p></div><div>{NAV_LINKS_HTML}<div>Imprint</div>": f"{ONE} {TWO}",
    PAGE_TEMPLATE
    % f"<div class='has-sidebar'><div class=post><p>{TWO}</div><div class=sidebar><p>{NOISE}</div>": TWO,
    f"<form><div class=menu>{NAV_LINKS_HTML}</div><main><p>{TWO}</p></main></form>": TWO,
    f"<article><p>{TWO}<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li><a href=x>e</a></ul></article>": (
        f"{TWO} a b c d e"
    ),
    "<article><P title='a > b'>un<b>bro</b>ken &amp;\n\t&lt;p&gt; caf&eacute;&#33;<br>1 < 2<!-- <p>no -->": (
        "unbroken & <p> café! 1 < 2"
    ),
    f"<article><p hidden>{NOISE}</p><svg/><p>{TWO}</p><style>p {{}}</style><script>never closed": TWO,
    f"<div><div><p>{ONE}<p>{NOISE}</div></div><div>{NAV_LINKS_HTML}<article><p>A teaser</article></div>": f"{ONE} {NOISE}",
    f"<div>Site name</div><nav>{NAV_LINKS_HTML}<article><p>{TWO}</article>": TWO,
    f"<article><p>{TWO}<pre>x = 1 <span class=comment># why</span></pre></article>": f"{TWO} x = 1 # why",
    "just text": "just text",
    f"<nav>{NAV_LINKS_HTML}</nav>": "",
    "": "",
    None: "",
    "<article>" + f"<p>{ONE}</p>" * 3000: " ".join([ONE] * 3000),
}


def extract_texts(spark, pages, weights):
    pages_df = make_df(spark, "html string, text int", [(page, 0) for page in pages])
    return [row.text for row in extract_main_text(pages_df, weights).collect()]


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_find_max_subarray_matches_brute_force(scores):
    total, region = find_max_subarray(scores)
    bounds = range(len(scores) + 1)
    assert (
        total
        == sum(scores[region])
        == max(sum(scores[start:end]) for start in bounds for end in bounds)
    )


@given(
    st.lists(
        st.sampled_from(
            "< > </ <p <li> <!-- <a </a> <nav> <script> = \" ' x &# 9 ; /".split()
        ),
        max_size=25,
    )
)
def test_tokenize_page_handles_malformed_html(fragments):
    assert all(
        token.n_words == len(token.text.split())
        for token in tokenize_page("".join(fragments))
    )


@pytest.mark.parametrize("trained", [False, True])
def test_extracts_main_text_across_layouts(spark, data_dir, trained):
    pages_df = queries.read_table(spark, data_dir, "pages")
    weights = fit_weights(pages_df if trained else pages_df.limit(0))
    assert bool(weights) == trained
    assert extract_texts(spark, CASES, weights) == list(CASES.values())
    assert extract_texts(spark, [], weights) == []


def test_fit_weights_learns_non_semantic_markup_from_labels(spark):
    def make_page(seed):
        return f"<div class=k1x><p>{random_text(seed, 30)}</p></div><div class=zq><p>{random_text(-seed - 0.5, 60)}</p></div>"

    training_df = make_df(
        spark,
        "html string, known string",
        [(make_page(seed), random_text(seed, 30)) for seed in range(100)],
    )
    assert extract_texts(spark, [make_page(500)], {}) != [random_text(500, 30)]
    assert extract_texts(
        spark, [make_page(500)], fit_weights(training_df, F.col("known"))
    ) == [random_text(500, 30)]


def test_page_texts_query_extracts_articles_with_or_without_semantic_tags(
    spark, data_dir, text_sql
):
    pages, expected = text_sql("FROM pages"), []
    for page in pages:
        article = (
            re.search("<article>(.*)</article>|$", page["html"] or "", re.DOTALL)[1]
            or ""
        )
        text = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article.replace("<b>", ""))).split()
        )
        expected.append(
            {
                "page_id": page["page_id"],
                "url": page["url"],
                "text": text,
                "n_chars": len(text),
            }
        )
    assert_rows_match(queries.page_texts(spark, data_dir), expected, "page_id")

    non_semantic_pages = [
        re.sub("(</?)(article|nav)>", r"\1div>", page["html"] or "") for page in pages
    ]
    actual = extract_texts(
        spark,
        non_semantic_pages,
        fit_weights(queries.read_table(spark, data_dir, "pages")),
    )
    assert actual == [row["text"] for row in expected]
