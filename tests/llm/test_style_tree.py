"""Tests for main text extraction, using pages with known article content."""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pytest

from tests.llm.corpora import make_df, stored, with_conflicting_columns, words
from tickloom.llm import runs, style_tree
from tickloom.llm.style_tree import extract_main_text, build_site_style_trees


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "page_id long, url string, html string")
    )


def expected_article_text(page_html):
    blocks = re.split(
        "<p>|<h1>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
        for block in blocks
    )
    return "\n\n".join(filter(None, texts))


def test_page_texts_match_expected_articles(spark, medium_dataset):
    expected = [
        (page["page_id"], page["url"], expected_article_text(page["html"]))
        for page in stored(medium_dataset, "pages")
    ]
    assert sorted(runs.page_texts(spark, medium_dataset).collect()) == sorted(
        (*row, len(row[2])) for row in expected
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_detects_template_without_semantic_markup(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(style_tree, "MAX_BROADCAST_KEYS", broadcast_limit)
    articles = [
        [" ".join(words(9, n % 70 * 9 + k)) for k in range(1 + n % 7)] + ["In short"]
        for n in range(100)
    ]

    def render_page(n):
        body = "".join(f"<p>{paragraph}</p>" for paragraph in articles[n])
        return f"<div>Home and About</div><div><div>{body}</div><div><p>Offer {n % 3}</div></div><p class=z>Imprint"

    rows = [
        (n, f"https://{'BIG' if n % 2 else 'big'}.test:{n}/{n}", render_page(n))
        for n in range(100)
    ]
    rows += [
        (n, f"http://{host}.test/", render_page(0))
        for n, host in enumerate(["lone", "twin", "twin"], 100)
    ]
    actual = {
        row.page_id: row.text.split("\n\n")
        for row in extract_main_text(pages(spark, rows)).collect()
    }
    assert [actual[n] for n in range(100)] == articles
    assert (
        actual[100]
        == actual[101]
        == ["Home and About", *articles[0], "Offer 0", "Imprint"]
    )


@pytest.mark.parametrize("broadcast_limit", [0, 10_000])
def test_removes_template_from_small_section_of_large_site(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(style_tree, "MAX_BROADCAST_KEYS", broadcast_limit)

    def render_page(n):
        if n < 4:
            return f"<article><p>Story {n}<div class=chess>Club nights are on Fridays</div></article>"
        section = "<div class=garden>Sow in spring</div>" * (
            n < 13
        ) + "<div class=pond>Mind the ice</div>" * (n < 6)
        return f"<div>Home and About</div><div><p>Story {n}</div>{section}"

    page_numbers = [*range(1000), 0, 12]
    rows = [
        (n % 3 or None, f"http://big.test/{n}", render_page(n)) for n in page_numbers
    ]
    expected = [
        (n % 3 or None, f"http://big.test/{n}", f"Story {n}") for n in page_numbers
    ]
    assert Counter(
        map(tuple, extract_main_text(pages(spark, rows)).collect())
    ) == Counter(expected)


def test_node_importance_is_based_on_entropy(spark):
    bodies = ["<p>same", "<p>same", "<h1>own</h1>", "<h1>other</h1>"]
    tree_df = build_site_style_trees(
        pages(spark, [(1, "http://a.test/", f"<div>{body}</div>") for body in bodies])
    )
    node = tree_df.filter("content IS NOT NULL").first()
    assert (node.pages, node.presentation, node.content) == pytest.approx(
        (4, math.log(2, 4), 1 - math.log(2, 4) / 3)
    )


def test_importance_alone_separates_article_from_boilerplate_on_large_site(
    spark, medium_dataset
):
    rows = [
        (page["page_id"], "http://one.test/", page["html"])
        for page in stored(medium_dataset, "pages")
    ]
    nodes = {
        row.label: row for row in build_site_style_trees(pages(spark, rows)).collect()
    }
    assert nodes["ul[1]"].parent == nodes["nav[1]"].node
    assert nodes["article[1]"].importance > 0.95
    assert all(nodes[label].importance < 0.75 for label in ("ul[1]", "div.ad"))


def test_replaces_invalid_utf8_bytes(spark):
    # Deliberately corrupted text.
    corrupt_df = spark.sql(
        "SELECT 1 page_id, 'http://a.test/' url, string(x'61ff62') html"
    )
    assert extract_main_text(corrupt_df).first().text == "a\ufffdb"


def test_extracts_text_from_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "bare &amp; 1 < 2 &#x1F600;&nbsp;x": "bare & 1 < 2 \U0001f600 x",
        "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- <p>no --><p>yes": "yes",
        "<P title='a>b'>in<b>li</b>ne<br>\n text<p><i>open<p>&lt;b&gt;": "inline text\n\nopen\n\n<b>",
        "<header>top</header><article><header><h1>Head</h1></header><p>a</article>b": "Head\n\na",
        "<p>a <span class=ad>buy</span>b": "a b",
        "<main><p>kept<section id=comments><article>rude</article></section></main><aside>side</aside>": "kept",
        "<div class='has-sidebar'>kept<form>find</form><div class=cookieBar>ok?</div><p hidden>no</div>": "kept",
        "<div><a href=/>one</a> | <a href=/>two</a></div><ul><li class=ad>buy<li>see <a>this</a></ul>": "see this",
        "<div>" * 20_000 + "deep" + "</b>" * 20_000: "deep",
        "<p>long</p>" * 60_000: "\n\n".join(["long"] * 60_000),
        "&#" + "9" * 5000 + ";<script>never closed": "�",
        "cut<a href='" + "<a " * 50_000: "cut",
    }
    rows = [(n, None, page) for n, page in enumerate(cases)] + [
        (None, "no host", "bare")
    ] * 2
    expected = [(n, None, text) for n, text in enumerate(cases.values())] + [
        (None, "no host", "bare")
    ] * 2
    assert Counter(
        map(tuple, extract_main_text(pages(spark, rows)).collect())
    ) == Counter(expected)
    assert extract_main_text(pages(spark, [])).isEmpty()
