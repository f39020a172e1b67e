"""Tests for main text extraction. All pages are synthetic."""

import html
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm.dom import DomForest
from hazecast.llm.main_text import extract_main_text, fit_content_model
from hazecast.llm.page_features import extract_features
from hazecast.llm.queries import page_main_texts
from hazecast.llm.starter_pages import generate_synthetic_pages
from hazecast.llm.tree_model import TreeModel, Trees
from tests.llm.corpus import make_unique_text

TITLE = make_unique_text(6, "title")
FIRST = make_unique_text(60, "first")
SECOND = make_unique_text(35, "second")
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"{TITLE} {FIRST} Yes. {SECOND}"
MENU_HTML = "<ul>" + "<li><a href='/x'>Section</a>" * 5 + "</ul>"
CHATTER = make_unique_text(90, "chatter")
NOTICE = make_unique_text(18, "notice")

HTML_FRAGMENTS = '<p>,</p>,<div ,</div>,<a href=x>,</a>,<li>,<td>,<button>,<script>,<!--,>,",=,x,&#'.split(
    ","
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><div role="dialog">{NOTICE}</div>
        <main><article>{ARTICLE_HTML}<footer>{NOTICE}</footer></article>
        <section id="comments"><article><p>{CHATTER}</p><p>{CHATTER}</p></article></section></main>
        <aside><h3>About</h3><p>{CHATTER}</p></aside><footer>{NOTICE}</footer>""",
    "class names": f"""<body class="has-sidebar"><div id="cookieBanner"><p>{NOTICE}</p></div><div id=top>{MENU_HTML}</div>
        <div class="wrap with-sidebar"><div class="sidebar"><p>{CHATTER}</p></div><div class="post">{ARTICLE_HTML}</div>
        <ol class="comment-list"><li><div class="content"><p>{CHATTER}</p></div><li><p>{CHATTER}</p></ol></div>""",
    "no hints": f"""<div class="a1">{MENU_HTML}</div><div class="a2">{NOTICE}</div><div><div class="a3">{ARTICLE_HTML}</div>
        <div><div><b>Reader</b><p>{NOTICE}</p></div><div><b>Other</b><p>{NOTICE}</p></div></div></div>
        <div>&copy; Site {MENU_HTML}</div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2>&copy; {NOTICE}</table>",
    "inside a form": f"<form id=f><div class=menu>{MENU_HTML}</div><div id=content>{ARTICLE_HTML}</div><input></form>",
    "furniture inside": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p><div class="advert">{NOTICE}</div>
        <p>Yes.</p><aside>{NOTICE}</aside><form><label>{NOTICE}</label><input></form><p>{SECOND}</p>
        <div class="share">{MENU_HTML}</div><div class="comments"><p>{CHATTER}</p></div></article>""",
    "no container": f"<nav>{MENU_HTML}</nav>{ARTICLE_HTML}<footer>{NOTICE}</footer>",
    "line breaks": f"<div>{MENU_HTML}</div><div><h2>{TITLE}</h2>{FIRST}<br><br>Yes.<br>{SECOND}</div><div>{MENU_HTML}</div>",
    "deep": "<div>" * 3000 + ARTICLE_HTML,
    "plain text": ARTICLE_TEXT,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(generate_synthetic_pages(spark))


def extract_texts(spark, model, pages: list[str | None]) -> list[str]:
    pages_df = spark.createDataFrame(
        list(enumerate(pages)), "row int, html string"
    ).selectExpr("*", "'stale' AS text")
    return [
        row.text
        for row in sorted(
            extract_main_text(pages_df, model).collect(), key=lambda row: row.row
        )
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b> \n c<br>d<p>e</p>f", ["ab c d", "e", "f"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute; &bogus; 1 < 2",
            ["<p> &amp; ééé &bogus; 1 < 2"],
        ),
        (
            '<title>t</title><script>x = "</p><p>y"</script><STYLE>p{}</STYLE>a<!-- <p>b -->c',
            ["ac"],
        ),
        ('<p title="a > b" class=it\'s>a</p>', ["a"]),
        (
            "<div hidden><div>a</div>b</div><span style='display: none'><span>c</span>d</span>e",
            ["e"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul>d</ul></div></p>e<svg><text>f</text></svg>",
            ["a", "b", "c", "d", "e"],
        ),
        ("a<p class='cut off", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=range(8),
)
def test_parses_text_blocks(page, blocks):
    assert [text for text in DomForest([page]).texts if text] == blocks


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_valid_feature_trees(fragments):
    forest = DomForest(["".join(fragments), ""])
    trees = extract_features(forest)
    children = np.flatnonzero(trees.parents >= 0)
    assert len(forest.roots) == 2
    assert (trees.depths[children] == trees.depths[trees.parents[children]] + 1).all()
    assert (forest.ends[children] <= forest.ends[trees.parents[children]]).all()


def test_message_passing_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    trees = Trees(
        parents,
        np.array([0, 1, 2, 2, 1, 0, 1]),
        rng.integers(0, 5, (7, 2)),
        rng.integers(0, 2, 7),
    )
    model = TreeModel(rng.normal(size=(5, 3)), rng.normal(size=(2, 3, 3)))
    children = np.flatnonzero(parents >= 0)

    def count_features(labels):
        node_counts = np.zeros((5, 3))
        edge_counts = np.zeros((2, 3, 3))
        np.add.at(node_counts, (trees.features, labels[:, None]), 1)
        np.add.at(
            edge_counts,
            (trees.edge_kinds[children], labels[parents[children]], labels[children]),
            1,
        )
        return np.append(node_counts, edge_counts)

    labellings = np.array(list(product(range(3), repeat=7)))
    feature_counts = np.array([count_features(labels) for labels in labellings])
    probabilities = np.exp(
        feature_counts @ np.append(model.node_weights, model.edge_weights)
    )
    probabilities /= probabilities.sum()
    assert model.marginals(trees)[0] == pytest.approx(
        np.tensordot(probabilities, np.eye(3)[labellings], 1)
    )
    assert np.append(*model.gradients(trees, labellings[99])) == pytest.approx(
        feature_counts[99] - probabilities @ feature_counts
    )


def test_extracts_article_from_handwritten_layouts(spark, model):
    assert dict(
        zip(LAYOUTS, extract_texts(spark, model, [*LAYOUTS.values()]))
    ) == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


def test_keeps_article_content_with_boilerplate_like_ids_and_classes(spark, model):
    def make_page(article: str) -> str:
        comments_html = f"<div id=discussion><h2>Readers</h2><div><b>Reader</b><p>{CHATTER}</p></div></div>"
        return f"<nav>{MENU_HTML}</nav><article><h1>{TITLE}</h1>{article}</article>{comments_html}<div id=legal>{NOTICE}</div>"

    def make_section(section_id: str, heading: str = "Part") -> str:
        return f'<section id="{section_id}">{f"<h2>{heading}</h2> " * bool(heading)}<p>{make_unique_text(40, section_id)}</p></section> '

    section_ids = ["intro", "discussion", "related-work", "side-effects", "conclusion"]
    articles = [
        "".join(map(make_section, section_ids)),
        "".join(make_section(section_id, heading="") for section_id in section_ids),
        f"<p>{FIRST}</p> {make_section('discussion')} <h2 id=legal-issues>Law</h2> <p>{SECOND}</p>",
        f'<p>The price of a <a class="popup" href="/x">barrel</a> rose. {FIRST}</p> <p><b class=alert>So</b> on.</p>',
        f'<p>{FIRST}</p> <pre><code><span class="hljs-comment"># add</span> x += 1</code></pre> <p>{SECOND}</p>',
    ]
    expected = [
        " ".join([TITLE, *re.sub("<[^>]*>", "", article).split()])
        for article in articles
    ]
    links_html = f"<div id=related><h3>More</h3>{MENU_HTML}</div>"
    assert (
        extract_texts(
            spark, model, [make_page(article + links_html) for article in articles]
        )
        == expected
    )


def test_accuracy_on_held_out_pages(spark, model):
    pages = extract_main_text(
        generate_synthetic_pages(spark, 500, seed=1), model
    ).collect()
    actual_words, expected_words = (
        Counter(word for page in pages for word in page[column].split())
        for column in ("text", "main_text")
    )
    assert (actual_words & expected_words).total() > 0.97 * max(
        actual_words.total(), expected_words.total()
    )
    assert np.mean([page.text == page.main_text for page in pages]) > 0.9


def test_model_learns_from_custom_labels(spark):
    pages = [
        (
            f"<article>{ARTICLE_HTML}</article><aside>{make_unique_text(9, seed)}</aside>",
            make_unique_text(9, seed),
        )
        for seed in range(5)
    ]
    sidebar_model = fit_content_model(
        spark.createDataFrame(
            [*pages[1:], (None, None)], "html string, main_text string"
        )
    )
    assert extract_texts(spark, sidebar_model, [pages[0][0]]) == [pages[0][1]]


def test_edge_case_pages(spark, model):
    long_page = f"<nav>{MENU_HTML}</nav><article>{f'<p>{FIRST}' * 5000}"
    pages = [
        None,
        "",
        None,
        "<html><body> </body></html>",
        f"<nav>{MENU_HTML}</nav><footer>{NOTICE}</footer>",
        long_page,
    ]
    assert extract_texts(spark, model, pages) == [
        "",
        "",
        "",
        "",
        "",
        " ".join([FIRST] * 5000),
    ]


def test_empty_tables(spark, model):
    assert extract_texts(spark, model, []) == []
    with pytest.raises(ValueError, match="no labelled pages"):
        fit_content_model(generate_synthetic_pages(spark, 1).limit(0))


def test_query_extracts_article_element_from_unseen_pages(spark, small_dir):
    expected = {}
    for page in pq.read_table(f"{small_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"]] = page["url"], text, len(text)
    assert {
        row[0]: row[1:] for row in page_main_texts(spark, small_dir).collect()
    } == expected
