"""Tests for main-text extraction. All pages and hosts are synthetic."""

from __future__ import annotations

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support import read_rows, to_sorted_tuples
from viromart.llm.html_outline import parse_outline
from viromart.llm.main_text import select_article_blocks, guess_article_blocks
from viromart.llm.queries import page_main_text
from viromart.llm.site_templates import extract_main_text

ARTICLE_HTML = (
    "<h1>Title</h1><p>The first paragraph of it.</p><p>And the second one.</p>"
)
ARTICLE_TEXT = "Title\nThe first paragraph of it.\nAnd the second one."
READER_COMMENT = "A reader has a very great deal to say about all this. " * 2


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_conflicting_columns(df)


def extract_article_text(source: str) -> str:
    page = parse_outline(source)
    return "\n".join(page.blocks[index] for index in select_article_blocks(page))


@pytest.mark.parametrize(
    "source",
    [
        f"<title>Site</title><style>p{{}}</style><script>'</p>'</script><!-- x -->{ARTICLE_HTML}",
        f"<header><h1>Site</h1></header><nav>Menu</nav><article>{ARTICLE_HTML}</article><footer>c</footer>",
        f"<main>{ARTICLE_HTML}<aside>More</aside><form><p>Mail<button>Go</button></form></main><p>Legal",
        f"<article>{ARTICLE_HTML}<div class='ad-slot'>Buy</div><footer>Tags</footer></article><p>Else",
        f"<article>{ARTICLE_HTML}<section id=comments><article><p>{READER_COMMENT}</article></section></article>",
        f"<div class='page has-sidebar'><div>{ARTICLE_HTML}</div><div class=sideBar>{READER_COMMENT}</div></div>",
        f"<form><div role=navigation>Menu</div><div>{ARTICLE_HTML}</div><div><p>{READER_COMMENT}</div></form>",
        f"<table><tr><td><a href=a>One</a><br><a href=b>Two</a><td>{ARTICLE_HTML}<tr><td>Imprint</table>",
        f"<article>{ARTICLE_HTML}<ul><li><a href=a>Read this</a><li><a href=b>And this</a></ul></article>",
        f"<div hidden>x</div><p style='display: none'>y</p>{ARTICLE_HTML}<noscript><p>z</p></noscript><di",
        f"<article>{ARTICLE_HTML.replace('<h1>Title</h1>', '<header><h1>Title</h1>By A</header>')}",
    ],
)
def test_removes_boilerplate_identified_by_markup(source):
    assert extract_article_text(source) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p> a \n\t b&nbsp;&amp;&#233;&#x41; &lt;p&gt; </p>", "a b &éA <p>"),
        ("<p>in<b>li</b>ne <a href=x>a</a> b<script>x</script>c</p>", "inline a bc"),
        (
            "<P><b>one<br><p>two<ul><li>three<li>four</ul>five",
            "one\ntwo\nthree\nfour\nfive",
        ),
        ("just text, 1 < 2 &amp", "just text, 1 < 2 &"),
        ("<![bogus]><p>text</p></div></span>", "text"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=range(6),
)
def test_decodes_entities_and_collapses_whitespace(source, text):
    assert extract_article_text(source) == text


TAGS = "a article b body br div form h1 header html li main nav p script svg table td ul".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "x",
    " ",
    "<",
    "<![",
    "&#",
]


@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS + ["words"] * 9), max_size=40).map("".join)
)
def test_malformed_html_yields_valid_block_indices(source):
    page = parse_outline(source)
    assert (
        set(guess_article_blocks(page))
        <= set(select_article_blocks(page))
        <= set(range(len(page.blocks)))
    )


def test_detects_unmarked_templates_by_frequency_per_host(spark, many_partitions):
    rng = random.Random(1)
    slogans = [generate_prose(rng, 12) for _ in range(4)]
    notice = generate_prose(rng, 9)
    articles = [[generate_prose(rng, 40), generate_prose(rng, 30)] for _ in range(22)]

    def render_page(i):
        first, second = articles[i]
        return f"<div>{slogans[i % 4]}</div><div><p>{first}<div>{notice}</div><p>{second}</div>"

    urls = [
        f"http{'s' * (i % 2)}://{'Aa'[i % 2]}.example.org:80/{i}" for i in range(20)
    ]
    rows = [
        (i, url, render_page(i))
        for i, url in enumerate([*urls, "http://b.example.org/", None])
    ]
    expected = [
        [first, second] if i < 20 else [slogans[i % 4], first, notice, second]
        for i, (first, second) in enumerate(articles)
    ]
    actual = to_sorted_tuples(extract_main_text(pages(spark, rows)), "page_id", "text")
    assert actual == list(enumerate(map("\n".join, expected)))


def test_duplicate_articles_and_shared_paragraphs_are_not_treated_as_templates(spark):
    rng = random.Random(2)
    quote = generate_prose(rng, 20)
    duplicate_article = [generate_prose(rng, 30), generate_prose(rng, 30)]
    articles = [duplicate_article] * 30 + [
        [generate_prose(rng, 50), quote][: 1 + (i < 6)] for i in range(20)
    ]
    rows = [
        (i, f"http://{host}.example.org/{i}", f"<{tag}><p>{'<p>'.join(blocks)}</{tag}>")
        for host, tag in (("marked", "article"), ("plain", "div"))
        for i, blocks in enumerate(articles)
    ]
    actual = extract_main_text(pages(spark, rows)).collect()
    assert len(actual) == 100 and all(
        row.text == "\n".join(articles[row.page_id]) for row in actual
    )


def test_returns_one_row_per_edge_case_page(spark):
    long_article = ["é🙂 word"] * 30_000
    rows = [
        (1, None, None),
        (2, "no url", ""),
        (None, "//a", ARTICLE_HTML),
        *[(3, "//a", ARTICLE_HTML)] * 6,
    ]
    result_df = extract_main_text(
        pages(spark, [*rows, (4, "//a", "<p>".join(long_article))])
    )
    expected = [
        (None, ARTICLE_TEXT),
        (1, ""),
        (2, ""),
        *[(3, ARTICLE_TEXT)] * 6,
        (4, "\n".join(long_article)),
    ]
    assert to_sorted_tuples(result_df, "page_id", "text", "n_chars") == [
        (i, t, len(t)) for i, t in expected
    ]
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_corpus_main_text_matches_article_element(spark, medium):
    def extract_reference_text(source):
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    expected = sorted(
        (row["page_id"], extract_reference_text(row["html"]))
        for row in read_rows(medium, "pages")
    )
    assert (
        to_sorted_tuples(page_main_text(spark, medium), "page_id", "text") == expected
    )
