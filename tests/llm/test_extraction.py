"""Tests for HTML text extraction. All pages are synthetic, including the deliberately malformed ones."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows
from tillhouse.llm import duckdb_sql, queries
from tillhouse.llm.extraction import extract_main_text, extract_page_text
from tillhouse.session import create_literal_df

LONG_TEXT = generate_text(1, 80)
LINKS = "<ul><li><a href=a>one</a> &middot;<li><a href=b>two</a> |<li><a href=c>three</a></ul>"


def pages(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "page_id bigint, url string, html string")
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("", ""),
        ("plain 1 < 2 text", "plain 1 < 2 text"),
        (
            "<article><h1>A</h1><p>b<b>c</b>\n\t d<br>e<p>f<ul><li>g<li>h</ul></article>",
            "A bc d e f g h",
        ),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F642; &bogus; &#" + "9" * 5000 + ";</p>",
            "<p> &amp; é🙂 &bogus; \ufffd",
        ),
        (
            '<title>t</title><script>x="</p><p>no"</script><p title="a>b">yes<!-- <p>no --></p><style>p{}',
            "yes",
        ),
        (
            "<header><h1>Site</h1></header><nav>menu</nav><main>all its text</main><footer>end</footer>",
            "all its text",
        ),
        (
            "<article><header><h1>Title</h1></header>see <a href=x>this</a><aside>no</aside></article>",
            "Title see this",
        ),
        (
            f"<article>a<div class='ad-slot'>no</div>b<section id=userComments>{LONG_TEXT}</section></article>",
            "a b",
        ),
        (
            "<article>a<form>no</form><p hidden>no<p style='display: none'>no<p class=shadow>b</article>",
            "a b",
        ),
        (
            f"<form><div class='has-sidebar'><h1>T</h1><p>{LONG_TEXT}</div><div class=sidebar>no</div></form>",
            f"T {LONG_TEXT}",
        ),
        (
            f"<div>short</div><div>{LONG_TEXT}</div><div><a href=x>{LONG_TEXT} {LONG_TEXT}</a></div>",
            LONG_TEXT,
        ),
        (
            f"<div class=x>short</div><div class=part1>{LONG_TEXT}</div><div class=part2>more</div>",
            f"{LONG_TEXT} more",
        ),
        ("<article><p class=notice><b>no<p>yes</article>", "yes"),
        ("</div></p><ARTICLE><DIV>unclosed <i>tags", "unclosed tags"),
    ],
)
def test_extracts_main_text_from_single_page(markup, text):
    assert extract_page_text(markup)[0] == text


@pytest.mark.parametrize(
    "markup",
    [
        f"<main><article><h1>T</h1><p>story</article><section><h2>3 Comments</h2><article><p>{LONG_TEXT}</section></main>",
        f"<article><h1>T</h1><p>story<section><article><p>{LONG_TEXT}</article><article><p>{LONG_TEXT}</section></article>",
        f"<div class=post><h1>T</h1><p>story</div><ol class=commentlist><li><div><p>{LONG_TEXT}</div></ol>",
        f"<div class=post><h1>T</h1><p>story<div itemprop=comment><p>{LONG_TEXT}</div></div>",
        "<article><h1>T</h1><p>story<div class=adslot>no</div><a class=ad href=x>no</a></article>",
        "<div><div><h3>Advertisement</h3>no</div><h1>T</h1><p>story</div>",
        f"{LINKS}<h1>T</h1><p>story",
    ],
    ids=[
        "announced",
        "nested",
        "compound class",
        "item property",
        "adverts",
        "leading advert",
        "bare menu",
    ],
)
def test_removes_boilerplate_without_standard_markers(markup):
    assert extract_page_text(markup)[0] == "T story"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<article><header><h2>T</h2></header><p>story</article>", "T story"),
        ("<article class='post comments-open'><h2>T</h2><p>story</article>", "T story"),
        (
            "<article><h2 id=social-history>Social history</h2><p>story</article>",
            "Social history story",
        ),
        (
            "<article><pre>x = 1 <span class=comment># one</span></pre></article>",
            "x = 1 # one",
        ),
        (
            "<article><div><article><p>noon</article><article><p>night</article></div></article>",
            "noon night",
        ),
        (
            "<article><p>a<section><h2>Comments on the law</h2><p>b</section></article>",
            "a Comments on the law b",
        ),
        (f"<article><p>See{LINKS}</article>", "See one · two | three"),
    ],
)
def test_preserves_content_that_resembles_boilerplate(markup, text):
    assert extract_page_text(markup)[0] == text


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<b>x",
        "<a href='",
        "<!--",
        "<",
        "</i>",
        "<p class=ad>",
        "<form><h1>",
        "<div><h2>x",
        "&a;",
    ],
)
def test_parses_long_adversarial_markup_in_linear_time(unit):
    assert extract_page_text(unit * 100_000)[0].count("x") == 100_000 * unit.count("x")


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<div> </div> <p> </p> <a> </a> <td> <tr> <nav> <svg/> <script> < > = ' &# x".split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = extract_page_text("".join(fragments))[0]
    assert text == " ".join(text.split())


def test_host_consensus_overrides_per_page_extraction(spark, no_broadcast):
    def build_page_html(page_id, article_text, boilerplate):
        return f"<div class='story s{page_id}'><p>{article_text}</div><div class='b7'><p>{boilerplate}</div>"

    typical_rows = [
        (
            n,
            f"https://news.example/{n}",
            build_page_html(n, generate_text(n, 60), "elsewhere"),
        )
        for n in range(6)
    ]
    misleading_html = build_page_html(6, "Brief.", LONG_TEXT)
    edge_cases = [
        (6, "HTTP://user@News.Example:80/6", misleading_html, "Brief.", True),
        (7, "https://other.example/", misleading_html, LONG_TEXT, False),
        (8, None, misleading_html, LONG_TEXT, False),
        (
            9,
            "https://news.example/about",
            "<article>Another template</article>",
            "Another template",
            False,
        ),
        (None, "not a url", None, "", False),
        (None, "not a url", None, "", False),
    ]
    expected = [(n, url, generate_text(n, 60), True) for n, url, _ in typical_rows] + [
        (*row[:2], *row[3:]) for row in edge_cases
    ]
    result_df = extract_main_text(
        pages(spark, typical_rows + [row[:3] for row in edge_cases])
    )
    assert_rows(
        result_df.drop("path"),
        [
            (n, url, text, len(text), by_consensus)
            for n, url, text, by_consensus in expected
        ],
    )
    assert extract_main_text(pages(spark, [])).count() == 0


def test_sample_page_texts_match_article_elements(spark, data_dir):
    result_df = queries.page_texts(spark, data_dir).drop("path", "by_consensus")
    assert_matches_sql(result_df, duckdb_sql.ARTICLE_ELEMENTS, data_dir)
