"""Tests for extracting the main content from synthetic HTML pages."""

import html
import math
import re

import pytest

from tests.comparison import assert_rows
from tests.llm.corpus import read_sample_rows, generate_text
from venuepulse.llm import queries
from venuepulse.llm.dom import Node
from venuepulse.llm.html_extraction import composite_density, main_text

STORY = [generate_text(1), "Short.", generate_text(2), generate_text(3)]
PARAGRAPHS = "".join(f"<p>{paragraph}</p>" for paragraph in STORY)
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)


def test_composite_density_matches_formula():
    node = Node("div", chars=200, tags=4, link_chars=20, links=2)
    log_base = math.log(200 / 180 * 20 + 0.25 * 200 + math.e)
    assert composite_density(node, 0.25) == pytest.approx(
        50 * math.log(10 * 2) / math.log(log_base)
    )


def test_density_alone_finds_main_content_among_generic_divs():
    teasers = "".join(
        f'<div><a href="/{n}">Another story {n}</a><p>Read it now.</p></div>'
        for n in range(5)
    )
    page = f"<div>{LINKS}</div><div><div>{PARAGRAPHS}</div><div>{teasers}</div></div><div>All rights reserved</div>"
    assert main_text(page) == " ".join(STORY)


def test_second_dense_subtree_passes_threshold():
    page = f"<div>{PARAGRAPHS}</div><div><div>Buy</div><div>now</div></div><div><p>{generate_text(4)}<p>{generate_text(5)}</div>"
    assert main_text(page) == " ".join([*STORY, generate_text(4), generate_text(5)])


def test_drops_dense_notice_but_keeps_short_final_section():
    sections = f"<section>{PARAGRAPHS * 2}</section><section><p>{generate_text(5, 100)}</p></section>"
    page = f'<div class="k1">{generate_text(4, 60)}</div><div class="k2"><h1>Title</h1>{sections}</div>'
    assert main_text(page) == " ".join(["Title", *STORY * 2, generate_text(5, 100)])


def test_extracts_short_article_surrounded_by_generic_divs():
    page = f"<div>{generate_text(4, 30)}</div><article><h1>Title</h1><p>{generate_text(1)}</article><div>{generate_text(5, 30)}</div>"
    assert main_text(page) == f"Title {generate_text(1)}"


def test_title_only_article_does_not_exclude_main_content():
    page = f"<div><article><h1>Title</h1></article>{PARAGRAPHS}</div>"
    assert main_text(page) == " ".join(["Title", *STORY])


@pytest.mark.parametrize("tag", ["article", "main"])
def test_dense_sibling_of_longer_landmark_element_passes_threshold(tag):
    page = f"<{tag}>{PARAGRAPHS}</{tag}><div><div>Buy</div><div>now</div></div><div><p>{generate_text(4)}<p>{generate_text(5)}</div>"
    assert main_text(page) == " ".join([*STORY, generate_text(4), generate_text(5)])


def test_keeps_sibling_paragraphs_of_longer_article_and_drops_low_density_div():
    page = f"<div><article><h1>Title</h1><p>{generate_text(4, 300)}</article>{PARAGRAPHS}<div>Buy now</div></div>"
    assert main_text(page) == " ".join(["Title", generate_text(4, 300), *STORY])


@pytest.mark.parametrize(
    "frame",
    [
        "<nav>{}</nav>",
        "<aside><article><p>{}</p></article></aside>",
        "<footer>{}</footer>",
        "<form><label>{}</label><input></form>",
        '<section id="comments"><div><p>{}</div></section>',
        '<div class="box cookieNotice">{}</div>',
        '<span class="ad"><span>Ad</span>{}</span>',
        '<div role="complementary">{}</div>',
        '<div style="display: none">{}</div>',
        '<script>var end = "</p>{}";</script>',
        "<style>{}</style>",
        "<!-- {} -->",
        LINKS,
    ],
)
def test_removes_boilerplate_regardless_of_length_or_position(frame):
    boilerplate = frame.format(generate_text(9, 900))
    assert main_text(
        f"{boilerplate}<article><h1>Title</h1>{boilerplate}{PARAGRAPHS}</article>"
    ) == " ".join(["Title", *STORY])


@pytest.mark.parametrize(
    "page",
    [
        "<article><header><h1>Title</h1></header><div>{}</div></article>",
        '<body class="sidebar"><div class="has-sidebar"><h1>Title</h1>{}</div>',
        '<div class="sidebar-layout"><main><h1>Title</h1>{}</main></div>',
        "<div><div>" + LINKS * 200 + "</div><div><h1>Title</h1>{}</div></div>",
        "<form><h1>Title</h1>{}</form>",
        "<header><h1>Site</h1></header><table><tr><td>"
        + LINKS
        + "<td><h1>Title</h1>{}</table>",
    ],
    ids=lambda page: page[:30],
)
def test_keeps_elements_that_wrap_main_content(page):
    assert main_text(page.format(PARAGRAPHS)) == " ".join(["Title", *STORY])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a &amp;amp; b\n\t&lt;c&gt; &#233;&#x1F600; </p>", "a &amp; b <c> é😀"),
        (
            '<p>un<b>bro</b>ken <a href="/">link</a>, and<br>more',
            "unbroken link, and more",
        ),
        ("<div>one<p><b>two<br><p>three</i></p>four</div></div>", "one two three four"),
        ("bare text, 1 < 2", "bare text, 1 < 2"),
        ("<![odd]><p>text", "text"),
        (f"<title>Only a frame</title><nav>{LINKS}</nav>", ""),
        ("", ""),
    ],
)
def test_text_is_decoded_and_joined(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("opening", ["<a ", "<!--", "</", "<?", '<a b="'])
def test_drops_unterminated_markup(opening):
    assert main_text("<p>text" + opening * 50_000) == "text"


def test_decodes_numeric_character_references_of_any_length():
    assert (
        main_text(f"&#{'0' * 5000}65; &#{'9' * 5000};") == "A \N{REPLACEMENT CHARACTER}"
    )


def test_deeply_nested_and_very_long_pages_are_not_truncated():
    assert main_text("<div>" * 20_000 + PARAGRAPHS) == " ".join(STORY)
    assert main_text(PARAGRAPHS * 3000) == " ".join(STORY * 3000)


def test_query_extracts_article_text_from_sample_pages(spark, medium_tables):
    def build_expected_row(page: dict) -> tuple:
        markup = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())
        return page["page_id"], page["url"], text, len(text)

    assert_rows(
        queries.page_texts(spark, medium_tables),
        map(build_expected_row, read_sample_rows(medium_tables, "pages")),
    )


def test_query_handles_null_empty_and_duplicate_pages(spark, odd_corpus):
    page = (1, "https://example.org/", generate_text(1), len(generate_text(1)))
    assert_rows(
        queries.page_texts(spark, odd_corpus),
        [page, page, (None, None, "", 0), (2, "", "", 0)],
    )
