"""Tests for HTML extraction. All pages, including the malformed ones, are synthetic."""

import html
import re
import time
from datetime import date
from html.parser import HTMLParser
from urllib.parse import urljoin

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newslens.jobs import crawl
from newslens.operators import pages
from newslens.operators.markup import parse_html
from newslens.plans import corpus
from newslens.sources.text_files import read_link_list
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_timestamp,
    run_duckdb_query,
    make_dataframe,
    append_parquet_file,
)

SITE_URL = "https://site.example"
STORY_HTML = """
<script>document.write('<h1>Loading</h1><div class="card">')</script><style>h1 > a {}</style>
<H1> Council\u00a0passes
   <em>budget</em> </H1><h1>Second</h1>
<span class="x date-display-single">June 30th, 2024</span>
<div class=page-tags><a>Economy</a><a href="/l">Parks &amp; Roads</a></div>
<!-- <div class="card"><a href="/draft"></a></div> -->
<div class="card-deck" title="card">
  <div class='col card'><img src="/photo-bias-right.jpg">
    <a href="/out?a=1&amp;b=2&copy=3"><div class="news-title">Caf&eacute; wins</div></a>
    <a href="/rating"><img alt="a > b" src="/img/bias-leaning-left.png"></a>
    <div class="source-area"><span>Daily</span><span>News</span></div>
    <div class="body-contents">outside</div>
    <div class="news-body"><div class="body-contents"><p>It was <b>close</b>.<script>x()</script> 1 < 2</div></div>
  </div>
  <div class="card"><a href="HTTPS://Other.example/a/../b"></a><a><img src="unrated.png"></a></div>
  <div class="card"><div class="news-title"> </div></div>
  <div class="card"><a href="http://[broken"><div class="news-title">Fourth, cut o<span class="x
"""


def make_listing_html(*rows: str, pager: str = "") -> str:
    return f"<table><thead><tr><td><a href='/sort'>x</a><tbody>{''.join(rows)}</table><ul>{pager}</ul>"


def make_last_page_link(href: str) -> str:
    return f"<li class='pager-last-x'><a href='?page=99'></a><li class='last pager-last'><a href='{href}'>last</a>"


LISTINGS = [
    (
        1,
        f"{SITE_URL}/lists/a?page=2",
        make_timestamp(hours=2),
        make_listing_html(
            "<TR><TD><span><A HREF=../story/1?x=1&amp;y=2#top>one</A></span><a href='/share'></a></TD></TR>",
            "<tr><td>no link<td><a href='/topic'>topic</a>",
            "<!-- <tr><td><a href='/story/withdrawn'></a></td></tr> -->",
            "<tr><th><a href='/head'></a></th><td><a href=' /story/2\n'>two</a></td></tr>",
            pager=make_last_page_link("?per_page=50&amp;page=3"),
        ),
    ),
    (
        2,
        f"{SITE_URL}/lists/a",
        make_timestamp(hours=1),
        make_listing_html(
            *["<tr><td><a href='/story/2'>"] * 2, "<tr><td><a href='/story/3'>"
        ),
    ),
    (
        3,
        f"{SITE_URL}/lists/a?page=3",
        make_timestamp(),
        make_listing_html(pager=make_last_page_link("/lists/a?page=4")),
    ),
    (
        4,
        f"{SITE_URL}/lists/b",
        make_timestamp(),
        make_listing_html(pager=make_last_page_link("?page=1")),
    ),
    (
        5,
        f"{SITE_URL}/lists/c",
        make_timestamp(),
        "<table><tr><td><a href='/story/no-tbody'></a></td></tr></table>",
    ),
    (6, f"{SITE_URL}/lists/d", make_timestamp(), None),
]


def test_extract_story_cards(spark):
    fetches = [
        (1, f"{SITE_URL}/story/1", make_timestamp(), STORY_HTML),
        (2, SITE_URL, make_timestamp(), None),
        (3, SITE_URL, make_timestamp(), ""),
    ]
    stories_df = make_dataframe(spark, "story_pages", fetches)
    header = ("June 30th, 2024", "Council passes budget", ["Economy", "Parks & Roads"])
    featured_cards = [
        (
            1,
            1,
            f"{SITE_URL}/out?a=1&b=2&copy=3",
            *header,
            "Café wins",
            "Daily",
            "It was close. 1 < 2",
            "leaning left",
        ),
        (1, 2, "HTTPS://Other.example/a/../b", *header, None, None, None, "center"),
        (1, 3, None, *header, None, None, None, None),
    ]
    assert_rows_equal(pages.story_cards(stories_df), featured_cards)
    fourth_card = (1, 4, None, *header, "Fourth, cut o", None, None, None)
    assert_rows_equal(
        pages.story_cards(stories_df, max_cards=None), [*featured_cards, fourth_card]
    )


def test_story_headers(spark, tmp_path):
    fetches = [
        (1, SITE_URL, make_timestamp(), STORY_HTML),
        (2, SITE_URL, make_timestamp(), "<p>404"),
    ]
    append_parquet_file(
        tmp_path / "story_pages.parquet", make_arrow_table("story_pages", fetches)
    )
    assert_rows_equal(
        corpus.story_header(spark, str(tmp_path)).select(
            "page_id", "title", "date", "tags"
        ),
        [
            (
                1,
                "Council passes budget",
                date(2024, 6, 30),
                ["Economy", "Parks & Roads"],
            ),
            (2, None, None, []),
        ],
    )


def test_story_links_are_extracted_and_saved(spark, tmp_path):
    links_df = crawl.save_story_links(
        spark,
        append_parquet_file(
            tmp_path / "in", make_arrow_table("listing_pages", LISTINGS)
        ),
        str(tmp_path),
    )
    expected_links = [
        (1, 1, "1?x=1&y=2#top"),
        (1, 2, "2"),
        (2, 1, "2"),
        (2, 2, "2"),
        (2, 3, "3"),
    ]
    assert_rows_equal(
        links_df,
        [
            (page_id, position, f"{SITE_URL}/story/{suffix}")
            for page_id, position, suffix in expected_links
        ],
    )
    assert_rows_equal(
        read_link_list(spark, str(tmp_path / "list")), links_df.select("url")
    )


def test_frontier_contains_stories_without_successful_fetch(spark, tmp_path):
    fetches = [
        ("1#comments", None),
        ("1?from=list", ""),
        ("2", None),
        ("2?again", None),
        ("9", None),
    ]
    rows = [
        (page_id, f"{SITE_URL}/story/{suffix}", make_timestamp(), page_html)
        for page_id, (suffix, page_html) in enumerate(fetches)
    ]
    stories_table = make_arrow_table("story_pages", rows)
    listings_path = append_parquet_file(
        tmp_path / "listings", make_arrow_table("listing_pages", LISTINGS)
    )
    frontier_df = crawl.save_frontier(
        spark,
        listings_path,
        append_parquet_file(tmp_path / "stories", stories_table),
        str(tmp_path),
    )
    assert_rows_equal(
        frontier_df,
        [
            (f"{SITE_URL}/story/2", 2, 3, make_timestamp(hours=1)),
            (f"{SITE_URL}/story/3", 0, 1, make_timestamp(hours=1)),
        ],
    )
    assert_rows_equal(
        read_link_list(spark, str(tmp_path / "list")), frontier_df.select("url")
    )


def test_planned_and_missed_listing_pages(spark, tmp_path):
    append_parquet_file(
        tmp_path / "listing_pages.parquet", make_arrow_table("listing_pages", LISTINGS)
    )
    planned_pages = [
        (f"{SITE_URL}/lists/a", page_no, f"{SITE_URL}/lists/a?page={page_no}")
        for page_no in (2, 3, 4)
    ]
    assert_rows_equal(corpus.listing_page_urls(spark, str(tmp_path)), planned_pages)
    assert_rows_equal(
        corpus.missed_listing_pages(spark, str(tmp_path)), planned_pages[1:]
    )


def test_large_listing_enumerates_all_page_urls(spark):
    urls_df = pages.listing_page_urls(
        make_dataframe(
            spark,
            "listing_pages",
            [(1, SITE_URL, make_timestamp(), make_last_page_link("?page=250001"))],
        )
    )
    stats_df = urls_df.selectExpr(
        "count(*)", "count(DISTINCT page_no)", "min(page_no)", "max(page_no)"
    )
    assert_rows_equal(stats_df, [(250_000, 250_000, 2, 250_001)])


def test_sample_listing_links_match_regex_reference(spark, tables):
    first_link_pattern = r"""(?i)views-field">(?:<span>)?<a [^>]*href=["']([^"']*)"""
    expected = [
        (page["page_id"], position, urljoin(page["url"], html.unescape(href)))
        for page in run_duckdb_query(
            tables, "SELECT * FROM listing_pages WHERE html IS NOT NULL"
        ).to_pylist()
        for position, href in enumerate(re.findall(first_link_pattern, page["html"]), 1)
    ]
    assert_rows_equal(corpus.collect_story_links(spark, tables), expected)


def test_scraped_csv_contains_featured_cards(spark, tables):
    assert_rows_equal(
        corpus.scrape_story_corpus(spark, tables),
        corpus.story_cards(spark, tables).where("card_no <= 3"),
    )


class ReferencePageParser(HTMLParser):
    """Extract a page's visible text and link targets with the standard library parser."""

    def __init__(self, page_html: str):
        super().__init__()
        self.shown, self.targets = "", []
        self.feed(page_html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.targets.append(dict(attrs).get("href"))

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.shown += data


def test_parse_html_matches_stdlib_parser_on_sample_pages(tables):
    pages_table = run_duckdb_query(
        tables, "SELECT html FROM story_pages UNION SELECT html FROM listing_pages"
    )
    for page_html in pages_table["html"].drop_null().to_pylist():
        expected, tree = ReferencePageParser(page_html), parse_html(page_html)
        assert (tree.text() or "") == " ".join(expected.shown.split())
        assert [link.get("href") for link in tree.all("a")] == expected.targets


@pytest.mark.parametrize(
    "rest",
    [
        "<a href='x",
        "<!-- open",
        "<script>open",
        "<![odd[x]]>",
        "</",
        "<?xml",
        "</p></p>",
    ],
)
def test_malformed_markup_is_excluded_from_text(rest):
    assert parse_html(f"<p>kept{rest}").text() == "kept"


def test_parse_html_handles_deep_nesting_and_oversized_character_references():
    assert parse_html("<b>" * 100_000 + "deep").text() == "deep"
    assert parse_html(f"&#{'9' * 5000};").text()


@settings(database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' a&;#!-", "<a ", "<td>", "</td>", "class", "<script>", "<!--"]
        )
    ).map("".join)
)
def test_parse_html_accepts_arbitrary_input(page_html):
    tree = parse_html(page_html)
    assert tree.text() != ""
    assert all(link.tag == "a" and link.get("never") is None for link in tree.all("a"))


@pytest.mark.parametrize("unit", ["<p>x</b>", "<p>x<li></li>"])
def test_unbalanced_tags_are_parsed_in_linear_time(unit):
    start_time = time.process_time()
    repeats = 2**20 // len(unit)
    assert parse_html(unit * repeats).text() == "x" * repeats
    assert time.process_time() - start_time < 10
