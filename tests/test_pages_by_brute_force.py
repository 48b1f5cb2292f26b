"""Compare the page queries on the sample tables with a reference built on the standard library's HTML parser."""

from collections import defaultdict
from html.parser import HTMLParser
from urllib.parse import parse_qs, urljoin, urlsplit
from xml.etree.ElementTree import Element, SubElement

import pytest

from newslens.plans import corpus
from tests.support import assert_rows_equal, fetch_sql_rows

RATINGS = ["left", "leaning left", "right", "leaning right"]


class ElementTreeParser(HTMLParser):
    def __init__(self, page_html: str | None):
        super().__init__()
        self.root = Element("page")
        self.path = [self.root]
        self.feed(page_html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(self.path[-1], tag, dict(attrs))
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        assert self.path.pop().tag == tag

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "text").text = data


def find_all(element: Element, selector: str) -> list[Element]:
    """Return the descendants that have ``selector`` as their tag or as one of their classes."""
    return [
        node
        for node in element.iterfind(".//*")
        if selector in (node.tag, *node.get("class", "").split())
    ]


def find(element: Element, *selectors: str) -> Element:
    for selector in selectors:
        element = next(iter(find_all(element, selector)), Element("missing"))
    return element


def shown(element: Element, *selectors: str) -> str | None:
    return " ".join("".join(find(element, *selectors).itertext()).split()) or None


def extract_tags(page: Element) -> list[str]:
    return [shown(link) for link in find_all(find(page, "page-tags"), "a")]


def extract_rating(card: Element) -> str | None:
    links = find_all(card, "a")
    image_src = find(links[1], "img").get("src") if len(links) > 1 else None
    return image_src and next(
        (
            rating
            for rating in RATINGS
            if f"bias-{rating.replace(' ', '-')}" in image_src
        ),
        "center",
    )


@pytest.fixture(scope="module")
def stories(tables):
    return [
        (*metadata, html and ElementTreeParser(html).root)
        for *metadata, html in fetch_sql_rows(tables, "SELECT * FROM story_pages")
    ]


@pytest.fixture(scope="module")
def listings(tables):
    return [
        (*metadata, ElementTreeParser(html).root)
        for *metadata, html in fetch_sql_rows(tables, "SELECT * FROM listing_pages")
    ]


def test_scraped_corpus_matches_reference(spark, tables, stories):
    expected = []
    for page_id, url, _, page in stories:
        for card_no, card in enumerate(
            [] if page is None else find_all(page, "card")[:3], start=1
        ):
            href = find(card, "a").get("href")
            header = (
                shown(page, "date-display-single"),
                shown(page, "h1"),
                extract_tags(page),
            )
            article = shown(card, "news-title"), shown(card, "source-area", "span")
            text = shown(card, "news-body", "body-contents")
            expected.append(
                (
                    page_id,
                    card_no,
                    href and urljoin(url, href),
                    *header,
                    *article,
                    text,
                    extract_rating(card),
                )
            )
    assert_rows_equal(corpus.scrape_story_corpus(spark, tables), expected)


def test_story_catalog_matches_reference(spark, tables, stories):
    latest_by_url = {
        url: (url, page_id, shown(page, "h1"), extract_tags(page))
        for page_id, url, _, page in sorted(stories, key=lambda row: (row[2], row[0]))
        if page is not None and shown(page, "h1")
    }
    assert_rows_equal(
        corpus.story_catalog_upsert(spark, tables).drop("date"), latest_by_url.values()
    )


def test_listing_page_urls_match_reference(spark, tables, listings):
    expected = set()
    for _, url, _, page in listings:
        base_url, last_page_href = url.partition("?")[0], find(
            page, "pager-last", "a"
        ).get("href", "")
        [last_page_no] = parse_qs(urlsplit(last_page_href).query).get("page", [0])
        expected |= {
            (base_url, page_no, f"{base_url}?page={page_no}")
            for page_no in range(2, int(last_page_no) + 1)
        }
    assert_rows_equal(corpus.listing_page_urls(spark, tables), expected)


def test_crawl_frontier_matches_reference(spark, tables, listings, stories):
    def normalize_url(url: str) -> str:
        return url.partition("#")[0].partition("?")[0]

    listing_times = defaultdict(list)
    fetch_outcomes = defaultdict(list)
    for _, url, fetched_at, page in listings:
        for row in find_all(find(page, "tbody"), "tr"):
            if href := find(row, "td", "a").get("href"):
                listing_times[normalize_url(urljoin(url, href))].append(fetched_at)
    for _, url, _, page in stories:
        fetch_outcomes[normalize_url(url)].append(page is not None)
    pending = {
        url: times
        for url, times in listing_times.items()
        if not any(fetch_outcomes[url])
    }
    expected = [
        (url, len(fetch_outcomes[url]), len(times), min(times))
        for url, times in pending.items()
    ]
    assert_rows_equal(corpus.crawl_frontier(spark, tables), expected)
