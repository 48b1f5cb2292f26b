"""Extraction operators for fetched pages: rows of ``page_id``, ``url``, ``fetched_at`` and ``html``.

Each page is parsed once, in the task that reads it; the HTML itself is never joined or grouped.
"""

from collections.abc import Callable
from functools import partial
from itertools import islice
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    explode,
    least,
    lit,
    posexplode,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from newslens.functions.columns import with_pushdown_barrier
from newslens.functions.dates import parse_mixed_date
from newslens.functions.ratings import bias_from_image
from newslens.functions.urls import page_number, strip_fragment, strip_query
from newslens.operators.markup import Element, parse_html
from newslens.session import shuffle_partitions
from newslens.sources.workspace import materialize

_STORY_SCHEMA = (
    "struct<title: string, date: string, tags: array<string>, "
    "cards: array<struct<url: string, heading: string, source: string, text: string, image: string>>>"
)
_PAGES_PER_TASK = 100_000
_STRIP_TABS_AND_NEWLINES = str.maketrans("", "", "\t\r\n")


def _extract_from_html(extractor: Callable[[Element, str], object], ddl: str) -> Column:
    """Apply ``extractor`` to each page's element tree and URL in an Arrow UDF."""
    result_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def parse_pages(pages: pa.Array, urls: pa.Array) -> pa.Array:
        return pa.array(
            [
                extractor(parse_html(page.as_py()), url.as_py())
                for page, url in zip(pages, urls)
            ],
            arrow_type,
        )

    return parse_pages("html", "url")


def _resolve_link(link: Element, page_url: str) -> str | None:
    """Resolve a link against ``page_url``. Absolute URLs are kept as is; a missing or malformed href gives None."""
    href = (link.get("href") or "").strip().translate(_STRIP_TABS_AND_NEWLINES)
    if not href:
        return None
    try:
        return href if urlsplit(href).scheme else urljoin(page_url, href)
    except ValueError:
        return None


def _parse_story_links(page: Element, url: str) -> list[str]:
    rows = {row.start: row for body in page.all("tbody") for row in body.all("tr")}
    return [
        target
        for row in rows.values()
        if (target := _resolve_link(row.first("td").first("a"), url))
    ]


def _parse_last_page_link(page: Element, url: str) -> str | None:
    return page.first(".pager-last").first("a").get("href")


def _parse_listing(page: Element, url: str) -> dict:
    return {
        "last_link": _parse_last_page_link(page, url),
        "stories": len(_parse_story_links(page, url)),
    }


def _parse_card(card: Element, url: str) -> dict:
    article_link = card.first("a")
    return {
        "url": _resolve_link(article_link, url),
        "heading": card.first(".news-title").text(),
        "source": card.first(".source-area").first("span").text(),
        "text": card.first(".news-body").first(".body-contents").text(),
        "image": card.first("a", after=article_link).first("img").get("src"),
    }


def _parse_story(
    page: Element, url: str, card_class: str, max_cards: int | None
) -> dict:
    return {
        "title": page.first("h1").text(),
        "date": page.first(".date-display-single").text(),
        "tags": [link.text() for link in page.first(".page-tags").all("a")],
        "cards": [
            _parse_card(card, url)
            for card in islice(page.all(f".{card_class}"), max_cards)
        ],
    }


def _with_story(pages: DataFrame, card_class: str, max_cards: int | None) -> DataFrame:
    story = _extract_from_html(
        partial(_parse_story, card_class=card_class, max_cards=max_cards), _STORY_SCHEMA
    )
    return pages.where(col("html").isNotNull()).select(
        "*", with_pushdown_barrier(story).alias("story")
    )


def extract_story_links(listings: DataFrame) -> DataFrame:
    """Extract the first link in each table row's first cell as an absolute ``url`` with a 1-based ``position``."""
    links = listings.select(
        "page_id",
        "fetched_at",
        posexplode(_extract_from_html(_parse_story_links, "array<string>")),
    )
    return links.select(
        "page_id",
        "fetched_at",
        (col("pos") + 1).alias("position"),
        col("col").alias("url"),
    )


def listing_page_urls(listings: DataFrame, first_page: int = 2) -> DataFrame:
    """Generate each listing's page URLs, from ``first_page`` to the highest last page seen in any fetch."""
    paginated = listings.where(col("html").contains("pager-last"))
    return _expand_page_ranges(
        paginated.withColumn(
            "last_link", _extract_from_html(_parse_last_page_link, "string")
        ),
        first_page,
    )


def missed_listing_pages(listings: DataFrame, first_page: int = 2) -> DataFrame:
    """Return the pages from ``listing_page_urls`` for which no fetch contains a story link."""
    parsed = listings.withColumn(
        "read",
        _extract_from_html(_parse_listing, "struct<last_link: string, stories: int>"),
    )
    fetches = materialize(parsed.select("url", "read.*"))
    crawled = fetches.where(col("stories") > 0).select(
        strip_query("url"), page_number("url")
    )
    join_keys = ["listing", "page_no"]
    return _expand_page_ranges(fetches, first_page).join(
        crawled.toDF(*join_keys).distinct(), join_keys, "left_anti"
    )


def _expand_page_ranges(fetches: DataFrame, first_page: int) -> DataFrame:
    last_pages = (
        fetches.groupBy(strip_query("url").alias("listing"))
        .agg(F.max(page_number("last_link")).cast("bigint").alias("last"))
        .where(col("last") >= first_page)
    )
    # Expand very long page ranges in chunks, so no single array or task has to hold the whole range.
    chunks = last_pages.withColumn(
        "start", explode(sequence(lit(first_page), "last", lit(_PAGES_PER_TASK)))
    )
    page_numbers = sequence(
        "start", least("last", col("start") + _PAGES_PER_TASK - 1)
    ).cast("array<int>")
    return (
        chunks.repartition(shuffle_partitions(fetches.sparkSession), "listing", "start")
        .select("listing", explode(page_numbers).alias("page_no"))
        .withColumn("url", concat("listing", lit("?page="), "page_no"))
    )


def extract_story_headers(stories: DataFrame) -> DataFrame:
    """Extract the story ``title``, parsed ``date`` and ``tags`` from each fetch."""
    return _with_story(stories, "card", max_cards=0).select(
        "url",
        "page_id",
        "fetched_at",
        "story.title",
        parse_mixed_date("story.date").alias("date"),
        "story.tags",
    )


def story_cards(
    stories: DataFrame, card_class: str = "card", max_cards: int | None = 3
) -> DataFrame:
    """Extract one corpus row per outlet card. A roundup features three outlets; ``max_cards=None`` means no limit."""
    cards = _with_story(stories, card_class, max_cards).select(
        "page_id",
        "story.date",
        "story.title",
        "story.tags",
        posexplode("story.cards").alias("index", "card"),
    )
    return cards.select(
        "page_id",
        (col("index") + 1).alias("card_no"),
        "card.url",
        "date",
        "title",
        "tags",
        "card.heading",
        "card.source",
        "card.text",
        bias_from_image("card.image").alias("bias_rating"),
    )


def crawl_frontier(links: DataFrame, stories: DataFrame) -> DataFrame:
    """Return the listed stories with no successful fetch. URLs are compared without query string or fragment."""
    normalized_url = strip_query(strip_fragment("url")).alias("url")
    listed = links.groupBy(normalized_url).agg(
        count("*").alias("times_listed"), F.min("fetched_at").alias("first_listed_at")
    )
    attempts = stories.groupBy(normalized_url).agg(
        count("*").alias("failed_fetches"), count("html").alias("successes")
    )
    pending = (
        listed.join(attempts, "url", "left")
        .fillna(0, ["failed_fetches", "successes"])
        .where("successes = 0")
    )
    return pending.select("url", "failed_fetches", "times_listed", "first_listed_at")
