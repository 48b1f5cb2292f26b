"""Identify the wrapper slots that contain the article text.

Boilerplate is pruned first: elements labelled as boilerplate, link-heavy slots, and slots that repeat the same few
texts across many distinct pages. The article is the smallest element containing most of the remaining text. Repeated
records after its paragraphs, such as comments and teasers, are dropped, and the preceding headline and lead are
included.
"""

from collections.abc import Callable, Iterator, Sequence, Set
from itertools import dropwhile, pairwise, takewhile
from typing import NamedTuple, Self

from newslens.llm.html_tokens import (
    BOILERPLATE_MARKER,
    HEADING_TAGS,
    MAX_LINK_DENSITY,
    PROSE_TAGS,
    TEXT,
    extract_tag,
)
from newslens.llm.wrappers import GROUP, Pattern, SlotStats

# A slot is template text if it has at least this many pages per distinct text.
PAGES_PER_TEMPLATE_TEXT = 3
# Constant paragraphs in an otherwise varying slot are treated as notices once PAGES_PER_NOTICE distinct pages are seen.
# More than MAX_NOTICES of them indicates that the pages are versions of the same article.
MAX_NOTICES = 2
PAGES_PER_NOTICE = 8
# Minimum fraction of its parent's text for an element to be the article. The lower ratio applies if it has a headline.
DOMINANT_TEXT_RATIO = 0.7
TITLED_TEXT_RATIO = 0.2
# Maximum fraction of a comment's text taken up by the byline (author and date).
BYLINE_TEXT_RATIO = 0.2

_LANDMARKS = {"article", "main"}
_SUBHEADINGS = HEADING_TAGS - {"h1"}
_NON_LAYOUT_TAGS = {"nav", "aside", "header", "footer", "dialog", "template"}


class _Region(NamedTuple):
    """A pruned element: its children, subtree tags, character count across all pages and blocks on the current page."""

    tag: str
    parts: list[Self]
    tags: set[str]
    chars: int
    blocks: list[int]
    repeated: bool


def find_article_blocks(wrapper: Pattern) -> list[int]:
    """Return the sorted indices of the article's blocks in the page most recently aligned with ``wrapper``."""
    region, intro = _prune(wrapper, "html", False), []
    if region is None:
        return []
    while subregion := _find_article_subregion(region):
        if "h1" not in subregion.tags:
            intro = _find_headline_and_lead(region, subregion, intro)
        region = subregion
    return sorted(
        {block for part in (*intro, *_drop_records(region)) for block in part.blocks}
    )


def _find_headline_and_lead(
    region: _Region, body: _Region, outer: list[_Region]
) -> list[_Region]:
    """Find the headline and lead for a ``body`` without a headline. ``outer`` holds those found in ancestor regions."""
    headlines = [
        headline for headline in _iter_headings(region, {"h1"}) if headline.blocks
    ]
    before = [
        part
        for part in takewhile(lambda part: part is not body, region.parts)
        if part.blocks
    ]
    if body.tags & _LANDMARKS:
        return headlines or outer
    if headlines:
        return headlines + [
            part
            for part in dropwhile(lambda part: "h1" not in part.tags, before)
            if _is_prose(part)
        ]
    return outer + list(
        takewhile(
            _is_prose if outer else lambda part: part.tag in _SUBHEADINGS,
            reversed(before),
        )
    )


def _is_prose(region: _Region) -> bool:
    return (region.tag in PROSE_TAGS or "p" in region.tags) and not _is_mostly_records(
        region
    )


def _build_region(
    tag: str, parts: list[_Region], repeated: bool = False
) -> _Region | None:
    if not parts:
        return None
    tags = {tag}.union(*[part.tags for part in parts])
    blocks = [block for part in parts for block in part.blocks]
    return _Region(
        tag, parts, tags, sum([part.chars for part in parts]), blocks, repeated
    )


def _is_boilerplate(stats: SlotStats, label: str, in_article: bool) -> bool:
    """Check whether the slot directly inside the element ``label`` is template text or link-heavy."""
    tag = extract_tag(label)
    if in_article and (
        tag in ("h1", "th", "td", "dt") or label in ("p", "blockquote", *_SUBHEADINGS)
    ):
        return False
    is_link_heavy = stats.link_chars > MAX_LINK_DENSITY * stats.chars and tag != "h1"
    return (
        is_link_heavy or stats.page_count >= PAGES_PER_TEMPLATE_TEXT * stats.text_count
    )


def _get_notice_checksums(stats: SlotStats) -> Sequence[int]:
    return (
        stats.constants
        if stats.page_count >= PAGES_PER_NOTICE and len(stats.constants) <= MAX_NOTICES
        else ()
    )


def _prune(pattern: Pattern, parent_label: str, in_article: bool) -> _Region | None:
    if pattern.label == TEXT:
        if _is_boilerplate(pattern.usage, parent_label, in_article):
            return None
        notices = (
            _get_notice_checksums(pattern.usage)
            if parent_label == "p" and not in_article
            else ()
        )
        blocks = [
            block
            for block, checksum in zip(pattern.blocks, pattern.checksums)
            if checksum not in notices
        ]
        return _Region(TEXT, [], set(), pattern.usage.chars, blocks, pattern.repeated)
    tag = extract_tag(pattern.label)
    children = [
        child
        for part in pattern.parts
        for child in (part.parts if part.label == GROUP else [part])
    ]
    parts = [
        part
        for child in children
        if (part := _prune(child, pattern.label, in_article or tag == "article"))
    ]
    if (
        len(parts) < len(children)
        and tag != "article"
        and all(part.tag in _SUBHEADINGS for part in parts)
    ):
        return None
    region = _build_region(tag, parts, pattern.repeated)
    if region is None or not pattern.label.endswith(BOILERPLATE_MARKER):
        return region
    # A name such as "sidebar-left", or a form wrapping the whole page, may describe layout rather than content.
    wraps_page = (
        tag == "form"
        and parent_label == "html"
        and len(parts) < len(children)
        and _has_paragraphs(region)
    )
    if (
        wraps_page
        or tag not in _NON_LAYOUT_TAGS
        and not in_article
        and _contains_article(region)
    ):
        return region
    if "header" in pattern.label and (in_article or _has_varying_headline(pattern)):
        return _build_region(
            tag, list(_iter_headings(region, HEADING_TAGS if in_article else {"h1"}))
        )
    return None


def _contains_article(region: _Region) -> bool:
    return (
        "main" in region.tags
        or "h1" in region.tags
        and ("article" in region.tags or _has_paragraphs(region))
    )


def _has_paragraphs(region: _Region) -> bool:
    return (
        region.repeated
        and region.tag in ("p", TEXT)
        or any(map(_has_paragraphs, region.parts))
    )


def _has_varying_headline(pattern: Pattern, in_headline: bool = False) -> bool:
    """Check whether a headline in the pattern varies across pages, which distinguishes it from a site name."""
    if pattern.label == TEXT:
        return in_headline and pattern.usage.text_count > 1
    return any(
        _has_varying_headline(part, in_headline or extract_tag(pattern.label) == "h1")
        for part in pattern.parts
    )


def _iter_headings(region: _Region, tags: Set[str]) -> Iterator[_Region]:
    if region.tag in tags:
        yield region
    elif region.tags & tags:
        for part in region.parts:
            yield from _iter_headings(part, tags)


def _is_record(region: _Region) -> bool:
    """Check whether the region is a repeated multi-field container without a section heading."""
    is_repeated_container = (
        region.repeated and region.tag in ("div", "article") and len(region.parts) > 1
    )
    return is_repeated_container and not region.tags & {"h1", "h2", "h3"}


def _is_comment(region: _Region) -> bool:
    """Check whether a region in an ``article`` is an untitled nested article or a record starting with a byline."""
    if region.tag == "article":
        return not region.tags & {"h1", "h2", "h3"}
    if not _is_record(region):
        return False
    return (
        region.parts[0].tag not in PROSE_TAGS
        and region.parts[0].chars < BYLINE_TEXT_RATIO * region.chars
    )


def _is_mostly_records(
    region: _Region, predicate: Callable[[_Region], bool] = _is_record
) -> bool:
    """Check whether records matching ``predicate`` account for most of the region's text."""
    dominant_parts = [
        part
        for part in region.parts
        if part.chars >= DOMINANT_TEXT_RATIO * region.chars
    ]
    record_chars = sum(part.chars for part in region.parts if predicate(part))
    return (
        predicate(region)
        or record_chars >= DOMINANT_TEXT_RATIO * region.chars
        or any(_is_mostly_records(part, predicate) for part in dominant_parts)
    )


def _drop_records(region: _Region) -> list[_Region]:
    """Return this page's parts, dropping records after the first paragraphs. In an ``article``, drop only comments."""
    content_parts = []
    after_body = False
    predicate = _is_comment if region.tag == "article" else _is_record
    for part in region.parts:
        if part.blocks and not (after_body and _is_mostly_records(part, predicate)):
            content_parts.append(part)
            after_body = after_body or _has_paragraphs(part)
    return content_parts


def _find_article_subregion(region: _Region) -> _Region | None:
    """Return the child region containing the article, or None if ``region`` itself is the article."""
    content_parts = _drop_records(region)
    containers = [
        part
        for part in content_parts
        if part.tag not in PROSE_TAGS and part.tag not in (TEXT, "h1")
    ]
    if region.tag == "article" or not containers:
        return None
    total_chars = sum(part.chars for part in content_parts)
    containers.sort(key=lambda part: -part.chars)
    for part in containers:
        has_body = (
            _has_paragraphs(part) and part.chars >= TITLED_TEXT_RATIO * total_chars
        )
        if "h1" in part.tags and (part.tags & _LANDMARKS or has_body):
            return part
    if any(part.tag == "p" and part.repeated for part in content_parts):
        return None
    for part in containers:
        if part.tags & _LANDMARKS and part.chars >= TITLED_TEXT_RATIO * total_chars:
            return part
    tags = [part.tag for part in content_parts]
    if "h1" in tags and tags.count("section") > 1:
        return None
    for headline, part in pairwise(content_parts):
        is_body = (
            part.tag == "div"
            and _has_paragraphs(part)
            and part.chars >= 2 * TITLED_TEXT_RATIO * total_chars
        )
        if "h1" in headline.tags and is_body:
            return part
    largest = containers[0]
    is_data_table = largest.tag == "table" and not (
        _has_paragraphs(largest) or "h1" in largest.tags
    )
    is_paragraph = all(part.tag == TEXT and not part.repeated for part in largest.parts)
    return (
        largest
        if largest.chars >= DOMINANT_TEXT_RATIO * total_chars
        and not (is_data_table or is_paragraph)
        else None
    )
