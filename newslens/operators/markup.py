"""A small, forgiving HTML element tree for use inside tasks.

Reading pages is the whole cost of the corpus jobs. Tags are therefore cut by one pattern instead of by
``html.parser``, which takes over twice as long, and an element's attributes are read only when asked for.
"""

import html
import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

# HTML's elements without content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# End tags that HTML lets authors omit: a start tag ends these open elements, unless one of those lies in between.
IMPLIED_END_TAGS = {
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody"}, {"table"}),
    "tfoot": ({"thead", "tbody"}, {"table"}),
    "li": ({"li"}, {"ul", "ol"}),
}

# Some text and the markup after it. Markup that is cut off runs to the end of the page.
_TOKEN_PATTERN = re.compile(
    r"""((?:[^<]++|<(?![a-z/!?]))*+)
        (?: <!--.*?(?:-->|\Z)
          | <(script|style)(?=[\s/>]).*?(?:</\2\s*>|\Z)
          | <(/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+)?+)*+) (>?)
          | <[^>]*+>?
          | \Z )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# In an address, "&copy=1" is a parameter and not a sign, so only escapes that end in a semicolon are decoded.
_HTML_ENTITY_PATTERN = re.compile(r"&#?\w+;")
# Python's \s is Unicode white space plus four control characters.
_WHITESPACE_PATTERN = re.compile(r"[^\S\x1c-\x1f]+")


class _ParsedPage:
    """A page as parallel lists with one place per piece of markup.

    ``texts`` holds the text before each piece. A start tag has its name in ``tags``, and in ``ends`` the place
    where its element ends.
    """

    def __init__(self, source: str):
        self.texts, _, is_end, names, self.attributes, is_whole = zip(
            *_TOKEN_PATTERN.findall(source)
        )
        self.tags: list[str | None] = [None] * len(names)
        self.ends = [len(names)] * len(names)
        self._open: list[int] = []
        self._open_by_tag: dict[str, list[int]] = defaultdict(list)
        for place, tag in enumerate(map(str.lower, names)):
            if is_whole[place] and is_end[place]:
                if same := self._open_by_tag.get(tag):
                    self._close(place, same[-1])
            elif is_whole[place]:
                self._start(place, tag)

    def _start(self, place: int, tag: str) -> None:
        if tag in IMPLIED_END_TAGS:
            ended, barrier = map(self._innermost, IMPLIED_END_TAGS[tag])
            if ended > barrier:
                self._close(place, ended)
        self.tags[place] = tag
        if tag in VOID_TAGS:
            self.ends[place] = place
        else:
            self._open.append(place)
            self._open_by_tag[tag].append(place)

    def _innermost(self, tags: Collection[str]) -> int:
        """Where the innermost open element with one of the tags starts, or -1. It never walks the open elements."""
        return max(
            (same[-1] for tag in tags if (same := self._open_by_tag.get(tag))),
            default=-1,
        )

    def _close(self, place: int, start: int) -> None:
        """End an open element, and all within it."""
        while self.ends[start] != place:
            self.ends[self._open_by_tag[self.tags[self._open.pop()]].pop()] = place


@dataclass(slots=True)
class Element:
    """The stretch of a page that an element covers. A search that finds nothing gives an empty element."""

    page: _ParsedPage
    start: int = 0
    end: int = 0
    tag: str = ""
    attributes: str = ""

    def get(self, attribute: str) -> str | None:
        """An attribute's decoded value, or None if the element lacks it."""
        value = _get_raw_attribute(self.attributes, attribute)
        return value and _HTML_ENTITY_PATTERN.sub(
            lambda escape: _unescape_html(escape[0]), value
        )

    def first(self, name: str, after: "Element | None" = None) -> "Element":
        """The first descendant with a tag (``"h1"``) or class (``".card"``), or the first that starts after another."""
        page = self.page
        class_name = name[1:] if name[0] == "." else None
        tags, attributes = page.tags, page.attributes
        for at in range(max(self.start, after.start if after else -1) + 1, self.end):
            if tags[at] == name or (
                class_name and tags[at] and _has_class(attributes[at], class_name)
            ):
                return Element(page, at, page.ends[at], tags[at], attributes[at])
        return Element(page)

    def all(self, name: str) -> Iterator["Element"]:
        """The descendants with a tag or class, in document order."""
        found = self.first(name)
        while found.tag:
            yield found
            found = self.first(name, after=found)

    def text(self) -> str | None:
        """The shown text, decoded, with white space collapsed and trimmed; None if there is none."""
        shown = "".join(
            map(_unescape_html, self.page.texts[self.start + 1 : self.end + 1])
        )
        if "  " in shown or not shown.isprintable():
            shown = _WHITESPACE_PATTERN.sub(" ", shown)
        return shown.strip(" ") or None


def parse_html(source: str | None) -> Element:
    """A page without its comments, scripts and styles. Unclosed elements end with it; half a tag is dropped."""
    page = _ParsedPage(source or "")
    return Element(page, -1, len(page.tags))


def _get_raw_attribute(attributes: str, wanted: str) -> str | None:
    for name, double_quoted, single_quoted, bare in _ATTRIBUTE_PATTERN.findall(
        attributes
    ):
        if name.lower() == wanted:
            return double_quoted or single_quoted or bare
    return None


def _has_class(attributes: str, name: str) -> bool:
    return (
        name in attributes
        and name in (_get_raw_attribute(attributes, "class") or "").split()
    )


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:  # A numeric escape with thousands of digits.
        return text
