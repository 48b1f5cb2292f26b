"""Tokenise an HTML page into a balanced token stream in linear time, even if the markup is malformed.

Only block elements that contain text become tokens. Inline markup is flattened into the text of its block; comments,
scripts and styles are dropped. A single ``<br>`` is treated as whitespace, and two in a row end the block.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

TEXT = "#text"
END = "/"
# Label suffix for menus and for elements whose tag, role, class or id marks them as boilerplate.
BOILERPLATE_MARKER = "!"
# A list or slot with a larger fraction of link text is treated as a menu.
MAX_LINK_DENSITY = 0.6
# Beyond this depth, a chain of same-label elements collapses into one, and an element whose subtree is at least this
# deep only acts as a block separator. This bounds the recursion depth when traversing a page.
MAX_DEPTH = 48

# Tags that can appear in an article body in any order and any number of times.
PROSE_TAGS = frozenset(
    "p h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The outermost element of each of these kinds is always kept as a token, regardless of nesting depth.
_SIGNIFICANT_KINDS = frozenset(
    [BOILERPLATE_MARKER, "article", "main", "ul", "ol", "dl"]
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var button label svg".split()
)
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside dialog form fieldset select button label svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pager pagination toolbar header masthead topbar footer "
    "contentinfo copyright sidebar aside complementary widget related recommended share sharing social notice notices "
    "alert cookie cookies consent gdpr popup modal dialog banner ad ads advert adverts advertisement advertising "
    "sponsor sponsored promo form login signup subscribe newsletter comment comments reply replies discussion "
    "alertdialog adslot adunit adsbygoogle commentlist respond "
    "werbung anzeige publicite publicidad kommentar kommentare commentaire commentaires comentario comentarios".split()
)
# Classes such as "has-sidebar", "tag-social" and "comments-open" say what an element has or is about, not what it is.
_MODIFIER_CLASS = re.compile(
    r"(?:has|with|without|no|layout|tag|category|topic|content-sidebar)[-_].*|(?:comments|ads?)-(?:open|closed|free)"
)
# The open elements that each start tag implicitly closes. Any block element closes a paragraph.
_CELLS = {"p", "td", "th"}
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(("dt", "dd"), {"p", "dt", "dd"}),
    **dict.fromkeys(("td", "th"), _CELLS),
    "tr": {*_CELLS, "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {*_CELLS, "tr", "thead", "tbody"}),
}
_CLOSED_BY_ANY_BLOCK = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) (?:[^>]*+(?<=/)>|.*?(?:</\1\s*+>|\Z))
           | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,9})[0-9]*")


class Page(NamedTuple):
    """A tokenised page. ``tokens`` holds element labels, ``TEXT`` and ``END``; the n-th ``TEXT`` is ``blocks[n]``."""

    tokens: list[str]
    blocks: list[str]
    link_chars: list[int]


def extract_tag(label: str) -> str:
    """Return the tag name from a label such as ``div.story`` or ``nav!``."""
    return label.partition(".")[0].removesuffix(BOILERPLATE_MARKER)


def read_page(html: str) -> Page:
    """Tokenise a whole page. Unclosed elements are closed with their parent, and unmatched end tags are ignored."""
    parser, parts = _PageParser(), _MARKUP.split(html)
    parser.add_text(parts[0].removeprefix("\ufeff"))
    for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
        if tag and tag[0] == "/":
            parser.close(tag[1:].lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag, the letters of its first class (or id), and the boilerplate marker if applicable."""
    name = ""
    is_boilerplate = tag in _BOILERPLATE_TAGS
    if attributes:
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        # Ignore the id of a heading or paragraph, since it is usually generated from the text.
        names = f"{attrs.get('class', '')} {'' if tag in PROSE_TAGS or tag == 'h1' else attrs.get('id', '')}".split()
        is_boilerplate = (
            is_boilerplate
            or _is_hidden(attrs)
            or _has_boilerplate_name(tag, names, attrs)
        )
        name = "." + "-".join(_NAME_WORD.findall(names[0])) if names else ""
        tag = attrs["role"] if attrs.get("role") in ("main", "article") else tag
    return tag + name + BOILERPLATE_MARKER if is_boilerplate else tag + name


def _is_hidden(attrs: dict[str, str]) -> bool:
    style_match = _HIDING_STYLE.search(attrs.get("style", ""))
    return "hidden" in attrs or attrs.get("aria-hidden") == "true" or bool(style_match)


def _has_boilerplate_name(tag: str, names: list[str], attrs: dict[str, str]) -> bool:
    semantic_names = [name for name in names if not _MODIFIER_CLASS.fullmatch(name)]
    words = _NAME_WORD.findall(" ".join([*semantic_names, attrs.get("role", "")]))
    matches = _BOILERPLATE_WORDS.intersection(
        map(str.lower, [*words, attrs.get("aria-label", "")])
    )
    return bool(matches - {"header"} if tag in HEADING_TAGS else matches)


def _subtree_heights(tokens: list[str], chained: set[int]) -> dict[int, int]:
    """Return each element's subtree height, keyed by its label's token index. ``chained`` elements add no height."""
    heights, stack = {-1: 0}, [-1]
    for index, token in enumerate(tokens):
        if token == END:
            child = stack.pop()
            heights[stack[-1]] = max(
                heights[stack[-1]], heights[child] + (child not in chained)
            )
        elif token != TEXT:
            heights[index] = 0
            stack.append(index)
    return heights


def _collapse_deep_nesting(tokens: list[str], chained: set[int]) -> list[str]:
    """Collapse long chains of nested elements, preserving all text and the structure at both ends of each chain."""
    output = []
    heights = _subtree_heights(tokens, chained)
    stack = []
    open_kinds = Counter()
    for index, token in enumerate(tokens):
        should_emit = True
        if token == END:
            should_emit, kind = stack.pop()
            open_kinds[kind] -= 1
        elif token != TEXT:
            kind = None
            if len(stack) >= MAX_DEPTH and (
                index in chained or heights[index] >= MAX_DEPTH
            ):
                kind = (
                    BOILERPLATE_MARKER
                    if token.endswith(BOILERPLATE_MARKER)
                    else extract_tag(token)
                )
                should_emit = kind in _SIGNIFICANT_KINDS and not open_kinds[kind]
            stack.append((should_emit, kind))
            open_kinds[kind] += 1
        if should_emit:
            output.append(token)
    return output


class _PageParser:
    """Incremental parser that builds a ``Page`` from start tags, end tags and text."""

    def __init__(self):
        self._page = Page([], [], [])
        # Stack of open elements: (tag, token index, preceding character count, preceding link character count).
        self._open: list[tuple[str, int, int, int]] = []
        self._open_counts = Counter()
        self._too_deep = False
        # Token indices of deep elements whose only child, or unclosed last child, has the same label.
        self._chained: set[int] = set()
        self._last_place, self._last_unclosed = 0, False
        self._all_chars = self._all_link_chars = 0
        self._pieces: list[str] = []
        self._link_chars = 0
        self._link_level: int | None = None
        self._muted: list[str] = []
        self._after_break = False

    def add_text(self, text: str) -> None:
        if self._muted:
            return
        if "&" in text:
            text = unescape(_LONG_NUMBER.sub(r"&#\1", text) if "&#" in text else text)
        self._pieces.append(text)
        self._after_break = self._after_break and text.isspace()
        if self._link_level is not None:
            self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _INLINE_TAGS:
            self._open_inline(tag, attributes)
        elif tag == "br" and not self._after_break:
            self._pieces.append(" ")
            self._after_break = True
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag not in _IGNORED_TAGS and "svg" not in self._muted[:1]:
            self._end_block()
            while self._open and self._open[-1][0] in _IMPLICITLY_CLOSED_TAGS.get(
                tag, _CLOSED_BY_ANY_BLOCK
            ):
                self._pop()
            self._open.append(
                (tag, len(self._page.tokens), self._all_chars, self._all_link_chars)
            )
            self._page.tokens.append(_build_label(tag, attributes))
            self._too_deep = self._too_deep or len(self._open) > MAX_DEPTH
            self._open_counts[tag] += 1

    def _open_inline(self, tag: str, attributes: str) -> None:
        if self._muted:
            self._muted += [tag] * (tag == self._muted[0])
        elif tag == "a":
            self._link_level = len(self._open) if "href" in attributes.lower() else None
        elif _build_label(tag, attributes).endswith(
            BOILERPLATE_MARKER
        ) and not attributes.endswith("/"):
            # Inside a code block, a class such as "comment" is only syntax highlighting.
            self._muted = [] if tag == "span" and self._open_counts["pre"] else [tag]

    def close(self, tag: str) -> None:
        if tag in self._muted[:1]:
            self._muted.pop()
        elif tag == "a":
            self._link_level = None
        elif self._open_counts.get(tag):
            self._end_block()
            while self._pop(tag) != tag:
                pass

    def finish(self) -> Page:
        self._end_block()
        while self._open:
            self._pop()
        if self._too_deep:
            return self._page._replace(
                tokens=_collapse_deep_nesting(self._page.tokens, self._chained)
            )
        return self._page

    def _pop(self, end_tag: str | None = None) -> str:
        (tag, index, chars_before, link_chars_before), tokens = (
            self._open.pop(),
            self._page.tokens,
        )
        self._open_counts[tag] -= 1
        if self._link_level is not None and self._link_level > len(self._open):
            self._link_level = None
        if chars_before == self._all_chars:
            tokens.pop()
            return tag
        if len(self._open) >= MAX_DEPTH:
            last_child_has_same_label = (
                tokens[-1] == END and tokens[self._last_place] == tokens[index]
            )
            if last_child_has_same_label and (
                self._last_unclosed or self._last_place == index + 1
            ):
                self._chained.add(index)
            self._last_place, self._last_unclosed = index, tag != end_tag
        tokens.append(END)
        # Mark link-heavy lists as boilerplate so a menu never shares a slot with a sibling list in the article.
        is_list = tag in ("ul", "ol") and not tokens[index].endswith(BOILERPLATE_MARKER)
        if is_list and self._all_link_chars - link_chars_before > MAX_LINK_DENSITY * (
            self._all_chars - chars_before
        ):
            tokens[index] += BOILERPLATE_MARKER
        return tag

    def _end_block(self) -> None:
        self._muted, self._after_break = [], False
        if not self._pieces:
            return
        text = "".join(self._pieces)
        if "  " in text or not text.isprintable():
            text = _WHITE_SPACE.sub(" ", text)
        if text := text.strip(" "):
            self._page.tokens.append(TEXT)
            self._page.blocks.append(text)
            self._page.link_chars.append(self._link_chars)
            self._all_chars += len(text)
            self._all_link_chars += self._link_chars
        self._pieces, self._link_chars = [], 0
