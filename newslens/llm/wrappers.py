"""Wrapper induction: infer union-free regular expressions over token streams by alignment (Crescenzi et al., 2001).

A wrapper is initialised from one page and generalised by aligning it with each further page. A text mismatch becomes
a slot. On a tag mismatch, the extra node is merged into a repetition if it matches its neighbour, and is otherwise
marked optional. Token streams are balanced, so the expression is a tree and each sibling list is aligned independently.
"""

import json
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple, Self

from newslens.llm.html_tokens import (
    END,
    BOILERPLATE_MARKER,
    PROSE_TAGS,
    TEXT,
    Page,
    extract_tag,
)

GROUP = "()"
# Up to this many containers with the same label are distinguished by position, until other pages show they repeat.
MAX_POSITIONS = 8
# Number of text and page checksums a slot retains for alignment when its distinct counts are computed elsewhere.
SKETCH_SIZE = 32
# Subtree depth used to compare siblings with the same label.
FEATURE_DEPTH = 5


class SlotStats(NamedTuple):
    """Statistics for a text slot: character count, link character count, and sorted text and page checksums.

    ``constants`` holds the checksums of individual blocks that appear in the slot on every page. Summarised stats
    store the distinct text and page counts in ``totals`` and retain only the smallest checksums.
    """

    chars: int
    link_chars: int
    texts: Sequence[int]
    pages: Sequence[int]
    constants: Sequence[int] = ()
    totals: Sequence[int] = ()

    @property
    def text_count(self) -> int:
        """The number of distinct texts."""
        return self.totals[0] if self.totals else len(self.texts)

    @property
    def page_count(self) -> int:
        """The number of distinct pages."""
        return self.totals[1] if self.totals else len(self.pages)

    def summary(self, text_count: int, page_count: int) -> Self:
        """Return a copy with the given totals, truncating the checksum lists that otherwise grow with the host."""
        texts = self.texts[:SKETCH_SIZE]
        pages = self.pages[:SKETCH_SIZE]
        return SlotStats(
            self.chars,
            self.link_chars,
            texts,
            pages,
            self.constants,
            (text_count, page_count),
        )

    def plus(self, other: Self) -> Self:
        """Merge two sets of statistics. Summarised totals are lower bounds, so no page is counted twice."""
        merged = SlotStats(
            self.chars + other.chars,
            self.link_chars + other.link_chars,
            sorted({*self.texts, *other.texts}),
            sorted({*self.pages, *other.pages}),
            sorted(set(self.constants).intersection(other.constants)),
        )
        if not (self.totals or other.totals):
            return merged
        text_count = max(self.text_count, other.text_count, len(merged.texts))
        return merged.summary(
            text_count, max(self.page_count, other.page_count, len(merged.pages))
        )


class Pattern(NamedTuple):
    """A pattern tree node: an element with its children, a text slot, or a repeating ``GROUP`` of optional nodes.

    ``blocks`` holds the indices of the text blocks a slot matched in the current page; ``checksums`` holds their CRCs.
    """

    label: str
    parts: tuple[Self, ...] = ()
    optional: bool = False
    repeated: bool = False
    usage: SlotStats | None = None
    blocks: tuple[int, ...] = ()
    checksums: tuple[int, ...] = ()

    def expression(self) -> str:
        """Format the pattern as a readable regular expression, such as ``<ul>(<li>#text</>)+</>``."""
        inner = "".join([part.expression() for part in self.parts])
        text = (
            TEXT
            if self.label == TEXT
            else inner if self.label == GROUP else f"<{self.label}>{inner}</>"
        )
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({text}){quantifier}" if quantifier else text

    def size(self) -> int:
        """Count the elements, slots and groups in the tree."""
        return 1 + sum(part.size() for part in self.parts)

    def slots(self) -> list[Self]:
        """Return the text slots in document order."""
        return (
            [self]
            if self.label == TEXT
            else [slot for part in self.parts for slot in part.slots()]
        )

    def with_slots(self, slots: Iterator[Self]) -> Self:
        """Return a copy with each text slot replaced by the next item from ``slots``."""
        if self.label == TEXT:
            return next(slots)
        return Pattern(
            self.label,
            tuple([part.with_slots(slots) for part in self.parts]),
            self.optional,
            self.repeated,
        )

    def summary(self, totals: Iterable[Sequence[int]]) -> Self:
        """Return a copy with each slot's statistics summarised by its distinct text and page counts."""
        pairs = zip(self.slots(), totals, strict=True)
        return self.with_slots(
            slot._replace(usage=slot.usage.summary(*counts)) for slot, counts in pairs
        )

    def to_json(self) -> str:
        """Serialise the pattern to JSON, omitting matches from the current page."""
        return json.dumps(_pattern_to_lists(self), separators=(",", ":"))

    @staticmethod
    def from_json(text: str) -> "Pattern":
        """Deserialise a pattern written by ``to_json``."""
        return _pattern_from_lists(*json.loads(text))


def _pattern_to_lists(pattern: Pattern) -> list:
    return [
        pattern.label,
        [_pattern_to_lists(part) for part in pattern.parts],
        pattern.optional,
        pattern.repeated,
        pattern.usage,
    ]


def _pattern_from_lists(
    label: str, parts: list, optional: bool, repeated: bool, stats: list | None
) -> Pattern:
    return Pattern(
        label,
        tuple(_pattern_from_lists(*part) for part in parts),
        optional,
        repeated,
        stats and SlotStats(*stats),
    )


def infer_page_pattern(page: Page) -> Pattern:
    """Infer a wrapper from a single page, treating only runs of prose and long lists as repetitions."""
    label_stack = ["html"]
    sibling_stack = [[]]
    block_idx = 0
    boilerplate_depth = 0
    longest_block = ""
    for token in page.tokens:
        if token == TEXT:
            sibling_stack[-1].append(
                Pattern(TEXT, (), False, False, None, (block_idx,))
            )
            if not boilerplate_depth and len(page.blocks[block_idx]) > len(
                longest_block
            ):
                longest_block = page.blocks[block_idx]
            block_idx += 1
        elif token == END:
            boilerplate_depth -= label_stack[-1].endswith(BOILERPLATE_MARKER)
            element = Pattern(label_stack.pop(), _collapse_repeats(sibling_stack.pop()))
            sibling_stack[-1].append(element)
        else:
            boilerplate_depth += token.endswith(BOILERPLATE_MARKER)
            label_stack.append(token)
            sibling_stack.append([])
    # Identify a page by its longest block so that duplicate pages don't make the article look like template text.
    return _with_slot_stats(
        Pattern("html", _collapse_repeats(sibling_stack[0])),
        page,
        zlib.crc32(longest_block.encode()),
    )


def _with_slot_stats(pattern: Pattern, page: Page, page_checksum: int) -> Pattern:
    label, parts, optional, repeated, _, blocks, _ = pattern
    if label != TEXT:
        return Pattern(
            label,
            tuple([_with_slot_stats(part, page, page_checksum) for part in parts]),
            optional,
            repeated,
        )
    texts = [page.blocks[idx] for idx in blocks]
    link_chars = sum([page.link_chars[idx] for idx in blocks])
    checksums = tuple([zlib.crc32(text.encode()) for text in texts])
    text = "".join(texts)
    stats = SlotStats(
        len(text),
        link_chars,
        [zlib.crc32(text.encode())],
        [page_checksum],
        sorted(set(checksums)),
    )
    return Pattern(TEXT, (), optional, repeated, stats, blocks, checksums)


def generalise(first: Pattern, second: Pattern) -> Pattern:
    """Merge two patterns into one that matches anything either does. Labels must be equal unless either is a group."""
    if GROUP in (first.label, second.label):
        return _build_repeated_pattern([first, second])
    optional = first.optional or second.optional
    repeated = first.repeated or second.repeated
    if first.label == TEXT:
        stats = first.usage and first.usage.plus(second.usage)
        matches = first.blocks + second.blocks, first.checksums + second.checksums
        return Pattern(TEXT, (), optional, repeated, stats, *matches)
    if [part.label for part in first.parts] == [
        part.label for part in second.parts
    ] and _same_groups(first, second):
        return Pattern(
            first.label,
            tuple(map(generalise, first.parts, second.parts)),
            optional,
            repeated,
        )
    return Pattern(
        first.label,
        _collapse_repeats(_resolve_mismatches(_align(first.parts, second.parts))),
        optional,
        repeated,
    )


def _members(pattern: Pattern) -> tuple[Pattern, ...]:
    return pattern.parts if pattern.label == GROUP else (pattern,)


def _labels(patterns: Sequence[Pattern]) -> set[str]:
    return {member.label for pattern in patterns for member in _members(pattern)}


def _same_groups(first: Pattern, second: Pattern) -> bool:
    return all(
        _labels([a]) == _labels([b])
        for a, b in zip(first.parts, second.parts)
        if a.label == GROUP
    )


class _Features(NamedTuple):
    """Features that distinguish patterns with the same label: allowed labels, required labels and text checksums."""

    allowed: set[str]
    required: set[str]
    texts: set[int]

    @staticmethod
    def of(pattern: Pattern) -> "_Features":
        features, level = _Features(set(), set(), set()), [(pattern, True)]
        for _ in range(FEATURE_DEPTH):
            for part, required in level:
                label = (
                    "#links"
                    if part.usage and 2 * part.usage.link_chars > part.usage.chars
                    else part.label
                )
                features.allowed.add(label)
                features.required.update([label] * (required and label != GROUP))
                features.texts.update(part.usage.texts if part.usage else ())
            level = [
                (child, required and not child.optional)
                for part, required in level
                for child in part.parts
            ]
        return features

    def likeness(self, other: Self) -> float:
        overlap = len(self.allowed & other.allowed) + 1
        missing = len(self.required - other.allowed) + len(
            other.required - self.allowed
        )
        return (
            (overlap / (overlap + 2 * missing)) ** 2
            + 0.01 * overlap
            + 0.5 * bool(self.texts & other.texts)
        )


def _align(
    first: Sequence[Pattern], second: Sequence[Pattern]
) -> Iterator[tuple[Pattern, bool]]:
    """Merge two lists along their maximum-weight common subsequence, yielding ``(pattern, is_matched)`` in order."""
    indices_by_label = defaultdict(list)
    second_features = [_Features.of(part) for part in second]
    for j, part in enumerate(second):
        for member in _members(part):
            indices_by_label[member.label].append(j)
    # Best alignment ending at or before each index of the second list, as (index, weight, linked list of pairs).
    alignments = [(-1, 0.0, None)]
    for i, part in enumerate(first):
        features = _Features.of(part)
        for j in sorted(
            {j for member in _members(part) for j in indices_by_label[member.label]},
            reverse=True,
        ):
            pos = bisect_left(alignments, j, key=itemgetter(0))
            _, weight, pairs = alignments[pos - 1]
            weight += features.likeness(second_features[j])
            if (
                pos == len(alignments)
                or alignments[pos][0] > j
                or alignments[pos][1] < weight
            ):
                alignments[
                    pos : bisect_left(alignments, weight, pos, key=itemgetter(1))
                ] = [(j, weight, (i, j, pairs))]
    matches = [(len(first), len(second))]
    pairs = alignments[-1][2]
    while pairs:
        matches.append(pairs[:2])
        pairs = pairs[2]
    next_i = next_j = 0
    for i, j in reversed(matches):
        yield from ((part, False) for part in (*first[next_i:i], *second[next_j:j]))
        if i < len(first):
            yield generalise(first[i], second[j]), True
        next_i, next_j = i + 1, j + 1


def _resolve_mismatches(aligned: Iterator[tuple[Pattern, bool]]) -> list[Pattern]:
    """Merge each unmatched node into a repetition with a structurally similar neighbour, or mark it optional."""
    parts, prev_matched = [], True
    for part, is_matched in aligned:
        part = part if is_matched else part._replace(optional=True)
        same_structure = (
            parts
            and parts[-1].label == part.label
            and _labels(parts[-1].parts) == _labels(part.parts)
        )
        if same_structure and not (is_matched and prev_matched):
            parts[-1], prev_matched = (
                _build_repeated_pattern([parts[-1], part]),
                is_matched or prev_matched,
            )
        else:
            parts.append(part)
            prev_matched = is_matched
    return parts


def _collapse_repeats(parts: Sequence[Pattern]) -> tuple[Pattern, ...]:
    """Collapse each span from the first to the last occurrence of a recurring label into one repeated pattern."""
    if len(parts) < 2:
        return tuple(parts)
    indices_by_label = defaultdict(list)
    for idx, part in enumerate(parts):
        for member in _members(part):
            indices_by_label[member.label].append(idx)
    span_ends = list(range(len(parts)))
    for label, indices in indices_by_label.items():
        if (
            len(indices) > MAX_POSITIONS
            or len(indices) > 1
            and (label == TEXT or extract_tag(label) in PROSE_TAGS)
        ):
            span_ends[indices[0]] = max(span_ends[indices[0]], indices[-1])
    collapsed, start, end = [], 0, 0
    for idx, part in enumerate(parts):
        end = max(end, span_ends[idx])
        if idx == end:
            collapsed.append(
                part
                if start == end
                else _build_repeated_pattern(parts[start : end + 1])
            )
            start = end + 1
    return tuple(collapsed)


def _build_repeated_pattern(parts: Sequence[Pattern]) -> Pattern:
    """Build ``(a)+`` if all parts share a label, otherwise ``((a)*(b)*)+``."""
    members_by_label = defaultdict(list)
    for part in parts:
        for member in _members(part):
            members_by_label[member.label].append(member)
    members = [generalise_all(patterns) for patterns in members_by_label.values()]
    if len(members) == 1:
        return members[0]._replace(
            optional=all(part.optional for part in parts), repeated=True
        )
    return Pattern(
        GROUP,
        tuple(member._replace(optional=True, repeated=True) for member in members),
        False,
        True,
    )


def generalise_all(patterns: Sequence[Pattern]) -> Pattern:
    """Generalise all patterns into one, using divide and conquer to keep long runs at O(n log n)."""
    mid = len(patterns) // 2
    return (
        generalise(generalise_all(patterns[:mid]), generalise_all(patterns[mid:]))
        if mid
        else patterns[0]
    )
