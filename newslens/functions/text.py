"""Tokenisation and named entity extraction."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    split,
    substring,
    transform,
    trim,
    when,
)

from newslens.functions.columns import ColumnOrName

WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
WORD = f"[{WORD_CHARACTERS}]+"
TOKEN = WORD + r"|\P{IsWhite_Space}"
# A sequence of capitalised words. The group is possessive because Java matches a greedy one by recursion, which
# overflows the stack on a long text in Title Case.
ENTITY = r"\p{Lu}[\p{L}\p{N}]*(?: \p{Lu}[\p{L}\p{N}]*)*+"

# A function that returns the distinct entities in a text.
Extractor = Callable[[ColumnOrName], Column]

_QUOTED = r"""(?:'[^']*+'|"[^"]*+")"""
_QUOTED_LIST = rf"\A\s*+\[\s*+{_QUOTED}(?:\s*+,\s*+{_QUOTED})*+\s*+\]\s*+\z"


def _extract_matches(text: ColumnOrName, pattern: str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or only Unicode whitespace."""
    return ~coalesce(text, lit("")).rlike(r"\P{IsWhite_Space}")


def tokens(text: ColumnOrName) -> Column:
    """Tokenise text into words and single symbols, preserving order and case. Null returns an empty array."""
    return _extract_matches(text, TOKEN)


def words(text: ColumnOrName) -> Column:
    """Extract lowercase words (Unicode letters, marks and numbers), keeping duplicates. All models use these features."""
    return _extract_matches(lower(text), WORD)


def entities(text: ColumnOrName) -> Column:
    """Extract distinct sequences of capitalised words, in order of first appearance.

    This heuristic needs no model but, unlike ``models.tagger``, mistakes sentence starts and Title Case for entities.
    """
    return array_distinct(_extract_matches(text, ENTITY))


def normalize_entities(names: ColumnOrName) -> Column:
    """Join an array of entities into one lowercase string of ASCII letters, digits and spaces."""
    # Extracting and joining the allowed characters is several times faster in Spark than replacing the rest.
    return array_join(_extract_matches(lower(array_join(names, " ")), "[a-z0-9 ]+"), "")


def split_words(text: ColumnOrName) -> Column:
    """Split on single spaces and drop empty strings."""
    return array_remove(split(text, " "), "")


def entity_words(text: ColumnOrName, extract: Extractor = entities) -> Column:
    """Return the normalised words of a text's entities; a word is repeated for each entity that contains it."""
    return split_words(normalize_entities(extract(text)))


def parse_tags(tags: ColumnOrName) -> Column:
    """The strings of a list written like ``['Budget', "Workers' Rights"]``; other values give an empty list."""
    well_formed = when(regexp_like(tags, lit(_QUOTED_LIST)), trim(tags))
    return transform(
        _extract_matches(well_formed, _QUOTED),
        lambda tag: substring(tag, 2, length(tag) - 2),
    )
