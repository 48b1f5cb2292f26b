"""Extraction of publisher hosts and other URL components."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, substring_index

from newslens.functions.columns import ColumnOrName, as_column, empty_as_null

# Placeholder sources for a URL without a host and for a headline replayed from the corpus.
NO_HOST_SOURCE = "user"
REPLAYED_SOURCE = "key"

# Captures the host: everything after an optional scheme and "www.", up to the first slash or colon.
HOST_PATTERN = r"^(?:https?://)?(?:www\.)?([^/:]+)"


def hostname(url: ColumnOrName) -> Column:
    """Return the publisher host used as a headline's key, or ``NO_HOST_SOURCE``. Matching is case-sensitive."""
    return coalesce(
        empty_as_null(regexp_extract(url, HOST_PATTERN, 1)), lit(NO_HOST_SOURCE)
    )


def is_publisher(source: ColumnOrName) -> Column:
    """Return whether a source is a real host rather than null or a placeholder."""
    source = as_column(source)
    return source.isNotNull() & ~source.isin(NO_HOST_SOURCE, REPLAYED_SOURCE)


def strip_query(url: ColumnOrName) -> Column:
    """Return the URL up to its first ``?``."""
    return substring_index(url, "?", 1)


def strip_fragment(url: ColumnOrName) -> Column:
    """Return the URL up to its first ``#``."""
    return substring_index(url, "#", 1)


def page_number(url: ColumnOrName) -> Column:
    """Return the ``page`` query parameter as an integer, or null if it is missing or invalid."""
    query = regexp_extract(strip_fragment(url), r"(?s)\?(.*)", 1)
    return regexp_extract(query, r"(?:\A|&)page=([0-9]+)(?:&|\z)", 1).try_cast("int")
