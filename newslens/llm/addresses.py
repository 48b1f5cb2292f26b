"""Extraction of the URL components used as grouping keys for pages."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lower, regexp_extract

from newslens.functions.columns import ColumnOrName, empty_as_null

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# Under a country-code TLD, these labels form public suffixes shared by unrelated owners, such as co.uk.
_DOMAIN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


def extract_host(url: ColumnOrName) -> Column:
    """Return the lowercase host of a URL, or null if there is none. The scheme is optional."""
    return empty_as_null(regexp_extract(lower(url), _HOST, 1))


def extract_domain(host: ColumnOrName) -> Column:
    """The registered domain: ``example.co.uk`` for ``news.example.co.uk``. A host without dots is its own."""
    return coalesce(empty_as_null(regexp_extract(host, _DOMAIN, 1)), host)


def extract_suffix(host: ColumnOrName) -> Column:
    """Return the top-level domain, or an empty string for a single-label or numeric host."""
    return regexp_extract(host, r"\.([a-z][a-z0-9-]*)$", 1)
