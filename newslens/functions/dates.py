"""Date and timestamp expressions. All results are independent of the session time zone."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_from_unix_date,
    find_in_set,
    floor,
    lit,
    regexp_extract,
    trim,
    unix_seconds,
)

from newslens.functions.columns import ColumnOrName

SECONDS_PER_DAY = 24 * 60 * 60

# English month names, as they appear on story pages.
MONTHS = "January February March April May June July August September October November December".split()

_ISO_DATE = r"\A(\d{4}-\d\d-\d\d)(?:[ T]\d\d?:\d\d.*)?\z"
_SLASHED_DATE = r"\A(\d\d?)/(\d\d?)/(\d{4})\z"
_MONTH_NAMES = MONTHS + [month[:3] for month in MONTHS]
_MONTH_NAME_DATE = rf"\A({'|'.join(_MONTH_NAMES)}) (\d\d?)(?:st|nd|rd|th)?, (\d{{4}})\z"
_UTC_INSTANT = r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ)\z"


def parse_mixed_date(text: ColumnOrName) -> Column:
    """Read ``2024-06-30`` (a following time is dropped), ``6/30/2024`` or ``June 30th, 2024``.

    The format is chosen per value. Anything else, and impossible days, give null.
    """
    trimmed = trim(text)

    def parse_month_first(
        pattern: str, to_month_number: Callable[[Column], Column]
    ) -> Column:
        month, day, year = (
            regexp_extract(trimmed, pattern, group) for group in (1, 2, 3)
        )
        return concat_ws("-", year, to_month_number(month), day).try_cast("date")

    return coalesce(
        regexp_extract(trimmed, _ISO_DATE, 1).try_cast("date"),
        parse_month_first(_SLASHED_DATE, lambda digits: digits),
        parse_month_first(
            _MONTH_NAME_DATE,
            lambda name: (find_in_set(name, lit(",".join(_MONTH_NAMES))) - 1) % 12 + 1,
        ),
    )


def parse_utc_instant(text: ColumnOrName) -> Column:
    """Read a time written exactly like ``2024-07-03T09:15:00Z``; anything else gives null."""
    return regexp_extract(text, _UTC_INSTANT, 1).try_cast("timestamp")


def utc_day(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / SECONDS_PER_DAY).cast("int"))
