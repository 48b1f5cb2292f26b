"""Parsing and serialisation of the JSON payloads exchanged between jobs."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)

from newslens.functions.columns import ColumnOrName

# Schemas of the two record types on the processed topic, with fields in serialisation order.
HEADLINE_FIELDS = {
    "source": "string",
    "heading": "string",
    "sentiment": "array<string>",
    "category": "string",
    "bias_rating": "array<string>",
}
COUNT_FIELDS = {"word": "string", "count": "bigint"}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
# Envelope field name. It is random so that no input can forge the sentinel and close the envelope early.
_SENTINEL = f"s{secrets.token_hex(8)}"


def parse_json_object(text: ColumnOrName, fields: dict[str, str]) -> Column:
    """Parse the given fields into a struct, or return null unless the text is exactly one valid JSON object.

    On its own, ``from_json`` returns partial results for a truncated object and ignores content after a complete
    one. The text is therefore wrapped in an array with a trailing sentinel, which is parsed only if the text is
    well-formed. The result is parsed once however many filters read it, and must be selected as a top-level column.
    """
    fields_ddl = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in fields.items()
    )
    envelope = from_json(
        concat(lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')),
        f"{_SENTINEL} array<struct<{fields_ddl}, {_SENTINEL}: boolean>>, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_envelope(parsed: Column) -> Column:
        items = parsed[_SENTINEL]
        is_valid = (
            parsed["damage"].isNull() & (size(items) == 2) & get(items, 1)[_SENTINEL]
        )
        return when(is_valid, get(items, 0).dropFields(_SENTINEL))

    return explode(transform(array(envelope), unwrap_envelope))


def headline_json() -> Column:
    """Serialise a labelled headline as JSON for the dashboard, omitting null fields."""
    return to_json(struct(*HEADLINE_FIELDS), {"ignoreNullFields": "true"})


def count_json() -> Column:
    """Serialise a word and its running total as JSON for the dashboard."""
    return to_json(struct(*COUNT_FIELDS))
