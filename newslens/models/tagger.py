"""Named entity recognition with a pluggable tagger, such as the table-backed ``perceptron.PerceptronTagger``."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, arrow_udf

from newslens.functions.columns import ColumnOrName
from newslens.functions import text as text_functions
from newslens.models.arrays import list_parent_indices

# Takes a batch of token lists and returns one IOB tag, such as "B-PER", "I-PER" or "O", per token of the batch.
Tagger = Callable[[pa.ListArray], pa.Array]

# Entity types for each output column, as named in common tag sets. Other types are ignored.
TYPES_BY_COLUMN = {
    "people": ("PER", "PERSON"),
    "places": ("LOC", "LOCATION", "GPE", "PLACE"),
    "organizations": ("ORG", "ORGANIZATION"),
}
_COLUMN_NUMBERS = {
    entity_type: index
    for index, types in enumerate(TYPES_BY_COLUMN.values())
    for entity_type in types
}


def make_batch_tagger(tag_fn: Callable[[list[str]], list[str]]) -> Tagger:
    """Wrap a single-text tagger, as provided by most NLP libraries, so that it accepts batches."""
    return lambda batch: pa.array(
        [t for tokens in batch.to_pylist() if tokens for t in tag_fn(tokens)],
        pa.string(),
    )


def tagged_entities(text: ColumnOrName, load_tagger: Callable[[], Tagger]) -> Column:
    """Return distinct entity names in order of first appearance. Drop-in for ``functions.text.entities``."""
    return array_distinct(_extract_mentions(text, load_tagger)["name"])


def tag_entities(df: DataFrame, load_tagger: Callable[[], Tagger]) -> DataFrame:
    """Add the distinct ``entities`` of each ``text`` in order, and its ``people``, ``places`` and ``organizations``."""

    def get_entity_names(column_id: int) -> Column:
        return array_distinct(
            F.filter("mentions", lambda mention: mention["column"] == column_id)["name"]
        )

    return df.withColumn("mentions", _extract_mentions("text", load_tagger)).select(
        *df.columns,
        array_distinct("mentions.name").alias("entities"),
        *[
            get_entity_names(column_id).alias(column)
            for column_id, column in enumerate(TYPES_BY_COLUMN)
        ],
    )


def _extract_mentions(text: ColumnOrName, load_tagger: Callable[[], Tagger]) -> Column:
    """Extract each entity mention's ``name`` and output ``column`` index. The tagger is loaded once per task."""

    @arrow_udf("array<struct<name: string, column: bigint>>")
    def tag_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tagger = load_tagger()
        for token_lists in batches:
            yield _decode_bio_tags(token_lists, tagger(token_lists))

    return tag_batches(text_functions.tokens(text))


def _decode_bio_tags(token_lists: pa.ListArray, tags: pa.Array) -> pa.ListArray:
    """Join tagged tokens into space-separated mentions. A mention starts at a B tag, a type change or a new text."""
    tokens = token_lists.flatten()
    row_ids = list_parent_indices(token_lists)
    encoded_tags = tags.dictionary_encode()
    if len(tags) != len(tokens):
        raise ValueError(f"the tagger gave {len(tags)} tags for {len(tokens)} tokens")
    tag_to_column = [
        _COLUMN_NUMBERS.get(tag.partition("-")[2], -1)
        for tag in encoded_tags.dictionary.to_pylist()
    ]
    column_ids = np.array(tag_to_column, np.int64)[encoded_tags.indices.to_numpy()]
    is_b_tag = np.asarray(pc.starts_with(tags, "B"))
    in_span = column_ids >= 0
    starts = in_span & (
        is_b_tag
        | (np.diff(column_ids, prepend=-1) != 0)
        | (np.diff(row_ids, prepend=-1) != 0)
    )
    spans = pa.ListArray.from_arrays(
        np.append(np.flatnonzero(starts[in_span]), in_span.sum()),
        tokens.filter(in_span),
    )
    mentions = pa.StructArray.from_arrays(
        [pc.binary_join(spans, " "), column_ids[starts]], ["name", "column"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids[starts], np.arange(len(token_lists) + 1)), mentions
    )
