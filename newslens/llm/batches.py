"""Helpers for the Arrow batches that tasks work on."""

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Working memory is some thirty times the input that is handled at once.
SLICE_BYTES = 4 * 2**20


def iter_slices(
    values: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Non-empty runs of rows, in order, each within ``SLICE_BYTES`` unless it is a single row."""
    if len(values) > 1 and values.nbytes > SLICE_BYTES:
        yield from iter_slices(values[: len(values) // 2])
        yield from iter_slices(values[len(values) // 2 :])
    elif len(values):
        yield values


def batch_udf(
    compute: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """A column function that runs ``compute`` on slices of bounded size. Directly nested calls share one worker."""

    def by_slice(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield from map(compute, iter_slices(values))
        pa.default_memory_pool().release_unused()

    return arrow_udf(by_slice, return_type)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by the numeric ``key`` anew, so that no group of equal keys spans two."""
    held = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*held, batch])
        keys = rows[key].to_numpy()
        last_group = np.searchsorted(keys, keys[-1])
        held = [rows[last_group:]]
        yield rows[:last_group]
    yield from held


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(lists: pa.Array) -> np.ndarray:
    """The bounds of each list within ``lists.flatten()``. A null list is empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Cut ``values`` into lists at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The CRC-32 of each run of ids, taken as little-endian unsigned 32-bit integers."""
    wide = ids.astype("<u4")
    return np.array(
        [zlib.crc32(wide[start:end]) for start, end in pairwise(offsets.tolist())],
        np.int64,
    )


@dataclass(frozen=True, eq=False)
class EncodedWords:
    """The words of several texts in reading order: word ``i`` is ``distinct[codes[i]]`` and stands in ``rows[i]``."""

    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split at white space. A null text has no words."""
        return cls.of_lists(pc.utf8_split_whitespace(texts))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        """From texts that are already split. Empty strings are no words."""
        coded = lists.flatten().dictionary_encode()
        codes = coded.indices.to_numpy()
        rows = np.repeat(np.arange(len(lists)), np.diff(list_offsets(lists)))
        filled = pc.binary_length(coded.dictionary).to_numpy()[codes] > 0
        return cls(rows[filled], codes[filled], coded.dictionary)
