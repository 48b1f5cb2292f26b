"""Helpers for converting vectors between Arrow and NumPy, and for summing NumPy results across a cluster."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length, non-null lists to a float64 matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy().astype(np.float64, copy=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_lists(matrix: np.ndarray, missing: np.ndarray | None = None) -> pa.ListArray:
    """Convert a matrix to an Arrow list array, with nulls where ``missing`` is true."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, matrix.ravel(), mask=None if missing is None else pa.array(missing)
    )


def list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each element in ``lists.flatten()``."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def sparse_product(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray | float,
    num_rows: int,
    dense: np.ndarray,
) -> np.ndarray:
    """Compute ``S @ dense``, where ``S`` is a sparse matrix in coordinate (COO) format with ``num_rows`` rows.

    Processes one column of ``dense`` at a time, so memory scales only with the number of entries. The summation
    order is fixed, so identical rows give identical results regardless of their position in the batch.
    """
    product = np.zeros((num_rows, dense.shape[1]))
    for idx, column in enumerate(dense.T):
        product[:, idx] = np.bincount(
            row_indices, values * column[col_indices], minlength=num_rows
        )
    return product


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Sequence],
    shapes: Sequence[tuple[int, ...]],
) -> list[np.ndarray]:
    """Apply ``batch_fn`` to each Arrow batch of ``df`` and sum the returned arrays, which must match ``shapes``.

    Each task computes a partial sum and Spark aggregates these, so only the final totals are collected to the driver.
    """
    end_offsets = np.cumsum([math.prod(shape) for shape in shapes])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(end_offsets[-1])
        for batch in batches:
            partial_sum += np.concatenate(
                [np.ravel(array) for array in batch_fn(batch)]
            )
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"place": nonzero_indices, "value": partial_sum[nonzero_indices]}
        )

    sums = (
        df.mapInArrow(sum_partition, "place bigint, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    flat_sums = np.zeros(end_offsets[-1])
    flat_sums[sums[0].to_numpy()] = sums[1].to_numpy()
    return [
        array.reshape(shape)
        for array, shape in zip(np.split(flat_sums, end_offsets[:-1]), shapes)
    ]
