"""Exact top-k inner product search on integer vectors, using no-random-access aggregation (Fagin, Lotem and Naor, 2003).

Each dimension of a shard is stored as a list sorted by value. Weights can be positive or negative, so the lists are
scanned from both ends, and every unread value lies between the last two values read. This gives a lower and an upper
bound on each row's score. A query terminates once no other row can displace its current top ``k``, and exact scores
are computed only for those rows. All queries in a tile share a single scan of the lists.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, transform

from newslens.llm.vector_tiles import (
    SearchResult,
    VectorBatch,
    is_finite,
    search_in_tiles,
)

# Number of queries whose bounds are held in memory at a time.
_QUERY_BATCH_SIZE = 32
# _PROBE_FACTOR queries check for termination from the start of the scan. The rest start once the probes' candidates
# drop to _CANDIDATE_RATIO of the rows, to avoid computing bounds for every query while they are too loose to prune.
_PROBE_FACTOR = 2
_CANDIDATE_RATIO = 0.02
_INITIAL_DEPTH = 16


def quantise(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, quantising each ``x`` to ``floor(scale * x)``. Drop non-finite vectors."""
    quantised = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return vectors.where(is_finite("embedding")).select(
        "vec_id", quantised.alias("embedding")
    )


def top_k_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` vectors, excluding its own id, as query_id, rank (1-based), vec_id and score.

    Both inputs have ``vec_id`` and an integer ``embedding``. Ties are broken by ascending id. Rows with a null id,
    null vector or null element are ignored. Shorter vectors are zero-padded. Each id identifies one vector, and
    duplicates count once. Scores are clamped to the BIGINT range.
    """
    return search_in_tiles(
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries),
        partial(_search_tile, k),
        k,
        "bigint",
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<bigint>")
    )
    return typed_vectors.where(col("vec_id").isNotNull() & is_finite("embedding"))


class SortedLists:
    """Matrix columns stored as sorted lists, tracking the values seen for each row while scanning from both ends."""

    def __init__(self, values: np.ndarray):
        self._rows = np.argsort(values, axis=0)
        self._lists = np.take_along_axis(values, self._rows, axis=0)
        self._seen = np.zeros_like(values)
        self._unseen = np.ones_like(values)
        self.depth = 0

    def __len__(self) -> int:
        return len(self._lists)

    def read_on(self) -> None:
        """Quadruple the scan depth at both ends, reading at most a third of each list's remaining entries."""
        num_rows = len(self._lists)
        columns = np.arange(self._lists.shape[1])
        new_depth = min(
            4 * self.depth or _INITIAL_DEPTH,
            self.depth + math.ceil((num_rows - 2 * self.depth) / 6),
        )
        for entries in (
            slice(self.depth, new_depth),
            slice(num_rows - new_depth, num_rows - self.depth),
        ):
            self._seen[self._rows[entries], columns] = self._lists[entries]
            self._unseen[self._rows[entries], columns] = 0
        self.depth = new_depth

    def bounds(
        self, weights: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds of ``rows`` (sorted ascending) for each row of ``weights``."""
        endpoint_scores = (
            weights * self._lists[self.depth - 1],
            weights * self._lists[-self.depth],
        )
        rows = slice(None) if len(rows) == len(self._lists) else rows
        seen_scores = weights @ self._seen[rows].T
        unseen = self._unseen[rows].T
        return (
            seen_scores + np.minimum(*endpoint_scores) @ unseen,
            seen_scores + np.maximum(*endpoint_scores) @ unseen,
        )


class CandidateSet:
    """A batch of unresolved ``queries`` and the candidate ``rows`` for their top k. Ties go to the lower row index."""

    def __init__(
        self,
        queries: np.ndarray,
        weights: np.ndarray,
        self_match_rows: np.ndarray,
        rows: np.ndarray,
        k: int,
    ):
        self.queries, self.rows = queries, rows
        self._weights = weights
        self._own_rows = self_match_rows
        self._k = k

    def advance(self, lists: SortedLists) -> list[tuple[int, np.ndarray]]:
        """Prune rows that can no longer qualify and return the newly resolved queries with their top-k rows."""
        lower, upper = lists.bounds(self._weights[self.queries], self.rows)
        is_self = self._own_rows[self.queries, None] == self.rows
        lower[is_self] = upper[is_self] = -math.inf
        k = min(self._k, len(self.rows))
        threshold = np.partition(lower, -k, axis=1)[:, [-k]]
        viable = np.flatnonzero((upper >= threshold).any(axis=0))
        rows, lower, upper, is_self = (
            self.rows[viable],
            lower[:, viable],
            upper[:, viable],
            is_self[:, viable],
        )

        above = lower > threshold
        tied = lower == threshold
        wins_tie = np.cumsum(tied, axis=1, dtype=np.int32) - tied < k - above.sum(
            axis=1, keepdims=True
        )
        in_top_k = above | tied & wins_tie
        can_qualify = ~in_top_k & (
            (upper > threshold) | (upper == threshold) & wins_tie
        )
        pending = can_qualify.any(axis=1)
        resolved = [
            (query, rows[mask])
            for query, mask in zip(
                self.queries[~pending], (in_top_k & ~is_self)[~pending]
            )
        ]
        self.queries, self.rows = (
            self.queries[pending],
            rows[(in_top_k | can_qualify)[pending].any(axis=0)],
        )
        return resolved


def find_top_k_rows(
    lists: SortedLists, weights: np.ndarray, self_match_rows: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query with its top ``k`` rows, excluding any self-match, as soon as the scan resolves it."""
    all_rows = np.arange(len(lists))
    query_batches = np.split(
        np.arange(len(weights)), range(_PROBE_FACTOR, len(weights), _QUERY_BATCH_SIZE)
    )
    probe_set, *other_sets = [
        CandidateSet(queries, weights, self_match_rows, all_rows, k)
        for queries in query_batches
    ]
    while active_sets := [
        candidate_set
        for candidate_set in (probe_set, *other_sets)
        if len(candidate_set.queries)
    ]:
        lists.read_on()
        for candidate_set in active_sets:
            if candidate_set is probe_set or len(
                probe_set.rows
            ) <= _CANDIDATE_RATIO * len(lists):
                yield from candidate_set.advance(lists)


def _search_tile(
    k: int, block: VectorBatch, shard: VectorBatch
) -> Iterator[SearchResult]:
    # Doubles multiply fastest but are only exact for integers below 2 ** 53; Python integers are exact at any size.
    score_bounds = np.abs(block.values, dtype=float) @ np.abs(
        shard.values, dtype=float
    ).max(axis=0)
    weights, values = (
        batch.values.astype(float if score_bounds.max() < 2**52 else object)
        for batch in (block, shard)
    )
    self_match_rows = np.where(
        np.isin(block.ids, shard.ids), np.searchsorted(shard.ids, block.ids), -1
    )
    for query, rows in find_top_k_rows(
        SortedLists(values), weights, self_match_rows, k
    ):
        yield query, rows, np.clip(
            values[rows] @ weights[query], -(2**63), 2**63 - 1
        ).astype(np.int64)
