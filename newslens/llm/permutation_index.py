"""Approximate maximum inner product search using a permutation index (Amato and Savino, 2008).

Each vector is represented by its ranked nearest pivots and added, with the rank, to each of their posting lists. A
query reads the posting lists of its own nearest pivots to compute the Spearman footrule distance to every indexed
permutation. The closest candidates are then reranked using their original vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, xxhash64

from newslens.llm.batches import batch_udf
from newslens.llm.vector_tiles import (
    SearchResult,
    VectorBatch,
    is_finite,
    padded_matrix,
    search_in_tiles,
)
from newslens.models.arrays import to_lists, normalize_rows
from newslens.sources import storage
from newslens.sources.workspace import materialize

# The rerank depth doubles while more than this many of the top 20 hits come from the bottom half of the candidates.
LATE_HIT_THRESHOLD = 1
_TRACKED_HITS = 20
_ROW_BATCH_SIZE = 1024


@dataclass(frozen=True, eq=False)
class PermutationIndex:
    """Unit-norm ``pivots`` and a DataFrame of each vector's ``vec_id``, ``embedding`` and ``nearest`` pivots.

    Rows with a null id, and vectors that are null, zero or contain a null or non-finite value, are excluded from both
    queries and results. Shorter vectors are zero-padded. Each id identifies one vector; duplicates count once.
    """

    pivots: np.ndarray
    prefix: int
    rows: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, pivots: int = 1024, prefix: int = 96) -> Self:
        """Index each vector by its ``prefix`` nearest pivots, out of up to ``pivots`` distinct unit vectors.

        The pivots are drawn from a sample of at most ``4 * pivots`` rows, chosen by a hash of their ids.
        """
        if not 0 < pivots < 2**15:
            raise ValueError("the number of pivots must fit a SMALLINT")
        valid_df = _filter_valid_vectors(vectors)
        sample = (
            valid_df.orderBy(xxhash64("vec_id"))
            .limit(4 * pivots)
            .toArrow()["embedding"]
            .combine_chunks()
        )
        unit_vectors = normalize_rows(padded_matrix(sample).astype(float))
        unique_indices = (
            np.sort(np.unique(unit_vectors, axis=0, return_index=True)[1])
            if len(sample)
            else []
        )
        pivot_vectors = unit_vectors[unique_indices[:pivots]]
        prefix = min(prefix, len(pivot_vectors))
        return cls(
            pivot_vectors,
            prefix,
            materialize(_with_nearest_pivots(valid_df, pivot_vectors, prefix)),
        )

    def save(self, path: str) -> None:
        """Write the index atomically to a new directory."""
        spark = self.rows.sparkSession
        with storage.drafted(spark, path) as staging:
            self.rows.write.parquet(f"{staging}/rows")
            storage.write_json(
                spark,
                f"{staging}/pivots.json",
                {"pivots": self.pivots.tolist(), "prefix": self.prefix},
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by ``save``."""
        payload = storage.read_json(spark, f"{path}/pivots.json")
        return cls(
            np.array(payload["pivots"], ndmin=2),
            payload["prefix"],
            spark.read.parquet(f"{path}/rows"),
        )

    def search(self, queries: DataFrame, k: int, effort: float = 2.5) -> DataFrame:
        """Return each query's approximate top ``k``, excluding its own id, as query_id, 1-based rank, vec_id and score.

        The score is the exact inner product in double precision, and ties go to the smaller id. Of a shard's ``n``
        distinct vectors, at least ``effort * sqrt(k * n)`` are reranked, along with their duplicates. The rerank depth
        grows while it keeps improving the results, as in a dense cluster whose permutations are nearly identical.
        """
        encoded_queries = _with_nearest_pivots(
            _filter_valid_vectors(queries), self.pivots, self.prefix
        )
        return search_in_tiles(
            self.rows, encoded_queries, partial(_search_tile, k, effort), k, "double"
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("bigint"), "embedding")
    return df.where(
        col("vec_id").isNotNull()
        & is_finite("embedding")
        & exists("embedding", lambda x: x != 0)
    )


def _with_nearest_pivots(
    vectors: DataFrame, pivots: np.ndarray, prefix: int
) -> DataFrame:
    def find_nearest_pivots(embeddings: pa.Array) -> pa.Array:
        chunks = np.array_split(
            padded_matrix(embeddings, pivots.shape[1]),
            math.ceil(len(embeddings) / _ROW_BATCH_SIZE),
        )
        return to_lists(
            np.vstack(
                [
                    np.argsort(-chunk @ pivots.T)[:, :prefix].astype(np.int16)
                    for chunk in chunks
                ]
            )
        )

    return vectors.withColumn(
        "nearest", batch_udf(find_nearest_pivots, "array<smallint>")("embedding")
    )


class InvertedFiles:
    """Per-pivot posting lists of the rows whose prefix contains the pivot, weighted by prefix length minus rank."""

    def __init__(self, nearest_pivots: np.ndarray, pivots: int):
        self._count, prefix = nearest_pivots.shape
        self._closeness = np.arange(prefix, 0, -1, dtype=np.int16)
        self._sizes = np.bincount(nearest_pivots.ravel(), minlength=pivots)
        rows, ranks = np.divmod(
            np.argsort(nearest_pivots.ravel(), kind="stable"), prefix
        )
        self._rows = np.split(rows, np.cumsum(self._sizes))
        self._weights = np.split(self._closeness[ranks], np.cumsum(self._sizes))

    def footrule(self, query_pivots: np.ndarray) -> np.ndarray:
        """Return each row's Spearman footrule distance to the query, ranking missing pivots just past the prefix.

        Since ``|a - b| = a + b - 2 min(a, b)``, only the shared pivots need to be read.
        """
        pivot_ids = query_pivots.tolist()
        row_weights = np.concatenate([self._weights[pivot] for pivot in pivot_ids])
        min_weights = np.minimum(
            row_weights, np.repeat(self._closeness, self._sizes[query_pivots])
        )
        overlap = np.bincount(
            np.concatenate([self._rows[pivot] for pivot in pivot_ids]),
            min_weights,
            self._count,
        )
        return 2.0 * (self._closeness.sum() - overlap)


def _search_tile(
    k: int, effort: float, block: VectorBatch, shard: VectorBatch
) -> Iterator[SearchResult]:
    query_pivots, shard_pivots = (
        padded_matrix(batch.table["nearest"].combine_chunks())
        for batch in (block, shard)
    )
    inverted_index = InvertedFiles(
        shard_pivots, max(query_pivots.max(), shard_pivots.max()) + 1
    )
    unique_indices = np.unique(shard.values, axis=0, return_index=True)[1]
    initial_depth = max(math.ceil(effort * math.sqrt(k * len(unique_indices))), k + 1)
    vectors = shard.values.astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = normalize_rows(vectors)
    centroid = unit_vectors.mean(axis=0)
    covariance = unit_vectors.T @ unit_vectors / len(unit_vectors) - np.outer(
        centroid, centroid
    )
    for query_index, query in enumerate(block.values.astype(float)):
        # Permutations ignore magnitude. Rescaling distances to the shard's known mean and standard deviation estimates
        # the inner product with each unit vector, so a high-norm row can outrank a slightly closer low-norm one.
        distances = inverted_index.footrule(query_pivots[query_index])
        scale = math.sqrt(max(query @ covariance @ query, 0)) / (distances.std() or 1)
        estimates = norms * (query @ centroid + scale * (distances.mean() - distances))
        not_self = shard.ids != block.ids[query_index]
        cutoffs = np.sort(estimates[unique_indices])[::-1]
        for depth in (initial_depth * 2**doublings for doublings in count()):
            candidates = np.flatnonzero(not_self & (estimates >= cutoffs[:depth][-1]))
            scores = (vectors[candidates] * query).sum(axis=1)
            order = np.argsort(-scores, kind="stable")
            top_hit_estimates = estimates[candidates[order[:_TRACKED_HITS]]]
            if (
                depth >= len(cutoffs)
                or (top_hit_estimates <= cutoffs[depth // 2]).sum()
                <= LATE_HIT_THRESHOLD
            ):
                break
        yield query_index, candidates[order[:k]], scores[order[:k]]
