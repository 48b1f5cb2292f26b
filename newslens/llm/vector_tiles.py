"""Top-k search over any number of queries and vectors, using tiles of bounded size.

Vectors are hash-partitioned into shards and queries into blocks. Each (shard, block) tile is searched in one task,
which returns only ``k`` rows per query, and Spark merges the results. Nothing is broadcast, and partitioning by id
keeps identical vectors from causing skew.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from newslens.functions.columns import ColumnOrName
from newslens.operators.ranking import top_k_per_group

SHARD_ROWS = 16_384
BLOCK_QUERIES = 16_384

# The query's index in its block, the indices of its top matches in the shard, and their scores.
SearchResult = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class VectorBatch:
    """A tile's shard or query block: distinct ``ids`` in ascending order, their vectors, and their full rows."""

    ids: np.ndarray
    values: np.ndarray
    table: pa.Table

    @classmethod
    def of(cls, table: pa.Table, width: int | None = None) -> Self:
        """Build a batch from a table with ``vec_id`` and ``embedding`` columns, deduplicating by ``vec_id``."""
        ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
        deduplicated = table.take(first_indices)
        return cls(
            ids,
            padded_matrix(deduplicated["embedding"].combine_chunks(), width),
            deduplicated,
        )


def is_finite(vector: ColumnOrName) -> Column:
    """Return whether a vector is non-null and contains only finite values."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), lit(False)
    )


def padded_matrix(lists: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded or truncated to ``width`` (default: the longest list's length)."""
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def search_in_tiles(
    rows: DataFrame,
    queries: DataFrame,
    search: Callable[[VectorBatch, VectorBatch], Iterator[SearchResult]],
    k: int,
    score_type: str,
) -> DataFrame:
    """Run ``search(block, shard)`` on each tile and return the top ``k`` per query: query_id, rank, vec_id, score."""
    num_shards = max(math.ceil(rows.count() / SHARD_ROWS), 1)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(queries.count() / BLOCK_QUERIES), math.ceil(num_cores / num_shards)
    )

    def assign_tiles(
        df: DataFrame,
        hash_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        replicated = df.select(
            pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int").alias(hash_col),
            explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
            *[col(name).alias(name) for name in df.columns],
        )
        return replicated.repartition(
            min(4 * num_shards * num_blocks, 256 * num_cores), "shard", "block"
        )

    def search_tile(shard_table: pa.Table, block_table: pa.Table) -> pa.Table:
        empty_ids = np.zeros(0, np.int64)
        matches = [
            (
                empty_ids,
                empty_ids,
                np.zeros(0, np.float64 if score_type == "double" else np.int64),
            )
        ]
        if len(shard_table) and len(block_table):
            shard = VectorBatch.of(shard_table)
            block = VectorBatch.of(block_table, shard.values.shape[1])
            for query_index, match_indices, scores in search(block, shard):
                matches.append(
                    (
                        np.full(len(match_indices), block.ids[query_index]),
                        shard.ids[match_indices],
                        scores,
                    )
                )
        return pa.table(
            [np.concatenate(column) for column in zip(*matches)],
            ["query_id", "vec_id", "score"],
        )

    vectors_by_tile = assign_tiles(
        rows, "shard", num_shards, "block", num_blocks
    ).groupBy("shard", "block")
    queries_by_tile = assign_tiles(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("shard", "block")
    candidates = vectors_by_tile.cogroup(queries_by_tile).applyInArrow(
        search_tile, f"query_id bigint, vec_id bigint, score {score_type}"
    )
    return top_k_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k
    ).select("query_id", "rank", "vec_id", "score")
