"""Salted joins for skewed keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. It does not handle
joins against an aggregate or joins inside stateful streams, so those are salted here.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from newslens.sources.workspace import materialize

ROWS_PER_PIECE = 50_000
# Broadcasting this many 64-bit hashes takes about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000


def _broadcast_or_materialize_keys(keys: DataFrame) -> DataFrame | None:
    """Broadcast a table of key hashes if it is small enough, otherwise materialize it. Return None if it is empty."""
    collected = keys.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if len(collected) > MAX_BROADCAST_KEYS:
        return materialize(keys)
    return (
        broadcast(keys.sparkSession.createDataFrame(collected))
        if len(collected)
        else None
    )


@dataclass(frozen=True, eq=False)
class SaltingPlan:
    """The number of salt buckets for each hot key of a table. Computed once and reusable across joins on that table."""

    keys: tuple[str, ...]
    # The ``_hash`` and salt bucket count (``_pieces``) of each hot key, or None if there are no hot keys.
    hot: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], rows_per_bucket: int | None = None
    ) -> Self:
        """Find the keys that exceed one salt bucket, in a single pre-aggregated pass over their hashes.

        Unless ``rows_per_bucket`` is set, the buckets per key are capped based on the number of shuffle partitions.
        """
        num_buckets = ceil(count("*") / (rows_per_bucket or ROWS_PER_PIECE))
        if not rows_per_bucket:
            num_buckets = least(
                num_buckets,
                lit(
                    4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
                ),
            )
        bucket_counts = rows.groupBy(xxhash64(*keys).alias("_hash")).agg(
            num_buckets.cast("int").alias("_pieces")
        )
        return cls(
            tuple(keys),
            _broadcast_or_materialize_keys(bucket_counts.where(col("_pieces") > 1)),
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join the skewed ``rows`` to ``lookup``, salting the hot keys. Supports inner, left, semi and anti joins."""
        if self.hot is None:
            return rows.join(lookup, list(self.keys), how)
        joined = self.scatter(rows, "_salt").join(
            self.replicate(lookup, "_salt"), [*self.keys, "_salt"], how
        )
        return joined.drop("_salt")

    def scatter(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row to a salt bucket of its key. Hashing the row keeps the salt deterministic on task retries."""
        return (
            self._with_pieces(rows)
            .withColumn(salt_col, pmod(F.hash(*rows.columns), "_pieces"))
            .drop("_pieces")
        )

    def replicate(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        all_salts = explode(sequence(lit(0), col("_pieces") - 1))
        return self._with_pieces(rows).withColumn(salt_col, all_salts).drop("_pieces")

    def _with_pieces(self, rows: DataFrame) -> DataFrame:
        if self.hot is None:
            return rows.withColumn("_pieces", lit(1))
        joined = rows.withColumn("_hash", xxhash64(*self.keys)).join(
            self.hot, "_hash", "left"
        )
        return joined.withColumn("_pieces", coalesce("_pieces", lit(1))).drop("_hash")


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` that has few rows per key."""
    return SaltingPlan.of(rows, keys).join(rows, lookup, how)


def grid_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with skew on either or both sides, pairing each left salt bucket with each right one per key."""
    left_plan = SaltingPlan.of(left, keys)
    right_plan = SaltingPlan.of(right, keys)
    if right_plan.hot is None:
        return left_plan.join(left, right)
    left, right, tile_keys = replicate_to_tiles(left, left_plan, right, right_plan)
    return left.join(right, tile_keys).drop("_row", "_column")


def replicate_to_tiles(
    left: DataFrame, left_plan: SaltingPlan, right: DataFrame, right_plan: SaltingPlan
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt and replicate both sides so each matching pair shares exactly one tile. Return both and the join keys."""
    left = right_plan.replicate(left_plan.scatter(left, "_row"), "_column")
    right = left_plan.replicate(right_plan.scatter(right, "_column"), "_row")
    return left, right, [*left_plan.keys, "_row", "_column"]


def touched_by(history: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``history`` rows whose key hash appears in ``batch``. Rare hash collisions may add extra rows.

    Unless the batch has millions of keys, this is a broadcast semi join that filters the history without a shuffle.
    """
    key_hash = xxhash64(*keys)
    batch_hashes = _broadcast_or_materialize_keys(
        batch.select(key_hash.alias("_hash")).distinct()
    )
    return (
        history.limit(0)
        if batch_hashes is None
        else history.join(batch_hashes, key_hash == col("_hash"), "left_semi")
    )
