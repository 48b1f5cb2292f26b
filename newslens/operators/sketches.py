"""Compact, mergeable sketches of the headline history."""

from dataclasses import dataclass, field, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    grouping,
    lit,
    shiftrightunsigned,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from newslens.functions.dates import utc_day

# A sketch keeps at most 2**13 hashes (64 KB), for a standard error of 1.1%; below that it is exact.
SKETCH_LOG_SIZE = 13
# With 48 bits, a new headline has a 0.4% chance of colliding with one of a trillion stored fingerprints.
FINGERPRINT_BITS = 48


def build_distinct_sketches(headlines: DataFrame) -> DataFrame:
    """Count ``messages`` and build a ``sketch`` of distinct texts per source and UTC day.

    Theta sketches are used because their union depends only on the set of texts. A HyperLogLog estimate can also
    depend on input order, so a duplicate message could change it.
    """
    sketch = theta_sketch_agg(xxhash64("text"), SKETCH_LOG_SIZE)
    grouped = headlines.dropna(subset=["source", "text"]).groupBy(
        "source", utc_day("sent_at").alias("day")
    )
    return grouped.agg(F.count("*").alias("messages"), sketch.alias("sketch"))


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches into message counts and estimated distinct headline counts per source, per day and overall."""
    scope = (
        when(grouping("source") == 0, "source")
        .when(grouping("day") == 0, "day")
        .otherwise("all")
    )
    merged = sketches.groupingSets([["source"], ["day"], []], "source", "day").agg(
        scope.alias("scope"),
        F.sum("messages").alias("messages"),
        theta_sketch_estimate(theta_union_agg("sketch", SKETCH_LOG_SIZE)).alias(
            "distinct_headlines"
        ),
    )
    member = coalesce("source", col("day").cast("string"), lit(""))
    return merged.select(
        "scope", member.alias("member"), "messages", "distinct_headlines"
    )


def _fingerprint() -> Column:
    return shiftrightunsigned(xxhash64("source", "text"), 64 - FINGERPRINT_BITS).alias(
        "fingerprint"
    )


def compute_fingerprints(headlines: DataFrame) -> DataFrame:
    """Return the distinct fingerprints of (source, text) pairs, sorted within partitions for better compression."""
    fingerprints = headlines.dropna(subset=["source", "text"]).select(_fingerprint())
    return fingerprints.distinct().sortWithinPartitions("fingerprint")


def filter_unseen_by_fingerprint(
    candidates: DataFrame, seen_fingerprints: DataFrame
) -> DataFrame:
    """Return the distinct (source, text) pairs with an unseen fingerprint. Previously seen pairs are always dropped."""
    pairs = candidates.select("source", "text").distinct().select("*", _fingerprint())
    return pairs.join(seen_fingerprints, "fingerprint", "left_anti").select(
        "source", "text"
    )


@dataclass(frozen=True)
class FrequentWords:
    """A Misra-Gries summary: at most ``capacity`` counts, each underestimated by at most ``total / (capacity + 1)``.

    The error bound holds regardless of how the input is batched (Agarwal et al., Mergeable Summaries, 2012).
    """

    capacity: int
    total: int = 0
    counts: dict[str, int] = field(default_factory=dict)

    def add(self, counts: DataFrame) -> Self:
        """Return the summary merged with a batch of ``word`` and ``count`` rows. Only the top words are collected."""
        merged = (
            counts.unionByName(self._to_frame(counts.sparkSession))
            .rollup("word")
            .agg(F.sum("count").alias("n"))
        )
        # The rollup's grand total, whose word is null, sorts first.
        ranked = merged.orderBy(desc("n"), "word").take(self.capacity + 2)
        if not ranked:
            return self
        (_, merged_total), *top_words = ranked
        decrement = top_words[-1]["n"] if len(top_words) > self.capacity else 0
        pruned_counts = {
            word: count - decrement for word, count in top_words if count > decrement
        }
        return replace(
            self,
            total=self.total + merged_total - sum(self.counts.values()),
            counts=pruned_counts,
        )

    def frequent(self, spark: SparkSession, min_share: float) -> DataFrame:
        """Return ``word``, ``estimate`` and ``total_words`` for every word whose true share may reach ``min_share``."""
        candidates = self._to_frame(spark).where(
            col("count") >= self.total * (min_share - 1 / (self.capacity + 1))
        )
        return candidates.toDF("word", "estimate").withColumn(
            "total_words", lit(self.total).cast("bigint")
        )

    def _to_frame(self, spark: SparkSession) -> DataFrame:
        table = pa.table(
            {"word": list(self.counts), "count": list(self.counts.values())}
        )
        return spark.createDataFrame(table, "word string, count bigint")
