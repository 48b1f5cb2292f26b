"""Operators on the headline history: rows of ``message_id``, ``sent_at``, ``source`` and ``text``."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    pmod,
    struct,
    unix_micros,
    xxhash64,
)

from newslens.functions.text import is_blank
from newslens.functions.urls import is_publisher
from newslens.operators.feeds import REMOVED_PLACEHOLDER
from newslens.operators.skew import grid_join

# Up to this many messages per text, one shuffle of raw rows moves no more rows than two pre-aggregated shuffles.
DUPLICATE_RATIO_THRESHOLD = 2
# Duplicates are counted per hash bucket. A text too rare to flag its bucket is only a small share of a partition.
BUCKETS_PER_PARTITION = 8


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the topic's key and value bytes into ``source`` and ``text``."""
    return messages.select(
        "message_id",
        "sent_at",
        col("msg_key").cast("string").alias("source"),
        col("msg_value").cast("string").alias("text"),
    )


def distinct_texts(headlines: DataFrame) -> DataFrame:
    """Return the distinct non-null ``text`` values."""
    return headlines.select("text").where(col("text").isNotNull()).distinct()


def deduplicate_headlines(headlines: DataFrame) -> DataFrame:
    """Return the first message for each (source, text) pair, with the pair's message count in ``copies``."""
    grouped = headlines.where(col("text").isNotNull()).groupBy("source", "text")
    return grouped.agg(
        F.min("message_id").alias("message_id"),
        min_by("sent_at", "message_id").alias("sent_at"),
        count("*").alias("copies"),
    ).select("message_id", "source", "text", "sent_at", "copies")


def find_new_headlines(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct (source, text) pairs in ``candidates`` that are not in ``history``.

    This is an anti join written as one aggregation, so both sides are deduplicated map-side before the shuffle.
    """
    candidate_pairs = candidates.select("source", "text", lit(False).alias("published"))
    history_pairs = history.select(
        "source", "text", lit(True).alias("published")
    ).dropna()
    pairs = (
        candidate_pairs.unionByName(history_pairs)
        .groupBy("source", "text")
        .agg(bool_or("published").alias("published"))
    )
    return pairs.where(~col("published")).select("source", "text")


def find_syndicated_headlines(headlines: DataFrame) -> DataFrame:
    """Return valid headlines carried by multiple publishers, with the first source and the last pickup time.

    Most texts have few duplicates, so their messages are shuffled only once, by text. Heavily duplicated texts
    would skew that shuffle; they are pre-aggregated before each of two shuffles, by publisher and then by text.
    """
    valid = headlines.where(
        is_publisher("source")
        & ~is_blank("text")
        & ~col("text").contains(REMOVED_PLACEHOLDER)
    )
    num_partitions = int(
        headlines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = pmod(xxhash64("text"), BUCKETS_PER_PARTITION * num_partitions)
    is_hot = bucket.isin(_find_high_duplication_buckets(valid, bucket))
    # Extra partitions offset the duplicates, so no task sorts more rows than it would after pre-aggregation.
    by_text = valid.where(~is_hot).repartition(
        DUPLICATE_RATIO_THRESHOLD * num_partitions, "text"
    )
    stats = _compute_syndication_stats(by_text).unionByName(
        _compute_syndication_stats(valid.where(is_hot))
    )
    return stats.where(col("sources") >= 2)


def _find_high_duplication_buckets(headlines: DataFrame, bucket: Column) -> list[int]:
    """Return the buckets above the duplicate ratio threshold. The estimate affects only the plan, not the result."""
    duplicate_ratio = count("*") / approx_count_distinct("text", rsd=0.1)
    buckets = headlines.groupBy(bucket.alias("bucket")).agg(
        duplicate_ratio.alias("copies")
    )
    return [
        row.bucket
        for row in buckets.where(col("copies") > DUPLICATE_RATIO_THRESHOLD).collect()
    ]


def _compute_syndication_stats(headlines: DataFrame) -> DataFrame:
    """Compute each text's source count, first source, and the earliest and latest time a source first sent it."""
    first_per_source = headlines.groupBy("text", "source").agg(
        F.min(struct("sent_at", "message_id")).alias("first")
    )
    return first_per_source.groupBy("text").agg(
        count("*").alias("sources"),
        min_by("source", "first").alias("first_source"),
        F.min("first.sent_at").alias("first_at"),
        F.max("first.sent_at").alias("last_pickup_at"),
    )


def time_bucket(time_col: str, duration: timedelta) -> Column:
    """Return the tumbling window of length ``duration`` that contains the timestamp."""
    return F.window(time_col, f"{_to_microseconds(duration)} microseconds")


def aggregate_activity_spans(headlines: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate each source's messages into one span per time bucket of length ``gap``.

    Messages in one bucket always share a session, so the spans are enough to sessionize, and even the busiest
    source has at most one row per bucket.
    """
    buckets = headlines.where(col("source").isNotNull()).groupBy(
        "source", time_bucket("sent_at", gap)
    )
    return buckets.agg(
        F.min("sent_at").alias("started_at"),
        F.max("sent_at").alias("ended_at"),
        count("*").alias("messages"),
    ).drop("window")


def assign_session_ids(
    spans: DataFrame, keys: Sequence[str], start_col: str, end_col: str, gap: timedelta
) -> DataFrame:
    """Add a per-key ``session`` ID, shared by spans that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy(start_col)
    max_prev_end = F.max(unix_micros(end_col)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens",
        max_prev_end.isNull()
        | (unix_micros(start_col) - max_prev_end > _to_microseconds(gap)),
    )
    return flagged.withColumn("session", count_if("opens").over(window)).drop("opens")


def merge_sessions(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each source's spans, or existing sessions, that overlap or are at most ``gap`` apart."""
    sessions = assign_session_ids(
        spans, ["source"], "started_at", "ended_at", gap
    ).groupBy("source", "session")
    return sessions.agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("messages").alias("messages"),
    ).drop("session")


def match_posts_to_headlines(
    headlines: DataFrame,
    posts: DataFrame,
    max_delay: timedelta,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Join each post to the messages with the same source and text sent at most ``max_delay`` before it.

    The range join includes a time bucket of that length in the join key, so each post is compared with two buckets
    of matching headlines instead of the full history. ``extra_keys`` are additional join keys.
    """
    width = _to_microseconds(max_delay)
    sent_us = unix_micros("sent_at")
    posted_us = unix_micros("posted_at")
    post_bucket = posted_us - pmod(posted_us, width)
    candidates = grid_join(
        headlines.withColumn("slot", sent_us - pmod(sent_us, width)),
        posts.withColumn("slot", explode(array(post_bucket - width, post_bucket))),
        ["source", "text", "slot", *extra_keys],
    )
    matches = candidates.where((posted_us - sent_us).between(0, width))
    return matches.select("item_id", "message_id", "source", "sent_at", "posted_at")
