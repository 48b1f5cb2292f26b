"""Deduplicate each publisher's headlines without keeping them in streaming state.

Messages are sessionized by (source, text) with a one-day inactivity gap, and the first of each session is kept.
A late message can become the first of a session or merge two sessions, no matter how late it arrives. Sessions are
therefore stored and merged in the output table rather than in the state store.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from newslens.operators.headlines import assign_session_ids, time_bucket
from newslens.sources.batches import Batch
from newslens.sources.upserts import UpsertTable
from newslens.streaming.enrich import stream_headlines
from newslens.streaming.runner import StreamRunConfig

DEDUP_WINDOW = timedelta(hours=24)
DEDUPLICATED_SCHEMA = "message_id bigint, source string, text string, sent_at timestamp, last_repeat_at timestamp"


def deduplicated_messages_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table with one row per retained message, including the timestamp of its latest duplicate."""

    def merge_sessions(sessions_df: DataFrame) -> DataFrame:
        sessionized_df = assign_session_ids(
            sessions_df, ["source", "text"], "sent_at", "last_repeat_at", DEDUP_WINDOW
        )
        return _select_first_messages(sessionized_df, col("session"))

    return UpsertTable(spark, path, DEDUPLICATED_SCHEMA, merge_sessions)


def suppress_repeats(
    spark: SparkSession, topic: str, output: str, run: StreamRunConfig
) -> UpsertTable:
    """Maintain a table of messages that do not duplicate one from the same publisher in the previous 24 hours.

    No message is dropped for arriving late or early, and the cost of a batch depends only on its own size.
    """
    table = deduplicated_messages_table(spark, output)

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> bool:
        # A time bucket never spans two sessions, so even a hot key is reduced to one row per day before the shuffle.
        return table.upsert(
            _select_first_messages(batch_df, time_bucket("sent_at", DEDUP_WINDOW)),
            batch,
        )

    messages_df = stream_headlines(spark, topic, run, spread=False).where(
        col("text").isNotNull()
    )
    run.to_batches(
        messages_df.withColumn("last_repeat_at", col("sent_at")), upsert_batch
    )
    return table


def _select_first_messages(messages_df: DataFrame, period: Column) -> DataFrame:
    first_message = F.min(struct("sent_at", "message_id"))
    last_repeat_at = F.max("last_repeat_at")
    aggregated_df = messages_df.groupBy("source", "text", period).agg(
        first_message.alias("first"), last_repeat_at.alias("last_repeat_at")
    )
    return aggregated_df.select(
        "first.message_id", "source", "text", "first.sent_at", "last_repeat_at"
    )
