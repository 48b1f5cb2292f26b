"""Match forum posts to the publisher headlines they repeat.

A stream-stream join must either drop late rows or keep both streams in state indefinitely. Instead, this job appends
both to a Parquet history table and joins each batch only with the partitions within its match window. The history is
partitioned by day so old partitions can be expired, and only rows that share a headline with the batch are shuffled.
"""

import math
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, explode, lit, unix_date

from newslens.functions.dates import utc_day
from newslens.functions.urls import hostname
from newslens.operators.headlines import match_posts_to_headlines
from newslens.operators.skew import touched_by
from newslens.sources import storage
from newslens.sources.batches import Batch, read_batches
from newslens.sources.tables import SCHEMAS, stream_parquet
from newslens.sources.workspace import materialize
from newslens.streaming.enrich import stream_headlines
from newslens.streaming.runner import StreamRunConfig

MATCH_WINDOW = timedelta(hours=24)
MATCH_SCHEMA = "item_id bigint, message_id bigint, source string, sent_at timestamp, posted_at timestamp"

_HISTORY_SCHEMA = "is_post boolean, id bigint, at timestamp, source string, text string, batch_no int, attempt string"


def match_pickups(
    spark: SparkSession, topic: str, posts: str, output: str, run: StreamRunConfig
) -> DataFrame:
    """Append a row for each post that matches a message its linked publisher sent up to a day before or after it."""
    history_path = f"{run.checkpoint}/history"

    def process_batch(batch_df: DataFrame, batch: Batch) -> bool:
        def write_matches(path: str) -> None:
            _find_new_matches(
                *_append_to_history(batch_df, history_path, batch)
            ).write.parquet(path)

        return storage.write_once(spark, batch.folder_in(output), write_matches)

    messages_df = stream_headlines(spark, topic, run, spread=False)
    posts_df = stream_parquet(spark, posts, SCHEMAS["forum_posts"], run.batch_limit)
    events_df = (
        messages_df.select(lit(False), "message_id", "sent_at", "source", "text")
        .union(
            posts_df.dropna(subset="url").select(
                lit(True), "item_id", "posted_at", hostname("url"), "title"
            )
        )
        .toDF("is_post", "id", "at", "source", "text")
        .dropna()
    )
    run.to_batches(events_df.withColumn("day", unix_date(utc_day("at"))), process_batch)
    return read_batches(spark, output, MATCH_SCHEMA).drop("batch")


def _append_to_history(
    batch_df: DataFrame, history_path: str, batch: Batch
) -> tuple[DataFrame, DataFrame | None]:
    """Append a batch to the history table.

    Return the batch as written, and the rows of earlier batches in the day partitions within its match window
    (None for the first batch).
    """
    spark = batch_df.sparkSession
    attempt_id = uuid.uuid4().hex
    observation = Observation()
    tagged_df = batch_df.withColumns(
        {"batch_no": lit(batch.number), "attempt": lit(attempt_id)}
    )
    tagged_df.observe(observation, collect_set("day").alias("days")).write.parquet(
        history_path, "append", partitionBy="day"
    )
    window_days = math.ceil(MATCH_WINDOW / timedelta(days=1))
    days = {
        day + offset
        for day in observation.get["days"]
        for offset in range(-window_days, window_days + 1)
    }
    partition_paths = [
        path
        for path in storage.find(spark, history_path, "day=*")
        if int(path.rpartition("=")[2]) in days
    ]
    window_df = spark.read.schema(_HISTORY_SCHEMA).parquet(*partition_paths)
    history_df = (
        window_df.where(col("batch_no") < batch.number) if batch.number else None
    )
    return window_df.where(col("attempt") == attempt_id), history_df


def _find_new_matches(batch_df: DataFrame, history_df: DataFrame | None) -> DataFrame:
    """Return the matches where the post, the message or both are in the current batch."""
    new_messages = _select_messages(batch_df)
    batch_posts = _select_distinct_posts(batch_df)
    if history_df is None:
        return match_posts_to_headlines(new_messages, batch_posts, MATCH_WINDOW)
    candidates_df = materialize(touched_by(history_df, batch_df, ["source", "text"]))
    # Deduplicate, since a batch retried after a partial failure appears in the history twice.
    old_messages = _select_messages(candidates_df).distinct()
    old_posts = _select_distinct_posts(candidates_df)
    new_posts = batch_posts.join(old_posts, "item_id", "left_anti")
    # Use new_post as an extra join key so one join matches new posts to all messages and old posts to new ones only.
    posts = new_posts.withColumn("new_post", lit(True)).union(
        old_posts.withColumn("new_post", lit(False))
    )
    exploded_messages = new_messages.withColumn("new_post", explode(lit([True, False])))
    return match_posts_to_headlines(
        exploded_messages.union(old_messages.withColumn("new_post", lit(True))),
        posts,
        MATCH_WINDOW,
        ["new_post"],
    )


def _select_messages(events_df: DataFrame) -> DataFrame:
    return events_df.where("NOT is_post").selectExpr(
        "id AS message_id", "at AS sent_at", "source", "text"
    )


def _select_distinct_posts(events_df: DataFrame) -> DataFrame:
    """Select the posts, deduplicating any that were ingested more than once."""
    return (
        events_df.where("is_post")
        .selectExpr("id AS item_id", "at AS posted_at", "source", "text")
        .distinct()
    )
