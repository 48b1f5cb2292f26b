"""Ingestion jobs that publish landed feed responses and forum posts to the headline topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from newslens.operators.feeds import (
    DEFAULT_FORUM,
    extract_feed_headlines,
    extract_forum_headlines,
    merge_feeds,
)
from newslens.sources.tables import SCHEMAS, stream_parquet
from newslens.sources.topics import HeadlineTopic
from newslens.streaming.runner import StreamRunConfig


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream in update mode, emitting each row only in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation combines them
    map-side. A row is new if its only batch timestamp is the current one.
    """
    grouped = df.withColumn("batch_time", current_timestamp()).groupBy(df.columns)
    return (
        grouped.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


def collect_feed(
    spark: SparkSession, responses: str, output: str, run: StreamRunConfig
) -> HeadlineTopic:
    """Publish valid articles from landed feed responses, deduplicated by (publisher, headline)."""
    return _publish_deduplicated(
        extract_feed_headlines(_stream_responses(spark, responses, run)), output, run
    )


def collect_forum(
    spark: SparkSession,
    posts: str,
    output: str,
    run: StreamRunConfig,
    forum: str = DEFAULT_FORUM,
) -> HeadlineTopic:
    """Publish the titles of one forum's landed posts, deduplicated by item."""
    return _publish_deduplicated(
        extract_forum_headlines(_stream_posts(spark, posts, run), forum), output, run
    )


def collect_all(
    spark: SparkSession,
    responses: str,
    posts: str,
    output: str,
    run: StreamRunConfig,
    forum: str = DEFAULT_FORUM,
) -> HeadlineTopic:
    """Publish headlines from both feeds, deduplicated across feeds by (publisher, headline)."""
    return _publish_deduplicated(
        merge_feeds(
            _stream_responses(spark, responses, run),
            _stream_posts(spark, posts, run),
            forum,
        ),
        output,
        run,
    )


def _stream_responses(
    spark: SparkSession, path: str, run: StreamRunConfig
) -> DataFrame:
    return stream_parquet(
        spark, path, SCHEMAS["feed_responses"], run.batch_limit, spread=True
    )


def _stream_posts(spark: SparkSession, path: str, run: StreamRunConfig) -> DataFrame:
    return stream_parquet(spark, path, SCHEMAS["forum_posts"], run.batch_limit)


def _publish_deduplicated(
    headlines_df: DataFrame, location: str, run: StreamRunConfig
) -> HeadlineTopic:
    topic = HeadlineTopic(headlines_df.sparkSession, location)
    topic.create()
    run.to_batches(deduplicate_stream(headlines_df), topic.publish, mode="update")
    return topic
