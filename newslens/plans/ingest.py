"""Queries for ingesting headlines and profiling the feeds and the headline history."""

from pyspark.sql import DataFrame, SparkSession

from newslens.functions.urls import hostname
from newslens.jobs import history
from newslens.operators import feeds, headlines, sketches
from newslens.plans import inputs
from newslens.sources.tables import read_table, table_path
from newslens.sources.workspace import create_work_folder
from newslens.streaming import collect, monitor, panels, pickups, repeats


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_responses", spread=True)


def collect_feed_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed collector and return its messages: valid headlines deduplicated by (publisher, headline)."""
    responses_path = table_path(data_dir, "feed_responses")
    return collect.collect_feed(
        spark, responses_path, *inputs.create_temp_run(spark, "collect")
    ).read_as_text()


def collect_forum_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forum collector and return its messages: deduplicated news forum posts that have a title."""
    posts_path = table_path(data_dir, "forum_posts")
    return collect.collect_forum(
        spark, posts_path, *inputs.create_temp_run(spark, "collect")
    ).read_as_text()


def collect_all_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the combined feed and forum collector and return its messages, deduplicated by (publisher, headline)."""
    responses_path = table_path(data_dir, "feed_responses")
    posts_path = table_path(data_dir, "forum_posts")
    return collect.collect_all(
        spark, responses_path, posts_path, *inputs.create_temp_run(spark, "collect")
    ).read_as_text()


def feed_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw feed responses to one row per article, including invalid ones, for inspection."""
    return feeds.explode_articles(_read_responses(spark, data_dir))


def valid_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed articles that have a URL and a title and were not withdrawn, with their publisher hostname."""
    return feeds.filter_valid_articles(feed_page_scan(spark, data_dir)).withColumn(
        "source", hostname("url")
    )


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid feed and forum headlines, keyed by hostname, before the collector deduplicates them."""
    return feeds.merge_feeds(
        _read_responses(spark, data_dir), read_table(spark, data_dir, "forum_posts")
    )


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed responses (position 0) and articles, and return them with their rejection reasons."""
    quarantine_path = f"{create_work_folder(spark, 'rejects')}/quarantine"
    return history.quarantine_rejects(
        spark, table_path(data_dir, "feed_responses"), quarantine_path
    ).drop("raw")


def feed_poll_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed poll, to distinguish failed polls from those that only return duplicates."""
    return feeds.audit_polls(_read_responses(spark, data_dir))


def feed_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of publication-to-ingestion latency per publisher, in seconds."""
    return feeds.compute_delay_percentiles(valid_articles(spark, data_dir))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the headline topic's key and value bytes into ``source`` and ``text``."""
    return inputs.read_headlines(spark, data_dir, spread=False)


def first_seen_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history by (publisher, headline), keeping the first message and an occurrence count."""
    return headlines.deduplicate_headlines(
        inputs.read_headlines(spark, data_dir, spread=False)
    )


def unseen_feed_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid feed headlines that have not been published to the topic for the same publisher."""
    published_df = inputs.read_headlines(spark, data_dir, spread=False)
    return headlines.find_new_headlines(
        feeds.extract_feed_headlines(_read_responses(spark, data_dir)), published_df
    )


def approx_unseen_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unpublished feed headlines by fingerprint. Never returns a published one, but may rarely miss a new one."""
    fingerprints = history.remember_headlines(
        spark,
        table_path(data_dir, "news_messages"),
        create_work_folder(spark, "memory"),
    )
    return sketches.filter_unseen_by_fingerprint(
        feeds.extract_feed_headlines(_read_responses(spark, data_dir)), fingerprints
    )


def approx_distinct_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and estimate distinct headlines per publisher, per day and overall, from stored daily sketches."""
    sketches_path = f"{create_work_folder(spark, 'distinct')}/summaries"
    return sketches.estimate_distinct_counts(
        history.summarize_days(
            spark, table_path(data_dir, "news_messages"), sketches_path
        )
    )


def syndicated_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headlines shared by multiple publishers, with the first publisher and the syndication duration."""
    return headlines.find_syndicated_headlines(
        inputs.read_headlines(spark, data_dir, spread=False)
    )


def stream_ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the headline stream's per-batch metrics into total message and byte counts."""
    topic_path = table_path(data_dir, "news_messages")
    return monitor.total_metrics(
        monitor.record_metrics(
            spark, topic_path, *inputs.create_temp_run(spark, "metrics")
        )
    )


def stream_dedup_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by (publisher, headline), expiring each key 24 hours after its latest occurrence."""
    deduplicated = repeats.suppress_repeats(
        spark,
        table_path(data_dir, "news_messages"),
        *inputs.create_temp_run(spark, "repeats"),
    )
    return deduplicated.read().drop("last_repeat_at")


def stream_source_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each publisher's messages, closing a session after more than 30 minutes of inactivity."""
    topic_path = table_path(data_dir, "news_messages")
    return panels.keep_sessions(
        spark, topic_path, *inputs.create_temp_run(spark, "sessions")
    ).read()


def stream_forum_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each forum post to the messages whose headline it reposts within a day."""
    topic_path = table_path(data_dir, "news_messages")
    posts_path = table_path(data_dir, "forum_posts")
    return pickups.match_pickups(
        spark, topic_path, posts_path, *inputs.create_temp_run(spark, "pickups")
    )
