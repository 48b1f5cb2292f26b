"""Bounded-memory monitoring jobs for the headline topic."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
)

from newslens.operators.entities import count_entity_words
from newslens.operators.sketches import FrequentWords
from newslens.sources import storage
from newslens.sources.batches import Batch, append_batch, read_batches
from newslens.sources.topics import HeadlineTopic
from newslens.streaming.enrich import stream_headlines
from newslens.streaming.runner import StreamRunConfig

_COUNTERS = ("messages", "null_keys", "null_values", "value_bytes")
METRICS_SCHEMA = ", ".join(
    [*[f"{name} bigint" for name in _COUNTERS], "newest_sent_at timestamp"]
)


def record_metrics(
    spark: SparkSession, topic: str, output: str, run: StreamRunConfig
) -> DataFrame:
    """Write one row of message and byte counts per micro-batch of the headline topic."""

    def write_batch_metrics(batch_df: DataFrame, batch: Batch) -> bool:
        metrics_df = batch_df.agg(
            count("*").alias("messages"),
            count_if("keyless").alias("null_keys"),
            count_if(col("bytes").isNull()).alias("null_values"),
            coalesce(F.sum("bytes"), lit(0)).alias("value_bytes"),
            F.max("sent_at").alias("newest_sent_at"),
        )
        return append_batch(metrics_df, output, batch)

    messages_df = HeadlineTopic(spark, topic).stream(run.batch_limit)
    sizes_df = messages_df.select(
        "sent_at",
        isnull("msg_key").alias("keyless"),
        octet_length("msg_value").alias("bytes"),
    )
    run.to_batches(sizes_df, write_batch_metrics)
    return read_batches(spark, output, METRICS_SCHEMA)


def total_metrics(metrics: DataFrame) -> DataFrame:
    """Aggregate the per-batch metrics from ``record_metrics`` into a single row of totals."""
    sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNTERS]
    return metrics.agg(*sum_exprs, F.max("newest_sent_at").alias("newest_sent_at"))


def track_frequent_words(
    spark: SparkSession, topic: str, run: StreamRunConfig, capacity: int = 4_000
) -> FrequentWords:
    """Track the headline topic's frequent entity words with ``capacity`` counters, regardless of cardinality.

    Each micro-batch builds on the previous sketch and saves a snapshot in the checkpoint directory, so retries are
    not double-counted. The job retains the last two snapshots it has written.
    """
    snapshots = storage.RollingPaths()

    def update_sketch(batch_df: DataFrame, batch: Batch) -> bool:
        def write_snapshot(path: str) -> None:
            sketch = read_frequent_words(spark, run.checkpoint, capacity).add(
                count_entity_words(batch_df)
            )
            storage.write_json(spark, path, asdict(sketch))

        is_new = snapshots.write_once(
            spark,
            f"{run.checkpoint}/summaries/after-{batch.number:08d}.json",
            write_snapshot,
        )
        snapshots.remove_oldest(spark, keep=2)
        return is_new

    run.to_batches(stream_headlines(spark, topic, run).select("text"), update_sketch)
    return read_frequent_words(spark, run.checkpoint, capacity)


def read_frequent_words(
    spark: SparkSession, checkpoint_dir: str, capacity: int
) -> FrequentWords:
    """Load the latest sketch saved by ``track_frequent_words``, or return an empty one if none exists."""
    paths = storage.find(spark, f"{checkpoint_dir}/summaries", "after-*.json")
    return (
        FrequentWords(**storage.read_json(spark, paths[-1]))
        if paths
        else FrequentWords(capacity)
    )
