"""Jobs that write tables derived from the feed and the headline history."""

from pyspark.sql import DataFrame, SparkSession

from newslens.operators import feeds, records, sketches
from newslens.operators.headlines import decode_messages
from newslens.sources.tables import SCHEMAS, read_parquet
from newslens.sources.topics import HeadlineTopic, ProcessedTopic
from newslens.sources.workspace import save_table

# Parquet v2 delta-encodes the sorted integers, so the size per value shrinks as the number of values grows.
_COMPACT_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


def quarantine_rejects(spark: SparkSession, responses: str, output: str) -> DataFrame:
    """Write every rejected feed response and article to a quarantine table, with the reason and raw JSON."""
    return save_table(
        feeds.get_rejected_records(
            read_parquet(spark, responses, SCHEMAS["feed_responses"], spread=True)
        ),
        output,
    )


def summarize_days(spark: SparkSession, topic: str, output: str) -> DataFrame:
    """Write a distinct-count sketch of the headline topic's texts for each source and day."""
    return save_table(
        sketches.build_distinct_sketches(
            decode_messages(HeadlineTopic(spark, topic).read())
        ),
        output,
    )


def compact_index(spark: SparkSession, topic: str, output: str) -> DataFrame:
    """Compact the processed messages by dropping retried batches and superseded counts, preserving daily totals.

    The output is itself a valid processed topic and can be compacted again.
    """
    return save_table(
        records.compact(ProcessedTopic(spark, topic).read(spread=True)), output
    )


def remember_headlines(spark: SparkSession, topic: str, memory: str) -> DataFrame:
    """Append published headlines to the fingerprint store, using about five bytes or fewer per headline.

    It is safe to append duplicate messages or to rerun the job after a partial failure.
    """
    fingerprints = sketches.compute_fingerprints(
        decode_messages(HeadlineTopic(spark, topic).read())
    )
    fingerprints.write.options(**_COMPACT_PARQUET_OPTIONS).parquet(
        memory, mode="append"
    )
    return spark.read.schema(fingerprints.schema).parquet(memory)
