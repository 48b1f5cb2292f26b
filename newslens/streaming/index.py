"""The dashboard's index of processed records and the end-to-end streaming pipeline that populates it."""

from pyspark.sql import DataFrame, SparkSession

from newslens.operators.feeds import DEFAULT_FORUM
from newslens.operators.records import RECORD_SCHEMA, decode_records
from newslens.sources.batches import Batch
from newslens.sources.topics import ProcessedTopic
from newslens.streaming.collect import collect_all
from newslens.streaming.enrich import label
from newslens.streaming.runner import StreamRunConfig

CONSOLE_PREVIEW_ROWS = 20


def stream_processed(
    spark: SparkSession, topic: str, run: StreamRunConfig
) -> DataFrame:
    """Stream raw messages from the processed topic, repartitioned for decoding if needed."""
    return ProcessedTopic(spark, topic).stream(run.batch_limit, spread=True)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the records written by ``index_records``."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def index_records(
    spark: SparkSession,
    topic: str,
    output: str,
    run: StreamRunConfig,
    echo: bool = False,
) -> DataFrame:
    """Write each processed message exactly once as a typed record, including malformed messages.

    The table is partitioned by ``kind`` so that a panel can scan only headlines or only counts. ``echo`` also prints
    a preview of each micro-batch.
    """
    records_df = decode_records(stream_processed(spark, topic, run))
    run.stage("table").to_sink(
        records_df, "parquet", partition_by=("kind",), path=output
    )
    if echo:
        run.stage("echo").to_batches(
            ProcessedTopic(spark, topic).stream(run.batch_limit), _print_batch
        )
    return read_index(spark, output)


def _print_batch(messages: DataFrame, batch: Batch) -> bool:
    """Print a preview of a micro-batch, fetching and decoding only the displayed rows."""
    print(f"Batch {batch.number}, up to {CONSOLE_PREVIEW_ROWS} records:")
    decode_records(messages.limit(CONSOLE_PREVIEW_ROWS)).show(
        CONSOLE_PREVIEW_ROWS, truncate=200
    )
    return True


def feeds_to_index(
    spark: SparkSession,
    responses: str,
    posts: str,
    models: str,
    output: str,
    run: StreamRunConfig,
    forum: str = DEFAULT_FORUM,
) -> DataFrame:
    """Run the end-to-end streaming pipeline: ingest both feeds, label the headlines and index them.

    Writes to ``headlines``, ``processed`` and ``index`` under ``output``. Each stage has its own checkpoint.
    """
    headline_topic = collect_all(
        spark, responses, posts, f"{output}/headlines", run.stage("collect"), forum
    )
    processed_topic = label(
        spark,
        headline_topic.location,
        models,
        f"{output}/processed",
        run.stage("label"),
    )
    return index_records(
        spark, processed_topic.location, f"{output}/index", run.stage("index")
    )
