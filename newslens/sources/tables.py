"""Batch and streaming readers for the service's Parquet tables, with explicit schemas."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newslens.sources import storage

_PAGE_SCHEMA = "page_id bigint, url string, fetched_at timestamp, html string"

SCHEMAS = {
    "news_messages": "message_id bigint, sent_at timestamp, msg_key binary, msg_value binary",
    "processed_messages": "message_id bigint, run_id bigint, batch_no bigint, written_at timestamp, payload string",
    "feed_responses": "response_id bigint, poll_id bigint, page_no int, fetched_at timestamp, body string",
    "forum_posts": "item_id bigint, posted_at timestamp, forum string, url string, title string",
    "listing_pages": _PAGE_SCHEMA,
    "story_pages": _PAGE_SCHEMA,
    "corpus_shards": (
        "row_id bigint, shard_id bigint, saved_index bigint, url string, date_text string, title string, "
        "tags string, heading string, source string, text string, bias_rating string"
    ),
    "sentiment_examples": "example_id bigint, sentiment string, text string",
    "category_examples": "example_id bigint, split string, label string, text string",
    "encoder_vocab": "token string, token_id bigint, vector array<float>",
    "supplied_models": "task string, label string, weights array<float>, intercept double",
    "supplied_tagger": "feature string, value string, tag string, weight int",
    "supplied_networks": "name string, vocabulary array<string>, labels array<string>, model binary",
}

# Minimum input size that justifies the overhead of scheduling a task.
_MIN_BYTES_PER_TASK = 64 * 1024
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _repartition_if_needed(rows: DataFrame, files: list[str]) -> DataFrame:
    """Repartition a table if its scan would leave most cores idle.

    Scan parallelism is limited by the number of splits and row groups, both estimated from the first file. Large
    tables have enough of both and are never shuffled.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) <= num_cores // 2:
        return rows
    file_size = storage.size_in_bytes(spark, files[0])
    scan_tasks = len(files) * min(
        storage.row_group_count(spark, files[0]),
        math.ceil(file_size / _MIN_SPLIT_BYTES),
    )
    target_partitions = min(num_cores, len(files) * file_size // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(target_partitions)
        if 0 < scan_tasks <= target_partitions // 2
        else rows
    )


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str, spread: bool = False
) -> DataFrame:
    """Read a Parquet file or directory. Set ``spread`` to repartition small inputs for CPU-heavy work like parsing."""
    df = spark.read.schema(schema).parquet(path)
    return _repartition_if_needed(df, storage.input_files(df)) if spread else df


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name], spread)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files: int | None = None,
    spread: bool = False,
) -> DataFrame:
    """Stream a single Parquet file, or a directory with at most ``max_files`` files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not storage.is_file(spark, path):
        return reader.parquet(path)
    # The file stream source requires a directory or glob, so wrap the file name in a single-alternative glob.
    parent_dir, separator, file_name = storage.escape_glob(path).rpartition("/")
    df = reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")
    return _repartition_if_needed(df, [path]) if spread else df
