"""Input readers and temporary run locations shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from newslens.operators.datasets import as_examples
from newslens.operators.headlines import decode_messages
from newslens.operators.records import decode_counts, decode_headlines
from newslens.sources.tables import read_table
from newslens.sources.workspace import create_work_folder
from newslens.streaming.runner import StreamRunConfig

# Maps each task to (examples table, label column, text column, column that determines the train/test split).
_EXAMPLE_SOURCES = {
    "sentiment": ("sentiment_examples", "sentiment", "text", "example_id"),
    "category": ("category_examples", "label", "text", "split"),
    "bias": ("corpus_shards", "bias_rating", "heading", "row_id"),
}


def read_headlines(
    spark: SparkSession, data_dir: str, spread: bool = True
) -> DataFrame:
    """Read the headline history as ``message_id``, ``sent_at``, ``source`` and ``text``."""
    return decode_messages(read_table(spark, data_dir, "news_messages", spread))


def read_labelled_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the headline records from the processed topic."""
    return decode_headlines(
        read_table(spark, data_dir, "processed_messages", spread=True)
    )


def read_word_count_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the word count records from the processed topic."""
    return decode_counts(read_table(spark, data_dir, "processed_messages", spread=True))


def examples(
    spark: SparkSession, data_dir: str, task: str, spread: bool = True
) -> DataFrame:
    """Read a task's examples as ``label`` and ``text``, with their ID or predefined split."""
    table_name, label_col, text_col, split_key_col = _EXAMPLE_SOURCES[task]
    return as_examples(
        read_table(spark, data_dir, table_name, spread),
        label_col,
        text_col,
        [split_key_col],
    )


def create_temp_run(spark: SparkSession, prefix: str) -> tuple[str, StreamRunConfig]:
    """Return a new output path and a run config that uses a new checkpoint and stops once all input is processed."""
    work_dir = create_work_folder(spark, prefix)
    return f"{work_dir}/output", StreamRunConfig(f"{work_dir}/checkpoint")
