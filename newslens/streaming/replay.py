"""Replay a stored corpus as a stream of size-limited micro-batches."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from newslens.functions.urls import REPLAYED_SOURCE
from newslens.operators.corpus import get_distinct_headlines
from newslens.sources import storage
from newslens.sources.tables import stream_parquet
from newslens.sources.text_files import PIPE, read_csv
from newslens.sources.topics import HeadlineTopic
from newslens.sources.workspace import materialize
from newslens.streaming.runner import StreamRunConfig

DEFAULT_BATCH_SIZE = 1_000_000
_MAX_TEXTS_PER_FILE = 125_000


@dataclass(frozen=True)
class Backlog:
    """Staged texts that are streamed in micro-batches of at most ``batch_size`` rows.

    The file source limits a batch by files rather than rows, so the number of rows per file is capped.
    """

    spark: SparkSession
    folder: str
    batch_size: int = DEFAULT_BATCH_SIZE

    def __post_init__(self):
        if self.batch_size < 1:
            raise ValueError("batch_size must be at least 1")

    @property
    def _files_per_batch(self) -> int:
        return math.ceil(self.batch_size / _MAX_TEXTS_PER_FILE)

    def add(self, texts_df: DataFrame, name: str) -> DataFrame:
        """Write the ``text`` column to partition ``name`` unless it already exists, and return the partition's rows."""
        rows_per_file = self.batch_size // self._files_per_batch

        def write_texts(path: str) -> None:
            materialized_df = materialize(texts_df.select("text"))
            num_files = max(1, math.ceil(materialized_df.count() / rows_per_file))
            materialized_df.repartition(num_files).write.option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(path)

        storage.write_once(self.spark, f"{self.folder}/name={name}", write_texts)
        return self.spark.read.schema("text string").parquet(
            f"{self.folder}/name={name}"
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the staged texts, including any added later."""
        storage.make_folder(self.spark, self.folder)
        return stream_parquet(
            self.spark, self.folder, "text string, name string", self._files_per_batch
        ).drop("name")


def replay_corpus(
    spark: SparkSession,
    corpus: str,
    output: str,
    run: StreamRunConfig,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> HeadlineTopic:
    """Publish each distinct heading and story title of a pipe-separated corpus once.

    If ``run`` sets a trigger interval, the replay is throttled to one batch per interval.
    """
    backlog = Backlog(spark, f"{run.checkpoint}/backlog", batch_size)
    backlog.add(get_distinct_headlines(read_csv(spark, corpus, sep=PIPE)), "corpus")
    topic = HeadlineTopic(spark, output)
    topic.create()
    run.to_batches(
        backlog.stream().withColumn("source", lit(REPLAYED_SOURCE)), topic.publish
    )
    return topic
