"""Start streaming queries with the configuration shared by all jobs."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from newslens.session import fallback_settings, shuffle_partitions
from newslens.sources.batches import Batch

# Writes a micro-batch, returning False if an earlier attempt already wrote it.
BatchWriter = Callable[[DataFrame, Batch], bool]

# Defaults, unless set on the session. Keep state on disk rather than on the heap, upload only the changelog
# for each batch, and skip the key lookups that only serve to count state rows.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRunConfig:
    """Checkpoint, trigger and rate limit settings for a streaming job.

    ``checkpoint`` is the location of its offsets and state. With a trigger ``interval``, such as ``"30 seconds"``,
    the job keeps running in the background; without one it processes the available data and then returns.
    ``batch_limit`` is the maximum number of files or Kafka offsets per micro-batch.
    """

    checkpoint: str
    interval: str | None = None
    batch_limit: int | None = None

    def stage(self, name: str) -> Self:
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def to_batches(
        self, rows: DataFrame, write_batch: BatchWriter, mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` on each micro-batch of ``rows``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if not write_batch(
                batch_df, Batch(uuid.UUID(query_id).int % 2**62, batch_id)
            ):
                # Force evaluation, since Spark commits a batch's state only once its rows have been computed.
                batch_df.write.save(format="noop", mode="append")

        return self._start(
            rows, rows.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def to_sink(
        self,
        rows: DataFrame,
        sink: str,
        partition_by: tuple[str, ...] = (),
        **options: str,
    ) -> StreamingQuery:
        """Append ``rows`` to a built-in Spark sink. File sinks guarantee exactly-once writes."""
        writer = rows.writeStream.format(sink).options(**options)
        return self._start(
            rows, writer.partitionBy(*partition_by) if partition_by else writer
        )

    def _start(self, rows: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        spark = rows.sparkSession
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # The number of state partitions cannot change once the checkpoint exists.
        shuffle_config = {
            "spark.sql.shuffle.partitions": str(shuffle_partitions(spark))
        }
        with fallback_settings(spark, STATE_STORE_CONFIG | shuffle_config):
            query = writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)
        if not self.interval:
            query.awaitTermination()
        return query
