"""Message topics for plain-text input headlines and JSON output records.

A location is either ``kafka://host:port[,host:port]/topic`` or the path of a Parquet file or directory backing the
topic. Directory writes are exactly-once. Kafka writes are at-least-once and require Spark's Kafka connector, whose
options can be passed as a query string, e.g. ``?startingOffsets=latest&kafka.security.protocol=SSL``.
"""

import logging
from abc import ABC, abstractmethod
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    get,
    lit,
    monotonically_increasing_id,
    shiftleft,
    struct,
    xxhash64,
)

from newslens.functions.urls import REPLAYED_SOURCE
from newslens.sources import storage
from newslens.sources.batches import Batch, append_batch
from newslens.sources.tables import SCHEMAS, read_parquet, stream_parquet

log = logging.getLogger(__name__)

_OFFSET_BITS = 47


def parse_kafka_location(location: str) -> tuple[str, dict[str, str]] | None:
    """Return the topic name and connector options of a ``kafka://`` location, or None for a file path."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return None
    topic_name = url.path.strip("/")
    if not url.netloc or not topic_name:
        raise ValueError(f"expected kafka://host:port/topic, got {location}")
    return topic_name, {
        "kafka.bootstrap.servers": url.netloc,
        **dict(parse_qsl(url.query)),
    }


def _kafka_message_id() -> Column:
    return (
        shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
    ).alias("message_id")


def _new_message_id(batch: Batch) -> Column:
    """Hash the batch and row position into a 64-bit ID. Unlike an offset, it does not imply ordering."""
    return xxhash64(lit(str(batch)), monotonically_increasing_id()).alias("message_id")


class Topic(ABC):
    """A topic that is read with the same ``schema`` whether it is backed by Kafka or Parquet."""

    schema: str

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.sent = 0
        self._kafka = parse_kafka_location(location)

    @staticmethod
    @abstractmethod
    def from_kafka(kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka records to ``schema``."""

    @staticmethod
    @abstractmethod
    def to_kafka(messages_df: DataFrame) -> DataFrame:
        """Convert messages to the columns expected by the Kafka sink."""

    @staticmethod
    @abstractmethod
    def encode(df: DataFrame, batch: Batch) -> DataFrame:
        """Encode a job's output rows as messages matching ``schema``."""

    def create(self) -> None:
        """Create the topic's directory so that consumers can start before the first message is published."""
        if not self._kafka:
            storage.make_folder(self.spark, self.location)

    def read(self, spread: bool = False) -> DataFrame:
        """Read all messages published so far."""
        if self._kafka:
            return self.from_kafka(
                self.spark.read.load(format="kafka", **self._subscription())
            )
        return read_parquet(self.spark, self.location, self.schema, spread).drop(
            "batch"
        )

    def stream(self, batch_limit: int | None = None, spread: bool = False) -> DataFrame:
        """Stream the topic from the beginning, with at most ``batch_limit`` files or Kafka offsets per micro-batch."""
        if self._kafka:
            rate_limit = {"maxOffsetsPerTrigger": batch_limit} if batch_limit else {}
            return self.from_kafka(
                self.spark.readStream.load(
                    format="kafka", **(self._subscription() | rate_limit)
                )
            )
        partitioned_schema = f"{self.schema}, batch string"
        return stream_parquet(
            self.spark, self.location, partitioned_schema, batch_limit, spread
        ).drop("batch")

    def publish(self, df: DataFrame, batch: Batch) -> bool:
        """Publish a batch and add its row count to ``sent``. Return False if it already exists in the directory."""
        observation = Observation()
        messages_df = self.encode(df, batch).observe(
            observation, count("*").alias("messages")
        )
        if self._kafka:
            topic_name, options = self._kafka
            self.to_kafka(messages_df).write.save(
                format="kafka", mode="append", topic=topic_name, **options
            )
        elif not append_batch(messages_df, self.location, batch):
            return False
        self.sent += observation.get["messages"]
        log.info(
            "sent %d messages to %s, %d since the start",
            observation.get["messages"],
            self.location,
            self.sent,
        )
        return True

    def _subscription(self) -> dict[str, str]:
        topic_name, options = self._kafka
        return {"subscribe": topic_name, "startingOffsets": "earliest", **options}


class HeadlineTopic(Topic):
    """Headlines as UTF-8 bytes, keyed by publisher host. Jobs publish ``source`` and ``text`` columns."""

    schema = SCHEMAS["news_messages"]

    def read_as_text(self) -> DataFrame:
        """Read the ``key`` and ``value`` of all published messages as strings."""
        return self.to_kafka(self.read()).select(
            col("key").cast("string"), col("value").cast("string")
        )

    @staticmethod
    def from_kafka(kafka_df: DataFrame) -> DataFrame:
        return kafka_df.select(
            _kafka_message_id(),
            col("timestamp").alias("sent_at"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
        )

    @staticmethod
    def to_kafka(messages_df: DataFrame) -> DataFrame:
        return messages_df.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )

    @staticmethod
    def encode(df: DataFrame, batch: Batch) -> DataFrame:
        return df.where(col("text").isNotNull()).select(
            _new_message_id(batch),
            current_timestamp().alias("sent_at"),
            coalesce("source", lit(REPLAYED_SOURCE)).cast("binary").alias("msg_key"),
            col("text").cast("binary").alias("msg_value"),
        )


class ProcessedTopic(Topic):
    """Unkeyed JSON records. Jobs publish a ``payload`` column; Parquet topics also keep ``message_id`` if given."""

    schema = SCHEMAS["processed_messages"]

    @staticmethod
    def from_kafka(kafka_df: DataFrame) -> DataFrame:
        def parse_int_header(name: str) -> Column:
            matches = F.filter("headers", lambda header: header["key"] == name)
            return coalesce(
                get(matches, 0)["value"].cast("string").try_cast("bigint"), lit(0)
            ).alias(name)

        return kafka_df.select(
            _kafka_message_id(),
            parse_int_header("run_id"),
            parse_int_header("batch_no"),
            col("timestamp").alias("written_at"),
            col("value").cast("string").alias("payload"),
        )

    @staticmethod
    def to_kafka(messages_df: DataFrame) -> DataFrame:
        headers = [
            struct(
                lit(name).alias("key"),
                col(name).cast("string").cast("binary").alias("value"),
            )
            for name in ("run_id", "batch_no")
        ]
        return messages_df.select(
            col("payload").alias("value"), array(*headers).alias("headers")
        )

    @staticmethod
    def encode(df: DataFrame, batch: Batch) -> DataFrame:
        return df.select(
            "message_id" if "message_id" in df.columns else _new_message_id(batch),
            lit(batch.run_id).cast("bigint").alias("run_id"),
            lit(batch.number).cast("bigint").alias("batch_no"),
            current_timestamp().alias("written_at"),
            "payload",
        )

    def _subscription(self) -> dict[str, str]:
        return {**super()._subscription(), "includeHeaders": "true"}
