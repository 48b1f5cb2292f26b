"""Append-only Parquet tables with idempotent micro-batch writes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from newslens.sources import storage


@dataclass(frozen=True)
class Batch:
    """Micro-batch identifier, stable across retries. A job started from a new checkpoint gets a new ``run_id``."""

    run_id: int
    number: int

    def __str__(self) -> str:
        return f"{self.run_id:x}-{self.number:08d}"

    def folder_in(self, table_path: str) -> str:
        """Return the path of this batch's partition in a table."""
        return f"{table_path}/batch={self}"


def append_batch(df: DataFrame, table_path: str, batch: Batch) -> bool:
    """Append a batch to a Parquet table as its own partition; return False if it was already committed."""
    return storage.write_once(
        df.sparkSession, batch.folder_in(table_path), df.write.parquet
    )


def read_batches(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """Read all appended rows with their ``batch`` ID, or return an empty DataFrame if the table does not exist."""
    schema = f"{schema}, batch string"
    if not storage.exists(spark, table_path):
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(table_path)
