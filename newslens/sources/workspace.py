"""Intermediate results, persisted to the cluster's shared storage to survive executor loss."""

import tempfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from newslens.sources import storage
from newslens.sources.tables import read_parquet


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="newslens-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return storage.make_temporary_folder(
        spark, _get_checkpoint_dir(spark), f"newslens-{purpose}"
    )


def save_table(rows: DataFrame, path: str, spread: bool = False) -> DataFrame:
    """Write a new Parquet table and read it back with ``read_parquet``."""
    rows.write.parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema, spread)


def materialize(rows: DataFrame, spread: bool = False) -> DataFrame:
    """Materialize ``rows`` to Parquet to truncate the lineage.

    Unlike an RDD checkpoint, Parquet gives the optimizer accurate size statistics and supports column pruning.
    """
    return save_table(
        rows, f"{create_work_folder(rows.sparkSession, 'table')}/rows", spread
    )


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small DataFrame, such as a model's labels, to the driver. Raise if it exceeds ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"found more than {max_rows:,} {description}")
    return table
