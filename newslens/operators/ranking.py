"""Top-k, latest-row and row-numbering operators that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from newslens.functions.columns import ColumnOrName
from newslens.sources.workspace import collect_bounded, materialize

_MAX_SORTED_RUNS = 1_000_000


def top_k(rows: DataFrame, order: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank``. The limit is applied before the unpartitioned window."""
    return (
        rows.orderBy(*order)
        .limit(k)
        .withColumn("rank", row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``rank``.

    For ``k`` up to 1,000, Spark applies the limit map-side, so skewed groups are pruned before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("rank", rank).where(col("rank") <= k)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **others: Column
) -> DataFrame:
    """Return the row with the highest ``order`` per key. ``others`` overrides the aggregation for named columns."""
    value_cols = [
        name for name in rows.columns if name not in keys and name not in others
    ]
    latest_row = max_by(struct(*value_cols), struct(*order)).alias("winner")
    aggregated = rows.groupBy(*keys).agg(
        latest_row, *[expr.alias(name) for name, expr in others.items()]
    )
    return aggregated.select(*keys, "winner.*", *others).select(rows.columns)


def add_row_numbers(
    rows: DataFrame, order: Sequence[ColumnOrName], group: str | None = None
) -> DataFrame:
    """Add a 1-based ``position``, globally or within a few large groups, as a distributed ``row_number``.

    Rows are range-partitioned, sorted and numbered within each partition. Only one offset per sorted run (a group's
    rows in one partition) is collected, to convert the local numbers into final positions.
    """
    sorted_rows = materialize(
        rows.withColumn("_group", col(group) if group else lit(0))
        .repartitionByRange("_group", *order)
        .sortWithinPartitions("_group", *order)
        .withColumn("_run", struct("_group", spark_partition_id().alias("_partition")))
        .withColumn("_local", monotonically_increasing_id())
    )
    runs = sorted_rows.groupBy("_run").agg(
        count("*").alias("size"), F.max("_local").alias("last")
    )
    run_end = F.sum("size").over(
        Window.partitionBy("_run._group").orderBy("_run._partition")
    )
    offsets = runs.select("_run", (run_end - col("last")).alias("_shift"))
    offset_rows = collect_bounded(
        offsets,
        _MAX_SORTED_RUNS,
        "sorted runs; use a window to number many small groups",
    )
    joined = sorted_rows.join(
        broadcast(rows.sparkSession.createDataFrame(offset_rows, offsets.schema)),
        "_run",
    )
    return joined.select(
        *rows.columns, (col("_local") + col("_shift")).alias("position")
    )
