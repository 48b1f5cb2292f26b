"""Classification metrics for DataFrames with ground-truth ``label`` and ``prediction`` columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

_METRICS = ("precision", "recall", "f1")


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _decimal_sum(value: Column) -> Column:
    """Sum as decimals, which is order-independent, so identical predictions produce exactly the same report."""
    return F.sum(value.cast("decimal(38, 22)")).cast("double")


def confusion_matrix(predictions_df: DataFrame) -> DataFrame:
    """Count the ``examples`` for each (label, prediction) pair and compute their ``share`` of the label's total."""
    counts_df = predictions_df.groupBy("label", "prediction").agg(
        count("*").alias("examples")
    )
    return counts_df.withColumn(
        "share", col("examples") / F.sum("examples").over(Window.partitionBy("label"))
    )


def classification_report(predictions_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute precision, recall, F1 and support for every true or predicted class in each group.

    The report also includes each group's macro and weighted averages.
    """
    is_label = col("role") == "label"
    true_positives = count_if(is_label & col("hit"))
    support = count_if(is_label)
    num_predicted = count_if(~is_label)
    per_class_df = (
        predictions_df.withColumn("hit", col("label") == col("prediction"))
        .unpivot([*group_cols, "hit"], ["label", "prediction"], "role", "class")
        .groupBy(*group_cols, "class")
        .agg(
            _safe_divide(true_positives, num_predicted).alias("precision"),
            _safe_divide(true_positives, support).alias("recall"),
            _safe_divide(2 * true_positives, support + num_predicted).alias("f1"),
            support.alias("support"),
        )
    )
    # Each report row is a weighted average: of a single class, of all classes equally (macro), or of all by support.
    # A zero-weight placeholder with a null class keeps both average rows in an ungrouped report on empty input.
    placeholder_df = predictions_df.sparkSession.range(
        0 if group_cols else 1, numPartitions=1
    ).toDF("support")
    kind = col("kind")
    is_class = col("class").isNotNull()
    weight = when(kind == "weighted", col("support")).otherwise(is_class.cast("int"))
    averages = [
        _safe_divide(_decimal_sum(col(metric) * weight), F.sum(weight)).alias(metric)
        for metric in _METRICS
    ]
    return (
        per_class_df.unionByName(placeholder_df, allowMissingColumns=True)
        .withColumn("kind", explode(lit(["class", "macro", "weighted"])))
        .where(is_class | (kind != "class"))
        .groupBy(
            *group_cols,
            "kind",
            when(kind == "class", col("class")).otherwise("").alias("label")
        )
        .agg(*averages, F.sum("support").alias("support"))
    )


def accuracy(predictions_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the accuracy and the majority-class ``baseline`` for each group.

    Null predictions count as incorrect.
    """
    per_label_df = predictions_df.groupBy(*group_cols, "label").agg(
        count("*").alias("size"),
        count_if(col("label") == col("prediction")).alias("hits"),
    )
    return per_label_df.groupBy(*group_cols).agg(
        F.sum("size").alias("examples"),
        F.sum("hits").alias("correct"),
        (F.sum("hits") / F.sum("size")).alias("accuracy"),
        (F.max("size") / F.sum("size")).alias("baseline"),
    )
