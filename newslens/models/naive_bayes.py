"""Multinomial naive Bayes with Laplace smoothing. Training aggregates counts in two scans of the examples.

The vocabulary is not pruned. Words are hashed into ``features`` buckets, which bounds model size for any data volume.

Naive Bayes treats duplicates as independent evidence, so a heavily duplicated text would dominate its class. The total
weight of an example's duplicates is therefore capped at a ``copies_share`` fraction of all examples, with a minimum of
one example. A value of 1 disables the cap.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    coalesce,
    col,
    crc32,
    explode,
    expr,
    lit,
    lower,
    when,
    xxhash64,
)

from newslens.functions.text import words
from newslens.models.classifier import TextClassifier
from newslens.models.encoder import WordTable, tokenize_batch

NUM_FEATURES = 2**20
HOT_KEY_FRACTION = 0.01
# Sentinel bucket emitted once per example, so a single aggregation counts both words and examples.
_ROW_MARKER = -1


def fit(
    examples: DataFrame,
    features: int = NUM_FEATURES,
    copies_share: float = HOT_KEY_FRACTION,
) -> TextClassifier:
    """Train a classifier that predicts ``label`` from ``text``."""
    counts = _count(examples.select("label", "text"), features, copies_share)
    if counts.empty:
        raise ValueError("there are no labelled examples to train on")
    return _build_classifier_from_counts(counts, features)


def cross_val_predict(
    examples: DataFrame,
    folds: int,
    features: int = NUM_FEATURES,
    copies_share: float = HOT_KEY_FRACTION,
) -> DataFrame:
    """Add an out-of-fold ``prediction`` to each row, from a model trained on the other values of ``fold``.

    Texts are counted once and scored once, regardless of the number of folds. The prediction is null if the other
    folds are empty.
    """
    counts = _count(examples.select("fold", "label", "text"), features, copies_share)
    train_counts = [counts[counts["fold"] != fold] for fold in range(folds)]
    models = [
        None if pdf.empty else _build_classifier_from_counts(pdf, features)
        for pdf in train_counts
    ]

    @arrow_udf("string")
    def predict_out_of_fold(row_folds: pa.Array, lowercase_texts: pa.Array) -> pa.Array:
        word_lists = tokenize_batch(lowercase_texts)
        labels = np.full(len(lowercase_texts), None)
        for fold, model in enumerate(models):
            rows = np.flatnonzero(row_folds.to_numpy() == fold)
            if model is not None:
                labels[rows] = model.predict_batch(word_lists.take(rows)).to_numpy(
                    zero_copy_only=False
                )
        return pa.array(labels, pa.string())

    return examples.withColumn("prediction", predict_out_of_fold("fold", lower("text")))


def _find_hot_examples(keyed_df: DataFrame, fraction: float) -> list[int]:
    """Return up to ``2 / fraction`` candidate ``example`` keys, including all that exceed that fraction of the rows."""
    if not 1e-4 <= fraction <= 1:
        raise ValueError("copies_share must lie between 0.0001 and 1")
    k = math.ceil(2 / fraction)
    # Tracking this many items keeps the sketch's error below a quarter of the fraction.
    total, top_k = keyed_df.agg(
        F.count("*"), expr(f"approx_top_k(example, {k}, {10 * k})")
    ).first()
    return [
        example
        for example, count in top_k or []
        if count > max(fraction * total / 2, 1)
    ]


def _count(examples: DataFrame, features: int, copies_share: float) -> pd.DataFrame:
    """Return the ``count`` and duplicate-capped ``weight`` per ``bucket``, grouped by all columns except ``text``."""
    keyed_df = examples.withColumn("example", xxhash64(*examples.columns).bitwiseOR(1))
    # Count each candidate hot key exactly, so sketch error cannot affect the model. All other rows share key 0.
    hot_key = when(
        col("example").isin(_find_hot_examples(keyed_df, copies_share)), col("example")
    ).otherwise(0)
    words_with_marker = array_append(words("text"), lit(None).cast("string"))
    words_df = keyed_df.withColumn("example", hot_key).withColumn(
        "word", explode(words_with_marker)
    )
    bucket = coalesce(crc32("word") % features, lit(_ROW_MARKER)).alias("bucket")
    keys = [*examples.drop("text").columns, "example"]
    counts = (
        words_df.groupBy(*keys, bucket)
        .count()
        .toArrow()
        .to_pandas()
        .sort_values([*keys, "bucket"])
    )
    row_counts = (
        counts[counts["bucket"] == _ROW_MARKER].groupby("example")["count"].sum()
    )
    discounts = (
        (max(copies_share * row_counts.sum(), 1) / row_counts)
        .clip(upper=1)
        .where(row_counts.index != 0, 1)
    )
    return counts.assign(weight=counts["count"] * counts["example"].map(discounts))


def _build_classifier_from_counts(
    counts: pd.DataFrame, features: int
) -> TextClassifier:
    is_row_marker = counts["bucket"] == _ROW_MARKER
    class_counts = counts[is_row_marker].groupby("label")["count"].sum() + 1
    bucket_weights = (
        counts[~is_row_marker]
        .groupby(["bucket", "label"])["weight"]
        .sum()
        .unstack(fill_value=0)
    )
    smoothed = (
        bucket_weights.reindex(columns=class_counts.index, fill_value=0).to_numpy(float)
        + 1
    )
    buckets = pa.array(bucket_weights.index, pa.int64()).cast(pa.string())
    word_scores = WordTable(buckets, np.log(smoothed / smoothed.sum(axis=0)))
    log_priors = np.log(class_counts / class_counts.sum()).tolist()
    return TextClassifier(
        class_counts.index.tolist(),
        word_scores,
        log_priors,
        averaged=False,
        features=features,
    )
