"""Training data preparation for labelled examples with ``label`` and ``text`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    explode,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    substring,
    when,
    xxhash64,
)

from newslens.functions.columns import ColumnOrName, is_non_empty
from newslens.operators.ranking import add_row_numbers

TRAIN, TEST = "train", "test"
SPLIT_SEED = 2018
SHUFFLE_SEED = 12

_NUM_HASH_BUCKETS = 1_000_000
_DUPLICATES_PER_TASK = 100_000


def _seeded_hash(seed: int, keys: Sequence[ColumnOrName]) -> Column:
    """Hash the seed and keys to a BIGINT that is independent of row order, file layout and cluster size."""
    return xxhash64(lit(seed).cast("bigint"), *keys)


def as_examples(
    df: DataFrame, label_col: str, text_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, plus ``label_col`` as ``label`` and ``text_col`` as ``text``."""
    return df.select(*keep, col(label_col).alias("label"), col(text_col).alias("text"))


def drop_missing(
    df: DataFrame, columns: Sequence[str] = ("label", "text")
) -> DataFrame:
    """Drop rows where any of ``columns`` is null or empty."""
    return df.where(is_non_empty(*columns))


def add_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based index among duplicate rows, to uniquely identify rows that have no ID."""
    last_index = col("_copies") - 1
    chunk_starts = explode(sequence(lit(0), last_index, lit(_DUPLICATES_PER_TASK)))
    chunks = (
        df.groupBy(df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_first", chunk_starts)
    )
    indices = explode(
        sequence("_first", least(last_index, col("_first") + _DUPLICATES_PER_TASK - 1))
    )
    return chunks.repartition(*df.columns, "_first").select(
        *df.columns, indices.alias("copy")
    )


def train_test_split(
    df: DataFrame,
    keys: Sequence[str],
    train_fraction: float = 0.9,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add ``split`` by hashing each key to ``train`` with probability ``train_fraction``, otherwise to ``test``.

    Does not trigger a shuffle.
    """
    is_train = (
        pmod(_seeded_hash(seed, keys), _NUM_HASH_BUCKETS)
        < train_fraction * _NUM_HASH_BUCKETS
    )
    return df.withColumn("split", when(is_train, TRAIN).otherwise(TEST))


def seeded_shuffle(df: DataFrame, key: str, seed: int = SHUFFLE_SEED) -> DataFrame:
    """Add a one-based ``position`` within each ``split``, in reproducible random order. ``key`` must be unique."""
    return add_row_numbers(df, [_seeded_hash(seed, [key]), key], group="split")


def assign_group_folds(
    df: DataFrame, group_col: str, num_folds: int, seed: int = SPLIT_SEED
) -> DataFrame:
    """Assign distinct ``group_col`` values to folds in reproducible random order, round-robin to avoid empty folds."""
    numbered_groups = add_row_numbers(
        df.select(group_col).distinct(), [_seeded_hash(seed, [group_col]), group_col]
    )
    return numbered_groups.select(
        group_col, ((col("position") - 1) % num_folds).cast("int").alias("fold")
    )


def compute_class_balance(examples: DataFrame, dataset_col: str) -> DataFrame:
    """Return the example count, dataset size and frequency rank per ``dataset_col`` value and label."""
    counts = examples.groupBy(dataset_col, "label").agg(count("*").alias("examples"))
    dataset_window = Window.partitionBy(dataset_col)
    return counts.withColumns(
        {
            "dataset_size": F.sum("examples").over(dataset_window),
            "rank": row_number().over(
                dataset_window.orderBy(desc("examples"), "label")
            ),
        }
    )


def build_label_dictionary(examples: DataFrame) -> DataFrame:
    """Assign consecutive zero-based IDs to the distinct non-empty labels, in code point order."""
    labels = examples.select("label").where(is_non_empty("label")).distinct()
    return add_row_numbers(labels, ["label"]).select(
        "label", (col("position") - 1).cast("int").alias("label_id")
    )


def encode_labels(examples: DataFrame, label_dictionary: DataFrame) -> DataFrame:
    """Add ``label_id``, which is null for unknown labels. Spark auto-broadcasts a small materialized dictionary."""
    return examples.join(label_dictionary, "label", "left")


def preview(df: DataFrame, order: str, n: int = 20, max_length: int = 50) -> DataFrame:
    """Return the first ``n`` rows, replacing ``text`` with a ``preview`` truncated to ``max_length`` code points."""
    ellipsis = "..."
    truncated = concat(substring("text", 1, max_length - len(ellipsis)), lit(ellipsis))
    preview_text = when(length("text") > max_length, truncated).otherwise(col("text"))
    return df.orderBy(order).limit(n).withColumn("preview", preview_text).drop("text")
