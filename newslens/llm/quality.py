"""Text quality scoring with a factorisation machine over hashed words, structural statistics and metadata.

The pairwise terms capture feature interactions: low lexical diversity is normal in a long text but signals poor quality
in a short one. The model is trained on a bounded sample of labelled rows; scoring takes one pass without a shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from newslens.functions.columns import with_pushdown_barrier
from newslens.llm.batches import (
    EncodedWords,
    to_list_array,
    batch_udf,
    lengths_to_offsets,
)
from newslens.llm.factorisation import FactorisationMachine, SparseMatrix
from newslens.models.arrays import list_parent_indices, to_lists, to_matrix
from newslens.sources import storage

WORD_BUCKETS = 2**14
METADATA_BUCKETS = 2**10
NUM_STATISTICS = 14
MAX_EXAMPLES = 10_000
THRESHOLD = 0.3
_BATCH_ROWS = 64
_FEATURES_SCHEMA = "struct<buckets: array<smallint>, shares: array<float>, statistics: array<double>, metadata: array<bigint>>"


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A factorisation machine, each statistic's mean and standard deviation, and the metadata SQL expressions."""

    machine: FactorisationMachine
    means: np.ndarray
    spreads: np.ndarray
    metadata: Sequence[str]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        max_examples: int = MAX_EXAMPLES,
        rank: int = 8,
        steps: int = 400,
    ) -> Self:
        """Train on the full text of at most ``max_examples`` labelled ``docs`` to predict the 0/1 ``quality`` label.

        The sample is chosen by a hash of ``doc_id``. ``metadata`` are categorical SQL expressions over ``docs``.
        Null labels are skipped and duplicates are averaged. With no labels, the model scores every text 0.5.
        """
        valid_labels = labels.where(col("quality").isNotNull()).join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        targets_df = valid_labels.groupBy("doc_id").agg(avg("quality").alias("target"))
        sample = (
            targets_df.orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_examples)
            .toArrow()
        )
        sample_df = broadcast(
            docs.sparkSession.createDataFrame(sample, targets_df.schema)
        )
        inputs_df = docs.select("doc_id", _build_inputs(metadata).alias("inputs")).join(
            sample_df, "doc_id"
        )
        features_df = inputs_df.select(
            "doc_id",
            "target",
            batch_udf(_extract_features, _FEATURES_SCHEMA)("inputs").alias("features"),
        )
        deduplicated_df = features_df.dropDuplicates(["doc_id"]).withColumn(
            "order", xxhash64("doc_id")
        )
        examples = deduplicated_df.toArrow().sort_by("order")

        features = examples["features"].combine_chunks()
        targets = examples["target"].to_numpy()
        statistics = (
            to_matrix(features.field("statistics"))
            if len(examples)
            else np.zeros((1, NUM_STATISTICS))
        )
        # Clamp the standard deviation so that scaling does not amplify a statistic that is near-constant in the sample.
        unfitted_model = cls(
            None,
            statistics.mean(axis=0),
            np.maximum(statistics.std(axis=0), 0.05),
            tuple(metadata),
        )
        slices = [
            slice(start, start + _BATCH_ROWS)
            for start in range(0, len(examples), _BATCH_ROWS)
        ]
        batches = [
            (unfitted_model._design(features[batch_slice]), targets[batch_slice])
            for batch_slice in slices
        ]
        num_features = WORD_BUCKETS + METADATA_BUCKETS + NUM_STATISTICS + 1
        return replace(
            unfitted_model,
            machine=FactorisationMachine.fit(batches, num_features, rank, steps),
        )

    def score(self) -> Column:
        """Return the probability that a row's full ``text`` is high quality.

        Null text is treated as empty, and null metadata is its own category.
        """
        score_udf = batch_udf(
            lambda rows: pa.array(
                self.machine.probabilities(self._design(_extract_features(rows)))
            ),
            "double",
        )
        return score_udf(_build_inputs(self.metadata))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        scored_df = docs.select(
            struct("*").alias("row"), with_pushdown_barrier(self.score()).alias("score")
        )
        return scored_df.where(col("score") >= threshold).select("row.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        arrays = {"means": self.means, "spreads": self.spreads, **vars(self.machine)}
        storage.write_json(
            spark,
            path,
            {"metadata": self.metadata}
            | {name: a.tolist() for name, a in arrays.items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        payload = storage.read_json(spark, path)
        weights, factors, means, stds = (
            np.array(payload[name])
            for name in ("weights", "factors", "means", "spreads")
        )
        return cls(
            FactorisationMachine(weights, factors),
            means,
            stds,
            tuple(payload["metadata"]),
        )

    def _design(self, features: pa.StructArray) -> SparseMatrix:
        """Build the design matrix from hashed words, metadata, standardised statistics and an intercept column."""
        buckets, term_freqs, statistics, metadata = features.flatten()
        standardised = np.clip(
            (to_matrix(statistics) - self.means) / self.spreads, -5, 5
        )
        dense = np.column_stack([standardised, np.ones(len(features))])
        dense_rows, dense_columns = np.indices(dense.shape).reshape(2, -1)
        metadata_buckets = metadata.flatten().to_numpy()
        entries = [
            (
                list_parent_indices(buckets),
                buckets.flatten().to_numpy(),
                np.sqrt(term_freqs.flatten().to_numpy()),
            ),
            (
                list_parent_indices(metadata),
                WORD_BUCKETS + metadata_buckets,
                np.ones(len(metadata_buckets)),
            ),
            (
                dense_rows,
                WORD_BUCKETS + METADATA_BUCKETS + dense_columns,
                dense.ravel(),
            ),
        ]
        return SparseMatrix(*map(np.concatenate, zip(*entries)), len(features))


def _build_inputs(metadata: Sequence[str]) -> Column:
    buckets = [
        pmod(xxhash64(lit(expr), F.expr(expr).cast("string")), lit(METADATA_BUCKETS))
        for expr in metadata
    ]
    return struct(
        col("text"),
        array_distinct(array(*buckets).cast("array<bigint>")).alias("metadata"),
    )


def _extract_features(inputs: pa.StructArray) -> pa.StructArray:
    """Extract each text's word hash buckets, their relative frequencies, structural statistics and metadata."""
    texts = inputs.field("text")
    num_rows = len(inputs)
    words = EncodedWords.of(texts)
    trimmed = pc.ascii_trim(words.distinct, ".,;:!?\"'()")
    hashes = np.fromiter(
        map(
            xxhash.xxh32_intdigest, pc.utf8_lower(trimmed).cast(pa.binary()).to_pylist()
        ),
        np.int64,
    )
    keys, counts = np.unique(
        words.rows * WORD_BUCKETS + (hashes % WORD_BUCKETS)[words.codes],
        return_counts=True,
    )
    rows, buckets = np.divmod(keys, WORD_BUCKETS)
    word_counts = np.bincount(words.rows, minlength=num_rows)
    term_freqs = counts / word_counts[rows]
    bucket_counts = np.bincount(rows, minlength=num_rows)

    lines = EncodedWords.of_lists(pc.split_pattern(texts, "\n"))
    line_counts = np.maximum(np.bincount(lines.rows, minlength=num_rows), 1)
    distinct_line_rows = (
        np.unique(lines.codes.astype(np.int64) * num_rows + lines.rows) % num_rows
    )
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.rows, prepend=-1) == 0
    )
    features = [
        feature.to_numpy(zero_copy_only=False)[words.codes]
        for feature in _word_features(words.distinct, trimmed)
    ]
    statistics = [
        np.log1p(word_counts),
        np.log1p(word_counts / line_counts),
        np.bincount(distinct_line_rows, minlength=num_rows) / line_counts,
        bucket_counts / np.maximum(word_counts, 1),
        np.sqrt(np.bincount(rows, term_freqs**2, num_rows)),
        *[
            np.bincount(words.rows, feature, num_rows) / np.maximum(word_counts, 1)
            for feature in (is_repeat, *features)
        ],
    ]
    offsets = lengths_to_offsets(bucket_counts)
    arrays = [
        to_list_array(offsets, buckets.astype(np.int16)),
        to_list_array(offsets, term_freqs.astype(np.float32)),
    ]
    columns = [*arrays, to_lists(np.column_stack(statistics)), inputs.field("metadata")]
    return pa.StructArray.from_arrays(
        columns, ["buckets", "shares", "statistics", "metadata"]
    )


def _word_features(words: pa.Array, trimmed_words: pa.Array) -> list[pa.Array]:
    """Compute per-word length, case, digit, punctuation and sentence-end features, to be averaged per text."""
    trailing_punct = pc.subtract(
        pc.binary_length(words),
        pc.binary_length(pc.ascii_rtrim(words, string.punctuation)),
    )
    return [
        pc.log1p(pc.utf8_length(words)),
        pc.utf8_is_upper(words),
        pc.utf8_is_title(words),
        pc.utf8_is_alpha(trimmed_words),
        pc.match_substring_regex(words, "[0-9]"),
        pc.equal(pc.ascii_trim(words, string.punctuation), ""),
        pc.greater(trailing_punct, 1),
        pc.not_equal(pc.ascii_rtrim(words, ".!?"), words),
    ]
