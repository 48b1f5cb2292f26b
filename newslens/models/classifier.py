"""Linear text classifiers, either trained by this library or pretrained on the frozen encoder."""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, get, lit, lower

from newslens.functions.columns import ColumnOrName, argmax
from newslens.models.arrays import to_lists, to_matrix
from newslens.models.encoder import (
    WORD_TABLE_SCHEMA,
    Encoder,
    WordTable,
    tokenize_batch,
    model_size_limit,
)
from newslens.sources import storage
from newslens.sources.tables import read_table
from newslens.sources.workspace import collect_bounded

TASKS = ("sentiment", "category", "bias")


@dataclass(frozen=True, eq=False)
class TextClassifier:
    """Linear classifier that scores each label as its intercept plus the mean or sum of in-vocabulary word scores.

    This covers both Naive Bayes and a linear head on mean-pooled word vectors, once the head's weights are multiplied
    into the vocabulary, so all models share the same save, load and inference code. ``labels`` is sorted by code
    point: a label's index is its id, and ties resolve to the lowest index.
    """

    labels: list[str]
    word_scores: WordTable
    intercepts: list[float]
    averaged: bool
    # If true, a text with no in-vocabulary words gets null instead of the label with the largest intercept.
    abstains: bool = False
    # Maximum input length of the encoder, if the model was trained with one.
    max_tokens: int | None = None
    # Number of feature hashing buckets. If set, ``word_scores`` is keyed by each word's CRC-32 modulo this value.
    features: int | None = None

    @classmethod
    def on_encoder(
        cls,
        encoder: Encoder,
        labels: Sequence[str],
        weights: np.ndarray,
        intercepts: Sequence[float],
        **options,
    ) -> Self:
        """Build a classifier that applies one row of ``weights`` per label to a text's mean-pooled embedding."""
        word_scores = encoder.word_scores(weights)
        return cls(
            list(labels),
            word_scores,
            [float(value) for value in intercepts],
            averaged=True,
            **options,
        )

    def score_batch(self, word_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the label score matrix and a mask of the rows where the model abstains."""
        if self.features:
            word_lists = _hash_words(word_lists, self.features)
        pooled, known_counts = self.word_scores.pool(
            word_lists, self.averaged, self.max_tokens
        )
        scores = (
            pooled + self.intercepts
            if pooled.size
            else np.tile(self.intercepts, (len(word_lists), 1))
        )
        return scores, (known_counts == 0) & self.abstains

    def predict_batch(self, word_lists: pa.ListArray) -> pa.Array:
        """Return the highest-scoring label for each row, or null where the model abstains."""
        scores, abstain_mask = self.score_batch(word_lists)
        return pa.array(self.labels).take(
            pa.array(scores.argmax(axis=1), mask=abstain_mask)
        )

    def predict(self, text_col: ColumnOrName) -> Column:
        """Return a column with the predicted label for ``text_col``."""
        return predict_with_models({"label": self}, text_col)["label"]

    def with_prediction(
        self, df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Add the predicted label for the ``text`` column as ``output_col``."""
        return df.withColumn(output_col, self.predict("text"))

    def with_scores(self, df: DataFrame, text_col: str, fallback: str) -> DataFrame:
        """Add per-label ``scores``, ``best_index`` and ``prediction``, predicting ``fallback`` when scores are null."""

        @arrow_udf("array<double>")
        def score_texts(lowercased: pa.Array) -> pa.Array:
            return to_lists(*self.score_batch(tokenize_batch(lowercased)))

        scored_df = df.withColumn("scores", score_texts(lower(text_col))).withColumn(
            "best_index", argmax("scores")
        )
        return scored_df.withColumn(
            "prediction", coalesce(get(lit(self.labels), "best_index"), lit(fallback))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the ``vocabulary`` table and ``model.json``, which holds the label dictionary and the settings."""
        self.word_scores.to_frame(spark).coalesce(1).write.parquet(
            f"{folder}/vocabulary"
        )
        settings = {
            name: value for name, value in vars(self).items() if name != "word_scores"
        }
        storage.write_json(
            spark,
            f"{folder}/model.json",
            {**settings, "vocabulary_size": len(self.word_scores.words)},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a classifier written by ``save``."""
        settings = storage.read_json(spark, f"{folder}/model.json")
        vocab_df = spark.read.schema(WORD_TABLE_SCHEMA).parquet(f"{folder}/vocabulary")
        vocab_table = collect_bounded(
            vocab_df, settings.pop("vocabulary_size"), f"words in {folder}"
        )
        return cls(word_scores=WordTable.from_arrow(vocab_table), **settings)


def _hash_words(word_lists: pa.ListArray, num_features: int) -> pa.ListArray:
    encoded = word_lists.flatten().dictionary_encode()
    hashes = np.fromiter(
        map(zlib.crc32, encoded.dictionary.cast(pa.binary()).to_pylist()), np.int64
    )
    offsets = np.append(0, word_lists.value_lengths().fill_null(0).to_numpy().cumsum())
    return pa.ListArray.from_arrays(
        offsets, pa.array(hashes % num_features).cast(pa.string()).take(encoded.indices)
    )


def predict_with_models(
    models: dict[str, TextClassifier], text_col: ColumnOrName
) -> Column:
    """Return a struct column of predicted labels, with one field per model name. The text is tokenized only once."""

    @arrow_udf(", ".join(f"{name} string" for name in models))
    def predict_labels(lowercased: pa.Array) -> pa.Array:
        word_lists = tokenize_batch(lowercased)
        return pa.StructArray.from_arrays(
            [model.predict_batch(word_lists) for model in models.values()], list(models)
        )

    return predict_labels(lower(text_col))


def load_pretrained_classifiers(
    spark: SparkSession, folder: str
) -> dict[str, TextClassifier]:
    """Load pretrained classifiers, keyed by task, from a folder's ``supplied_models`` and ``encoder_vocab`` tables."""
    encoder = Encoder.of(read_table(spark, folder, "encoder_vocab"))
    max_classes = model_size_limit(spark) // encoder.width
    model_params = collect_bounded(
        read_table(spark, folder, "supplied_models"), max_classes, "model classes"
    )

    def build_classifier(task: str) -> TextClassifier:
        task_params = model_params.filter(pc.equal(model_params["task"], task)).sort_by(
            "label"
        )
        labels = task_params["label"].to_pylist()
        intercepts = task_params["intercept"].to_pylist()
        return TextClassifier.on_encoder(
            encoder,
            labels,
            to_matrix(task_params["weights"]),
            intercepts,
            abstains=True,
        )

    return {
        task: build_classifier(task)
        for task in pc.unique(model_params["task"]).to_pylist()
    }
