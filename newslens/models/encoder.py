"""Frozen text encoder backed by a vocabulary table with ``token`` and ``vector`` columns."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lower,
    posexplode,
    sha2,
    size,
)

from newslens.functions.columns import ColumnOrName, with_pushdown_barrier
from newslens.functions.text import WORD_CHARACTERS, tokens, words
from newslens.models.arrays import (
    list_parent_indices,
    sparse_product,
    to_lists,
    to_matrix,
)
from newslens.operators.skew import salted_join

PAD = "[PAD]"
UNKNOWN = "[UNK]"
START = "[CLS]"
END = "[SEP]"
WORD_TABLE_SCHEMA = "token string, vector array<double>"

# Default limit on the number of values in a broadcast table (256 MB). Can be overridden in the session config.
MAX_TABLE_NUMBERS = 2**25
MODEL_SIZE_CONF_KEY = "spark.newslens.maxModelNumbers"


def tokenize_batch(lowercased: pa.Array) -> pa.ListArray:
    """Tokenize an Arrow batch of lowercased texts like ``functions.text.words``. Texts with no words become null.

    Tokenizing in the Python worker takes less than half the time of tokenizing in the JVM and transferring the lists.
    """
    cleaned = pc.ascii_trim_whitespace(
        pc.replace_substring_regex(lowercased, f"[^{WORD_CHARACTERS} ]+", " ")
    )
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(cleaned, ""), None, cleaned))


@dataclass(frozen=True, eq=False)
class WordTable:
    """Word-to-vector lookup table for a size-limited vocabulary, held in memory on the executors."""

    words: pa.Array
    vectors: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table) -> Self:
        """Build the lookup table from an Arrow table with ``token`` and ``vector`` columns."""
        return cls(table["token"].combine_chunks(), to_matrix(table["vector"]))

    @classmethod
    def collect(cls, vocab_df: DataFrame) -> Self:
        """Collect a vocabulary to the driver after checking that it is small enough to broadcast."""
        if not is_broadcastable(vocab_df):
            raise ValueError(
                f"the model is too large to send to every task; raise {MODEL_SIZE_CONF_KEY} if memory allows"
            )
        return cls.from_arrow(vocab_df.select("token", "vector").toArrow())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the table to a DataFrame with schema ``WORD_TABLE_SCHEMA``."""
        table = pa.table({"token": self.words, "vector": to_lists(self.vectors)})
        return spark.createDataFrame(table, WORD_TABLE_SCHEMA)

    def pool(
        self,
        word_lists: pa.ListArray,
        average: bool = True,
        max_tokens: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean (or sum) of each list's in-vocabulary word vectors, zero if none, and their count."""
        if max_tokens is not None:
            word_lists = pc.list_slice(word_lists, 0, max_tokens)
        token_ids = self.places_of(word_lists.flatten())
        row_indices = list_parent_indices(word_lists)[token_ids >= 0]
        known_counts = np.bincount(row_indices, minlength=len(word_lists))
        sums = sparse_product(
            row_indices, token_ids[token_ids >= 0], 1.0, len(word_lists), self.vectors
        )
        return (
            sums / np.maximum(known_counts, 1)[:, None] if average else sums
        ), known_counts

    def embed(self, text_col: ColumnOrName, max_tokens: int | None = None) -> Column:
        """Return a struct of the ``known_words`` count and mean-pooled ``embedding`` (null if the count is 0)."""

        @arrow_udf("known_words int, embedding array<double>")
        def mean_pool(lowercased: pa.Array) -> pa.Array:
            embeddings, known_counts = self.pool(
                tokenize_batch(lowercased), max_tokens=max_tokens
            )
            fields = [
                pa.array(known_counts, pa.int32()),
                to_lists(embeddings, missing=known_counts == 0),
            ]
            return pa.StructArray.from_arrays(fields, ["known_words", "embedding"])

        return mean_pool(lower(text_col))

    def places_of(self, batch_words: pa.Array) -> np.ndarray:
        """Return each word's vocabulary index, or -1 if it is out of vocabulary.

        The hash table is built from the batch's small set of distinct words rather than from the full vocabulary.
        """
        encoded = batch_words.dictionary_encode()
        batch_indices = pc.index_in(self.words, value_set=encoded.dictionary)
        token_ids = np.full(len(encoded.dictionary), -1)
        token_ids[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        return token_ids[encoded.indices.to_numpy()]


def model_size_limit(spark: SparkSession) -> int:
    """Return the maximum number of values allowed in a broadcast model."""
    return int(spark.conf.get(MODEL_SIZE_CONF_KEY, str(MAX_TABLE_NUMBERS)))


def is_broadcastable(vocab_df: DataFrame) -> bool:
    """Return whether a vocabulary table is small enough for every task to hold a copy."""
    return (vocab_df.agg(F.sum(size("vector"))).first()[0] or 0) <= model_size_limit(
        vocab_df.sparkSession
    )


@dataclass(frozen=True, eq=False)
class Encoder:
    """Text encoder that uses a shuffle-free map-side lookup if the vocabulary fits in memory, and a join otherwise."""

    vocabulary: DataFrame
    in_tasks: WordTable | None

    @classmethod
    def of(cls, vocab_df: DataFrame) -> Self:
        """Build an encoder from a DataFrame with ``token`` and ``vector`` columns."""
        vectors_df = vocab_df.select("token", "vector")
        return cls(
            vectors_df,
            (
                WordTable.from_arrow(vectors_df.toArrow())
                if is_broadcastable(vectors_df)
                else None
            ),
        )

    @property
    def width(self) -> int:
        """The embedding dimension."""
        return (
            self.in_tasks.vectors.shape[1]
            if self.in_tasks
            else self.vocabulary.select(size("vector")).first()[0]
        )

    def with_embedding(
        self, df: DataFrame, text_col: str, max_tokens: int | None = None
    ) -> DataFrame:
        """Add ``known_words`` and ``embedding``, the mean vector of the text's in-vocabulary words (null if none)."""
        if not self.in_tasks:
            return _with_joined_embedding(
                df, text_col, self.vocabulary, self.width, max_tokens
            )
        pooled = with_pushdown_barrier(self.in_tasks.embed(text_col, max_tokens))
        return df.select("*", pooled.alias("pooled")).select(*df.columns, "pooled.*")

    def word_scores(self, weights: np.ndarray) -> WordTable:
        """Compute the dot product of each word vector with each row of ``weights``.

        Only the resulting scores need to fit in a task's memory, not the original vectors.
        """

        def project(vectors: np.ndarray) -> np.ndarray:
            return np.column_stack([vectors @ row for row in weights])

        @arrow_udf("array<double>")
        def score_vectors(vectors: pa.Array) -> pa.Array:
            return to_lists(project(to_matrix(vectors)))

        if self.in_tasks:
            return WordTable(self.in_tasks.words, project(self.in_tasks.vectors))
        return WordTable.collect(
            self.vocabulary.withColumn("vector", score_vectors("vector"))
        )


def with_embedding(df: DataFrame, text_col: str, vocab_df: DataFrame) -> DataFrame:
    """Build an encoder from ``vocab_df`` and apply ``Encoder.with_embedding``."""
    return Encoder.of(vocab_df).with_embedding(df, text_col)


def _with_joined_embedding(
    df: DataFrame,
    text_col: str,
    vocab_df: DataFrame,
    embedding_dim: int,
    max_tokens: int | None,
) -> DataFrame:
    keyed_df = df.withColumn("digest", sha2(text_col, 256))
    input_words = (
        F.slice(words(text_col), 1, max_tokens) if max_tokens else words(text_col)
    )
    tokens_df = (
        keyed_df.select("digest", text_col)
        .distinct()
        .select("digest", explode(input_words).alias("token"))
    )
    mean_vector = array(*[avg(col("vector")[idx]) for idx in range(embedding_dim)])
    pooled_df = (
        salted_join(tokens_df, vocab_df, ["token"])
        .groupBy("digest")
        .agg(
            count("*").cast("int").alias("known_words"), mean_vector.alias("embedding")
        )
    )
    return (
        salted_join(keyed_df, pooled_df, ["digest"], "left")
        .fillna(0, ["known_words"])
        .drop("digest")
    )


def token_embeddings(
    df: DataFrame, key_col: str, text_col: str, vocab_df: DataFrame
) -> DataFrame:
    """Return one row per lowercased token with its 1-based ``position`` and ``vector``.

    Out-of-vocabulary tokens have ``known`` set to false and use the ``[UNK]`` vector.
    """
    tokens_df = df.select(key_col, posexplode(tokens(text_col))).select(
        key_col, (col("pos") + 1).alias("position"), lower("col").alias("token")
    )
    vectors_df = vocab_df.select("token", "vector")
    if is_broadcastable(vocab_df):
        joined_df = tokens_df.join(broadcast(vectors_df), "token", "left")
    else:
        joined_df = salted_join(tokens_df, vectors_df, ["token"], "left")
    unk_vector = vectors_df.where(col("token") == UNKNOWN).select("vector").scalar()
    return joined_df.select(
        key_col,
        "position",
        "token",
        isnotnull("vector").alias("known"),
        coalesce("vector", unk_vector).alias("vector"),
    )
