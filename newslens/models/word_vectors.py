"""Count-based word vectors: positive pointwise mutual information (PPMI), reduced by a truncated SVD.

These vectors are comparable in quality to word2vec (Levy, Goldberg and Dagan, 2015). The vocabulary stays distributed,
and the result does not depend on partitioning. All context words are hashed into a fixed number of buckets, and only
a basis over those buckets is collected to the driver.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    size,
    sort_array,
    stack,
    struct,
    transform,
    xxhash64,
)

from newslens.functions.columns import with_pushdown_barrier
from newslens.functions.text import words
from newslens.models.arrays import (
    list_parent_indices,
    sparse_product,
    sum_over_batches,
    to_lists,
    normalize_rows,
)
from newslens.models.encoder import END, PAD, START, UNKNOWN
from newslens.operators.ranking import add_row_numbers
from newslens.sources.workspace import materialize

NUM_CONTEXTS = 2**14
# Smoothing the context distribution keeps rare contexts from dominating the PMI.
CONTEXT_SMOOTHING = 0.75
SVD_ITERATIONS = 3
SVD_OVERSAMPLING = 16
SPECIAL_TOKENS = (PAD, UNKNOWN, START, END)


def train_word_vectors(
    texts: DataFrame,
    width: int = 32,
    window: int = 5,
    min_count: int = 3,
    seed: int = 0,
    contexts: int = NUM_CONTEXTS,
) -> DataFrame:
    """Train on the ``text`` column and return an encoder vocabulary of ``token``, ``token_id`` and ``vector``.

    Every word that occurs at least ``min_count`` times gets a row, and words with similar contexts have high cosine
    similarity. IDs are assigned by descending frequency, after the four special tokens, whose vectors are zero.
    """
    sentences = materialize(texts.select(words("text").alias("words")), spread=True)
    counts = materialize(
        sentences.select(explode("words").alias("token")).groupBy("token").count()
    )
    profiles = materialize(
        _build_context_profiles(sentences, counts, window, min_count, contexts)
    )
    basis = _compute_svd_basis(
        profiles.select("profile", "count"), contexts, width, seed
    )

    @arrow_udf("array<float>")
    def project_profiles(rows: pa.Array) -> pa.Array:
        return to_lists(
            normalize_rows(
                sparse_product(*_profiles_to_coo(rows), len(rows), basis)
            ).astype(np.float32)
        )

    vectors_df = materialize(
        profiles.select("token", "count", project_profiles("profile").alias("vector"))
    )
    token_id = (col("position") - 1 + len(SPECIAL_TOKENS)).alias("token_id")
    vocabulary = add_row_numbers(vectors_df, [desc("count"), "token"]).select(
        "token", token_id, "vector"
    )
    zeros = to_lists(np.zeros((len(SPECIAL_TOKENS), width), np.float32))
    special_rows = pa.table(
        {
            "token": SPECIAL_TOKENS,
            "token_id": np.arange(len(SPECIAL_TOKENS)),
            "vector": zeros,
        }
    )
    return texts.sparkSession.createDataFrame(special_rows).unionByName(vocabulary)


def _count_cooccurrences(sentences: DataFrame, window: int) -> DataFrame:
    """Count the co-occurrences of each ``word`` and ``neighbour`` within the window.

    To reduce shuffle size, words are replaced by 64-bit hashes and both orderings of a pair share one grouping key.
    """
    next_words = array(
        *[get("words", col("place") + offset) for offset in range(1, window + 1)]
    )
    counts = (
        sentences.select(transform("words", lambda word: xxhash64(word)).alias("words"))
        .select("words", posexplode("words").alias("place", "word"))
        .select("word", explode(next_words).alias("next"))
        .dropna()
        .groupBy(
            least("word", "next").alias("low"), greatest("word", "next").alias("high")
        )
        .count()
        .where(col("low") != col("high"))
    )
    symmetric_pairs = stack(lit(2), "low", "high", "high", "low").alias(
        "word", "neighbour"
    )
    return counts.select(symmetric_pairs, col("count").alias("together"))


def _build_context_profiles(
    sentences: DataFrame, counts: DataFrame, window: int, min_count: int, contexts: int
) -> DataFrame:
    """Add each frequent word's sparse PPMI vector as ``profile``, falling back to its own context bucket if empty."""

    def to_context_bucket(word_hash: Column) -> Column:
        return pmod(word_hash, lit(contexts)).cast("int").alias("context")

    def compute_pmi(entry: Column) -> Column:
        pmi = log(entry["together"] / col("total") / entry["chance"])
        return struct(entry["context"].alias("context"), pmi.alias("value"))

    token_bucket = to_context_bucket(xxhash64("token"))
    smoothed_df = counts.groupBy(token_bucket).agg(
        F.sum(F.pow("count", CONTEXT_SMOOTHING)).alias("mass")
    )
    context_probs_df = smoothed_df.withColumn(
        "chance", col("mass") / smoothed_df.agg(F.sum("mass")).scalar()
    )
    contexts_df = (
        _count_cooccurrences(sentences, window)
        .groupBy("word", to_context_bucket(col("neighbour")))
        .agg(F.sum("together").alias("together"))
        .join(broadcast(context_probs_df), "context")
        .groupBy("word")
        .agg(
            collect_list(struct("context", "chance", "together")).alias("met"),
            F.sum("together").alias("total"),
        )
    )
    ppmi = sort_array(
        F.filter(transform("met", compute_pmi), lambda entry: entry["value"] > 0)
    )
    profiles = contexts_df.select(
        "word", with_pushdown_barrier(ppmi).alias("profile")
    ).where(size("profile") > 0)
    fallback_profile = array(struct(token_bucket, lit(1.0).alias("value")))
    vocabulary = counts.where(col("count") >= min_count).join(
        profiles, xxhash64("token") == col("word"), "left"
    )
    return vocabulary.select(
        "token", "count", coalesce("profile", fallback_profile).alias("profile")
    )


def _profiles_to_coo(profiles: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert profiles to a sparse matrix in COO format: row indices, column indices and values."""
    entries = profiles.flatten()
    return (
        list_parent_indices(profiles),
        entries.field("context").to_numpy(),
        entries.field("value").to_numpy(),
    )


def _gram_product(basis: np.ndarray, batch: pa.RecordBatch) -> list[np.ndarray]:
    """Compute a batch's contribution to ``P.T @ P @ basis``, weighting each normalized profile by sqrt(word count).

    Without weighting, the long tail of rare names would increasingly dominate the basis as the corpus grows.
    """
    rows, columns, values = _profiles_to_coo(batch["profile"])
    weights = np.sqrt(batch["count"].to_numpy()) / np.bincount(rows, values**2)
    projected = (
        sparse_product(rows, columns, values, len(batch), basis) * weights[:, None]
    )
    return [sparse_product(columns, rows, values, len(basis), projected)]


def _compute_svd_basis(
    profiles: DataFrame, contexts: int, width: int, seed: int
) -> np.ndarray:
    """Compute the profiles' leading right singular vectors by randomised subspace iteration.

    They are scaled so that a projected word is weighted by the square roots of the singular values.
    """
    subspace_dim = width + SVD_OVERSAMPLING
    product = np.random.default_rng(seed).standard_normal(
        (max(contexts, subspace_dim), subspace_dim)
    )
    for _ in range(SVD_ITERATIONS):
        basis = np.linalg.qr(product).Q
        [product] = sum_over_batches(
            profiles, partial(_gram_product, basis), [basis.shape]
        )
    components, eigenvalues, _ = np.linalg.svd(product, full_matrices=False)
    components = components[:, :width]
    eigenvalues = eigenvalues[:width]
    # The sign of a singular vector is arbitrary, so fix it for reproducible results.
    signs = np.sign(components[np.abs(components).argmax(axis=0), np.arange(width)])
    return (
        components
        * signs
        * np.where(eigenvalues > 1e-9 * eigenvalues[0], eigenvalues, np.inf) ** -0.25
    )
