"""K-means clustering on an ``embedding`` column.

Centroids are initialised from a bounded, hash-based sample, so unlike MLlib the result is independent of
partitioning. No cluster is left empty.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from newslens.models.arrays import sparse_product, sum_over_batches, to_matrix

SAMPLES_PER_CENTROID = 128
SAMPLE_ITERATIONS = 20
MAX_ITERATIONS = 200
# Training has converged once at most this fraction of rows would be reassigned to another cluster.
CONVERGENCE_THRESHOLD = 0.025

_MAX_DISTANCES_PER_CHUNK = 2**22


def find_nearest_centroids(
    vectors: np.ndarray, centres: np.ndarray, n: int = 1
) -> np.ndarray:
    """Return the indices of the ``n`` nearest centroids for each vector."""
    half_sq_norms = (centres**2).sum(axis=1) / 2
    nearest = []
    for chunk in np.array_split(
        vectors, 1 + len(vectors) * len(centres) // _MAX_DISTANCES_PER_CHUNK
    ):
        costs = half_sq_norms - chunk @ centres.T
        nearest.append(
            costs.argmin(axis=1)[:, None]
            if n == 1
            else costs.argpartition(n - 1, axis=1)[:, :n]
        )
    return np.concatenate(nearest)


def sample_vectors(df: DataFrame, sample_size: int) -> np.ndarray:
    """Return up to ``sample_size`` distinct vectors with the smallest hashes, shuffling only hashes to find them."""
    hashed_df = df.select("embedding", xxhash64("embedding").alias("draw"))
    max_hash = (
        hashed_df.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(sample_size)
        .agg(F.max("draw"))
        .scalar()
    )
    return to_matrix(
        hashed_df.where(col("draw") <= max_hash)
        .distinct()
        .toArrow()
        .sort_by("draw")["embedding"]
    )


def init_centroids(sample: np.ndarray, k: int, seed: int = 0) -> np.ndarray:
    """Initialise up to ``k`` centroids from a non-empty sample using k-means++ and a few Lloyd iterations."""
    rng = np.random.default_rng(seed)
    centres = [sample[0]]
    sq_dists = np.full(len(sample), np.inf)
    while (
        len(centres) < k
        and (
            sq_dists := np.minimum(sq_dists, ((sample - centres[-1]) ** 2).sum(axis=1))
        ).any()
    ):
        centres.append(sample[rng.choice(len(sample), p=sq_dists / sq_dists.sum())])
    return refine_centroids(np.array(centres), sample, SAMPLE_ITERATIONS)


def refine_centroids(
    centres: np.ndarray, sample: np.ndarray, num_iterations: int
) -> np.ndarray:
    """Run Lloyd iterations on the sample, moving each centroid to the mean of its assigned vectors."""
    for _ in range(num_iterations):
        centres = _update_centroids(
            *_compute_cluster_totals(
                sample, find_nearest_centroids(sample, centres)[:, 0], len(centres)
            ),
            sample,
        )
    return centres


def fit_kmeans(df: DataFrame, k: int) -> tuple[DataFrame, np.ndarray]:
    """Fit k-means and return ``df`` with ``cluster`` and centroid ``distance`` columns, along with the centroids.

    ``df`` is scanned once per iteration, so it should be a materialised table.
    """
    sample = sample_vectors(df, k * SAMPLES_PER_CENTROID)
    if not len(sample):
        return assign(df, sample), sample
    centres = init_centroids(sample, k)
    previous = None
    for _ in range(MAX_ITERATIONS):
        batch_fn = partial(_compute_batch_stats, centres, previous)
        sums, sizes, num_reassigned = sum_over_batches(
            df.select("embedding"), batch_fn, [centres.shape, (len(centres),), ()]
        )
        if num_reassigned <= CONVERGENCE_THRESHOLD * sizes.sum():
            return assign(df, centres, grouped_by=previous), centres
        centres, previous = _update_centroids(sums, sizes, sample), (
            centres if sizes.all() else None
        )
    raise RuntimeError(f"the clusters did not settle in {MAX_ITERATIONS} passes")


def assign(
    df: DataFrame, centres: np.ndarray, grouped_by: np.ndarray | None = None
) -> DataFrame:
    """Add each row's nearest centroid index as ``cluster`` and its ``distance`` to that centroid.

    If ``grouped_by`` is given, those centroids determine the cluster, but distances are still measured to ``centres``.
    """

    @arrow_udf("cluster int, distance double")
    def assign_batch(embeddings: pa.Array) -> pa.Array:
        vectors = to_matrix(embeddings)
        cluster_ids = find_nearest_centroids(
            vectors, centres if grouped_by is None else grouped_by
        )[:, 0]
        distances = np.linalg.norm(vectors - centres[cluster_ids], axis=1)
        return pa.StructArray.from_arrays(
            [cluster_ids.astype(np.int32), distances], ["cluster", "distance"]
        )

    return df.withColumn("placement", assign_batch("embedding")).select(
        *df.columns, "placement.*"
    )


def _compute_cluster_totals(
    vectors: np.ndarray, cluster_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    return sparse_product(
        cluster_ids, np.arange(len(vectors)), 1.0, k, vectors
    ), np.bincount(cluster_ids, minlength=k)


def _update_centroids(
    sums: np.ndarray, sizes: np.ndarray, sample: np.ndarray
) -> np.ndarray:
    """Compute the cluster means, reseeding empty clusters with the sample vectors farthest from any centroid."""
    means = sums / np.maximum(sizes, 1)[:, None]
    if not sizes.all():
        nonempty_means = means[sizes > 0]
        distances = np.linalg.norm(
            sample
            - nonempty_means[find_nearest_centroids(sample, nonempty_means)[:, 0]],
            axis=1,
        )
        means[sizes == 0] = sample[
            np.argsort(-distances)[: len(means) - len(nonempty_means)]
        ]
    return means


def _compute_batch_stats(
    centres: np.ndarray, previous: np.ndarray | None, batch: pa.RecordBatch
) -> tuple:
    """Return a batch's per-cluster sums and sizes, and the number of rows reassigned since the previous iteration."""
    vectors = to_matrix(batch["embedding"])
    cluster_ids = find_nearest_centroids(vectors, centres)[:, 0]
    num_reassigned = (
        len(cluster_ids)
        if previous is None
        else (cluster_ids != find_nearest_centroids(vectors, previous)[:, 0]).sum()
    )
    return *_compute_cluster_totals(vectors, cluster_ids, len(centres)), num_reassigned
