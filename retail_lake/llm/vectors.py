"""Shared helpers for embedding operators: vector validation, bounded sampling and codebook training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, exists, forall, size, xxhash64

from retail_lake.llm import arrays, corpus

KMEANS_ITERATIONS = 12
DISTANCES_PER_BATCH = 1 << 22


def infer_dimension(embeddings: DataFrame) -> int:
    """Return the most common dimension among valid vectors (the largest on a tie), or 0 if there are none."""
    dimension_counts = (
        embeddings.filter(_is_valid_vector())
        .groupBy(size("embedding").alias("size"))
        .count()
    )
    most_common = dimension_counts.orderBy(desc("count"), desc("size")).first()
    return most_common["size"] if most_common else 0


def filter_valid_vectors(embeddings: DataFrame, dimension: int) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` for finite, non-zero vectors of the given dimension with no nulls."""
    return embeddings.select("vec_id", "embedding").filter(
        (size("embedding") == dimension) & _is_valid_vector()
    )


def to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two to avoid overflow or underflow when squaring."""
    values = (
        arrays.flatten_lists(embeddings)[0]
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt((vectors * vectors).sum(axis=1))


def to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to L2-normalised rows, so that a smaller distance means a higher cosine similarity."""
    vectors = to_scaled_matrix(embeddings)
    return vectors / norms(vectors)[:, None]


def sample(embeddings: DataFrame, limit: int) -> pa.Table:
    """Sample at most ``limit`` vectors, in a deterministic pseudorandom order."""
    sampled = corpus.bounded_sample(embeddings, "vec_id", limit)
    return (
        sampled.select("vec_id", "embedding", xxhash64("vec_id").alias("hash"))
        .toArrow()
        .sort_by("hash")
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each point to each centroid."""
    distances = points @ (-2 * centroids.T)
    distances += (centroids * centroids).sum(axis=1)
    distances += (points * points).sum(axis=1)[:, None]
    return distances


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    chunks = np.array_split(
        points, 1 + len(points) * len(centroids) // DISTANCES_PER_BATCH
    )
    return np.concatenate(
        [squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def fit_codebook(
    points: np.ndarray, max_centroids: int, points_per_centroid: int = 64
) -> np.ndarray:
    """Fit at most ``max_centroids`` distinct k-means centroids. ``points`` must be in random order."""
    points = np.unique(points[: max_centroids * points_per_centroid], axis=0)
    centroids = np.random.default_rng(0).permutation(points)[:max_centroids]
    for _ in range(KMEANS_ITERATIONS):
        assignments = nearest(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=len(centroids))
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return is_finite & exists("embedding", lambda value: value != 0)
