"""Deterministic weighted k-means.

MLlib's version does not accept initial centres, and its random initialization depends on the partitioning. Each
iteration here is one aggregation that returns k rows. Pass materialized points, since every iteration scans them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_position, col, expr, lit, log, sqrt

Centre = tuple[float, ...]


def nearest_centre(feature_cols: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Return the 1-based index of the centre closest to each point, breaking ties by lowest index."""
    distances = _squared_distances(feature_cols, centres)
    return array_position(distances, array_min(distances)).cast("int")


def cluster_means(
    points: DataFrame,
    feature_cols: Sequence[str],
    weight_col: str,
    centres: Sequence[Centre],
) -> dict[int, Centre]:
    """Return the weighted mean of each cluster, keyed by its 1-based index. Empty clusters are omitted."""
    means = (
        F.sum(col(feature) * col(weight_col)) / F.sum(weight_col)
        for feature in feature_cols
    )
    clusters = points.groupBy(nearest_centre(feature_cols, centres)).agg(*means)
    return {cluster_id: tuple(mean) for cluster_id, *mean in clusters.collect()}


def update_centres(
    points: DataFrame,
    feature_cols: Sequence[str],
    weight_col: str,
    centres: Sequence[Centre],
) -> list[Centre]:
    """Run one iteration of Lloyd's algorithm. Centres of empty clusters are left unchanged."""
    means = cluster_means(points, feature_cols, weight_col, centres)
    return [
        means.get(cluster_id, centre) for cluster_id, centre in enumerate(centres, 1)
    ]


def init_centres(
    points: DataFrame, feature_cols: Sequence[str], weight_col: str, k: int
) -> list[Centre]:
    """Sample up to ``k`` distinct points as in k-means++, using hashes in place of random numbers.

    Sampling is weighted by distance rather than squared distance, so a few outliers rarely get their own centre.
    """
    centres: list[Centre] = []
    while len(centres) < k:
        sampling_weight = col(weight_col) * (
            sqrt(array_min(_squared_distances(feature_cols, centres))) if centres else 1
        )
        uniform = (F.hash(lit(len(centres)), *feature_cols) + (2**31 + 0.5)) / 2**32
        # Taking the smallest exponential variate selects each point with probability proportional to its rate.
        sampled = (
            points.filter(sampling_weight > 0)
            .orderBy(-log(uniform) / sampling_weight, *feature_cols)
            .select(*feature_cols)
            .first()
        )
        if sampled is None:
            break
        centres.append(tuple(sampled))
    return centres


def fit_centres(
    points: DataFrame,
    feature_cols: Sequence[str],
    weight_col: str,
    k: int,
    max_iter: int = 20,
    tolerance: float = 0.02,
) -> list[Centre]:
    """Fit ``k`` centres with non-empty clusters, or one per distinct point if there are fewer than ``k``."""
    centres = init_centres(points, feature_cols, weight_col, k)
    means = cluster_means(points, feature_cols, weight_col, centres)
    for _ in range(max_iter):
        # Round so that floating-point summation order does not affect the result.
        new_centres = [
            tuple(round(value, 9) for value in means[cluster_id])
            for cluster_id in sorted(means)
        ]
        if all(
            math.dist(old, new) < tolerance for old, new in zip(centres, new_centres)
        ):
            break
        means = cluster_means(points, feature_cols, weight_col, new_centres)
        if len(means) < len(new_centres):
            break
        centres = new_centres
    return centres


def _squared_distances(
    feature_cols: Sequence[str], centres: Sequence[Centre]
) -> Column:
    def squared_distance_sql(centre: Centre) -> str:
        return " + ".join(
            f"pow(`{feature}` - ({value!r}D), 2)"
            for feature, value in zip(feature_cols, centre, strict=True)
        )

    return expr(f"array({', '.join(map(squared_distance_sql, centres))})").cast(
        "array<double>"
    )
