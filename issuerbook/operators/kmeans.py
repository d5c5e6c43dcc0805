"""Deterministic k-means for low-dimensional points with integer coordinates.

MLlib's k-means depends on input partitioning and uses a single initialization. Here Spark bins the points
into a fixed grid, the best of several runs on that grid provides the initial centroids, and Lloyd iterations
over all points refine them. Integer sums do not depend on summation order.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, floor, lit, struct

# Maximum number of grid cells collected to the driver, regardless of the number of points.
GRID_CELLS = 4096
_N_INIT = 16
# Refinement stops once an iteration reduces the sum of squared distances by less than this fraction.
_TOLERANCE = 0.005


def with_cluster(
    points: DataFrame, feature_cols: Sequence[str], extent_col: str, n_clusters: int
) -> DataFrame:
    """Add a zero-based `cluster` id. Features must lie in [0, `extent_col`). `points` is scanned more than once."""
    n_bins = int(GRID_CELLS ** (1 / len(feature_cols)))
    cell_id = sum(
        floor(col(name) * n_bins / col(extent_col)) * n_bins**axis
        for axis, name in enumerate(feature_cols)
    )
    cells = _group_means(points, cell_id, feature_cols)
    if not cells:
        return points.withColumn("cluster", lit(0))
    weights, means = (np.array(values) for values in zip(*cells.values(), strict=True))
    cost, centroids = min(
        (_fit_kmeans(means, weights, n_clusters, seed) for seed in range(_N_INIT)),
        key=lambda fit: fit[0],
    )
    improvement = np.inf
    while improvement > _TOLERANCE * cost:
        improvement = 0.0
        for cluster_id, (size, mean) in _group_means(
            points, _nearest_centroid(feature_cols, centroids), feature_cols
        ).items():
            improvement += size * np.square(mean - centroids[cluster_id]).sum()
            centroids[cluster_id] = mean
    return points.withColumn("cluster", _nearest_centroid(feature_cols, centroids))


def _group_means(
    points: DataFrame, group_key: Column, feature_cols: Sequence[str]
) -> dict:
    """Return the point count and mean position for each value of `group_key`, sorted by key."""
    sums = (
        points.groupBy(group_key)
        .agg(count("*"), array(*map(F.sum, feature_cols)))
        .collect()
    )
    return {key: (size, np.array(total) / size) for key, size, total in sorted(sums)}


def _nearest_centroid(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    def squared_distance(centroid: np.ndarray) -> Column:
        return sum(
            F.pow(col(name) - float(value), 2)
            for name, value in zip(feature_cols, centroid, strict=True)
        )

    candidates = (
        struct(squared_distance(centroid).alias("distance"), lit(i).alias("number"))
        for i, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))["number"]


def _fit_kmeans(
    means: np.ndarray, weights: np.ndarray, n_clusters: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means on the grid cells from one k-means++ initialization and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.square(means[:, None] - centroids).sum(axis=2)

    rng = np.random.default_rng(seed)
    centroids = means[[rng.choice(len(means), p=weights / weights.sum())]]
    while len(centroids) < min(n_clusters, len(means)):
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
        centroids = np.vstack(
            [
                centroids,
                means[
                    rng.choice(len(means), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
    previous_cost = np.inf
    while (
        cost := float(weights @ squared_distances(centroids).min(axis=1))
    ) < previous_cost:
        previous_cost = cost
        labels = squared_distances(centroids).argmin(axis=1)
        for cluster_id in np.unique(labels):
            centroids[cluster_id] = np.average(
                means[labels == cluster_id],
                axis=0,
                weights=weights[labels == cluster_id],
            )
    return cost, centroids
