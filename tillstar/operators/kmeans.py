"""Deterministic k-means on two features.

MLlib initialises centroids from a per-partition sample, so its clusters depend on the input partitioning.
This module initialises them from a partition-independent grid summary, then runs Lloyd's algorithm on all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    stddev_pop,
)

from tillstar.functions.columns import record

# Cells per axis of the initialisation grid, which limits the summary to 129 x 129 rows.
GRID_CELLS = 128
SEEDING_TRIALS = 10
MAX_ITERATIONS = 100
# The centroids have converged once an update would reassign at most this fraction of the rows.
CONVERGENCE_THRESHOLD = 0.005

Point = Sequence[Column]
Centroid = Sequence[float]


def fit_kmeans(
    df: DataFrame, x: Column, y: Column, num_clusters: int, seed: int
) -> Column:
    """Fit k-means on the standardised features and return the cluster assignment expression.

    Clusters are numbered from 1, from low to high feature values. No cluster is empty, and there are fewer
    than ``num_clusters`` only if there are too few distinct points. ``df`` is scanned several times.
    """
    feature_stats = df.agg(_scaling_stats(x), _scaling_stats(y)).first()
    point = [
        _standardise(feature, stats) for feature, stats in zip((x, y), feature_stats)
    ]
    grid_cell = [
        _grid_index(feature, stats) for feature, stats in zip((x, y), feature_stats)
    ]
    grid_summary = (
        df.groupBy(array(*grid_cell)).agg(array(*map(avg, point)), count("*")).collect()
    )
    if not grid_summary:
        return lit(None).cast("int")
    _, cell_means, weights = map(np.array, zip(*sorted(grid_summary)))
    initial_centroids = _init_centroids(
        cell_means, weights, min(num_clusters, len(cell_means)), seed
    )
    return _nearest_centroid(
        point,
        sorted(_refine_centroids(df, point, initial_centroids, num_clusters), key=sum),
    )


def _scaling_stats(feature: Column) -> Column:
    return record(
        mean=avg(feature), sd=stddev_pop(feature), span=F.max(feature) - F.min(feature)
    )


def _standardise(feature: Column, stats: Row) -> Column:
    return (feature - stats.mean) / stats.sd if stats.span else lit(0.0)


def _grid_index(feature: Column, stats: Row) -> Column:
    return floor(feature * (GRID_CELLS / stats.span)) if stats.span else lit(0)


def _squared_distances(point: Point, centroids: Sequence[Centroid]) -> Column:
    x, y = point
    return array(
        *[
            F.pow(x - centroid_x, 2) + F.pow(y - centroid_y, 2)
            for centroid_x, centroid_y in centroids
        ]
    )


def _nearest_centroid(point: Point, centroids: Sequence[Centroid]) -> Column:
    """Return the 1-based index of the nearest centroid, breaking ties by lowest index."""
    distances = _squared_distances(point, centroids)
    return array_position(distances, array_min(distances)).cast("int")


def _refine_centroids(
    df: DataFrame, point: Point, centroids: Sequence[Centroid], num_clusters: int
) -> list[Centroid]:
    """Run Lloyd's algorithm. Each iteration is one aggregation that also tests the previous centroids for convergence."""
    prev_centroids: list[Centroid] = []
    for _ in range(MAX_ITERATIONS):
        cluster_stats = _aggregate_by_centroid(
            df, point, centroids, prev_centroids or centroids
        )
        if prev_centroids and sum(
            row.moved for row in cluster_stats
        ) <= CONVERGENCE_THRESHOLD * sum(row.size for row in cluster_stats):
            return prev_centroids
        prev_centroids, centroids = [
            centroids[row.cluster - 1] for row in cluster_stats
        ], [row.mean for row in cluster_stats]
        if len(cluster_stats) < num_clusters and any(
            row.varies for row in cluster_stats
        ):
            prev_centroids, centroids = [], [
                *centroids,
                _find_farthest_point(df, point, centroids),
            ]
    raise RuntimeError(f"the clusters did not settle in {MAX_ITERATIONS} passes")


def _aggregate_by_centroid(
    df: DataFrame,
    point: Point,
    centroids: Sequence[Centroid],
    prev_centroids: Sequence[Centroid],
) -> list[Row]:
    """Return each non-empty cluster's size, mean and number of points reassigned since ``prev_centroids``."""
    x, y = features = col("x"), col("y")
    assigned_df = (
        df.select(*point)
        .toDF("x", "y")
        .withColumn("cluster", _nearest_centroid(features, centroids))
    )
    cluster_stats_df = assigned_df.groupBy("cluster").agg(
        count("*").alias("size"),
        count_if(col("cluster") != _nearest_centroid(features, prev_centroids)).alias(
            "moved"
        ),
        array(avg(x), avg(y)).alias("mean"),
        ((F.min(x) < F.max(x)) | (F.min(y) < F.max(y))).alias("varies"),
    )
    return sorted(cluster_stats_df.collect())


def _find_farthest_point(
    df: DataFrame, point: Point, centroids: Sequence[Centroid]
) -> Centroid:
    candidate = record(
        distance=array_min(_squared_distances(point, centroids)), place=array(*point)
    )
    return df.agg(F.max(candidate)).first()[0].place


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> list[Centroid]:
    """Return the lowest-cost centroids from several weighted k-means++ runs over the grid summary."""
    rng = np.random.default_rng(seed)

    def compute_sq_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def run_trial() -> np.ndarray:
        centroids = np.empty((0, 2))
        for _ in range(num_clusters):
            sampling_weights = (
                weights * compute_sq_distances(centroids).min(axis=1)
                if len(centroids)
                else weights
            )
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
        labels = None
        for _ in range(MAX_ITERATIONS):
            prev_labels = labels
            labels = compute_sq_distances(centroids).argmin(axis=1)
            if np.array_equal(prev_labels, labels):
                break
            for cluster in np.unique(labels):
                centroids[cluster] = np.average(
                    points[labels == cluster],
                    axis=0,
                    weights=weights[labels == cluster],
                )
        return centroids

    trials = (run_trial() for _ in range(SEEDING_TRIALS))
    return min(
        trials,
        key=lambda centroids: weights @ compute_sq_distances(centroids).min(axis=1),
    ).tolist()
