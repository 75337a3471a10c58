"""Deterministic k-means clustering.

MLlib seeds per partition, so its result depends on the input partitioning, and it may return fewer
clusters than requested. Here k-means++ (Arthur and Vassilvitskii, 2007) samples initial centroids
from all points by hash, and empty clusters are reinitialized.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class NotConvergedError(RuntimeError):
    """Raised when too many points are still being reassigned at the iteration limit."""


def fit_kmeans(
    points: DataFrame, k: int, tolerance: float = 0.002, max_passes: int = 500
) -> tuple[DataFrame, np.ndarray]:
    """Return the points with their ``cluster_id`` and centroid ``distance``, plus the centroids.

    ``points`` has ``id`` and ``vector`` columns and is scanned once per iteration. The fit
    converges when at most a ``tolerance`` fraction of points are closer to another centroid than to
    their own. No cluster is empty, and there are fewer than ``k`` clusters only if there are fewer
    than ``k`` distinct vectors.
    """
    initial_centroids: list[list[float]] = []
    while len(initial_centroids) < k and (
        new_centroid := _sample_initial_centroid(points, np.array(initial_centroids))
    ):
        initial_centroids.append(new_centroid)
    centroids = np.array(sorted(initial_centroids))
    if not len(centroids):
        return (
            points.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)}),
            centroids,
        )
    means, _ = _update_centroids(points, centroids, centroids)
    for _ in range(max_passes):
        new_centroid = (
            _sample_initial_centroid(points, means) if len(means) < k else None
        )
        next_centroids = (
            means if new_centroid is None else np.vstack([means, new_centroid])
        )
        next_means, reassigned_fraction = _update_centroids(
            points, next_centroids, centroids
        )
        if (
            len(centroids) == len(means) == len(next_centroids)
            and reassigned_fraction <= tolerance
        ):
            break
        centroids, means = next_centroids, next_means
    else:
        raise NotConvergedError(f"{k} clusters did not settle in {max_passes} passes")
    distance = F.get(_distances_to(means), F.col("cluster_id"))
    return (
        points.withColumn("cluster_id", _nearest_centroid(centroids)).withColumn(
            "distance", distance
        ),
        means,
    )


def _distances_to(centroids: np.ndarray) -> Column:
    def euclidean_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with("vector", centroid, lambda a, b: (a - b) * (a - b))
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    literal = F.from_json(F.lit(json.dumps(centroids.tolist())), "array<array<double>>")
    return F.transform(literal, euclidean_distance)


def _nearest_centroid(centroids: np.ndarray) -> Column:
    indexed_distances = F.transform(
        _distances_to(centroids),
        lambda distance, index: F.struct(distance.alias("far"), index.alias("index")),
    )
    return F.array_min(indexed_distances)["index"]


def _update_centroids(
    points: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the means of the non-empty clusters and the fraction of points reassigned."""
    mean = F.array(
        *(F.avg(F.col("vector")[axis]) for axis in range(centroids.shape[1]))
    )
    reassigned_count = F.count_if(
        F.col("cluster_id") != _nearest_centroid(previous_centroids)
    )
    assigned = points.withColumn("cluster_id", _nearest_centroid(centroids))
    rows = sorted(
        assigned.groupBy("cluster_id")
        .agg(mean, reassigned_count, F.count("*"))
        .collect()
    )
    _, means, reassigned_counts, cluster_sizes = zip(*rows)
    return np.array(means), sum(reassigned_counts) / sum(cluster_sizes)


def _sample_initial_centroid(
    points: DataFrame, centroids: np.ndarray
) -> list[float] | None:
    """Sample a point weighted by its squared distance to the nearest centroid.

    Return ``None`` if every point coincides with a centroid.
    """
    min_distance = (
        F.array_min(_distances_to(centroids)) if len(centroids) else F.lit(1.0)
    )
    epsilon = F.array_max(F.transform("vector", lambda x: F.abs(x))) * 1e-13
    candidates = points.withColumn("far", min_distance).filter(
        F.col("far") > (epsilon if len(centroids) else 0)
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64("id", F.lit(len(centroids))), 12) + 0.5
    ) / 2.0**52
    sampling_key = F.col("far") / F.sqrt(-F.log(uniform))
    return candidates.agg(F.max(F.struct(sampling_key, "vector"))["vector"]).first()[0]
