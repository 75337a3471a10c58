"""Cluster servers into workload types by their mean usage of the four resources."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.metrics import METRICS
from rackpulse.operators.clustering import fit_kmeans
from rackpulse.operators.readings import load_samples, pivot_metrics
from rackpulse.sources.scratch import materialize

_MEAN_COLUMNS = [f"mean_{metric}" for metric in METRICS]


def cluster_workloads(samples: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return the means, cluster ID and centroid distance of each server with all four metrics."""
    averages = (
        F.avg(metric).alias(name) for metric, name in zip(METRICS, _MEAN_COLUMNS)
    )
    servers = pivot_metrics(samples).groupBy("server_id").agg(*averages).dropna()
    servers = materialize(servers, "server-means")
    scales = servers.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in _MEAN_COLUMNS)
    ).first()
    vector = F.array(*map(_scale_feature, _MEAN_COLUMNS, scales))
    clustered, _ = fit_kmeans(
        servers.withColumns({"id": F.col("server_id"), "vector": vector}), num_clusters
    )
    return clustered.select("server_id", *_MEAN_COLUMNS, "cluster_id", "distance")


def _scale_feature(name: str, scale: Row) -> Column:
    """Scale a feature to unit variance. Centring would lose precision and not affect distances."""
    # Floating-point error in a mean depends on summation order. It must neither count as variance
    # nor separate identical servers.
    mean, std = scale
    if mean is None or math.isclose(mean, mean + std, rel_tol=1e-13):
        return F.lit(0.0)
    return F.format_string("%.11e", name).cast("double") / std


@named_query
def server_workload_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster servers into five workload types by CPU, memory, network and disk usage."""
    return cluster_workloads(load_samples(spark, data_dir))
