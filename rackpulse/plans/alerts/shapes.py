"""Cluster alert episodes by the shape of their metrics and find similar earlier episodes.

An episode's *curve* covers its server's four metrics from two minutes before the onset to four
minutes after. Each metric is scaled by its threshold and mean-centred, and the combined vector is
L2-normalized. Curves therefore capture which metrics changed and when, regardless of baseline
load, and are comparable across servers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.metrics import METRICS, Thresholds
from rackpulse.operators.clustering import fit_kmeans
from rackpulse.operators.intervals import join_points_in_intervals
from rackpulse.operators.neighbours import nearest_neighbours
from rackpulse.operators.readings import load_samples, pivot_metrics
from rackpulse.plans.alerts.episodes import alert_episodes
from rackpulse.plans.alerts.history import REPORT_SERVER_KEY
from rackpulse.sources.scratch import materialize

_STEP_SECONDS = 30
_STEPS_BEFORE = 4
_CURVE_STEPS = 12
_EPISODE_KEY = [*REPORT_SERVER_KEY, "episode_start"]


def build_episode_curves(
    episodes: DataFrame, samples: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Build each episode's curve as a ``vector``, imputing missing steps with the metric's mean."""
    curve_start = F.col("episode_start") - _STEPS_BEFORE * _STEP_SECONDS
    intervals = episodes.select(
        *_EPISODE_KEY,
        curve_start.alias("from"),
        (curve_start + _CURVE_STEPS * _STEP_SECONDS).alias("to"),
    )
    peaks = pivot_metrics(samples, step=10)
    episode_peaks = join_points_in_intervals(
        intervals, ("from", "to"), peaks, "ts_sec", ["server_id"]
    )
    step = (
        F.floor((F.col("ts_sec") - F.col("from")) / _STEP_SECONDS)
        .cast("int")
        .alias("step")
    )
    scaled = episode_peaks.groupBy(*_EPISODE_KEY, step).agg(
        *(
            (F.avg(metric) / getattr(thresholds, metric)).alias(metric)
            for metric in METRICS
        )
    )
    episode_window = Window.partitionBy(*_EPISODE_KEY)
    # Round so that normalization does not amplify floating-point noise in a flat curve.
    centred = scaled.withColumns(
        {
            metric: F.round(F.col(metric) - F.avg(metric).over(episode_window), 9)
            for metric in METRICS
        }
    )

    def build_metric_curve(metric: str) -> Column:
        steps = F.sequence(F.lit(0), F.lit(_CURVE_STEPS - 1))
        return F.transform(
            steps, lambda index: F.try_element_at("by_step", index)[metric]
        )

    sum_of_squares = sum(
        F.coalesce(F.col(metric) ** 2, F.lit(0.0)) for metric in METRICS
    )
    per_episode = centred.groupBy(*_EPISODE_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("step", F.struct(*METRICS)))).alias(
            "by_step"
        ),
        F.sqrt(F.sum(sum_of_squares)).alias("length"),
    )
    unit_vector = F.transform(
        F.concat(*map(build_metric_curve, METRICS)),
        lambda value: F.coalesce(F.try_divide(value, F.col("length")), F.lit(0.0)),
    )
    return per_episode.select(*_EPISODE_KEY, unit_vector.alias("vector"))


def describe_shape(centroid: np.ndarray) -> str:
    """Label a centroid by the metrics with the largest amplitude, e.g. 'net spike, cpu spike'."""
    curves = centroid.reshape(len(METRICS), _CURVE_STEPS)
    amplitudes = np.ptp(curves, axis=1)
    labels = []
    for index in np.argsort(-amplitudes, kind="stable"):
        if amplitudes[index] > amplitudes.max() / 2:
            curve = curves[index]
            drift = (curve[-1] - curve[0]) / amplitudes[index]
            transient = (
                "spike" if curve.max() - curve[0] >= curve[0] - curve.min() else "dip"
            )
            pattern = "rise" if drift > 0.5 else "fall" if drift < -0.5 else transient
            labels.append(f"{METRICS[index]} {pattern}")
    return ", ".join(labels) or "flat"


def cluster_episode_shapes(
    episodes: DataFrame,
    samples: DataFrame,
    thresholds: Thresholds = Thresholds(),
    shapes: int = 8,
    max_matches: int = 3,
) -> DataFrame:
    """Assign each episode a shape cluster and find up to ``max_matches`` similar earlier episodes.

    Returns one row per match, ranked by ``place``, or one row with null match columns if none exist.
    """
    curves = build_episode_curves(episodes, samples, thresholds).withColumns(
        {"id": F.to_json(F.struct(*_EPISODE_KEY)), "order": F.col("episode_start")}
    )
    curves = materialize(curves, "curves")
    clustered, centroids = fit_kmeans(curves, shapes, tolerance=0.01)
    shape_labels = F.lit([describe_shape(centroid) for centroid in centroids]).cast(
        "array<string>"
    )
    # Small enough to broadcast: one row per cluster.
    cluster_sizes = F.broadcast(
        clustered.groupBy("cluster_id").agg(F.count("*").alias("shape_episodes"))
    )
    neighbours = nearest_neighbours(curves.select("id", "order", "vector"), max_matches)
    peer_key = F.from_json("peer", curves.select(*_EPISODE_KEY).schema)
    return (
        clustered.join(cluster_sizes, "cluster_id")
        .join(neighbours.withColumn("peer", peer_key), "id", "left")
        .select(
            *_EPISODE_KEY,
            F.col("cluster_id").alias("shape_id"),
            F.get(shape_labels, F.col("cluster_id")).alias("shape"),
            "shape_episodes",
            F.col("distance").alias("shape_distance"),
            "place",
            *(F.col("peer")[name].alias(f"similar_{name}") for name in _EPISODE_KEY),
            "similarity",
        )
    )


@named_query
def incident_shape_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert episode with its shape cluster and the three most similar earlier episodes."""
    return cluster_episode_shapes(
        alert_episodes(spark, data_dir), load_samples(spark, data_dir)
    )
