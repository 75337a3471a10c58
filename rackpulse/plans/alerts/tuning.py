"""Threshold tuning on historical data: backtesting candidates and calibrating to an alert budget."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.aggregates import total
from rackpulse.metrics import NET_DISK, only
from rackpulse.operators.ranks import values_at_ranks
from rackpulse.operators.readings import SERIES_KEY
from rackpulse.operators.series import time_bucket_window, bucket_with_overlap
from rackpulse.plans.alerts.history import AlertHistory, load_history
from rackpulse.sources.scratch import materialize
from rackpulse.sources.splits import repartition_by_source_size

_PERCENTAGES = range(50, 96, 5)
_RATES = range(3000, 7501, 500)
CANDIDATE_THRESHOLDS = {
    "cpu": _PERCENTAGES,
    "mem": _PERCENTAGES,
    "net": _RATES,
    "disk": _RATES,
}


def backtest_thresholds(
    history: AlertHistory,
    candidates: Mapping[str, Sequence[int]] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Count breaching windows, affected servers and onsets per metric and candidate threshold."""
    if min(map(min, candidates.values())) < 0:
        raise ValueError("candidate thresholds cannot be negative")
    metric_thresholds = F.coalesce(
        *(only(metric, F.lit(list(values))) for metric, values in candidates.items())
    )
    threshold = F.col("threshold")
    slide = history.slide
    breaches = history.window_values().filter(
        F.col("value") > F.array_min(metric_thresholds)
    )
    previous_value = F.max("value").over(
        time_bucket_window(SERIES_KEY, "win_start").rangeBetween(-slide, -slide)
    )
    is_onset = F.coalesce(F.col("previous") <= threshold, F.lit(True))
    bucketed = bucket_with_overlap(breaches, behind=slide, position="win_start")
    counts = (
        repartition_by_source_size(bucketed, [*SERIES_KEY, "slab"])
        .withColumn("previous", previous_value)
        .withColumn("threshold", F.explode(metric_thresholds))
        .filter(~F.col("borrowed") & (F.col("value") > threshold))
        .groupBy(*SERIES_KEY, "threshold")
        .agg(F.count("*").alias("windows"), F.count_if(is_onset).alias("onsets"))
    )
    metrics = breaches.sparkSession.range(1).select(
        F.explode(F.lit(list(candidates))).alias("metric")
    )
    all_candidates = metrics.withColumn("threshold", F.explode(metric_thresholds))
    return (
        counts.unionByName(all_candidates, allowMissingColumns=True)
        .groupBy("metric", "threshold")
        .agg(
            total("windows").alias("windows"),
            F.count("server_id").alias("servers"),
            total("onsets").alias("onsets"),
        )
    )


def calibrate_thresholds(
    history: AlertHistory, alert_percents: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Find, per metric, the lowest window value exceeded by at most each percentage of windows."""
    value_counts = (
        history.window_values()
        .groupBy("metric", "value")
        .agg(F.count("*").alias("weight"))
    )
    value_counts = materialize(value_counts, "value-counts")
    grid_row_count = history.traffic.named_server_count * len(
        history.traffic.grid.starts
    )
    dense_metrics = value_counts.sparkSession.range(1).select(
        F.explode(F.lit(list(NET_DISK))).alias("metric")
    )
    gap_counts = (
        dense_metrics.join(
            value_counts.groupBy("metric").agg(F.sum("weight").alias("known")),
            "metric",
            "left",
        )
        .withColumns(
            {
                "value": F.lit(0.0),
                "weight": grid_row_count - F.coalesce("known", F.lit(0)),
            }
        )
        .filter("weight > 0")
    )
    weighted_values = value_counts.unionByName(
        materialize(gap_counts.drop("known"), "filled-counts")
    )

    def target_rank(percent: Column, count: Column) -> Column:
        return count - F.floor(count * percent / 100)

    breach_weight = F.when(
        F.col("value") > history.thresholds.by_metric(), F.col("weight")
    )
    current_breaches = weighted_values.groupBy("metric").agg(
        total(breach_weight).alias("current_above")
    )
    return (
        values_at_ranks(weighted_values, ["metric"], alert_percents, target_rank)
        .toDF("metric", "alert_percent", "windows", "threshold", "windows_above")
        .join(current_breaches, "metric")
    )


@named_query
def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each candidate threshold would have raised on historical data."""
    return backtest_thresholds(load_history(spark, data_dir))


@named_query
def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the thresholds that would limit alerts to 1, 5 and 10 percent of all windows."""
    return calibrate_thresholds(load_history(spark, data_dir))
