"""Sliding-window aggregates of all four metrics on a shared grid, built from readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.aggregates import population_std
from rackpulse.functions.alerts import net_disk_alert
from rackpulse.metrics import CPU_MEM, Thresholds
from rackpulse.operators.readings import (
    SERIES_KEY,
    load_readings,
    load_samples,
    pivot_metrics,
)
from rackpulse.operators.summaries import reading_summary_aggs
from rackpulse.operators.windows import WindowGrid, aggregate_windows
from rackpulse.plans.reports.cpu_mem import as_float32, label_averages
from rackpulse.plans.reports.net_disk import PEAK_COLUMN


def build_health_report(
    samples: DataFrame,
    thresholds: Thresholds = Thresholds(),
    grid: WindowGrid = WindowGrid(),
) -> DataFrame:
    """Compute CPU/memory averages, network/disk peaks and their alerts per server and window.

    Unpaired samples are included.
    """
    averages = [
        F.avg(as_float32(F.col(metric))).alias(f"avg_{metric}") for metric in CPU_MEM
    ]
    peaks = [F.max(metric).alias(name) for metric, name in PEAK_COLUMN.items()]
    windows = aggregate_windows(
        pivot_metrics(samples), ["server_id"], grid, averages + peaks
    )
    return (
        label_averages(windows, thresholds, "cpu_mem_alert")
        .withColumn(
            "net_disk_alert",
            net_disk_alert(*map(F.col, PEAK_COLUMN.values()), thresholds),
        )
        .withColumn(
            "both_alerting",
            F.expr("cpu_mem_alert != '' AND net_disk_alert IS NOT NULL"),
        )
    )


def compute_window_statistics(readings: DataFrame, grid: WindowGrid) -> DataFrame:
    """Compute count, min, max, mean and standard deviation per series and non-empty window."""
    aggregates = [
        (F.col("win_start") + grid.size).alias("win_end"),
        *reading_summary_aggs(),
        population_std("value").alias("std_value"),
    ]
    return aggregate_windows(readings, SERIES_KEY, grid, aggregates)


@named_query
def server_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all four metrics and both alert types on a shared window grid."""
    return build_health_report(load_samples(spark, data_dir))


@named_query
def sliding_window_stats(
    spark: SparkSession, data_dir: str, size: int = 300, slide: int = 120
) -> DataFrame:
    """Compute sliding-window statistics per series (default: 5-minute window, 2-minute slide)."""
    return compute_window_statistics(
        load_readings(spark, data_dir), WindowGrid(size, slide)
    )
