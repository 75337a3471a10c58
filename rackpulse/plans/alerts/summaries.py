"""Alert counts per server and day, and per window across the fleet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.aggregates import total
from rackpulse.functions.clock import DAY, floor_to_multiple, utc_day
from rackpulse.operators.series import (
    merge_runs,
    time_bucket_window,
    bucket_with_overlap,
)
from rackpulse.plans.alerts.history import REPORT_SERVER_KEY, AlertHistory, load_history
from rackpulse.plans.reports.net_disk import NetDiskReportInput

NO_ALERT_LABEL = "none"

_SERVER_DAY_KEY = ["server_id", "midnight"]


def daily_label_counts(history: AlertHistory) -> DataFrame:
    """Compute the window count, share, and first and last start per report, server, day and label."""
    label = (
        F.when(F.col("alert") != "", F.col("alert"))
        .otherwise(NO_ALERT_LABEL)
        .alias("alert")
    )
    columns = [
        "server_id",
        floor_to_multiple("win_start", DAY).alias("midnight"),
        "win_start",
        label,
    ]

    def count_by_label(windows: DataFrame) -> DataFrame:
        return windows.groupBy(*_SERVER_DAY_KEY, "alert").agg(
            F.count("*").alias("windows"),
            F.min("win_start").alias("first_start"),
            F.max("win_start").alias("last_start"),
        )

    cpu_mem = count_by_label(history.cpu_mem.select(*columns)).withColumn(
        "report", F.lit("cpu_mem")
    )
    alert_windows = history.traffic.alerting_windows(history.thresholds).select(
        *columns
    )
    net_disk = count_by_label(alert_windows).unionByName(
        _non_alerting_windows(alert_windows, history.traffic)
    )
    daily_total = F.sum("windows").over(Window.partitionBy("report", *_SERVER_DAY_KEY))
    return cpu_mem.unionByName(net_disk.withColumn("report", F.lit("net_disk"))).select(
        *REPORT_SERVER_KEY,
        utc_day("midnight").alias("day"),
        "alert",
        "windows",
        (F.col("windows") / daily_total).alias("share"),
        "first_start",
        "last_start",
    )


def _non_alerting_windows(
    alert_windows: DataFrame, traffic: NetDiskReportInput
) -> DataFrame:
    """Count non-alerting windows per server and day by subtracting alert runs from the dense grid."""
    slide = traffic.grid.slide
    day_start = F.col("midnight")
    min_start, max_start = traffic.grid.start_bounds()
    days = F.when(
        min_start <= max_start,
        F.sequence(floor_to_multiple(min_start, DAY), max_start, F.lit(DAY)),
    )
    first_start = F.greatest(
        min_start, floor_to_multiple(day_start + (slide - 1), slide)
    )
    last_start = F.least(max_start, floor_to_multiple(day_start + (DAY - 1), slide))

    def count_windows(lower: Column, upper: Column) -> Column:
        return ((upper - lower) / slide).cast("long") + 1

    start, end = F.col("start"), F.col("end")
    intervals = alert_windows.withColumns(
        {"start": F.col("win_start"), "end": F.col("win_start")}
    )
    return (
        traffic.servers.filter("server_id IS NOT NULL")
        .withColumn("midnight", F.explode(days))
        .join(
            merge_runs(intervals, _SERVER_DAY_KEY, [], max_gap=slide),
            _SERVER_DAY_KEY,
            "left",
        )
        .groupBy(*_SERVER_DAY_KEY)
        .agg(
            F.lit(NO_ALERT_LABEL).alias("alert"),
            (
                count_windows(first_start, last_start)
                - total(count_windows(start, end))
            ).alias("windows"),
            F.coalesce(
                F.max(F.when(start == first_start, end + slide)), first_start
            ).alias("first_start"),
            F.coalesce(
                F.max(F.when(end == last_start, start - slide)), last_start
            ).alias("last_start"),
        )
        .filter("windows > 0")
    )


def alert_timeline(history: AlertHistory) -> DataFrame:
    """Count alerting and newly alerting servers per report, window and label, with the fleet share."""
    window_spec = time_bucket_window(REPORT_SERVER_KEY, "win_start")
    continuation = F.struct(
        F.lag("win_start").over(window_spec) + history.slide,
        F.lag("alert").over(window_spec),
    )
    counts = (
        bucket_with_overlap(
            history.alerting(), behind=history.slide, position="win_start"
        )
        .withColumn("is_new", continuation != F.struct("win_start", "alert"))
        .filter("NOT borrowed")
        .groupBy("report", "win_start", "alert")
        .agg(
            F.count("*").alias("servers_alerting"),
            F.count_if("is_new").alias("servers_new"),
        )
    )
    reporting_counts = history.cpu_mem.groupBy(
        F.lit("cpu_mem").alias("report"), "win_start"
    ).count()
    servers_total = F.coalesce("count", F.lit(history.traffic.named_server_count))
    return counts.join(reporting_counts, ["report", "win_start"], "left").select(
        *counts.columns,
        servers_total.alias("servers_total"),
        (F.col("servers_alerting") / servers_total).alias("share"),
    )


@named_query
def alert_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count windows per server, day and alert label in both reports."""
    return daily_label_counts(load_history(spark, data_dir))


@named_query
def fleet_alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count servers per alert and window to distinguish fleet-wide events from isolated ones."""
    return alert_timeline(load_history(spark, data_dir))
