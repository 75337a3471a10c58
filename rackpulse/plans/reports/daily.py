"""CPU and memory reports partitioned by day, so that time-of-day labels are unambiguous.

Each day is independent: its windows are anchored at its own earliest pair and exclude samples from
the next day. Multiple days are still computed in a single Spark job.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.clock import DAY, utc_day
from rackpulse.metrics import CPU_MEM, Thresholds
from rackpulse.operators.windows import WindowGrid
from rackpulse.plans.reports.cpu_mem import (
    label_averages,
    paired_seconds,
    compute_window_means,
)
from rackpulse.plans.reports.layout import report_key_columns
from rackpulse.sources.csv_files import csv_writer
from rackpulse.sources.files import HadoopPath
from rackpulse.sources.reports import REPORT_ORDER, write_report
from rackpulse.sources.samples import landed_paths, read_landed
from rackpulse.sources.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)

_FINISHED = "_SUCCESS"
_INPUT_MARKER_PREFIX = "_INPUT-"


def build_daily_reports(
    seconds: DataFrame, thresholds: Thresholds, grid: WindowGrid, ordered: bool = False
) -> DataFrame:
    """Build each day's report rows from paired per-second aggregates with a ``day`` column."""
    # Safe to broadcast: one small row per calendar day, regardless of data volume.
    day_bounds = seconds.groupBy("day").agg(
        F.min("ts_sec").alias("earliest"), F.max("ts_sec").alias("latest")
    )
    # Make timestamps relative to each day's earliest pair so all days share a zero-based grid.
    relative_seconds = seconds.join(F.broadcast(day_bounds), "day").withColumn(
        "ts_sec", F.col("ts_sec") - F.col("earliest")
    )
    relative_grid = replace(grid, starts=range(0, DAY, grid.slide))
    means = (
        compute_window_means(
            relative_seconds,
            relative_grid,
            ordered,
            ["day", "server_id", "earliest", "latest"],
        )
        .withColumn("win_start", F.col("win_start") + F.col("earliest"))
        .filter(F.col("win_start") < F.col("latest"))
    )
    labelled = label_averages(means, thresholds)
    report = labelled.select(
        "day", *report_key_columns(grid), "avg_cpu", "avg_mem", "alert"
    )
    return report.sortWithinPartitions("day", *REPORT_ORDER) if ordered else report


def run_daily_reports(
    spark: SparkSession,
    cpu_path: str,
    mem_path: str,
    output: str,
    days: Sequence[date] | None = None,
    thresholds: Thresholds = Thresholds(),
    grid: WindowGrid = WindowGrid(),
    days_per_step: int = 31,
) -> DataFrame:
    """Write sorted CSV reports to ``output/day=<date>`` and return the processed days' rows.

    By default, process every day whose report is incomplete or whose input has changed, which also
    resumes an interrupted run. Explicitly requested ``days`` are always recomputed. Only the
    partitions of the processed days are overwritten.
    """
    output_dir = HadoopPath(spark, output)
    date_text = F.left("time_text", F.lit(10))
    requested_days = [day.isoformat() for day in days or ()]
    landed = read_landed(spark, {"cpu": cpu_path, "mem": mem_path})
    fingerprints = _compute_daily_fingerprints(
        landed if days is None else landed.filter(date_text.isin(requested_days))
    )

    def get_marker_paths(day: str) -> list[HadoopPath]:
        return [
            output_dir / f"day={day}/{name}"
            for name in (_INPUT_MARKER_PREFIX + fingerprints[day], _FINISHED)
        ]

    stale_days = (
        day
        for day in fingerprints
        if not all(marker.exists() for marker in get_marker_paths(day))
    )
    target_days = list(stale_days) if days is None else requested_days
    landed = landed.filter(
        date_text.isin([day for day in target_days if day in fingerprints])
    )
    seconds = materialize(
        paired_seconds(landed).withColumn("day", utc_day("ts_sec")), "daily"
    )

    day_spans = seconds.groupBy("day").agg(
        (F.max("ts_sec") - F.min("ts_sec")).alias("seconds")
    )
    days_with_windows = day_spans.filter("seconds > 0").agg(
        F.collect_set(F.col("day").cast("string"))
    )
    days_to_write = sorted(days_with_windows.first()[0])
    for offset in range(0, len(days_to_write), days_per_step):
        batch_days = days_to_write[offset : offset + days_per_step]
        batch_seconds = seconds.filter(
            F.col("day").between(batch_days[0], batch_days[-1])
        )
        batch_report = build_daily_reports(
            batch_seconds, thresholds, grid, ordered=True
        ).drop("win_start")
        writer = (
            csv_writer(batch_report)
            .partitionBy("day")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.mode("overwrite").save(output)
        for marker in chain.from_iterable(map(get_marker_paths, batch_days)):
            marker.touch()
        log.info("reported %s through %s", batch_days[0], batch_days[-1])

    report = build_daily_reports(seconds, thresholds, grid)
    for day in set(target_days).difference(days_to_write):
        if day in requested_days or (output_dir / f"day={day}").exists():
            write_report(report.drop("day").limit(0), f"{output}/day={day}")
    return report


def _compute_daily_fingerprints(landed: DataFrame) -> dict[str, str]:
    """Map each valid date prefix of ``time_text`` to its row count and checksum."""
    checksum = F.sum(F.xxhash64(*landed.columns).cast("decimal(20,0)"))
    daily_stats = landed.groupBy(F.left("time_text", F.lit(10)).alias("day")).agg(
        F.count("*"), checksum
    )
    valid_days = daily_stats.filter(
        F.col("day").try_cast("date").cast("string") == F.col("day")
    )
    return {
        day: f"{row_count}-{hash_sum}"
        for day, row_count, hash_sum in valid_days.collect()
    }


@named_query
def cpu_mem_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a separate CPU and memory report for each day."""
    paths = landed_paths(spark, data_dir, CPU_MEM)
    return run_daily_reports(
        spark, paths["cpu"], paths["mem"], create_scratch_folder(spark, "days")
    )
