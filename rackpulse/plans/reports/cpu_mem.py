"""CPU and memory report: sliding-window averages of paired samples, with threshold alerts.

Only seconds in which a server has both a CPU and a memory row are included. The window grid is
anchored at the earliest paired second across all servers, and a server appears only in windows
where it has a pair.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.alerts import cpu_mem_alert
from rackpulse.functions.parsing import finite_or_null
from rackpulse.functions.rounding import round_binary
from rackpulse.metrics import CPU_MEM, Thresholds, only
from rackpulse.operators.pairing import (
    SERVER_SECOND_KEY,
    pair_count,
    pair_mean,
    filter_paired_seconds,
    aggregate_per_second,
)
from rackpulse.operators.readings import parse_samples
from rackpulse.operators.windows import TimeSpan, WindowGrid, aggregate_windows
from rackpulse.plans.reports.layout import report_key_columns
from rackpulse.sources.reports import WrittenReport, write_report
from rackpulse.sources.samples import landed_paths, load_landed, read_landed
from rackpulse.sources.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)


def as_float32(value: Column) -> Column:
    """Cast a value to float32 for averaging, returning null if the result is not finite."""
    return finite_or_null(value.cast("float"))


def paired_seconds(landed: DataFrame, dedupe: bool = False) -> DataFrame:
    """Return counts and sums for each server and second that has both CPU and memory rows.

    Duplicate rows affect the averages unless ``dedupe`` is set, which keeps only each metric's
    maximum value.
    """
    if not dedupe:
        return filter_paired_seconds(
            aggregate_per_second(parse_samples(landed, "float"))
        )
    aggregates = []
    for metric in CPU_MEM:
        max_value = as_float32(F.max(only(metric))).cast("double")
        aggregates += [
            F.max(F.col("metric") == metric).cast("long").alias(f"{metric}_rows"),
            max_value.isNotNull().cast("long").alias(f"{metric}_values"),
            max_value.alias(f"{metric}_sum"),
        ]
    return filter_paired_seconds(
        parse_samples(landed)
        .dropna(subset=SERVER_SECOND_KEY)
        .groupBy(*SERVER_SECOND_KEY)
        .agg(*aggregates)
    )


def compute_window_means(
    seconds: DataFrame,
    grid: WindowGrid,
    ordered: bool = False,
    keys: Sequence[str] = ("server_id",),
) -> DataFrame:
    """Compute ``pairs`` and the unrounded ``avg_cpu`` and ``avg_mem`` per server and window."""
    means = [pair_mean(metric).alias(f"avg_{metric}") for metric in CPU_MEM]
    aggregates = [pair_count().alias("pairs"), *means]
    return aggregate_windows(seconds, keys, grid, aggregates, ordered=ordered)


def label_averages(
    windows: DataFrame, thresholds: Thresholds, alert_column: str = "alert"
) -> DataFrame:
    """Round both averages to report precision and derive the alert from those float32 values."""
    avg_columns = ("avg_cpu", "avg_mem")
    rounded = windows.withColumns(
        {name: round_binary(F.col(name)).cast("float") for name in avg_columns}
    )
    return rounded.withColumn(
        alert_column, cpu_mem_alert(*map(F.col, avg_columns), thresholds)
    )


def compute_anchored_means(
    seconds: DataFrame, grid: WindowGrid, ordered: bool = False
) -> DataFrame:
    """Compute window means on a grid anchored at the earliest of the paired ``seconds``."""
    seconds = materialize(seconds, "paired-seconds")
    return compute_window_means(
        seconds, grid.anchored_in(TimeSpan.of(seconds)), ordered
    )


def build_cpu_mem_report(
    landed: DataFrame,
    thresholds: Thresholds = Thresholds(),
    grid: WindowGrid = WindowGrid(),
    dedupe: bool = False,
    ordered: bool = False,
) -> DataFrame:
    """Build the report from landed CPU and memory rows; ``dedupe`` also adds a ``pairs`` column."""
    means = compute_anchored_means(paired_seconds(landed, dedupe), grid, ordered)
    columns = ["avg_cpu", "avg_mem", "alert", *(["pairs"] if dedupe else [])]
    return label_averages(means, thresholds).select(*report_key_columns(grid), *columns)


def run_cpu_mem_report(
    spark: SparkSession,
    cpu_path: str,
    mem_path: str,
    output: str,
    thresholds: Thresholds = Thresholds(),
    grid: WindowGrid = WindowGrid(),
    single_file: bool = False,
    dedupe: bool = False,
) -> WrittenReport:
    """Read both landed tables and overwrite ``output`` with the sorted CSV report."""
    landed = read_landed(spark, {"cpu": cpu_path, "mem": mem_path})
    report = build_cpu_mem_report(landed, thresholds, grid, dedupe, ordered=True)
    written = write_report(report, output, single_file)
    log.info("cpu and memory report: %d rows written to %s", written.row_count, output)
    return written


@named_query
def cpu_mem_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report average CPU and memory usage per server over sliding windows, with alerts."""
    paths = landed_paths(spark, data_dir, CPU_MEM)
    output = f"{create_scratch_folder(spark, 'cpu-mem')}/report"
    return run_cpu_mem_report(spark, paths["cpu"], paths["mem"], output).rows


@named_query
def cpu_mem_report_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CPU and memory report from samples deduplicated per server and second."""
    return build_cpu_mem_report(load_landed(spark, data_dir, CPU_MEM), dedupe=True)
