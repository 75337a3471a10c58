"""Intermediate report stages, exposed as named queries.

Use these to debug a report row by inspecting its inputs: the messages, the parsed samples, the
pairs, the window grid, and the values before rounding and labelling.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.metrics import CPU_MEM, NET_DISK
from rackpulse.operators.messages import decode, wide_to_messages
from rackpulse.operators.pairing import (
    SERVER_SECOND_KEY,
    count_rows_per_second,
    pair_count,
    pair_mean,
    filter_paired_seconds,
)
from rackpulse.operators.readings import READING_KEY, parse_samples, parse_timestamps
from rackpulse.operators.windows import TimeSpan, WindowGrid
from rackpulse.plans.reports.cpu_mem import (
    compute_anchored_means,
    paired_seconds,
    run_cpu_mem_report,
)
from rackpulse.plans.reports.layout import window_label_columns
from rackpulse.plans.reports.net_disk import NetDiskReportInput
from rackpulse.sources.reports import REPORT_ORDER
from rackpulse.sources.samples import (
    WIDE_SAMPLES_DATE,
    landed_paths,
    load_landed,
    load_wide_samples,
)
from rackpulse.sources.schemas import MESSAGE_SCHEMA, RECORD_KEY
from rackpulse.sources.scratch import create_scratch_folder
from rackpulse.sources.topics import load_records


@named_query
def wide_to_long(
    spark: SparkSession, data_dir: str, run_date: date = WIDE_SAMPLES_DATE
) -> DataFrame:
    """Unpivot each wide sample into one dated row per metric, as a dry run of publishing."""
    return wide_to_messages(load_wide_samples(spark, data_dir), run_date)


@named_query
def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every topic record into the fields that a consumer reads."""
    return decode(load_records(spark, data_dir)).select(
        *RECORD_KEY, "decodes", *MESSAGE_SCHEMA.names
    )


@named_query
def dedupe_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate parsed samples by server, metric and raw timestamp, keeping the maximum value."""
    grouped = parse_samples(load_landed(spark, data_dir)).groupBy(
        *READING_KEY, "time_text"
    )
    return grouped.agg(F.max("value").alias("value"))


@named_query
def join_cpu_mem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pair count and mean CPU and memory values per server and paired second."""
    seconds = paired_seconds(load_landed(spark, data_dir, CPU_MEM))
    means = (pair_mean(metric).alias(f"{metric}_pct") for metric in CPU_MEM)
    return seconds.groupBy(*SERVER_SECOND_KEY).agg(pair_count().alias("pairs"), *means)


@named_query
def grid_min_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CPU and memory report's windows, anchored at the earliest paired second."""
    seconds = filter_paired_seconds(
        count_rows_per_second(parse_timestamps(load_landed(spark, data_dir, CPU_MEM)))
    )
    return _list_windows(spark, WindowGrid().anchored_in(TimeSpan.of(seconds)))


@named_query
def grid_epoch_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the network and disk report's windows, aligned to multiples of the slide."""
    samples = parse_timestamps(load_landed(spark, data_dir, NET_DISK))
    return _list_windows(spark, WindowGrid().aligned_over(TimeSpan.of(samples)))


@named_query
def sliding_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CPU and memory report's unrounded averages with their pair counts."""
    return compute_anchored_means(
        paired_seconds(load_landed(spark, data_dir, CPU_MEM)), WindowGrid()
    )


@named_query
def sliding_max_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded network and disk peaks, with null rather than 0.0 for missing data."""
    return NetDiskReportInput.of(load_landed(spark, data_dir, NET_DISK)).all_windows()


@named_query
def report_preview(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the first rows (ten by default) of the network and disk report without writing it."""
    report_input = NetDiskReportInput.of(load_landed(spark, data_dir, NET_DISK))
    grid = replace(report_input.grid, starts=report_input.grid.starts[:count])
    first_servers = (
        report_input.servers.orderBy("server_id").limit(count).toDF("leading")
    )
    panes = report_input.panes.join(
        first_servers, F.col("server_id").eqNullSafe(F.col("leading")), "left_semi"
    )
    report = replace(report_input, panes=panes, grid=grid, server_count=count).report()
    return report.orderBy(*REPORT_ORDER).limit(count)


@named_query
def report_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CPU and memory report to CSV and read it back."""
    paths = landed_paths(spark, data_dir, CPU_MEM)
    output = create_scratch_folder(spark, "cpu-mem")
    return run_cpu_mem_report(spark, paths["cpu"], paths["mem"], output).read_back()


def _list_windows(spark: SparkSession, grid: WindowGrid) -> DataFrame:
    starts = spark.range(grid.starts.start, grid.starts.stop, grid.slide).toDF(
        "win_start"
    )
    return starts.select("win_start", *window_label_columns(grid))
