"""Output size statistics for both reports, used to size a run or validate its results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.aggregates import total
from rackpulse.metrics import CPU_MEM, NET_DISK
from rackpulse.operators.concurrency import run_concurrently
from rackpulse.operators.pairing import (
    SERVER_SECOND_KEY,
    count_rows_per_second,
    filter_paired_seconds,
)
from rackpulse.operators.readings import parse_timestamps
from rackpulse.operators.windows import TimeSpan, WindowGrid, aggregate_windows
from rackpulse.sources.samples import load_landed
from rackpulse.sources.scratch import materialize


def summarise_cpu_mem(landed: DataFrame, grid: WindowGrid = WindowGrid()) -> DataFrame:
    """Return a one-row summary of the CPU and memory report (only windows containing a pair)."""
    seconds = materialize(
        filter_paired_seconds(count_rows_per_second(parse_timestamps(landed))).select(
            *SERVER_SECOND_KEY
        ),
        "pair-times",
    )
    span = TimeSpan.of(seconds)
    grid = grid.anchored_in(span)
    windows = aggregate_windows(
        seconds, ["server_id"], grid, [F.count("*").alias("seconds")]
    )
    return _build_summary("cpu_mem", span, grid, windows.groupBy("server_id").count())


def summarise_net_disk(landed: DataFrame, grid: WindowGrid = WindowGrid()) -> DataFrame:
    """Return a one-row summary of the network and disk report (every server in every window)."""
    bounds = F.min("ts_sec").alias("first"), F.max("ts_sec").alias("last")
    server_bounds = materialize(
        parse_timestamps(landed).groupBy("server_id").agg(*bounds), "server-times"
    )
    span = TimeSpan.of(server_bounds, "first", "last")
    grid = grid.aligned_over(span)
    return _build_summary(
        "net_disk",
        span,
        grid,
        server_bounds.withColumn("count", F.lit(len(grid.starts))),
    )


def _build_summary(
    report_name: str, span: TimeSpan, grid: WindowGrid, server_row_counts: DataFrame
) -> DataFrame:
    stats = {
        "min_ts": span.earliest,
        "max_ts": span.latest,
        "first_start": grid.starts[0] if grid.starts else None,
        "last_start": grid.starts[-1] if grid.starts else None,
        "windows": len(grid.starts),
    }
    return server_row_counts.agg(
        F.lit(report_name).alias("report"),
        *(F.lit(value).cast("long").alias(name) for name, value in stats.items()),
        F.count("*").alias("servers"),
        (F.count("*") * len(grid.starts)).alias("grid_rows"),
        total("count").alias("report_rows"),
    )


@named_query
def report_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time bounds, window grid, server count and row count of both reports."""
    cpu_mem, net_disk = run_concurrently(
        spark,
        lambda: summarise_cpu_mem(load_landed(spark, data_dir, CPU_MEM)),
        lambda: summarise_net_disk(load_landed(spark, data_dir, NET_DISK)),
    )
    return cpu_mem.unionByName(net_disk)
