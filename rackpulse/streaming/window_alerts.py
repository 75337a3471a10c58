"""Streaming versions of the two reports, with windows aligned to multiples of the slide interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.clock import HOUR, floor_to_multiple
from rackpulse.metrics import CPU_MEM, NET_DISK, Thresholds, only
from rackpulse.operators.messages import filter_valid_messages
from rackpulse.operators.pairing import (
    SERVER_SECOND_KEY,
    merge_partial_aggregates,
    filter_paired_seconds,
    aggregate_per_second,
)
from rackpulse.operators.windows import (
    WindowGrid,
    explode_windows,
    assign_window_ranges,
)
from rackpulse.plans.reports.cpu_mem import (
    as_float32,
    label_averages,
    compute_window_means,
)
from rackpulse.plans.reports.net_disk import (
    PEAK_COLUMN,
    label_peaks,
    pane_peaks,
    compute_window_peaks,
)
from rackpulse.sources.files import HadoopPath
from rackpulse.sources.scratch import cached
from rackpulse.streaming.consumer import (
    StreamConfig,
    consume,
    replay,
    write_batch_folder,
)
from rackpulse.streaming.live_tables import LiveTable

_WINDOW_KEY = ("server_id", "win_start")

# Reported peaks are rounded and null-filled, so the exact values are also stored for merging.
_EXACT_PEAK_COLUMNS = {"max_net_in": "exact_net_in", "max_disk_io": "exact_disk_io"}
_PEAKS_SCHEMA = """
    server_id string, win_start bigint, max_net_in double, max_disk_io double, alert string,
    exact_net_in double, exact_disk_io double, hour_start bigint
"""
_PARTIAL_AGGREGATES_SCHEMA = """
    server_id string, ts_sec bigint, cpu_rows bigint, cpu_values bigint, cpu_sum double,
    mem_rows bigint, mem_values bigint, mem_sum double, hour_start bigint
"""
_AVERAGES_SCHEMA = """
    server_id string, win_start bigint, pairs bigint, avg_cpu float, avg_mem float, alert string,
    hour_start bigint
"""


def run_net_disk_alerts(
    spark: SparkSession,
    subscription: StreamConfig,
    output: str,
    thresholds: Thresholds = Thresholds(),
    grid: WindowGrid = WindowGrid(),
    feed: str | None = None,
) -> DataFrame:
    """Upsert sliding-window network and disk peaks and alerts into the live table at ``output``.

    If ``feed`` is set, each batch also appends new windows and windows with increased peaks to
    that folder.
    """
    table = LiveTable(spark, output, _PEAKS_SCHEMA, _WINDOW_KEY)

    def process_batch(records: DataFrame, batch_name: str) -> None:
        samples = filter_valid_messages(records, NET_DISK)
        delta = compute_window_peaks(
            pane_peaks(samples, grid), grid
        ).withColumnsRenamed(_EXACT_PEAK_COLUMNS)
        with cached(_with_hour_start(delta, "win_start")) as delta:
            existing = _filter_to_batch_range(
                table.begin(batch_name), delta, "win_start"
            )
            previous_peaks = existing.select(
                *table.key, F.struct(*_EXACT_PEAK_COLUMNS.values()).alias("before")
            )
            peak_exprs = {
                name: F.greatest(name, f"before.{name}")
                for name in _EXACT_PEAK_COLUMNS.values()
            }
            merged = delta.join(previous_peaks, table.key, "left").withColumns(
                peak_exprs
            )
            changed_windows = merged.filter(
                ~F.struct(*peak_exprs).eqNullSafe(F.col("before"))
            ).drop("before")
            table.write(_label_exact_peaks(changed_windows, thresholds), batch_name)
            if feed:
                write_batch_folder(
                    _label_exact_peaks(changed_windows, thresholds), feed, batch_name
                )

    consume(spark, subscription, process_batch)
    return table.read().select(*_WINDOW_KEY, *PEAK_COLUMN.values(), "alert")


def run_cpu_mem_alerts(
    spark: SparkSession,
    subscription: StreamConfig,
    output: str,
    thresholds: Thresholds = Thresholds(),
    grid: WindowGrid = WindowGrid(),
) -> DataFrame:
    """Upsert sliding-window CPU and memory averages and alerts into ``output/windows``.

    ``output/seconds`` stores per-second partial aggregates of both metrics, so messages are paired
    no matter how late they arrive. Windows affected by a batch are recomputed from that table.
    """
    seconds_table = LiveTable(
        spark, f"{output}/seconds", _PARTIAL_AGGREGATES_SCHEMA, SERVER_SECOND_KEY
    )
    windows_table = LiveTable(spark, f"{output}/windows", _AVERAGES_SCHEMA, _WINDOW_KEY)
    subscription.check_continues(seconds_table)

    def process_batch(records: DataFrame, batch_name: str) -> None:
        samples = filter_valid_messages(records, CPU_MEM)
        delta = aggregate_per_second(
            samples.withColumn("value", as_float32(F.col("value")))
        )
        with cached(_with_hour_start(delta, "ts_sec")) as delta:
            existing = _filter_to_batch_range(
                seconds_table.begin(batch_name), delta, "ts_sec"
            )
            matched = existing.join(delta, seconds_table.key, "left_semi")
            partial_aggregates = merge_partial_aggregates(
                delta.unionByName(matched).drop("hour_start")
            )
            seconds_table.write(
                _with_hour_start(partial_aggregates, "ts_sec"), batch_name
            )

            affected_windows = explode_windows(
                assign_window_ranges(delta.select(*SERVER_SECOND_KEY), grid), grid
            )
            window_inputs = _filter_to_batch_range(
                seconds_table.read(), delta, "ts_sec", margin=grid.size
            )
            means = compute_window_means(
                filter_paired_seconds(
                    window_inputs.join(delta, "server_id", "left_semi")
                ),
                grid,
            )
            updated_windows = label_averages(
                means.join(affected_windows, list(_WINDOW_KEY), "left_semi"), thresholds
            )
            windows_table.begin(batch_name)
            windows_table.write(
                _with_hour_start(updated_windows, "win_start"), batch_name
            )

    consume(spark, subscription, process_batch)
    return windows_table.read().drop("hour_start")


def run_window_feed(
    spark: SparkSession,
    subscription: StreamConfig,
    output: str,
    thresholds: Thresholds = Thresholds(),
    grid: WindowGrid = WindowGrid(),
) -> DataFrame:
    """Append a network and disk window to ``output/feed`` when it is new or a peak increases.

    Intended for downstream readers that watch for new files. Peaks never decrease, so alerts are
    emitted immediately and never retracted. This avoids a watermark, which clock skew could
    advance incorrectly. Returns the latest state of each window in the feed.
    """
    feed = HadoopPath(spark, f"{output}/feed")
    feed.make_folder()
    run_net_disk_alerts(
        spark, subscription, f"{output}/windows", thresholds, grid, feed.path
    )
    updates_by_window = (
        spark.read.schema(_PEAKS_SCHEMA).parquet(feed.path).groupBy(*_WINDOW_KEY)
    )
    latest_peaks = updates_by_window.agg(
        *(F.max(name).alias(name) for name in _EXACT_PEAK_COLUMNS.values())
    )
    return _label_exact_peaks(latest_peaks, thresholds).select(
        *_WINDOW_KEY, *PEAK_COLUMN.values(), "alert"
    )


def _label_exact_peaks(exact_peaks: DataFrame, thresholds: Thresholds) -> DataFrame:
    report_cols = {
        name: F.col(exact_col) for name, exact_col in _EXACT_PEAK_COLUMNS.items()
    }
    return label_peaks(exact_peaks.withColumns(report_cols), thresholds)


def _filter_to_batch_range(
    existing: DataFrame, delta: DataFrame, time_col: str, margin: int = 0
) -> DataFrame:
    """Filter existing rows to the batch's time range, extended by ``margin`` on both sides.

    The predicates allow partition pruning and file skipping.
    """
    lower = F.col(time_col) - margin
    upper = F.col(time_col) + margin
    covered_hours = F.explode(
        F.sequence(
            floor_to_multiple(lower, HOUR), floor_to_multiple(upper, HOUR), F.lit(HOUR)
        )
    )
    bounds = delta.withColumn("hour", covered_hours).agg(
        F.collect_set("hour"), F.min(lower), F.max(upper)
    )
    hours, earliest, latest = bounds.first()
    return existing.filter(
        F.col("hour_start").isin(hours) & F.col(time_col).between(earliest, latest)
    )


def _with_hour_start(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("hour_start", floor_to_multiple(time_col, HOUR))


@named_query
def net_disk_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute sliding-window network and disk peaks and their alerts."""
    return run_net_disk_alerts(spark, *replay(spark, data_dir))


@named_query
def cpu_mem_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute sliding-window averages and alerts for paired CPU and memory messages."""
    return run_cpu_mem_alerts(spark, *replay(spark, data_dir))


@named_query
def sliding_max_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest network and disk peaks per window from an append-only change feed."""
    return run_window_feed(spark, *replay(spark, data_dir))
