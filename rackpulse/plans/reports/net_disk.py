"""Network and disk report: sliding-window peaks with network flood and disk thrashing alerts.

Windows start at multiples of the slide and cover all valid timestamps. Every server in either table
appears in every window, with missing peaks filled with 0.0. Duplicates and pairing do not affect a
maximum, so the two tables are unioned instead of deduplicated and joined.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.alerts import net_disk_alert
from rackpulse.functions.clock import floor_to_multiple
from rackpulse.functions.rounding import round_decimal
from rackpulse.metrics import NET_DISK, Thresholds, only
from rackpulse.operators.readings import parse_samples
from rackpulse.operators.windows import (
    TimeSpan,
    WindowGrid,
    aggregate_ranges,
    aggregate_windows,
    assign_full_grid_ranges,
    assign_window_ranges,
)
from rackpulse.plans.reports.layout import report_key_columns
from rackpulse.sources.reports import WrittenReport, write_report
from rackpulse.sources.samples import landed_paths, read_landed
from rackpulse.sources.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)

PEAK_COLUMN = {"net": "max_net_in", "disk": "max_disk_io"}


class EmptyInputError(ValueError):
    """Raised when the report's input tables are empty."""


def pane_peaks(samples: DataFrame, grid: WindowGrid) -> DataFrame:
    """Compute network and disk peaks, ``first_sec`` and ``last_sec`` per server and pane.

    Rows without a valid timestamp form a null pane so that their server still appears in the
    report. Rows with a null server ID still extend the grid, but their values are ignored.
    """
    server_value = F.when(F.col("server_id").isNotNull(), F.col("value"))
    return (
        samples.groupBy(
            "server_id", floor_to_multiple("ts_sec", grid.pane).alias("pane")
        )
        .agg(
            *(
                F.max(only(metric, server_value)).alias(name)
                for metric, name in PEAK_COLUMN.items()
            ),
            F.min("ts_sec").alias("first_sec"),
            F.max("ts_sec").alias("last_sec"),
        )
        .withColumnRenamed("pane", "ts_sec")
    )


def peak_aggregates() -> list[Column]:
    """Return unrounded max aggregates over panes; a metric with no values yields null."""
    return [F.max(name).alias(name) for name in PEAK_COLUMN.values()]


def compute_window_peaks(panes: DataFrame, grid: WindowGrid) -> DataFrame:
    """Compute network and disk peaks per server for windows that contain a pane."""
    return aggregate_windows(panes, ["server_id"], grid, peak_aggregates())


def label_peaks(windows: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Derive the alert from the unrounded peaks, then round them and fill nulls with 0.0."""
    peak_columns = PEAK_COLUMN.values()
    labelled = windows.withColumn(
        "alert", net_disk_alert(*map(F.col, peak_columns), thresholds)
    )
    return labelled.withColumns(
        {
            name: F.coalesce(round_decimal(F.col(name)), F.lit(0.0))
            for name in peak_columns
        }
    )


def report_rows(
    windows: DataFrame, grid: WindowGrid, thresholds: Thresholds
) -> DataFrame:
    """Label window peaks and select the report columns."""
    labelled = label_peaks(windows, thresholds)
    return labelled.select(*report_key_columns(grid), *PEAK_COLUMN.values(), "alert")


@dataclass(frozen=True)
class NetDiskReportInput:
    """Landed network and disk rows, pre-aggregated for the report in a single scan."""

    panes: DataFrame
    span: TimeSpan
    grid: WindowGrid
    server_count: int
    named_server_count: int

    @classmethod
    def of(
        cls, landed: DataFrame, grid: WindowGrid = WindowGrid()
    ) -> NetDiskReportInput:
        panes = materialize(pane_peaks(parse_samples(landed), grid), "pane-peaks")
        bounds = [
            F.min("first_sec").alias("first_sec"),
            F.max("last_sec").alias("last_sec"),
        ]
        server_bounds = panes.groupBy("server_id").agg(*bounds)
        global_stats = server_bounds.agg(
            *bounds, F.count("*"), F.count("server_id")
        ).first()
        span = TimeSpan(*global_stats[:2])
        return cls(panes, span, grid.aligned_over(span), *global_stats[2:])

    @property
    def servers(self) -> DataFrame:
        return self.panes.select("server_id").distinct()

    @property
    def expected_rows(self) -> int:
        return self.server_count * len(self.grid.starts)

    def all_windows(self, ordered: bool = False) -> DataFrame:
        """Return peaks for every server and window, with nulls where there are no values."""
        ranges = assign_window_ranges(self.panes, self.grid).unionByName(
            assign_full_grid_ranges(self.servers, self.grid), allowMissingColumns=True
        )
        keys = ["server_id"]
        return aggregate_ranges(
            ranges, keys, self.grid, peak_aggregates(), ordered, self.expected_rows
        )

    def report(
        self, thresholds: Thresholds = Thresholds(), ordered: bool = False
    ) -> DataFrame:
        """Build the full report."""
        return report_rows(self.all_windows(ordered), self.grid, thresholds)

    def sampled_windows(self, thresholds: Thresholds = Thresholds()) -> DataFrame:
        """Return report rows with a non-null server ID and at least one sample.

        All omitted rows have peaks of 0.0 and no alert.
        """
        panes_with_server = self.panes.filter(F.col("server_id").isNotNull())
        return label_peaks(
            compute_window_peaks(panes_with_server, self.grid), thresholds
        )

    def alerting_windows(self, thresholds: Thresholds = Thresholds()) -> DataFrame:
        """Return ``server_id``, ``win_start`` and ``alert`` for report rows that have an alert.

        Only panes above a threshold affect the alert, so the rest are dropped before the shuffle.
        """
        alert = net_disk_alert(*map(F.col, PEAK_COLUMN.values()), thresholds)
        windows = compute_window_peaks(self.panes.filter(alert.isNotNull()), self.grid)
        return windows.select("server_id", "win_start", alert.alias("alert"))


def run_net_disk_report(
    spark: SparkSession,
    net_path: str,
    disk_path: str,
    output: str,
    thresholds: Thresholds = Thresholds(),
    grid: WindowGrid = WindowGrid(),
    single_file: bool = False,
    allow_empty: bool = False,
) -> WrittenReport:
    """Read both landed tables and overwrite ``output`` with the sorted CSV report.

    Empty input usually means that a consumer is down, so unless ``allow_empty`` is set it raises
    :class:`EmptyInputError` and leaves the previous report unchanged.
    """
    report_input = NetDiskReportInput.of(
        read_landed(spark, {"net": net_path, "disk": disk_path}), grid
    )
    if report_input.server_count == 0 and not allow_empty:
        raise EmptyInputError(f"neither {net_path} nor {disk_path} holds a row")
    written = write_report(
        report_input.report(thresholds, ordered=True), output, single_file
    )
    log.info(
        "network and disk report: epoch seconds %s to %s, %d servers, %d windows, "
        "%d rows expected, %d rows written to %s",
        report_input.span.earliest,
        report_input.span.latest,
        report_input.server_count,
        len(report_input.grid.starts),
        report_input.expected_rows,
        written.row_count,
        output,
    )
    return written


@named_query
def net_disk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak network and disk load for every server and sliding window, with alerts."""
    paths = landed_paths(spark, data_dir, NET_DISK)
    output = f"{create_scratch_folder(spark, 'net-disk')}/report"
    return run_net_disk_report(
        spark, paths["net"], paths["disk"], output, allow_empty=True
    ).rows
