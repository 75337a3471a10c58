"""Windowed data from both reports, used as the input to the alert analyses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.metrics import CPU_MEM, NET_DISK, Thresholds
from rackpulse.operators.concurrency import run_concurrently
from rackpulse.operators.windows import WindowGrid
from rackpulse.plans.reports.cpu_mem import (
    compute_anchored_means,
    label_averages,
    paired_seconds,
)
from rackpulse.plans.reports.net_disk import PEAK_COLUMN, NetDiskReportInput
from rackpulse.sources.samples import load_landed

REPORT_SERVER_KEY = ("report", "server_id")


@dataclass(frozen=True)
class AlertHistory:
    """Both reports for servers with a non-null ID, excluding gap-filled network and disk windows.

    Gap-filled windows are all 0.0 and never alert. Analyses derive their count from ``traffic``'s
    servers and grid instead of generating them, so short-lived servers cost only their own samples.
    """

    cpu_mem: DataFrame
    traffic: NetDiskReportInput
    thresholds: Thresholds

    @classmethod
    def of(
        cls,
        landed: DataFrame,
        thresholds: Thresholds = Thresholds(),
        grid: WindowGrid = WindowGrid(),
    ) -> AlertHistory:
        metric = F.col("metric")
        means, traffic = run_concurrently(
            landed.sparkSession,
            lambda: compute_anchored_means(
                paired_seconds(landed.filter(metric.isin(*CPU_MEM))), grid
            ),
            lambda: NetDiskReportInput.of(landed.filter(metric.isin(*NET_DISK)), grid),
        )
        return cls(label_averages(means, thresholds), traffic, thresholds)

    @property
    def slide(self) -> int:
        return self.traffic.grid.slide

    def alerting(self) -> DataFrame:
        """Return the alerting windows as ``report``, ``server_id``, ``win_start`` and ``alert``."""
        columns = ("server_id", "win_start", "alert")
        cpu_mem = self.cpu_mem.filter("alert != ''").selectExpr(
            "'cpu_mem' AS report", *columns
        )
        net_disk = self.traffic.alerting_windows(self.thresholds)
        return cpu_mem.union(net_disk.selectExpr("'net_disk' AS report", *columns))

    def window_values(self) -> DataFrame:
        """Return each non-null reported ``value`` by ``metric``, ``server_id`` and ``win_start``."""

        def unpivot_metrics(report: DataFrame, columns: dict[str, str]) -> DataFrame:
            values = [
                F.col(name).cast("double").alias(metric)
                for metric, name in columns.items()
            ]
            return report.unpivot(["server_id", "win_start"], values, "metric", "value")

        averages = unpivot_metrics(
            self.cpu_mem, {metric: f"avg_{metric}" for metric in CPU_MEM}
        )
        peaks = unpivot_metrics(
            self.traffic.sampled_windows(self.thresholds), PEAK_COLUMN
        )
        return averages.union(peaks).filter("value IS NOT NULL")


def load_history(spark: SparkSession, data_dir: str) -> AlertHistory:
    """Build the alert history from the landed tables in ``data_dir`` using default settings."""
    return AlertHistory.of(load_landed(spark, data_dir))
