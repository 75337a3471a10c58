"""Measure how lost and duplicated records affect the alert reports.

Both reports are computed directly from a day's sample file (expected) and again from that day's
landed rows (actual). The landed side reuses the file's window grid, because losing the first second
would otherwise shift every window.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.parsing import epoch_seconds
from rackpulse.metrics import CPU_MEM, NET_DISK, Thresholds
from rackpulse.operators.messages import wide_to_messages
from rackpulse.operators.windows import TimeSpan, WindowGrid
from rackpulse.plans.reports.cpu_mem import (
    label_averages,
    paired_seconds,
    compute_window_means,
)
from rackpulse.plans.reports.net_disk import PEAK_COLUMN, NetDiskReportInput
from rackpulse.sources.reports import REPORT_ORDER
from rackpulse.sources.samples import WIDE_SAMPLES_DATE, load_landed, load_wide_samples
from rackpulse.sources.scratch import materialize, create_scratch_folder
from rackpulse.sources.splits import ensure_parallelism
from rackpulse.sources.tables import Table

log = logging.getLogger(__name__)

_NO_ALERT = "none"
_FINDINGS_SCHEMA = """
    report string, server_id string, win_start bigint, finding string, expected_alert string,
    actual_alert string
"""


def compare_reports(
    wide_samples: DataFrame,
    landed: DataFrame,
    run_date: date,
    thresholds: Thresholds = Thresholds(),
    grid: WindowGrid = WindowGrid(),
) -> DataFrame:
    """Full outer join expected and actual report rows and add a ``finding``, null if they match.

    The finding is the first that applies of ``missed_alert``, ``false_alert``, ``other_alert``,
    ``missing_row``, ``extra_row`` and ``other_value``. ``expected_alert`` and ``actual_alert`` are
    ``none`` for a row with no alert and null for a missing row. Rows with a null ``server_id`` and
    landed rows from other days are excluded.
    """
    sent = wide_to_messages(wide_samples, run_date).selectExpr(
        "metric", "server_id", "timestamp AS time_text", "string(value) AS value_text"
    )
    time_text = F.col("time_text")
    received = landed.filter(
        time_text.startswith(str(run_date)) | epoch_seconds(time_text).isNull()
    )

    def filter_inputs(metrics: tuple[str, ...]) -> list[DataFrame]:
        return [df.filter(F.col("metric").isin(*metrics)) for df in (sent, received)]

    expected_pairs, actual_pairs = map(paired_seconds, filter_inputs(CPU_MEM))
    expected_pairs = materialize(expected_pairs, "paired-seconds")
    anchored_grid = grid.anchored_in(TimeSpan.of(expected_pairs))
    averages = (
        label_averages(compute_window_means(df, anchored_grid), thresholds)
        for df in (expected_pairs, actual_pairs)
    )

    expected_input, actual_input = (
        NetDiskReportInput.of(df, grid) for df in filter_inputs(NET_DISK)
    )
    peaks = (
        source.report(thresholds)
        for source in (expected_input, replace(actual_input, grid=expected_input.grid))
    )
    return _compare("cpu_mem", *averages, "avg_cpu", "avg_mem").union(
        _compare("net_disk", *peaks, *PEAK_COLUMN.values())
    )


def _compare(
    report: str, expected: DataFrame, actual: DataFrame, *value_columns: str
) -> DataFrame:
    def select_for_comparison(df: DataFrame, prefix: str) -> DataFrame:
        label = F.when(F.col("alert") != "", F.col("alert")).otherwise(_NO_ALERT)
        columns = label.alias(f"{prefix}_alert"), F.struct(*value_columns).alias(
            f"{prefix}_values"
        )
        return df.filter("server_id IS NOT NULL").select(*REPORT_ORDER, *columns)

    expected_alert = F.col("expected_alert")
    actual_alert = F.col("actual_alert")
    is_expected, is_raised = (
        F.coalesce(label != _NO_ALERT, F.lit(False))
        for label in (expected_alert, actual_alert)
    )
    finding = (
        F.when(is_expected & ~is_raised, "missed_alert")
        .when(is_raised & ~is_expected, "false_alert")
        .when(expected_alert != actual_alert, "other_alert")
        .when(actual_alert.isNull(), "missing_row")
        .when(expected_alert.isNull(), "extra_row")
        .when(F.expr("NOT expected_values <=> actual_values"), "other_value")
    )
    joined = select_for_comparison(expected, "expected").join(
        select_for_comparison(actual, "actual"), list(REPORT_ORDER), "full"
    )
    return joined.select(
        F.lit(report).alias("report"),
        *REPORT_ORDER,
        finding.alias("finding"),
        expected_alert,
        actual_alert,
    )


def run_accuracy_audit(
    wide_samples: DataFrame,
    landed: DataFrame,
    output_path: str,
    run_date: date,
    thresholds: Thresholds = Thresholds(),
    grid: WindowGrid = WindowGrid(),
) -> DataFrame:
    """Overwrite the findings table at ``output_path`` and log each report's exact match rate."""
    comparison = materialize(
        compare_reports(wide_samples, landed, run_date, thresholds, grid), "compared"
    )
    findings = Table(
        wide_samples.sparkSession, output_path, _FINDINGS_SCHEMA, ["report"]
    )
    findings.overwrite(comparison.filter("finding IS NOT NULL"))

    expected = comparison.filter("expected_alert IS NOT NULL").groupBy("report")
    count_rows = expected.agg(
        F.count("*"), F.count_if(F.col("finding").isNull())
    ).collect()
    counts = {
        report: (row_count, match_count)
        for report, row_count, match_count in count_rows
    }
    for report in ("cpu_mem", "net_disk"):
        row_count, match_count = counts.get(report, (0, 0))
        match_percent = 100 * match_count / row_count if row_count else 100
        log.info(
            "%s: %d rows expected, %.2f%% reproduced exactly",
            report,
            row_count,
            match_percent,
        )
    return findings.read()


@named_query
def report_accuracy_audit(
    spark: SparkSession, data_dir: str, run_date: date = WIDE_SAMPLES_DATE
) -> DataFrame:
    """Check both reports against the sample file for missed or false alerts and wrong values."""
    wide_samples = ensure_parallelism(load_wide_samples(spark, data_dir))
    landed = load_landed(spark, data_dir)
    return run_accuracy_audit(
        wide_samples,
        landed,
        f"{create_scratch_folder(spark, 'audit')}/findings",
        run_date,
    )
