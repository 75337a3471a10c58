"""End-to-end pipelines: publish a sample file, ingest its messages and write a report.

All intermediate data is stored in one work directory. Rerunning a flow with the same directory
skips completed work, so a restarted flow never publishes or ingests a row twice, and both flows
can share the same published messages.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rackpulse.catalog import named_query
from rackpulse.metrics import Thresholds
from rackpulse.operators.routing import CPU_MEM_CONSUMER, NET_DISK_CONSUMER, Consumer
from rackpulse.operators.windows import WindowGrid
from rackpulse.plans.reports.cpu_mem import run_cpu_mem_report
from rackpulse.plans.reports.net_disk import run_net_disk_report
from rackpulse.sources.files import HadoopPath
from rackpulse.sources.reports import WrittenReport
from rackpulse.sources.samples import WIDE_SAMPLES_DATE, table_path
from rackpulse.sources.scratch import create_scratch_folder
from rackpulse.streaming.consumer import StreamConfig
from rackpulse.streaming.ingest import run_ingest
from rackpulse.streaming.publish import run_publish


def run_cpu_mem_flow(
    spark: SparkSession,
    source: str,
    work_dir: str,
    output: str,
    run_date: date | None = None,
    thresholds: Thresholds = Thresholds(),
    grid: WindowGrid = WindowGrid(),
    single_file: bool = False,
) -> WrittenReport:
    """Publish and ingest a wide sample file, then write the CPU and memory report."""
    table_paths = _publish_and_land(spark, CPU_MEM_CONSUMER, source, work_dir, run_date)
    return run_cpu_mem_report(
        spark,
        table_paths["cpu"],
        table_paths["mem"],
        output,
        thresholds,
        grid,
        single_file,
    )


def run_net_disk_flow(
    spark: SparkSession,
    source: str,
    work_dir: str,
    output: str,
    run_date: date | None = None,
    thresholds: Thresholds = Thresholds(),
    grid: WindowGrid = WindowGrid(),
    single_file: bool = False,
    allow_empty: bool = False,
) -> WrittenReport:
    """Publish and ingest a wide sample file, then write the network and disk report."""
    table_paths = _publish_and_land(
        spark, NET_DISK_CONSUMER, source, work_dir, run_date
    )
    return run_net_disk_report(
        spark,
        table_paths["net"],
        table_paths["disk"],
        output,
        thresholds,
        grid,
        single_file,
        allow_empty,
    )


def _publish_and_land(
    spark: SparkSession,
    consumer: Consumer,
    source: str,
    work_dir: str,
    run_date: date | None,
) -> dict[str, str]:
    topics_path = f"{work_dir}/topic_messages"
    run_publish(
        spark, source, topics_path, _resolve_run_date(spark, source, work_dir, run_date)
    )
    subscription = StreamConfig(topics_path, f"{work_dir}/progress/{consumer.name}")
    return run_ingest(spark, consumer, subscription, work_dir)


def _resolve_run_date(
    spark: SparkSession, source: str, work_dir: str, given: date | None
) -> date:
    """Return ``given`` or the file's first run date, so reruns after midnight stay idempotent."""
    marker_dir = HadoopPath(
        spark, f"{work_dir}/progress/dates/{HadoopPath(spark, source).fingerprint()}"
    )
    if not marker_dir.names():
        (marker_dir / (given or date.today()).isoformat()).touch()
    return given or date.fromisoformat(marker_dir.names()[0])


@named_query
def cpu_mem_end_to_end(
    spark: SparkSession, data_dir: str, run_date: date = WIDE_SAMPLES_DATE
) -> DataFrame:
    """Publish and ingest the wide sample file and return its CPU and memory report."""
    source = table_path(spark, data_dir, "wide_samples")
    work_dir = create_scratch_folder(spark, "flow")
    return run_cpu_mem_flow(
        spark, source, work_dir, f"{work_dir}/report", run_date
    ).rows


@named_query
def net_disk_end_to_end(
    spark: SparkSession, data_dir: str, run_date: date = WIDE_SAMPLES_DATE
) -> DataFrame:
    """Publish and ingest the wide sample file and return its network and disk report."""
    source = table_path(spark, data_dir, "wide_samples")
    work_dir = create_scratch_folder(spark, "flow")
    output = f"{work_dir}/report"
    return run_net_disk_flow(
        spark, source, work_dir, output, run_date, allow_empty=True
    ).rows
