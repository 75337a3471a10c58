"""Command-line interface with one subcommand per job. Accepts any path that Spark can read."""

from __future__ import annotations

import inspect
import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from rackpulse.catalog import Query, get_named_queries
from rackpulse.commands import Program, option, path
from rackpulse.metrics import METRICS, NET_DISK, Thresholds
from rackpulse.operators.readings import load_readings
from rackpulse.operators.routing import CONSUMERS, NET_DISK_CONSUMER
from rackpulse.operators.windows import WindowGrid
from rackpulse.plans.models.early_warning import run_early_warning
from rackpulse.plans.models.forecast import run_cpu_forecast
from rackpulse.plans.quality.accuracy import run_accuracy_audit
from rackpulse.plans.quality.replay import run_quarantine_replay
from rackpulse.plans.quality.topics import run_message_quarantine
from rackpulse.plans.reports.cpu_mem import run_cpu_mem_report
from rackpulse.plans.reports.daily import run_daily_reports
from rackpulse.plans.reports.net_disk import run_net_disk_report
from rackpulse.plans.reports.refresh import StoredReport
from rackpulse.plans.store.backfill import run_backfill
from rackpulse.plans.store.build import run_store_build
from rackpulse.plans.store.layout import open_store
from rackpulse.plans.store.retention import apply_retention
from rackpulse.plans.store.rollups import run_rollups
from rackpulse.plans.store.sample_files import run_sample_file_load
from rackpulse.plans.store.upsert import upsert_messages
from rackpulse.sources.reports import WrittenReport
from rackpulse.sources.samples import landed_paths, load_landed, load_wide_samples
from rackpulse.sources.topics import BatchSize, read_records
from rackpulse.streaming import window_alerts
from rackpulse.streaming.consumer import StreamConfig
from rackpulse.streaming.deviations import run_baseline_deviations
from rackpulse.streaming.flows import run_cpu_mem_flow, run_net_disk_flow
from rackpulse.streaming.ingest import run_ingest
from rackpulse.streaming.long_table import run_long_table
from rackpulse.streaming.notices import run_alert_notices
from rackpulse.streaming.publish import run_publish
from rackpulse.streaming.status import run_latest_readings, run_server_sessions
from rackpulse.streaming.throughput import run_topic_throughput

PROGRAM = Program("rackpulse", "Server telemetry jobs on Spark.")
PROGRAM.subcommands.add_parser("list-queries", help="List the named queries.")
command = PROGRAM.command


def command_names() -> list[str]:
    return list(PROGRAM.jobs)


def threshold_options(parser: ArgumentParser) -> None:
    for metric in METRICS:
        default = getattr(Thresholds(), metric)
        description = f"alert above this {metric} level (default {default})"
        parser.add_argument(
            f"--{metric}-threshold", type=float, default=default, help=description
        )


def window_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--size", type=int, default=WindowGrid.size, help="window length, seconds"
    )
    parser.add_argument(
        "--slide", type=int, default=WindowGrid.slide, help="window step, seconds"
    )
    threshold_options(parser)


def stream_options(parser: ArgumentParser) -> None:
    for add_option in (
        TOPICS,
        path("--checkpoint", "folder in which progress is kept"),
        OUTPUT,
    ):
        add_option(parser)
    parser.add_argument(
        "--interval", help="keep running at this pace, such as '10 seconds'"
    )
    parser.add_argument(
        "--batch-rows",
        type=int,
        default=BatchSize.rows,
        help="rows per Kafka batch and per file",
    )
    parser.add_argument(
        "--batch-files",
        type=int,
        default=BatchSize.files,
        help="files per batch from a folder",
    )


DATA = path("--data", "data folder with tables such as cpu_samples and topic_messages")
OUTPUT = path("--output", "folder to write to")
TOPICS = path(
    "--topics", "kafka://host:port, or a folder that stands in for the broker"
)
WIDE_INPUT = path(
    "--input", "wide sample file: headered CSV, or Parquet if it ends in .parquet"
)
ARCHIVE = path(
    "--archive", "folder of <yyyy-MM-dd>/*.csv, or a Parquet table of their lines"
)
STORE = path("--store", "the metric store")
QUARANTINE = path("--quarantine", "table for rejected rows")
WORK_DIR = path(
    "--work-dir", "folder for topics, progress and landed tables; reuse it to resume"
)
RUN_DATE = option(
    "--run-date", "date of the samples (default today)", type=date.fromisoformat
)
SINGLE_FILE = option(
    "--single-file", "write the report as one file", action="store_true"
)
DEDUPE = option("--dedupe", "count every second once", action="store_true")
DAYS = option(
    "--days", "report just these dates, afresh", nargs="+", type=date.fromisoformat
)
QUERY_PARAMS = option(
    "--set", "parameters of the query", nargs="+", default=[], metavar="NAME=VALUE"
)
CPU, MEM, NET, DISK = (
    path(f"--{metric}", f"landed {metric} table") for metric in METRICS
)


def _thresholds_from_args(args: Namespace) -> Thresholds:
    return Thresholds(
        **{metric: getattr(args, f"{metric}_threshold") for metric in METRICS}
    )


def _window_config_from_args(args: Namespace) -> tuple[Thresholds, WindowGrid]:
    return _thresholds_from_args(args), WindowGrid(args.size, args.slide)


def _stream_config_from_args(args: Namespace) -> tuple[StreamConfig, str]:
    batch_size = BatchSize(args.batch_rows, args.batch_files)
    stream_config = StreamConfig(
        args.topics, args.checkpoint, batch_size, args.interval
    )
    if args.interval:
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stream_config.stop.set())
    return stream_config, args.output


def _parse_query_params(
    query_fn: Query, assignments: Sequence[str]
) -> dict[str, object]:
    _, _, *optional_params = inspect.signature(query_fn).parameters.values()
    params = {parameter.name: parameter.default for parameter in optional_params}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in params:
            raise ValueError(
                f"{name} is not among this query's parameters: {list(params)}"
            )
        parse = (
            date.fromisoformat if isinstance(params[name], date) else type(params[name])
        )
        params[name] = parse(raw_value)
    return params


def _show_report(report: WrittenReport) -> None:
    preview_rows = report.preview()
    report.rows.sparkSession.createDataFrame(preview_rows, report.file_schema).show(
        truncate=False
    )


@command(WIDE_INPUT, TOPICS, RUN_DATE)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a wide sample file to the four metric topics."""
    run_publish(spark, args.input, args.topics, args.run_date)


@command(
    option("consumer", "which one", choices=[c.name for c in CONSUMERS]), stream_options
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest two topics into one CSV table per metric."""
    consumer = next(
        consumer for consumer in CONSUMERS if consumer.name == args.consumer
    )
    run_ingest(spark, consumer, *_stream_config_from_args(args))


@command(CPU, MEM, OUTPUT, window_options, SINGLE_FILE, DEDUPE)
def cpu_mem_report(spark: SparkSession, args: Namespace) -> None:
    """Write a report of sliding-window CPU and memory averages and alerts."""
    settings = (*_window_config_from_args(args), args.single_file, args.dedupe)
    run_cpu_mem_report(spark, args.cpu, args.mem, args.output, *settings)


@command(NET, DISK, OUTPUT, window_options, SINGLE_FILE)
def net_disk_report(spark: SparkSession, args: Namespace) -> None:
    """Write a report of sliding-window network and disk peaks, and show a preview."""
    settings = (*_window_config_from_args(args), args.single_file)
    _show_report(
        run_net_disk_report(spark, args.net, args.disk, args.output, *settings)
    )


@command(WIDE_INPUT, WORK_DIR, OUTPUT, RUN_DATE, window_options, SINGLE_FILE)
def cpu_mem_flow(spark: SparkSession, args: Namespace) -> None:
    """Run the CPU and memory pipeline end to end: publish, ingest and report."""
    settings = (args.run_date, *_window_config_from_args(args), args.single_file)
    run_cpu_mem_flow(spark, args.input, args.work_dir, args.output, *settings)


@command(WIDE_INPUT, WORK_DIR, OUTPUT, RUN_DATE, window_options, SINGLE_FILE)
def net_disk_flow(spark: SparkSession, args: Namespace) -> None:
    """Run the network and disk pipeline end to end: publish, ingest and report."""
    settings = (args.run_date, *_window_config_from_args(args), args.single_file)
    _show_report(
        run_net_disk_flow(spark, args.input, args.work_dir, args.output, *settings)
    )


@command(CPU, MEM, OUTPUT, window_options, DAYS)
def daily_reports(spark: SparkSession, args: Namespace) -> None:
    """Write a CPU and memory report for each day whose report is missing or stale."""
    run_daily_reports(
        spark,
        args.cpu,
        args.mem,
        args.output,
        args.days,
        *_window_config_from_args(args),
    )


@command(DATA, TOPICS, OUTPUT, window_options)
def refresh_report(spark: SparkSession, args: Namespace) -> None:
    """Refresh a stored network and disk report with records from the topics."""
    incoming_rows = NET_DISK_CONSUMER.landed_rows(read_records(spark, args.topics))
    report = StoredReport(spark, args.output, *_window_config_from_args(args))
    changes = report.refresh(load_landed(spark, args.data, NET_DISK), incoming_rows)
    changes.groupBy("action").count().show()


@command(DATA, STORE, QUARANTINE)
def store_build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the metric store from the landed tables."""
    run_store_build(spark, landed_paths(spark, args.data), args.store, args.quarantine)


@command(TOPICS, STORE)
def store_upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert topic records into the metric store."""
    upsert_messages(open_store(spark, args.store), read_records(spark, args.topics))


@command(ARCHIVE, STORE, QUARANTINE)
def store_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the metric store from archived sample files."""
    run_backfill(spark, args.archive, args.store, args.quarantine)


@command(
    STORE, option("--keep-seconds", "how long readings stay", type=int, required=True)
)
def store_retention(spark: SparkSession, args: Namespace) -> None:
    """Replace stored readings older than the retention period with per-minute rollups."""
    apply_retention(open_store(spark, args.store), args.keep_seconds)


@command(DATA, OUTPUT)
def rollups(spark: SparkSession, args: Namespace) -> None:
    """Write minute, hour and day rollups for dashboards."""
    run_rollups(load_readings(spark, args.data), args.output)


@command(ARCHIVE, OUTPUT)
def load_sample_files(spark: SparkSession, args: Namespace) -> None:
    """Parse archived sample files into a typed table and quarantine invalid rows."""
    run_sample_file_load(spark, args.archive, args.output)


@command(TOPICS, OUTPUT)
def quarantine_messages(spark: SparkSession, args: Namespace) -> None:
    """Quarantine invalid topic records with their rejection reasons."""
    run_message_quarantine(read_records(spark, args.topics), args.output)


@command(path("--quarantine", "table that quarantine-messages wrote"), TOPICS, OUTPUT)
def replay_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Repair and republish quarantined records; reuse the output directory to resume."""
    outcomes = run_quarantine_replay(spark, args.quarantine, args.topics, args.output)
    outcomes.groupBy("reason", "remaining_reason").count().show()


@command(DATA, OUTPUT, RUN_DATE, window_options)
def audit_reports(spark: SparkSession, args: Namespace) -> None:
    """Write discrepancies between reports built from landed tables and the day's sample file."""
    tables = load_wide_samples(spark, args.data), load_landed(spark, args.data)
    run_accuracy_audit(
        *tables,
        args.output,
        args.run_date or date.today(),
        *_window_config_from_args(args),
    )


@command(stream_options, window_options)
def live_cpu_mem(spark: SparkSession, args: Namespace) -> None:
    """Maintain sliding-window CPU and memory averages and alerts from the stream."""
    window_alerts.run_cpu_mem_alerts(
        spark, *_stream_config_from_args(args), *_window_config_from_args(args)
    )


@command(stream_options, window_options)
def live_net_disk(spark: SparkSession, args: Namespace) -> None:
    """Maintain sliding-window network and disk peaks and alerts from the stream."""
    window_alerts.run_net_disk_alerts(
        spark, *_stream_config_from_args(args), *_window_config_from_args(args)
    )


@command(stream_options, window_options)
def live_window_feed(spark: SparkSession, args: Namespace) -> None:
    """Append each network and disk window to a change feed whenever its peaks increase."""
    window_alerts.run_window_feed(
        spark, *_stream_config_from_args(args), *_window_config_from_args(args)
    )


@command(stream_options, threshold_options)
def live_notices(spark: SparkSession, args: Namespace) -> None:
    """Write a notification when a threshold breach persists and when it clears."""
    run_alert_notices(
        spark, *_stream_config_from_args(args), _thresholds_from_args(args)
    )


@command(stream_options, threshold_options)
def live_status(spark: SparkSession, args: Namespace) -> None:
    """Track the latest value per server and metric."""
    run_latest_readings(
        spark, *_stream_config_from_args(args), _thresholds_from_args(args)
    )


@command(stream_options)
def live_sessions(spark: SparkSession, args: Namespace) -> None:
    """Sessionize each server's reporting activity from the stream."""
    run_server_sessions(spark, *_stream_config_from_args(args))


@command(stream_options)
def live_values(spark: SparkSession, args: Namespace) -> None:
    """Ingest all topics into one typed, deduplicated table."""
    run_long_table(spark, *_stream_config_from_args(args))


@command(stream_options)
def live_throughput(spark: SparkSession, args: Namespace) -> None:
    """Track per-minute throughput for each topic partition."""
    run_topic_throughput(spark, *_stream_config_from_args(args))


@command(stream_options, WIDE_INPUT)
def live_deviations(spark: SparkSession, args: Namespace) -> None:
    """Append messages that deviate from baselines computed from a wide sample file."""
    run_baseline_deviations(spark, *_stream_config_from_args(args), args.input)


@command(DATA, OUTPUT)
def train_forecast(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the two-minute CPU forecast model."""
    run_cpu_forecast(load_readings(spark, args.data, ["cpu"]), args.output)


@command(DATA, OUTPUT, threshold_options)
def train_early_warning(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the early-warning model for CPU threshold breaches."""
    run_early_warning(
        load_readings(spark, args.data, ["cpu"]),
        args.output,
        _thresholds_from_args(args).cpu,
    )


@command(
    option("name", "see list-queries"),
    DATA,
    QUERY_PARAMS,
    option("--output", "new Parquet folder"),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory and show a preview or write the full result."""
    queries = get_named_queries()
    if args.name not in queries:
        raise ValueError(f"there is no query {args.name}; see list-queries")
    result = queries[args.name](
        spark, args.data, **_parse_query_params(queries[args.name], args.set)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a path or setting is invalid."""
    args = PROGRAM.parser.parse_args(argv)
    if args.command == "list-queries":
        for name, query_fn in get_named_queries().items():
            print(f"{name}: {query_fn.__doc__}")
        return 0
    return PROGRAM.run(args)
