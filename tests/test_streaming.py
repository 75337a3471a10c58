"""Tests that streaming results are independent of arrival order, batching and restarts."""

from __future__ import annotations

import json
import math
import time
from collections import Counter
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from rackpulse.metrics import METRICS
from rackpulse.operators.routing import CPU_MEM_CONSUMER, NET_DISK_CONSUMER
from rackpulse.sources.samples import load_landed
from rackpulse.sources.schemas import MESSAGE_SCHEMA, WIDE_SAMPLES_SCHEMA
from rackpulse.sources.topics import BatchSize, FolderTopics
from rackpulse.streaming import (
    flows,
    ingest,
    live_tables,
    publish,
    status,
    window_alerts,
)
from rackpulse.streaming.consumer import StreamConfig, consume
from rackpulse.streaming.deviations import run_baseline_deviations
from rackpulse.streaming.long_table import run_long_table
from rackpulse.streaming.notices import open_notices, run_alert_notices
from rackpulse.streaming.throughput import run_topic_throughput
from tests import awkward_fleet
from tests.builders import (
    make_df,
    read_csv_parts,
    read_csv_rows,
    records,
    collect_sorted,
    write_csv,
    write_records,
)


def make_ingest_job(consumer):
    def run(spark, config, output_dir):
        ingest.run_ingest(spark, consumer, config, output_dir)
        return ingest.read_landed_messages(spark, consumer, output_dir)

    return run


JOBS = {
    "ingest_cpu_mem_stream": make_ingest_job(CPU_MEM_CONSUMER),
    "ingest_net_disk_stream": make_ingest_job(NET_DISK_CONSUMER),
    "alert_notification_stream": run_alert_notices,
    "cpu_mem_alert_stream": window_alerts.run_cpu_mem_alerts,
    "net_disk_alert_stream": window_alerts.run_net_disk_alerts,
    "sliding_max_stream": window_alerts.run_window_feed,
    "latest_reading_stream": status.run_latest_readings,
    "server_session_stream": status.run_server_sessions,
    "metric_store_stream": run_long_table,
    "topic_throughput_stream": run_topic_throughput,
    "baseline_deviation_stream": run_baseline_deviations,
}


def remove_last_commit(checkpoint_dir):
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for path in (checkpoint_dir / "commits").iterdir():
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


class StreamHarness:
    """Test harness that writes records to a topic directory and runs a job after each delivery."""

    def __init__(self, spark, folder, job, *job_args, batch=BatchSize(files=1)):
        self.folder = folder
        self.files = 0
        config = StreamConfig(f"{folder}/topics", f"{folder}/progress", batch)
        self.run = lambda: job(spark, config, f"{folder}/output", *job_args)

    def deliver(self, *record_batches):
        for rows in record_batches:
            self.files += 1
            write_records(self.folder / "topics" / f"{self.files}.parquet", rows)
        return self.run()


def test_ingest_limits_rows_per_file_and_quarantines_invalid_records(spark, tmp_path):
    valid_records = records([("net", "a", ts_sec, 1.5) for ts_sec in range(25)])
    invalid_records = [
        ("topic-disk", 1, n, valid_records[0][3], text)
        for n, text in enumerate(["{}", "{cut"])
    ]
    harness = StreamHarness(
        spark, tmp_path, make_ingest_job(NET_DISK_CONSUMER), batch=BatchSize(rows=4)
    )
    assert harness.deliver(valid_records + invalid_records).count() == 25

    parts = read_csv_parts(next(tmp_path.glob("output/net_samples/batch=*")))
    assert all(part[0] == MESSAGE_SCHEMA.names and len(part[1:]) <= 4 for part in parts)
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/output/quarantine/net_disk"
    ).select("reason", "payload")
    assert collect_sorted(quarantined_df) == [
        ("no_metric", "{}"),
        ("undecodable", "{cut"),
    ]


def test_new_checkpoint_does_not_overwrite_landed_data(spark, tmp_path):
    for name in ("one", "two"):
        source_path = tmp_path / f"{name}.parquet"
        write_records(source_path, records([("cpu", name, 0, 1)]))
        config = StreamConfig(str(source_path), f"{tmp_path}/progress-{name}")
        ingest.run_ingest(spark, CPU_MEM_CONSUMER, config, f"{tmp_path}/output")
    assert load_landed(spark, f"{tmp_path}/output", ["cpu", "mem"]).count() == 2


def test_throughput_job_rejects_new_checkpoint_for_existing_output(spark, tmp_path):
    StreamHarness(spark, tmp_path, run_topic_throughput).deliver(
        records([("cpu", "a", 0, 1)])
    )
    new_checkpoint_config = StreamConfig(
        f"{tmp_path}/topics", f"{tmp_path}/other-progress"
    )
    with pytest.raises(ValueError, match="no progress"):
        run_topic_throughput(spark, new_checkpoint_config, f"{tmp_path}/output")


def test_notices_track_streaks_across_hours_and_are_retracted_by_late_data(
    spark, tmp_path
):
    def deliver(*points, server="a"):
        notices_df = harness.deliver(
            records([("cpu", server, *point) for point in points])
        )
        return collect_sorted(notices_df.select("ts_sec", "notice"))

    harness = StreamHarness(spark, tmp_path, run_alert_notices)
    assert deliver((0, 90), (4000, 90)) == []
    assert deliver((8000, 1), server="b") == []
    normal_points = [(20_010, 1), (20_020, 1), (20_030, 1)]
    assert deliver((20_000, 90), *normal_points) == [
        (20_000, "fired"),
        (20_030, "resolved"),
    ]
    late_breach_then_normal = [(20_025, 90), (30_000, 1), (30_010, 1)]
    assert deliver(*late_breach_then_normal) == [
        (20_000, "fired"),
        (30_010, "resolved"),
    ]
    withdrawn_df = open_notices(spark, f"{tmp_path}/output").read().filter("withdrawn")
    assert collect_sorted(withdrawn_df.select("ts_sec")) == [(20_030,)]


def test_late_message_merges_sessions_across_midnight(spark, tmp_path):
    def deliver(*timestamps):
        return collect_sorted(
            harness.deliver(records([("mem", "a", ts_sec, 1) for ts_sec in timestamps]))
        )

    harness = StreamHarness(spark, tmp_path, status.run_server_sessions)
    assert deliver(-30, 30) == [("a", -30, -30, 1), ("a", 30, 30, 1)]
    assert deliver(0, 61) == [("a", -30, 30, 3), ("a", 61, 61, 1)]


def test_late_messages_within_long_session_only_increment_count(spark, tmp_path):
    def deliver(timestamps):
        return collect_sorted(
            harness.deliver(records([("mem", "a", ts_sec, 1) for ts_sec in timestamps]))
        )

    harness = StreamHarness(spark, tmp_path, status.run_server_sessions)
    assert deliver(range(0, 60_001, 30)) == [("a", 0, 60_000, 2001)]
    assert deliver([30_001, 31_001, 32_001, 50_001, 60_030]) == [("a", 0, 60_030, 2006)]


def test_graceful_shutdown_commits_in_flight_batch(spark, tmp_path):
    write_records(tmp_path / "topics" / "only.parquet", records([("cpu", "a", 0, 1)]))
    config = StreamConfig(
        f"{tmp_path}/topics", f"{tmp_path}/progress", interval="1 second"
    )
    batch_row_counts = []

    def request_stop_during_batch(batch, batch_name):
        config.stop.set()
        time.sleep(2)
        batch_row_counts.append(batch.count())

    consume(spark, config, request_stop_during_batch)
    assert batch_row_counts == [1]
    assert (tmp_path / "progress" / "commits" / "0").exists()


def test_future_timestamp_does_not_suppress_window_alerts(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, window_alerts.run_window_feed)
    harness.deliver(records([("net", "skewed", 90_000, 1), ("net", "a", 1000, 1)]))
    harness.deliver(records([("net", "a", 1001, 9000)]))
    alerts_df = harness.deliver(records([("net", "a", 1002, 2)])).filter(
        "alert IS NOT NULL"
    )
    assert collect_sorted(alerts_df.select("win_start", "max_net_in")) == [
        (s, 9000) for s in (980, 990, 1000)
    ]
    assert spark.read.parquet(f"{tmp_path}/output/feed").count() == 9


@pytest.mark.parametrize(
    "name",
    ["net_disk_alert_stream", "cpu_mem_alert_stream", "alert_notification_stream"],
)
def test_single_message_in_populated_hour_has_bounded_write_amplification(
    spark, tmp_path, name
):
    harness = StreamHarness(spark, tmp_path, JOBS[name])
    harness.deliver(
        records(
            [(m, s, t, 1) for m in METRICS for s in "abc" for t in range(0, 3600, 10)]
        )
    )
    files_before = set(tmp_path.glob("output/**/*.parquet"))
    harness.deliver(records([("net" if "net" in name else "cpu", "a", 1800, 50)]))
    new_files = set(tmp_path.glob("output/**/*.parquet")) - files_before
    assert 3 <= sum(pq.read_metadata(path).num_rows for path in new_files) <= 4


def test_throughput_update_writes_only_the_affected_minute(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, run_topic_throughput)
    harness.deliver(
        records([("cpu", "a", ts_sec, 1) for ts_sec in range(0, 86_400, 60)])
    )
    files_before = set(tmp_path.glob("output/**/*.parquet"))
    throughput_df = harness.deliver(records([("cpu", "a", 1800, 50)]))
    new_files = set(tmp_path.glob("output/**/*.parquet")) - files_before
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 1
    assert Counter(row.deliveries for row in throughput_df.collect()) == {1: 1439, 2: 1}


def test_live_table_applies_batches_once_across_compactions_and_retries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(live_tables, "BATCHES_PER_FOLD", 2)
    schema = "name string, n bigint, hour_start bigint"
    for batch in "abbccde":
        table = live_tables.LiveTable(spark, str(tmp_path), schema, ["name"])
        total_row = table.begin(batch).filter("name = 'total'").first()
        rows = [("total", 1 + (total_row.n if total_row else 0), 0), (batch, 1, 3600)]
        table.write(make_df(spark, rows, schema), batch)
    assert collect_sorted(table.read()) == [
        *((batch, 1, 3600) for batch in "abcde"),
        ("total", 5, 0),
    ]
    assert spark.read.parquet(f"{tmp_path}/folded").count() == 5


def test_published_messages_match_unpivoted_wide_rows(spark, awkward_dir):
    expected = Counter()
    for ts, server, *values in awkward_fleet.build_tables()["wide_samples"]:
        for metric, value in zip(METRICS, values):
            timestamp = None if ts is None else f"2025-03-09 {ts.strip()}"
            finite_value = value if value is not None and math.isfinite(value) else None
            expected[f"topic-{metric}", timestamp, server, metric, finite_value] += 1

    rows = publish.publish_metric_messages(spark, awkward_dir).collect()
    assert Counter(row[:5] for row in rows) == expected
    assert all(
        json.loads(row.payload) == dict(zip(MESSAGE_SCHEMA.names, row[1:5]))
        for row in rows
    )


@pytest.fixture
def wide_file(tmp_path):
    rows = [(" 10:00:00", "a", 90, 10, 5000, "n/a"), ("10:00:05\t", "a", 80, 20, 1, 2)]
    return write_csv(tmp_path / "wide.csv", WIDE_SAMPLES_SCHEMA.names, rows)


def test_file_is_published_once_per_date_with_gzip_compression(
    spark, wide_file, tmp_path
):
    topics_dir = tmp_path / "topics"
    dates = [None, date.today(), date(2020, 1, 1)]
    assert [
        publish.run_publish(spark, wide_file, str(topics_dir), day) for day in dates
    ] == [2, 0, 2]
    published_df = FolderTopics(spark, str(topics_dir)).read()
    assert (
        published_df.select("topic", "partition_id", "msg_offset").distinct().count()
        == 16
    )
    for path in topics_dir.rglob("*.parquet"):
        assert pq.read_metadata(path).row_group(0).column(0).compression == "GZIP"


def test_interrupted_flow_resumes_and_both_flows_share_published_messages(
    spark, wide_file, tmp_path
):
    work_dir = tmp_path / "work"
    flow_args = (
        spark,
        wide_file,
        str(work_dir),
        f"{tmp_path}/report",
        date(2020, 1, 1),
    )
    flows.run_cpu_mem_flow(*flow_args)
    remove_last_commit(work_dir / "progress" / "cpu_mem")
    flows.run_cpu_mem_flow(*flow_args)
    assert read_csv_rows(tmp_path / "report") == [
        ["a", "10:00:00", "10:00:30", "85.0", "15.0", "CPU spike suspected"]
    ]
    flows.run_net_disk_flow(*flow_args)
    assert read_csv_rows(tmp_path / "report") == [
        ["a", "10:00:00", "10:00:30", "5000.0", "2.0", "Possible DDoS"]
    ]
    assert load_landed(spark, str(work_dir)).count() == 8


def test_flow_limits_rows_per_published_and_landed_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rackpulse.sources.topics.RECORDS_PER_FILE", 4, raising=False)
    monkeypatch.setattr(ingest, "ROWS_PER_FILE", 3, raising=False)
    rows = [
        (f"10:00:{second:02}", "a", 1, 2, second, 40 - second) for second in range(40)
    ]
    source_path = write_csv(tmp_path / "wide.csv", WIDE_SAMPLES_SCHEMA.names, rows)
    work_dir = tmp_path / "work"
    flows.run_net_disk_flow(
        spark, source_path, str(work_dir), f"{tmp_path}/report", date(2020, 1, 1)
    )

    published_counts = [
        pq.read_metadata(path).num_rows
        for path in work_dir.glob("topic_messages/**/*.parquet")
    ]
    landed_counts = [
        len(part) - 1
        for batch in work_dir.glob("*_samples/*")
        for part in read_csv_parts(batch)
    ]
    assert (max(published_counts), sum(published_counts)) == (4, 160)
    assert (max(landed_counts), sum(landed_counts)) == (3, 80)
    assert [row[3:5] for row in read_csv_rows(tmp_path / "report")] == [
        ["29.0", "40.0"],
        ["39.0", "30.0"],
        ["39.0", "20.0"],
        ["39.0", "10.0"],
    ]


def test_overwritten_file_is_republished(spark, wide_file, tmp_path):
    assert publish.run_publish(spark, wide_file, f"{tmp_path}/topics") == 2
    write_csv(
        tmp_path / "wide.csv",
        WIDE_SAMPLES_SCHEMA.names,
        [("11:00:00", "b", 1, 2, 3, 4)],
    )
    assert publish.run_publish(spark, wide_file, f"{tmp_path}/topics") == 1
    assert FolderTopics(spark, f"{tmp_path}/topics").read().count() == 12


def test_flow_resumed_after_midnight_does_not_duplicate_rows(
    spark, wide_file, tmp_path, monkeypatch
):
    class NextDayDate(date):
        @classmethod
        def today(cls):
            return date.today() + timedelta(days=1)

    flow_args = (spark, wide_file, f"{tmp_path}/work", f"{tmp_path}/report")
    flows.run_cpu_mem_flow(*flow_args)
    for module in (flows, publish):
        monkeypatch.setattr(module, "date", NextDayDate)
    flows.run_cpu_mem_flow(*flow_args)
    assert load_landed(spark, f"{tmp_path}/work", ["cpu"]).count() == 2
