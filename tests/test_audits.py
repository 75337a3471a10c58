"""Tests for quarantine replay, report audits and drift detection. All corrupt data is synthetic."""

from __future__ import annotations

import json
import logging
from datetime import date

import pytest

from rackpulse.operators.messages import validate_records, wide_to_messages
from rackpulse.plans.quality.accuracy import compare_reports, run_accuracy_audit
from rackpulse.plans.quality.replay import run_quarantine_replay
from rackpulse.plans.quality.topics import open_quarantine, run_message_quarantine
from rackpulse.plans.series.drift import measure_drift
from rackpulse.sources.samples import load_landed, load_wide_samples
from rackpulse.sources.topics import FolderTopics, load_records
from tests.builders import (
    make_df,
    epoch_to_datetime,
    make_landed_row,
    make_landed_tables,
    collect_sorted,
    write_tables,
)

RUN_DATE = date(1970, 1, 1)


def payload(**overrides):
    fields = dict(
        timestamp="1970-01-01 00:00:05", server_id="a", metric="cpu", value=1.5
    )
    return json.dumps(fields | overrides)


def test_replay_publishes_repaired_records_exactly_once_across_restarts(
    spark, tmp_path, monkeypatch
):
    unrepairable = [
        f"[{payload()}, {payload()}]",
        payload(metric="CPU", value=None),
        None,
    ]
    first_batch = [
        *unrepairable,
        f" [{payload(metric=' Net ', timestamp='1970-01-01T00:00:07Z')}]",
    ]

    def quarantine_and_replay(payloads):
        rows = [
            ("topic-mem", 0, offset, epoch_to_datetime(0), text)
            for offset, text in enumerate(payloads)
        ]
        records = load_records(
            spark, write_tables(tmp_path / "data", topic_messages=rows * 2)
        )
        run_message_quarantine(records, f"{tmp_path}/faulty")
        paths = (f"{tmp_path}/{name}" for name in ("faulty", "topics", "out"))
        return run_quarantine_replay(spark, *paths)

    def publish_then_interrupt(topics, messages, name, publish=FolderTopics.publish):
        publish(topics, messages, name)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FolderTopics, "publish", publish_then_interrupt)
        quarantine_and_replay(first_batch)
    for _ in range(2):
        assert (
            quarantine_and_replay(
                [*first_batch, payload(metric=None), payload()]
            ).count()
            == 5
        )

    published_df = validate_records(FolderTopics(spark, f"{tmp_path}/topics").read())
    assert collect_sorted(
        published_df.select("topic", "metric", "ts_sec", "value", "reason")
    ) == [
        ("topic-mem", "mem", 5, 1.5, None),
        ("topic-net", "net", 7, 1.5, None),
    ]
    quarantined_df = open_quarantine(spark, f"{tmp_path}/out/quarantine").read()
    expected = zip(range(3), ["undecodable", "bad_value", "undecodable"], unrepairable)
    assert collect_sorted(
        quarantined_df.select("msg_offset", "reason", "payload")
    ) == list(expected)


def test_audit_has_no_findings_when_every_row_lands_exactly_once(
    spark, awkward_dir, tmp_path
):
    wide_df = load_wide_samples(spark, awkward_dir)
    tables = {}
    for timestamp, server, metric, value in wide_to_messages(
        wide_df, RUN_DATE
    ).collect():
        tables.setdefault(f"{metric}_samples", []).append(
            make_landed_row(metric, timestamp, server, value)
        )
    comparison_df = compare_reports(
        wide_df, load_landed(spark, write_tables(tmp_path, **tables)), RUN_DATE
    )
    findings_df = comparison_df.select("report", "finding").distinct()
    assert collect_sorted(findings_df) == [("cpu_mem", None), ("net_disk", None)]


def test_audit_classifies_each_finding_type(spark, tmp_path, caplog):
    source_values = dict(
        exact=1, missed_alert=9000, false_alert=1, other_alert=9000, other_value=1
    )
    landed_values = dict(
        source_values, missed_alert=1, false_alert=9000, other_value=2, extra_row=1
    )
    wide_rows = [
        ("00:00:05", name, 1, 1, net, None)
        for name, net in dict(source_values, missing_row=1).items()
    ]
    readings = [("net", name, 5, net) for name, net in landed_values.items()]
    readings += [("disk", "other_alert", 5, 9000), ("net", "next day", 86_400, 9000)]
    data_dir = write_tables(
        tmp_path / "data", wide_samples=wide_rows, **make_landed_tables(readings)
    )
    tables = load_wide_samples(spark, data_dir), load_landed(spark, data_dir)
    with caplog.at_level(logging.INFO, "rackpulse"):
        findings = run_accuracy_audit(*tables, f"{tmp_path}/out", RUN_DATE).collect()
    assert len(findings) == 6 and all(row.finding == row.server_id for row in findings)
    assert "net_disk: 6 rows expected, 16.67% reproduced exactly" in caplog.text


def test_drift_is_flagged_only_above_threshold_for_series_spanning_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    baseline = dict.fromkeys(["at", "beyond", "few", "gone", "same"], range(20))
    current = dict(
        at=range(5, 25), beyond=range(6, 26), few=[99], new=[1, 2], same=range(20)
    )

    def make_readings(series):
        return make_df(
            session, [("cpu", name, n, n) for name in series for n in series[name]]
        )

    assert collect_sorted(
        measure_drift(make_readings(baseline), make_readings(current)).drop("metric")
    ) == [
        ("at", 20, 20, 9.5, 14.5, 0.25, "stable"),
        ("beyond", 20, 20, 9.5, 15.5, 0.3, "drifted"),
        ("few", 20, 1, 9.5, 99.0, 1.0, "too_few"),
        ("gone", 20, 0, 9.5, None, None, "gone"),
        ("new", 0, 2, None, 1.5, None, "new"),
        ("same", 20, 20, 9.5, 9.5, 0.0, "stable"),
    ]
