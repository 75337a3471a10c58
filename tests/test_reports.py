"""Test the report jobs end to end, from CSV tables to CSV reports."""

from __future__ import annotations

import logging
import shutil
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from rackpulse.metrics import NET_DISK, Thresholds
from rackpulse.operators.windows import WindowGrid
from rackpulse.plans.reports.cpu_mem import build_cpu_mem_report, run_cpu_mem_report
from rackpulse.plans.reports.daily import run_daily_reports
from rackpulse.plans.reports.net_disk import (
    EmptyInputError,
    NetDiskReportInput,
    run_net_disk_report,
)
from rackpulse.plans.reports.refresh import StoredReport
from rackpulse.sources.samples import landed_paths, load_landed
from rackpulse.sources.schemas import LANDED_SCHEMAS
from rackpulse.sources.tables import Table
from tests.builders import (
    make_landed_tables,
    read_csv_parts,
    read_csv_rows,
    collect_sorted,
    write_csv,
    write_tables,
)

TEN_O_CLOCK = 1_704_103_200
EXAMPLE_READINGS = {
    "cpu": "3 A 90, 8 A 80, 13 A 81.48, 33 A 70, 3 B 50, 13 B 85, 23 C 81.48",
    "mem": "3 A 70, 8 A 72.92, 13 A 80, 38 A 75, 3 B 74, 13 B 60, 23 C 72.92",
    "net": "3 A 100, 3 A 100, 13 A 5000.025, 27 B 4776.43",
    "disk": "3 A 4900, 28 A 10, 12 C 6000",
}


def write_csv_tables(data_dir, readings):
    tables = make_landed_tables(readings)
    paths = {}
    for metric, schema in LANDED_SCHEMAS.items():
        rows = tables.get(f"{metric}_samples", ())
        paths[metric] = write_csv(data_dir / f"{metric}.csv", schema.names, rows)
    return paths


def landed(spark, data_dir, readings):
    return load_landed(
        spark, write_tables(data_dir, **make_landed_tables(readings)), NET_DISK
    )


@pytest.fixture
def example(tmp_path):
    readings = [
        (metric, server, TEN_O_CLOCK + int(second), value)
        for metric, samples in EXAMPLE_READINGS.items()
        for second, server, value in map(str.split, samples.split(", "))
    ]
    return write_csv_tables(tmp_path, readings)


@pytest.fixture
def several_parts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def read_report_lines(report_dir):
    (part_file,) = report_dir.glob("part-*.csv")
    return part_file.read_text().splitlines()


def test_cpu_mem_report_matches_worked_example(spark, example, tmp_path):
    output_dir = tmp_path / "report"
    paths = example["cpu"], example["mem"], str(output_dir)
    assert run_cpu_mem_report(spark, *paths, single_file=True).row_count == 6
    # As 32-bit floats, 81.48 is above the CPU threshold and 72.92 is below the memory threshold.
    assert read_report_lines(output_dir) == [
        "server_id,window_start,window_end,avg_cpu,avg_mem,alert",
        "A,10:00:03,10:00:33,83.83,74.31,High CPU + Memory stress",
        "A,10:00:13,10:00:43,81.48,80.0,High CPU + Memory stress",
        'B,10:00:03,10:00:33,67.5,67.0,""',
        "B,10:00:13,10:00:43,85.0,60.0,CPU spike suspected",
        "C,10:00:03,10:00:33,81.48,72.92,CPU spike suspected",
        "C,10:00:13,10:00:43,81.48,72.92,CPU spike suspected",
    ]


def test_net_disk_report_matches_worked_example(spark, example, tmp_path, caplog):
    output_dir = tmp_path / "report"
    with caplog.at_level(logging.INFO, "rackpulse"):
        run_net_disk_report(
            spark, example["net"], example["disk"], str(output_dir), single_file=True
        )
    assert "3 servers, 3 windows, 9 rows expected, 9 rows written" in caplog.text
    assert read_report_lines(output_dir) == [
        "server_id,window_start,window_end,max_net_in,max_disk_io,alert",
        "A,10:00:00,10:00:30,5000.03,4900.0,Network flood + Disk thrash suspected",
        "A,10:00:10,10:00:40,5000.03,10.0,Possible DDoS",
        "A,10:00:20,10:00:50,0.0,10.0,",
        "B,10:00:00,10:00:30,4776.43,0.0,",
        "B,10:00:10,10:00:40,4776.43,0.0,",
        "B,10:00:20,10:00:50,4776.43,0.0,",
        "C,10:00:00,10:00:30,0.0,6000.0,Disk thrash suspected",
        "C,10:00:10,10:00:40,0.0,6000.0,Disk thrash suspected",
        "C,10:00:20,10:00:50,0.0,0.0,",
    ]


def test_rerun_with_different_settings_overwrites_report(spark, example, tmp_path):
    paths = example["cpu"], example["mem"], str(tmp_path / "report")
    run_cpu_mem_report(spark, *paths)
    run_cpu_mem_report(spark, *paths, Thresholds(cpu=99, mem=70), WindowGrid(15, 20))
    assert read_csv_rows(tmp_path / "report") == [
        ["A", "10:00:03", "10:00:18", "83.83", "74.31", "Memory saturation suspected"],
        ["B", "10:00:03", "10:00:18", "67.5", "67.0", ""],
    ]


@pytest.mark.parametrize("single_file", [False, True])
def test_part_files_are_globally_sorted_across_midnight(
    several_parts, awkward_dir, tmp_path, single_file
):
    paths = landed_paths(several_parts, awkward_dir, NET_DISK).values()
    report = run_net_disk_report(
        several_parts, *paths, str(tmp_path), single_file=single_file
    )
    sorted_rows = collect_sorted(report.rows)
    assert len(read_csv_parts(tmp_path)) == (1 if single_file else 3)
    assert [row[:2] for row in read_csv_rows(tmp_path)] == [
        [r[0] or "", r[2]] for r in sorted_rows
    ]
    assert report.row_count == len(sorted_rows)
    assert report.preview() == [(row[0], *row[2:]) for row in sorted_rows[:10]]


def test_empty_or_missing_input_raises_and_preserves_existing_report(spark, tmp_path):
    paths = write_csv_tables(tmp_path, [])
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "old.csv").touch()
    with pytest.raises(EmptyInputError):
        run_net_disk_report(
            spark, paths["net"], paths["disk"], str(tmp_path / "report")
        )
    with pytest.raises(AnalysisException):
        run_net_disk_report(
            spark, paths["net"], f"{tmp_path}/none", str(tmp_path / "report")
        )
    assert (tmp_path / "report" / "old.csv").exists()


def test_skewed_join_key_is_averaged_without_row_explosion(compiling):
    landed_df = compiling.range(2_000_002).selectExpr(
        "if(id % 2 = 0, 'cpu', 'mem') AS metric",
        "'busy' AS server_id",
        "if(id < 2, '2025-01-01 00:00:01', '2025-01-01 00:00:00') AS time_text",
        "string(id % 4 * 10) AS value_text",
    )
    assert [row[4:] for row in build_cpu_mem_report(landed_df).collect()] == [
        (10.0, 20.0, "")
    ]


def test_daily_reports_resume_and_overwrite_individual_partitions(
    several_parts, tmp_path
):
    def run_reports(value, input_days=(0, 1, 2), **options):
        readings = [
            (metric, server, day * 86400 + second + day, value)
            for metric in ("cpu", "mem")
            for server in "cab"
            for day in input_days
            for second in range(86300, 86395, 5)
        ]
        paths = write_csv_tables(tmp_path, readings)
        run_daily_reports(
            several_parts, paths["cpu"], paths["mem"], f"{tmp_path}/out", **options
        )
        reports = [
            read_csv_rows(tmp_path / "out" / f"day=1970-01-0{day}") for day in (1, 2, 3)
        ]
        assert all(report == sorted(report) for report in reports)
        return [{row[3] for row in report} for report in reports]

    assert run_reports(1, days_per_step=2) == [{"1.0"}] * 3
    (tmp_path / "out" / "day=1970-01-02" / "_SUCCESS").unlink()
    part_files = set(tmp_path.glob("out/*/part-*"))
    assert run_reports(1) == [{"1.0"}] * 3
    assert {path.parent.name for path in part_files if not path.exists()} == {
        "day=1970-01-02"
    }
    assert run_reports(2, input_days=(1,)) == [{"1.0"}, {"2.0"}, {"1.0"}]
    rerun_days = [date(1970, 1, 1), date(1970, 1, 3)]
    assert run_reports(3, input_days=(0, 1), days=rerun_days) == [
        {"3.0"},
        {"2.0"},
        set(),
    ]


@pytest.mark.parametrize(
    ("stop_in", "written"),
    [
        (None, None),
        ("replace_partitions", "win_start % 600 = 0"),
        ("append", "win_start % 600 = 0"),
    ],
)
def test_incremental_refresh_matches_full_rebuild(
    spark, tmp_path, monkeypatch, stop_in, written
):
    old_readings = [("net", "a", 5, 9000), ("disk", "b", 8000, 1), ("net", None, 50, 1)]
    new_readings = [
        ("net", "b", -900, 2),
        ("disk", "a", 7300, -1),
        ("net", "c", 15000, 3),
    ]
    old_df = landed(spark, tmp_path / "old", old_readings)
    new_df = landed(spark, tmp_path / "new", new_readings)
    grid = WindowGrid(900, 300)
    report = StoredReport(spark, f"{tmp_path}/report", grid=grid)
    report.build(old_df)

    if stop_in:
        original_write = getattr(Table, stop_in)

        def simulate_interrupted_write(table, df):
            original_write(table, df.filter(written))
            raise KeyboardInterrupt

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Table, stop_in, simulate_interrupted_write)
            report.refresh(old_df, new_df)

    report.refresh(old_df, new_df)
    assert collect_sorted(report.read()) == collect_sorted(
        NetDiskReportInput.of(old_df.union(new_df), grid).report()
    )
    assert stop_in or report.refresh(old_df.union(new_df), new_df).isEmpty()


def test_backfilled_windows_include_existing_samples_after_interruption(
    spark, tmp_path
):
    old_df = landed(
        spark, tmp_path / "old", [("net", "a", 5, 9000), ("net", "b", 5, 1)]
    )
    new_df = landed(spark, tmp_path / "new", [("net", "b", -20_000, 2)])
    grid = WindowGrid(900, 300)
    report = StoredReport(spark, f"{tmp_path}/report", grid=grid)
    report.build(old_df.union(new_df))
    expected = collect_sorted(report.read())
    # Simulate a refresh that appended every new partition except the one next to the old samples.
    shutil.rmtree(tmp_path / "report" / "block=-3600")
    report.refresh(old_df, new_df)
    assert collect_sorted(report.read()) == expected


def test_daily_report_is_rebuilt_when_day_receives_new_data(spark, tmp_path):
    for seconds in (100, 1000):
        readings = [
            (metric, "a", second, 1)
            for metric in ("cpu", "mem")
            for second in range(seconds)
        ]
        paths = write_csv_tables(tmp_path, readings)
        run_daily_reports(spark, paths["cpu"], paths["mem"], f"{tmp_path}/out")
        assert len(read_csv_rows(tmp_path / "out" / "day=1970-01-01")) == seconds // 10


def test_refresh_does_not_read_unaffected_partitions(spark, tmp_path):
    old_df = landed(
        spark, tmp_path / "old", [("net", "a", 5, 1), ("net", "a", 15_000, 1)]
    )
    report = StoredReport(spark, f"{tmp_path}/report")
    report.build(old_df)
    # Deliberately corrupt this partition so that reading it would fail.
    next(tmp_path.glob("report/block=7200/part-*")).write_text("not parquet")
    changes_df = report.refresh(
        old_df, landed(spark, tmp_path / "new", [("net", "a", 4000, 2)])
    )
    assert collect_sorted(changes_df.select("win_start")) == [(3980,), (3990,), (4000,)]
