"""End-to-end tests for every CLI subcommand."""

from __future__ import annotations

import pytest

from rackpulse.cli import command_names, main
from rackpulse.metrics import METRICS
from rackpulse.sources.schemas import MESSAGE_SCHEMA
from tests.builders import make_landed_tables, read_csv_rows, write_csv, write_tables

TOPICS_ARGS = "--topics {data}/topic_messages.parquet"
STREAM_ARGS = TOPICS_ARGS + " --checkpoint {work}/progress --output {out}"
CPU_MEM_ARGS = (
    "--cpu {data}/cpu_samples.parquet --mem {data}/mem_samples.parquet --output {out}"
)
NET_DISK_ARGS = (
    "--net {data}/net_samples.parquet --disk {data}/disk_samples.parquet --output {out}"
)
WIDE_ARGS = "--input {data}/wide_samples.parquet"
ARCHIVE_ARGS = "--archive {data}/sample_file_lines.parquet"

# Each script must leave output in {out}.
SCRIPTS = [
    f"publish {WIDE_ARGS} --topics {{work}}/topics --run-date 2025-03-09; "
    "ingest net_disk --topics {work}/topics --checkpoint {work}/progress --output {out}",
    f"cpu-mem-report {CPU_MEM_ARGS} --size 60 --slide 20 --cpu-threshold 50 --single-file --dedupe",
    f"net-disk-report {NET_DISK_ARGS}",
    f"cpu-mem-flow {WIDE_ARGS} --work-dir {{work}} --output {{out}}",
    f"net-disk-flow {WIDE_ARGS} --work-dir {{work}} --output {{out}}",
    f"daily-reports {CPU_MEM_ARGS} --days 2025-03-10",
    f"refresh-report --data {{data}} {TOPICS_ARGS} --output {{out}}",
    "store-build --data {data} --store {out} --quarantine {work}/rows; "
    f"store-upsert {TOPICS_ARGS} --store {{out}}; "
    f"store-backfill {ARCHIVE_ARGS} --store {{out}} --quarantine {{work}}/lines; "
    "store-retention --store {out} --keep-seconds 600",
    "rollups --data {data} --output {out}",
    f"load-sample-files {ARCHIVE_ARGS} --output {{out}}",
    f"quarantine-messages {TOPICS_ARGS} --output {{work}}/faulty; "
    "replay-quarantine --quarantine {work}/faulty --topics {out} --output {work}/replay",
    "audit-reports --data {data} --run-date 2025-03-09 --output {out}",
    f"live-cpu-mem {STREAM_ARGS}",
    f"live-net-disk {STREAM_ARGS} --batch-files 1",
    f"live-window-feed {STREAM_ARGS}",
    f"live-notices {STREAM_ARGS}",
    f"live-status {STREAM_ARGS}",
    f"live-sessions {STREAM_ARGS}",
    f"live-values {STREAM_ARGS}",
    f"live-throughput {STREAM_ARGS}",
    f"live-deviations {STREAM_ARGS} {WIDE_ARGS}",
    "train-forecast --data {data} --output {out}",
    "train-early-warning --data {data} --output {out}",
    "query wide_to_long --set run_date=2020-01-01 --data {data} --output {out}",
]


@pytest.fixture(scope="module")
def outcomes(spark, small_dir, tmp_path_factory, run_ahead):
    root = tmp_path_factory.mktemp("cli")

    def run_script(script):
        script_dir = root / str(SCRIPTS.index(script))
        commands = script.format(
            data=small_dir, work=script_dir / "work", out=script_dir / "out"
        ).split(";")
        return [main(command.split()) for command in commands], script_dir / "out"

    return run_ahead(test_commands_succeed_and_write_their_output, run_script, "script")


@pytest.mark.parametrize("script", SCRIPTS, ids=lambda script: script.split()[0])
def test_commands_succeed_and_write_their_output(script, outcomes):
    exit_codes, output_dir = outcomes[script,].result()
    assert set(exit_codes) == {0}
    assert any(output_dir.rglob("part-*"))


@pytest.mark.parametrize(
    ("script", "values"),
    [
        (
            f"cpu-mem-report {CPU_MEM_ARGS} --cpu-threshold 15",
            ["20.0", "20.0", "CPU spike suspected"],
        ),
        (
            f"net-disk-report {NET_DISK_ARGS} --net-threshold 25",
            ["30.0", "30.0", "Possible DDoS"],
        ),
    ],
)
def test_report_applies_window_and_threshold_options(spark, tmp_path, script, values):
    readings = [
        (metric, "a", *point) for metric in METRICS for point in [(0, 10), (45, 30)]
    ]
    data_dir = write_tables(tmp_path / "data", **make_landed_tables(readings))
    command = f"{script} --size 60 --slide 50".format(
        data=data_dir, out=tmp_path / "out"
    )
    assert main(command.split()) == 0
    assert read_csv_rows(tmp_path / "out") == [["a", "00:00:00", "00:01:00", *values]]


def test_scripts_cover_every_command():
    covered_commands = {
        command.split()[0] for script in SCRIPTS for command in script.split(";")
    }
    assert covered_commands == set(command_names())


def test_net_disk_report_prints_first_ten_rows(spark, small_dir, tmp_path, capsys):
    assert (
        main(
            f"net-disk-report {NET_DISK_ARGS}".format(
                data=small_dir, out=tmp_path
            ).split()
        )
        == 0
    )
    header, *rows = [
        line for line in capsys.readouterr().out.splitlines() if line[:1] == "|"
    ]
    assert "max_net_in" in header and len(rows) == 10


@pytest.mark.parametrize("name", ["empty.csv", "missing.csv"])
def test_empty_or_missing_input_exits_with_error(spark, tmp_path, name):
    write_csv(tmp_path / "empty.csv", MESSAGE_SCHEMA.names, [])
    input_path = str(tmp_path / name)
    args = [
        "net-disk-report",
        "--net",
        input_path,
        "--disk",
        input_path,
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(args) == 1


def test_list_queries_prints_descriptions(capsys):
    assert main(["list-queries"]) == 0
    assert "flapping_alerts: Alerts that keep clearing" in capsys.readouterr().out
