"""Tests for CSV sources, partitioned tables and scratch storage."""

from __future__ import annotations

import random
import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rackpulse.sources.archives import read_archive
from rackpulse.sources.csv_files import csv_writer, read_csv, read_fragments
from rackpulse.sources.files import OwnedFolder
from rackpulse.sources.reports import write_report
from rackpulse.sources.schemas import WIDE_SAMPLES_SCHEMA, text_schema
from rackpulse.sources.scratch import (
    materialize,
    release_scratch,
    create_scratch_folder,
)
from rackpulse.sources.splits import estimate_source_rows
from rackpulse.sources.tables import Table
from tests.builders import make_df, collect_sorted, write_csv

COUNTS_SCHEMA = "part string, n bigint"


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(12)
    tokens = [*"a ,\"\\\n\r\t#é'\0", "\r\n", '""', "null"]
    texts = [
        None,
        *("".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(300)),
    ]
    rows = [(None, None), ("", ""), ("x", "y"), *zip(texts, reversed(texts))]
    original_df = make_df(spark, rows, "x string, y string")
    csv_writer(original_df).save(f"{tmp_path}/batch=0")
    assert collect_sorted(
        read_csv(spark, str(tmp_path), text_schema("x", "y"))
    ) == collect_sorted(original_df)


def test_read_csv_matches_columns_by_name_and_nulls_invalid_numbers(spark, tmp_path):
    header = ["note", *reversed(WIDE_SAMPLES_SCHEMA.names)]
    path = write_csv(
        tmp_path / "wide.csv", header, [("x", "n/a", "", " 2 ", 1, 'a, "7"', " t ")]
    )
    assert collect_sorted(read_csv(spark, path, WIDE_SAMPLES_SCHEMA)) == [
        (" t ", 'a, "7"', 1.0, 2.0, None, None)
    ]
    with pytest.raises(ValueError, match="lacks the columns ts"):
        read_csv(
            spark,
            write_csv(tmp_path / "short.csv", header[:-1], []),
            WIDE_SAMPLES_SCHEMA,
        )


def test_quoted_newline_does_not_create_spurious_server_id(spark, tmp_path):
    schema = text_schema("ts", "server_id", "cpu_pct")
    path = write_csv(
        tmp_path / "cpu.csv", schema.names, [(1, "a\nb", 5), (2, 'c"', 6), (3, "d")]
    )
    assert collect_sorted(read_csv(spark, path, schema).select("server_id")) == [
        ('c"',),
        ("d",),
    ]
    assert read_csv(spark, path, schema).count() == 2
    assert collect_sorted(read_fragments(spark, path, schema)) == [('1,"a',), ('b",5',)]


def test_read_archive_preserves_line_numbers_across_file_splits(spark, tmp_path):
    lines = ["", *(f"line {number}" for number in range(300))]
    file_names = ["2025-03-06/one.csv", "2025-03-07/one.csv"]
    for name in file_names:
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text("\r\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    expected = [
        (name, line_no, text)
        for name in file_names
        for line_no, text in enumerate(lines, 1)
    ]
    assert collect_sorted(read_archive(session, str(tmp_path))) == expected


def test_writers_refuse_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    df = make_df(spark, [("a", 1)], COUNTS_SCHEMA)
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path), COUNTS_SCHEMA, ["part"]).overwrite(df)
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_report(df, str(path))
    assert (tmp_path / "notes.txt").is_file()


def test_report_is_materialized_once_for_output_count_and_rows(spark, tmp_path):
    make_df(
        spark, [("a", 0), ("a", 10)], "server_id string, win_start long"
    ).write.parquet(f"{tmp_path}/input")
    report = write_report(spark.read.parquet(f"{tmp_path}/input"), f"{tmp_path}/report")
    for folder in ("input", "report"):
        shutil.rmtree(tmp_path / folder)
    assert (report.row_count, collect_sorted(report.rows)) == (2, [("a", 0), ("a", 10)])


class TestTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = Table(spark, str(tmp_path), COUNTS_SCHEMA, ["part"])
        table.overwrite(make_df(spark, [("a", 1), ("b", 10)], COUNTS_SCHEMA))
        return table

    @staticmethod
    def add(table, rows, change_id=None):
        delta_df = make_df(table.spark, rows, COUNTS_SCHEMA)
        table.rewrite(
            table.partitions_of(delta_df),
            lambda existing_df: existing_df.union(delta_df)
            .groupBy("part")
            .agg(F.sum("n").alias("n")),
            change_id,
        )

    def crash_while_adding(self, table, tmp_path, monkeypatch, change_id=None):
        """Simulate a mid-rewrite crash with a new partition written and an existing one deleted."""

        def replace_then_crash(df):
            Table.replace_partitions(table, df)
            shutil.rmtree(tmp_path / "part=a")
            raise KeyboardInterrupt

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(table, "replace_partitions", replace_then_crash)
            self.add(table, [("a", 2), ("c", 5)], change_id)

    def test_rewrite_preserves_other_partitions_and_removes_staged_files(
        self, table, tmp_path
    ):
        unaffected_files = set((tmp_path / "part=b").iterdir())
        self.add(table, [("a", 2), ("c", 5)])
        assert collect_sorted(table.read()) == [("a", 3), ("b", 10), ("c", 5)]
        assert set((tmp_path / "part=b").iterdir()) == unaffected_files
        assert not list((tmp_path / "_changes").iterdir())

    def test_append_does_not_commit_orphaned_task_output(self, table, tmp_path):
        orphaned_task_dir = (
            tmp_path / "_temporary" / "0" / "task_202501010000_0001_m_000000"
        )
        shutil.copytree(tmp_path / "part=a", orphaned_task_dir / "part=c")
        table.append_missing(
            make_df(table.spark, [("c", 1), ("a", 1)], COUNTS_SCHEMA), ["part"], "n"
        )
        assert collect_sorted(table.read()) == [("a", 1), ("b", 10), ("c", 1)]

    def test_rewrite_with_change_id_is_idempotent(self, table, tmp_path, monkeypatch):
        self.crash_while_adding(table, tmp_path, monkeypatch, "first")
        for _ in range(2):
            self.add(table, [("a", 2), ("c", 5)], "first")
        self.add(table, [("b", 1)], "second")
        assert collect_sorted(table.read()) == [("a", 3), ("b", 11), ("c", 5)]

    def test_interrupted_rewrite_is_recovered_exactly_once(
        self, table, tmp_path, monkeypatch
    ):
        self.crash_while_adding(table, tmp_path, monkeypatch)
        self.add(table, [("a", 100)])
        table.recover()
        assert collect_sorted(table.read()) == [("a", 103), ("b", 10), ("c", 5)]

    def test_failed_merge_leaves_table_unchanged(self, table):
        with pytest.raises(Exception, match="stopped"):
            table.rewrite(
                F.lit(True), lambda df: df.withColumn("n", F.raise_error("stopped"))
            )
        table.recover()
        assert collect_sorted(table.read()) == [("a", 1), ("b", 10)]


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized_df = materialize(session.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
    release_scratch()
    assert not list(tmp_path.iterdir())


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_row_estimate_handles_special_characters_in_paths_without_running_query(
    spark, tmp_path
):
    folder = tmp_path / "rack [7], 100% {full}"
    spark.range(1000).write.parquet(f"{folder}/numbers")
    (folder / "lines.csv").write_text("2025-03-09 10:00:00,web-01,12.5\n" * 20)
    numbers_df = spark.read.parquet(f"{tmp_path}/*/numbers")
    failing_df = numbers_df.select(
        F.raise_error(F.col("id").cast("string")).cast("string")
    )
    assert (
        estimate_source_rows(
            failing_df.union(spark.read.text(f"{tmp_path}/*/lines.csv"))
        )
        == 1020
    )
    assert estimate_source_rows(spark.range(5)) == 0
