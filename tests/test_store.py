"""Tests for the output and idempotency of the store jobs."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rackpulse.operators.readings import load_readings
from rackpulse.plans.store.backfill import run_backfill
from rackpulse.plans.store.build import run_store_build
from rackpulse.plans.store.layout import (
    open_late_value_quarantine,
    load_stored_readings,
)
from rackpulse.plans.store.retention import apply_retention, as_summaries
from rackpulse.plans.store.rollups import run_rollups
from rackpulse.plans.store.sample_files import run_sample_file_load
from rackpulse.plans.store.upsert import upsert_messages
from rackpulse.sources.samples import landed_paths, load_landed
from rackpulse.sources.topics import load_records
from tests.builders import make_landed_tables, records, collect_sorted, write_tables

HEADER = "ts,server_id,cpu_pct,mem_pct,net_in,disk_io"


def build_store(spark, folder, readings):
    data_dir = write_tables(folder / "data", **make_landed_tables(readings))
    return run_store_build(spark, landed_paths(spark, data_dir), f"{folder}/store")


def messages(spark, folder, readings):
    return load_records(spark, write_tables(folder, topic_messages=records(readings)))


def test_every_landed_row_is_stored_or_quarantined(spark, awkward_dir, tmp_path):
    table_paths = landed_paths(spark, awkward_dir)
    store = run_store_build(
        spark, table_paths, f"{tmp_path}/store", f"{tmp_path}/rejects"
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejects")
    total_copies = store.read().agg(F.sum("copies")).first()[0]
    assert total_copies + rejected_df.count() == load_landed(spark, awkward_dir).count()
    assert {row.reason for row in rejected_df.collect()} == {
        "no_server",
        "bad_time",
        "bad_value",
    }
    assert collect_sorted(load_stored_readings(store)) == collect_sorted(
        load_readings(spark, awkward_dir)
    )
    assert (tmp_path / "store" / "metric=cpu" / "day=1969-12-31").is_dir()


def test_upsert_tracks_original_value_and_preserves_other_partitions(spark, tmp_path):
    store = build_store(spark, tmp_path, [("cpu", "a", 1, 50), ("cpu", "a", 90_000, 7)])
    unaffected_files = set(tmp_path.glob("store/*/day=1970-01-02/*"))

    def upsert(name, readings):
        upsert_messages(store, messages(spark, tmp_path / name, readings))
        return collect_sorted(
            store.read().select("ts_sec", "value", "copies", "corrected_from")
        )[:-1]

    corrections = [("cpu", "a", 1, 99), ("cpu", "a", 1, 10), ("cpu", "a", 2, 3)]
    assert upsert("first", corrections) == [(1, 10.0, 1, 50.0), (2, 3.0, 0, None)]
    assert upsert("again", corrections) == [(1, 10.0, 1, 50.0), (2, 3.0, 0, None)]
    assert upsert("back", [("cpu", "a", 1, 50)]) == [
        (1, 50.0, 1, None),
        (2, 3.0, 0, None),
    ]
    assert set(tmp_path.glob("store/*/day=1970-01-02/*")) == unaffected_files


def test_upsert_joins_only_readings_near_message_timestamps(
    spark, tmp_path, monkeypatch
):
    hour_starts = range(0, 86_400, 3600)
    store = build_store(
        spark, tmp_path, [("cpu", "a", ts_sec, 1) for ts_sec in hour_starts]
    )
    late_df = messages(
        spark, tmp_path / "late", [("cpu", "a", 7200, 5), ("cpu", "b", 9000, 6)]
    )
    original_join = type(late_df).join
    left_row_counts = []

    def join_spy(left, right, on=None, how=None):
        if how == "full":
            left_row_counts.append(left.count())
        return original_join(left, right, on, how)

    monkeypatch.setattr(type(late_df), "join", join_spy)
    upsert_messages(store, late_df)
    assert left_row_counts == [1]
    assert collect_sorted(load_stored_readings(store)) == [
        *(
            ("cpu", "a", ts_sec, 5.0 if ts_sec == 7200 else 1.0)
            for ts_sec in hour_starts
        ),
        ("cpu", "b", 9000, 6.0),
    ]


def test_store_files_remain_sorted_and_zstd_compressed_after_upsert(spark, tmp_path):
    keys = [(server, ts_sec) for server in "abc" for ts_sec in range(0, 3000, 100)]

    def read_stored_keys():
        (path,) = tmp_path.glob("store/metric=cpu/*/*.parquet")
        parquet_file = pq.ParquetFile(path)
        assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"
        return [
            (row["server_id"], row["ts_sec"]) for row in parquet_file.read().to_pylist()
        ]

    store = build_store(spark, tmp_path, [("cpu", *key, 1) for key in reversed(keys)])
    assert read_stored_keys() == keys
    upsert_messages(store, messages(spark, tmp_path / "late", [("cpu", "b", 1250, 5)]))
    assert read_stored_keys() == sorted([*keys, ("b", 1250)])


def test_retention_is_idempotent_and_does_not_double_count_replayed_messages(
    spark, tmp_path
):
    readings = [("cpu", "a", 0, 1), ("cpu", "a", 9, 2), ("cpu", "a", 700, 5)]
    store = build_store(spark, tmp_path, readings)
    late_df = messages(
        spark, tmp_path / "late", [("cpu", "a", 30, 9), ("cpu", "a", 700, 5)]
    )
    upsert_messages(store, late_df)
    apply_retention(store, keep_seconds=600)
    files_before = set(store.read().inputFiles())
    apply_retention(store, keep_seconds=600)
    assert set(store.read().inputFiles()) == files_before

    for _ in range(2):
        upsert_messages(store, late_df)
        apply_retention(store, keep_seconds=600)
    assert collect_sorted(open_late_value_quarantine(store).read().drop("day")) == [
        ("cpu", "a", 30, 9.0)
    ]
    assert [row[2:-1] for row in collect_sorted(as_summaries(store.read()))] == [
        (0, 60, 3, 1.0, 9.0, 4.0),
        (700, 1, 1, 5.0, 5.0, 5.0),
    ]


def test_backfill_is_incremental_and_idempotent(spark, tmp_path):
    build_store(spark, tmp_path, [("cpu", "a", 5, 1)])
    files = {
        "1970-01-03/one.csv": [
            HEADER,
            "00:00:01,a,8,,,",
            "00:00:02,a,1,,,",
            "cut short",
        ],
        "1970-01-03/two.csv": [HEADER, "00:00:01,a,2,,,", "00:00:02,a,6,,,", HEADER],
    }
    for run_index, name in enumerate([*files, *files][:3]):
        lines = [(name, line_no, text) for line_no, text in enumerate(files[name])]
        source_dir = write_tables(tmp_path / f"run{run_index}", sample_file_lines=lines)
        paths = (
            f"{source_dir}/sample_file_lines.parquet",
            f"{tmp_path}/store",
            f"{tmp_path}/rejects",
        )
        store = run_backfill(spark, *paths)
    stored_df = store.read().select("ts_sec", "value")
    assert collect_sorted(stored_df) == [(5, 1.0), (172_801, 8.0), (172_802, 6.0)]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/rejects")) == [
        ("1970-01-03/one.csv", 3, "cut short", "bad_shape"),
        ("1970-01-03/two.csv", 3, HEADER, "repeated_header"),
    ]


def test_backfill_rerun_after_retention_leaves_store_unchanged(spark, tmp_path):
    texts = [HEADER, "00:00:01,a,10,,,", "00:00:02,a,20,,,", "01:00:00,a,1,,,"]
    lines = [
        ("1970-01-01/one.csv", line_no, text) for line_no, text in enumerate(texts)
    ]
    source_path = f"{write_tables(tmp_path / 'data', sample_file_lines=lines)}/sample_file_lines.parquet"
    for _ in range(2):
        store = run_backfill(
            spark, source_path, f"{tmp_path}/store", f"{tmp_path}/rejects"
        )
        apply_retention(store, keep_seconds=600)
        assert collect_sorted(store.read().select("value", "summarised")) == [
            (1.0, None),
            (15.0, 2),
        ]
    assert open_late_value_quarantine(store).read().count() == 2


def test_quarantine_preserves_raw_text_of_rejected_lines(spark, awkward_dir, tmp_path):
    source_path = f"{awkward_dir}/sample_file_lines.parquet"
    loaded_df = run_sample_file_load(spark, source_path, str(tmp_path))
    rejected_df = loaded_df.filter("status != 'ok'").select(
        "file_name", "line_no", "status"
    )
    expected_df = spark.read.parquet(source_path).join(
        rejected_df, ["file_name", "line_no"]
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/quarantine")
    ) == collect_sorted(expected_df)


def test_rollups_are_partitioned_by_grain_and_day(spark, awkward_dir, tmp_path):
    run_rollups(load_readings(spark, awkward_dir), str(tmp_path))
    assert {
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("grain=*/day=*")
    } == {
        f"grain={grain}/day={day}"
        for grain in ("minute", "hour", "day")
        for day in ("1969-12-31", "1970-01-01")
    }
