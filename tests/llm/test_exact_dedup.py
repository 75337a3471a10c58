"""Tests that the digest index deduplicates across batches and is never shuffled."""

from __future__ import annotations

import hashlib
import shutil

import pyarrow.parquet as pq
import pytest

from rackpulse.llm.exact_dedup import DigestIndex
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import TEXTS_SCHEMA, make_df_with_colliding_columns


def test_incremental_deduplication_is_idempotent(spark, tmp_path, capsys):
    def ingest_batch(rows, batch_id):
        return collect_sorted(
            DigestIndex(spark, path, buckets=4).admit(
                make_df(spark, rows, TEXTS_SCHEMA), batch_id
            )
        )

    path = f"{tmp_path}/team's index"
    old_digest, new_digest = (
        hashlib.sha256(text).hexdigest() for text in (b"old", b"new")
    )
    first_batch = [(1, "Old"), (2, "oLD"), *((n, f"text {n}") for n in range(100, 130))]
    assert ingest_batch(first_batch, "monday")[:2] == [
        (1, 2, 2, False, old_digest),
        (2, 2, 2, True, old_digest),
    ]
    second_batch = [(2, "old"), (3, "OLD"), (4, "new")]
    expected = [
        (2, 2, 2, False, old_digest),
        (3, 2, 2, False, old_digest),
        (4, 4, 1, True, new_digest),
    ]
    assert (
        ingest_batch(second_batch, "tuesday")
        == ingest_batch(second_batch, "tuesday")
        == expected
    )

    index = DigestIndex(spark.newSession(), path)
    assert index.entries().count() == 32
    for part_file in tmp_path.rglob("part-*.parquet"):
        digests = pq.read_table(part_file)["digest"].to_pylist()
        assert digests == sorted(digests)
    index.unseen(make_df(index.spark, [(b"x",)], "digest binary")).explain()
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
    with pytest.raises(ValueError, match="4 buckets"):
        DigestIndex(spark, path, buckets=8)


def test_index_ignores_uncommitted_files_from_killed_job(spark, tmp_path):
    documents_df = make_df(spark, [(1, "a"), (2, "A")], TEXTS_SCHEMA)
    committed_index, aborted_index = (
        DigestIndex(spark, f"{tmp_path}/{name}", 1) for name in ("done", "killed")
    )
    expected = collect_sorted(committed_index.admit(documents_df, "only"))
    # Simulate the output of a task that finished just before its job was killed.
    task_dir = (
        tmp_path / "killed/buckets-1/_temporary/0/task_202501010000_0001_m_000000"
    )
    shutil.copytree(tmp_path / "done/buckets-1", task_dir)
    assert collect_sorted(aborted_index.admit(documents_df, "only")) == expected


def test_compaction_writes_one_file_per_bucket_and_preserves_entries(spark, tmp_path):
    index = DigestIndex(spark, f"{tmp_path}/old", buckets=2)
    for start_id in (0, 30):
        rows = [(n, str(n)) for n in range(start_id, start_id + 30)]
        index.admit(make_df(spark, rows, TEXTS_SCHEMA), f"from {start_id}")
    for _ in range(2):
        compacted_index = index.compact_to(f"{tmp_path}/new", buckets=3)
    assert len(list(tmp_path.glob("new/*/part-*"))) == 3
    assert collect_sorted(compacted_index.entries()) == collect_sorted(index.entries())
    next_batch_df = make_df(spark, [(70, "5"), (71, "fresh")], TEXTS_SCHEMA)
    assert collect_sorted(compacted_index.deduplicate(next_batch_df, "later")) == [
        (71, "fresh")
    ]


def test_deduplicate_handles_edge_cases_and_preserves_columns(spark):
    long_text = "x" * 1_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, "É"),
        (4, "é"),
        (5, "a"),
        (5, "a"),
        (None, "A"),
        (None, "b"),
    ]
    rows += [(6, long_text + "1"), (7, long_text + "2"), (8, "Tie"), (8, "tIE")]
    documents_df = make_df_with_colliding_columns(
        spark, rows, TEXTS_SCHEMA, "kept", "batch"
    )
    deduped_df = DigestIndex.temporary(spark).deduplicate(documents_df, "only")
    assert deduped_df.columns == documents_df.columns
    assert [row[0] for row in collect_sorted(deduped_df)] == [None, 2, 3, 4, 5, 6, 7, 8]


def test_index_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        DigestIndex(spark, str(tmp_path))
