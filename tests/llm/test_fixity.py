"""Tests that the fixity audit locates corruption. All archives and corruption are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import random
import tracemalloc
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest

from rackpulse.llm import warc
from rackpulse.llm.fixity import MerkleTrees, audit_records, audit_replicas
from rackpulse.llm.warc import (
    read_archives,
    record_digests,
    scan_archives,
    split_records,
)
from tests.builders import collect_sorted
from tests.llm.corpus import make_df_with_colliding_columns, generate_text

ARCHIVES_SCHEMA = "replica string, archive string, content binary"
REPLICAS = ("a", "b", "c")


def record(page_id, block=None):
    block = (
        generate_text(page_id, 10 + page_id % 9).encode() if block is None else block
    )
    header = f"WARC/1.1\r\nWARC-Target-URI: urn:page:{page_id}\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


RECORDS = [record(page_id) for page_id in range(60)]
OFFSETS = list(accumulate(map(len, RECORDS), initial=0))
INTACT_ARCHIVE = b"".join(RECORDS)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_split_records_frames_by_length_and_covers_corrupt_bytes(pack):
    blocks = [b"", record(9), random.Random(1).randbytes(300_000), b"last"]
    encoded_records = [
        pack(record(page_id, block)) for page_id, block in enumerate(blocks)
    ]
    content = b"".join(encoded_records)
    spans = pairwise(accumulate(map(len, encoded_records), initial=0))
    expected = [(*span, f"urn:page:{page_id}") for page_id, span in enumerate(spans)]
    assert list(split_records(content)) == expected
    for offset in range(len(encoded_records[0])):
        actual = list(split_records(flip_bit(content, offset)))
        assert actual[0][0] == 0 and all(a[1] == b[0] for a, b in pairwise(actual))
        assert actual[-3:] == expected[1:]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_split_records_is_independent_of_buffer_boundaries(pack, monkeypatch):
    content = b"".join(map(pack, RECORDS[:8]))
    corrupt_archives = [
        flip_bit(content, offset) for offset in range(0, len(content), 11)
    ]
    corrupt_archives += [content[:end] for end in range(0, len(content), 13)]
    expected = [list(split_records(archive)) for archive in corrupt_archives]
    monkeypatch.setattr(warc, "_STEP_BYTES", 7)
    monkeypatch.setattr(warc, "_BLOCK_BYTES", 50)
    buffered_views = (
        warc.BufferedFileView(pa.BufferReader(archive)) for archive in corrupt_archives
    )
    assert [list(split_records(view)) for view in buffered_views] == expected


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_long_uri_is_parsed_and_oversized_uri_is_null(pack):
    long_id, oversized_id = (
        random.Random(1).randbytes(size).hex() for size in (40_000, 600_000)
    )
    encoded_records = [
        pack(record(page_id, b"block")) for page_id in (long_id, oversized_id, "short")
    ]
    actual = [
        (end - start, uri)
        for start, end, uri in split_records(b"".join(encoded_records))
    ]
    assert actual == list(
        zip(map(len, encoded_records), [f"urn:page:{long_id}", None, "urn:page:short"])
    )


def test_memory_is_bounded_for_large_archives_and_records(tmp_path):
    path, size = tmp_path / "large.warc", 1 << 27
    with path.open("wb") as file:
        file.write(b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % size)
        file.seek(size, 1)
        file.write(b"\r\n\r\n" + RECORDS[0])
    tracemalloc.start()
    with pa.OSFile(str(path)) as file:
        content = warc.BufferedFileView(file)
        digests = [
            warc._sha256(content, start, end)
            for start, end, _ in split_records(content)
        ]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert digests[1:] == [hashlib.sha256(RECORDS[0]).digest()] and peak < size / 4


def test_audit_locates_and_classifies_each_corruption_type(spark):
    content_by_archive = {
        "intact": INTACT_ARCHIVE,
        "rotten": flip_bit(INTACT_ARCHIVE, OFFSETS[31] - 9),
        "cut": INTACT_ARCHIVE[: OFFSETS[58] + 5],
        "grown": INTACT_ARCHIVE + record(99),
        "gap": INTACT_ARCHIVE[: OFFSETS[57]] + INTACT_ARCHIVE[OFFSETS[58] :],
    }
    rows = [
        (replica, name, INTACT_ARCHIVE)
        for name in content_by_archive
        for replica in "aab"
    ]
    rows += [("c", name, content) for name, content in content_by_archive.items()]
    rows += [
        ("a", None, RECORDS[0]),
        ("b", None, RECORDS[0]),
        ("c", None, None),
        ("a", "void", b""),
    ]
    rows += [
        ("a", "tie", RECORDS[1]),
        ("b", "tie", RECORDS[2]),
        (None, "intact", b"unlisted"),
    ]
    archives_df = make_df_with_colliding_columns(
        spark, rows, ARCHIVES_SCHEMA, "offset", "node"
    )
    findings_df = audit_replicas(archives_df, REPLICAS, leaf_bytes=1000, fanout=4)
    assert collect_sorted(
        findings_df.select("archive", "offset", "replica", "finding", "moved_to")
    ) == [
        ("", 0, "c", "missing", None),
        ("cut", OFFSETS[58], "c", "altered", None),
        ("cut", OFFSETS[59], "c", "missing", None),
        ("gap", OFFSETS[57], "c", "missing", None),
        ("gap", OFFSETS[58], "c", "moved", OFFSETS[57]),
        ("gap", OFFSETS[59], "c", "moved", OFFSETS[59] - len(RECORDS[57])),
        ("grown", OFFSETS[60], "c", "unexpected", None),
        ("rotten", OFFSETS[30], "c", "altered", None),
        *(("tie", 0, replica, "disputed", None) for replica in REPLICAS),
    ]


def test_merkle_trees_isolate_corrupt_leaf_in_archive_files(spark, tmp_path):
    for replica, content in {
        "a": INTACT_ARCHIVE,
        "b": flip_bit(INTACT_ARCHIVE, OFFSETS[31] - 9),
    }.items():
        archive_dir = tmp_path / f"site {replica}" / "2025"
        archive_dir.mkdir(parents=True)
        (archive_dir / "one.warc").write_bytes(content)
        (archive_dir / "two.warc.gz").write_bytes(gzip.compress(RECORDS[0], mtime=0))
        (archive_dir / "notes.txt").write_text(replica)
    archives_df = read_archives(
        spark, {replica: f"{tmp_path}/site {replica}" for replica in "ab"}
    )
    trees = MerkleTrees.build(record_digests(archives_df), leaf_bytes=500, fanout=5)

    version_counts_df = (
        trees.roots().select("archive", "digest").distinct().groupBy("archive").count()
    )
    assert collect_sorted(version_counts_df) == [
        ("2025/one.warc", 2),
        ("2025/two.warc.gz", 1),
    ]
    leaf_offsets = {offset for offset in OFFSETS if offset // 500 == OFFSETS[30] // 500}
    assert {
        row.offset for row in trees.suspect_records(["a", "b"]).collect()
    } == leaf_offsets


def test_streaming_scan_matches_full_read_and_baseline_digests_break_ties(
    spark, tmp_path
):
    replica_dirs = {replica: tmp_path / f"site {replica} 100%é" for replica in "ab"}
    for replica, content in {
        "a": INTACT_ARCHIVE,
        "b": flip_bit(INTACT_ARCHIVE, OFFSETS[31] - 9),
    }.items():
        replica_dirs[replica].mkdir()
        (replica_dirs[replica] / "one.warc").write_bytes(content)
        (replica_dirs[replica] / "two.warc.gz").write_bytes(
            gzip.compress(RECORDS[0], mtime=0)
        )
        (replica_dirs[replica] / "empty.warc").write_bytes(b"")
    replica_dirs = {replica: str(path) for replica, path in replica_dirs.items()}
    streamed_df = scan_archives(spark, replica_dirs)
    assert collect_sorted(streamed_df) == collect_sorted(
        record_digests(read_archives(spark, replica_dirs))
    )

    baseline_df = scan_archives(spark, {"earlier": replica_dirs["a"]})
    findings_df = audit_records(streamed_df.union(baseline_df), ["a", "b", "earlier"])
    actual = collect_sorted(
        findings_df.select("archive", "offset", "replica", "finding")
    )
    assert actual == [("one.warc", OFFSETS[30], "b", "altered")]
