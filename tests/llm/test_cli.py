"""End-to-end tests for each CLI job. All texts, URLs and chats are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import count

import numpy as np
import pytest

from rackpulse.llm.cli import main
from rackpulse.llm.language_id import LanguageIdentifier
from rackpulse.llm.vector_search import VectorIndex
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    TEXTS_SCHEMA,
    apply_random_edits,
    generate_text,
)


class JobRunner:
    """Writes input tables and runs jobs, using a new directory for each."""

    def __init__(self, spark, root):
        self.spark = spark
        self.folders = (f"{root}/table-{number}" for number in count())

    def table(self, rows, schema):
        path = next(self.folders)
        make_df(self.spark, rows, schema).write.parquet(path)
        return path

    def run(self, *args):
        output_path = next(self.folders)
        assert main([*map(str, args), "--output", output_path]) == 0
        return output_path

    def rows(self, path, *columns):
        return collect_sorted(self.spark.read.parquet(path).select(*columns))


@pytest.fixture
def work(spark, tmp_path):
    return JobRunner(spark, tmp_path)


def test_saved_language_model_matches_in_memory_model(spark, work):
    languages = sorted(SYLLABLES) * 30
    rows = [
        (n, generate_text(n, 40, lang), lang, None) for n, lang in enumerate(languages)
    ]
    train_path = work.table(rows, DOCUMENTS_SCHEMA)
    crawl_path = work.table(
        [(1, generate_text(500, 40, "vé")), (2, None), (3, "Это другой язык")],
        TEXTS_SCHEMA,
    )
    model_path = work.run("train-languages", "--input", train_path, "--seed", 3)
    job_args = "keep-known-languages", "--input", crawl_path, "--model", model_path

    in_memory_model = LanguageIdentifier.train(spark.read.parquet(train_path), seed=3)
    expected = collect_sorted(in_memory_model.identify(spark.read.parquet(crawl_path)))
    assert work.rows(work.run(*job_args, "--verdicts"), "*") == expected
    assert work.rows(work.run(*job_args), "doc_id") == [(1,)]


def test_compacted_index_deduplicates_against_earlier_runs(work, tmp_path):
    first_batch_path = work.table([(1, "a"), (2, "A")], TEXTS_SCHEMA)
    second_batch_path = work.table([(3, "a"), (4, "b")], TEXTS_SCHEMA)
    index_path = tmp_path / "index"
    deduped_path = work.run(
        "drop-exact-copies",
        "--input",
        first_batch_path,
        "--index",
        index_path,
        "--batch",
        "one",
    )
    assert work.rows(deduped_path, "*") == [(2, "A")]

    index_path = work.run("compact-digests", "--index", index_path, "--buckets", 2)
    job_args = (
        "drop-exact-copies",
        "--input",
        second_batch_path,
        "--index",
        index_path,
        "--batch",
        "two",
        "--verdicts",
    )
    assert work.rows(work.run(*job_args), "doc_id", "keep_id") == [(3, 2), (4, 4)]


def test_near_duplicate_threshold_is_configurable(work):
    documents_path = work.table(
        [
            (1, generate_text(1)),
            (2, apply_random_edits(generate_text(1), 8, 1)),
            (3, generate_text(3)),
        ],
        TEXTS_SCHEMA,
    )
    deduped_path = work.run(
        "drop-near-copies",
        "--input",
        documents_path,
        "--shingle-words",
        2,
        "--percent",
        50,
    )
    assert work.rows(deduped_path, "doc_id") == [(1,), (3,)]


def test_saved_rules_classify_urls_not_on_allowlist_or_blocklist(work):
    examples = [
        (f"http://{host}.test/", host == "pills") for host in ("pills", "news") * 10
    ]
    examples = work.table(examples, "url string, blocked boolean")
    rules_path = work.run("mine-url-rules", "--input", examples)
    assert work.rows(rules_path, "*") == [(["host:pills"], 10, 1.0)]

    sites = ["pills.test/", "pills.test/help/1", "news.test/", "www.ads.test"]
    pages_path = work.table(
        enumerate(f"http://{site}" for site in sites), "n int, url string"
    )
    site_list_args = "--allow", "pills.test/help/", "--block", "ADS.test"
    classified_path = work.run(
        "judge-urls", "--input", pages_path, "--rules", rules_path, *site_list_args
    )
    assert work.rows(classified_path, "n", "verdict") == [
        *enumerate(["block", "allow", "allow", "block"])
    ]


def test_mix_shard_tokenize_and_detokenize_round_trip(work):
    rows = [
        (n, generate_text(n, 10), "ka", ("web", "books", "junk")[n % 3])
        for n in range(30)
    ]
    mix_args = "--weights", "web=1", "books=3", "--budget", 200
    mixed_path = work.run(
        "mix-sources", "--input", work.table(rows, DOCUMENTS_SCHEMA), *mix_args
    )
    sharded_path = work.run("shard", "--input", mixed_path, "--shards", 4)
    encoded_path = work.run(
        "tokenize", "--input", sharded_path, "--results", "token_ids"
    )
    decoded_path = work.run("detokenize", "--input", encoded_path)

    assert Counter(work.rows(decoded_path, "source")) == {("web",): 5, ("books",): 15}
    assert work.rows(decoded_path, "shard", "slot") == [divmod(n, 5) for n in range(20)]
    assert work.rows(decoded_path, "doc_id", "decoded_text") == work.rows(
        mixed_path, "doc_id", "text"
    )


def test_format_chats_drops_prefix_snapshots(work):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello")]
    turns = work.table(turns, "conv_id bigint, turn int, role string, text string")
    assert work.rows(
        work.run("format-chats", "--input", turns), "conv_id", "n_turns"
    ) == [(2, 2)]


def test_saved_vector_index_matches_in_memory_index(spark, work):
    vectors = enumerate(np.random.default_rng(1).normal(size=(200, 6)).tolist())
    vectors = work.table(vectors, "vec_id bigint, embedding array<float>")
    index_path = work.run("index-vectors", "--input", vectors, "--confidence", 0.6)
    neighbours_path = work.run(
        "search-vectors", "--input", vectors, "--index", index_path, "--neighbours", 3
    )

    vectors_df = spark.read.parquet(vectors)
    expected = collect_sorted(
        VectorIndex.build(vectors_df, confidence=0.6).search(vectors_df, k=3)
    )
    assert work.rows(neighbours_path, "*") == expected and len(expected) == 600


@pytest.mark.parametrize("reading", [(), ("--whole-files",)])
def test_audit_writes_record_digests_and_findings(work, tmp_path, reading):
    # Synthetic archives; the last one is deliberately corrupted.
    for replica, block in {"a": b"page", "b": b"page", "c": b"pale"}.items():
        (tmp_path / replica).mkdir()
        content = b"WARC/1.1\r\nContent-Length: 4\r\n\r\n%b\r\n\r\n" % block
        (tmp_path / replica / "one.warc").write_bytes(content)
    replica_args = (f"{replica}={tmp_path / replica}" for replica in "abc")
    audit_path = work.run("audit-archives", "--replicas", *replica_args, *reading)
    assert work.rows(f"{audit_path}/records", "replica") == [("a",), ("b",), ("c",)]
    assert work.rows(f"{audit_path}/findings", "replica", "finding") == [
        ("c", "altered")
    ]


def test_invalid_paths_fail_without_side_effects(work, tmp_path):
    documents_path = work.table([(1, "a")], TEXTS_SCHEMA)
    missing_path = tmp_path / "absent"
    assert (
        main(
            [
                "shard",
                "--input",
                documents_path,
                "--shards",
                "2",
                "--output",
                documents_path,
            ]
        )
        == 1
    )
    assert (
        main(
            [
                "compact-digests",
                "--index",
                str(missing_path),
                "--output",
                f"{missing_path}-copy",
            ]
        )
        == 1
    )
    assert work.rows(documents_path, "*") == [(1, "a")] and not missing_path.exists()
