"""End-to-end query and pipeline tests using reference SQL, synthetic cases and empty tables."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rackpulse.catalog import load_sql_definition
from rackpulse.llm.bpe import token_round_trip
from rackpulse.llm.chat import chat_transcripts
from rackpulse.llm.exact_dedup import exact_duplicates
from rackpulse.llm.fixity import audit_replicas
from rackpulse.llm.language_id import document_languages
from rackpulse.llm.mixing import source_mixture
from rackpulse.llm.near_dedup import near_duplicates
from rackpulse.llm.sharding import document_shards
from rackpulse.llm.url_filter import url_verdicts
from rackpulse.llm.vector_search import nearest_embeddings
from rackpulse.llm.warc import read_archives
from rackpulse.sources.scratch import materialize
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    make_df_with_colliding_columns,
    apply_random_edits,
    generate_text,
)


def folder_audit(spark, folder):
    return audit_replicas(read_archives(spark, {"a": folder, "b": folder}), ["a", "b"])


QUERIES = [
    corpus_pipeline.run,
    document_shards,
    source_mixture,
    chat_transcripts,
    token_round_trip,
    nearest_embeddings,
    near_duplicates,
    url_verdicts,
    exact_duplicates,
    document_languages,
    folder_audit,
]


@pytest.fixture(scope="module")
def empty_results(spark, small_dir, tmp_path_factory, run_ahead):
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "embeddings", "pages", "labels", "conversations"):
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")

    def run_query(query):
        return query(spark, str(folder)).collect()

    return run_ahead(test_empty_tables_give_empty_results, run_query, "query")


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_give_empty_results(query, empty_results):
    assert empty_results[query,].result() == []


@pytest.mark.parametrize("query", [exact_duplicates, near_duplicates])
def test_query_matches_reference_sql(compiling, small_dir, query):
    expected = run_sql(load_sql_definition(query.__name__), small_dir)
    assert not all(expected["kept"].to_pylist())
    assert_same_table(query(compiling, small_dir).toArrow(), expected)


def test_each_stage_processes_previous_stage_output(spark):
    languages = sorted(SYLLABLES)
    rows = [
        (n, generate_text(n, 150, languages[n % 3]), languages[n % 3], f"s{n % 2}")
        for n in range(90)
    ]
    rows += [
        (100, None, "ka", "s0"),
        (101, "", None, None),
        (102, "Это другой язык", None, "s0"),
    ]
    rows += [(103, rows[0][1].upper(), "ka", "s0"), rows[1], rows[1]]
    rows += [
        (104, apply_random_edits(rows[3][1], 1, seed=1), "ka", "s1"),
        (None, generate_text(200, 150), None, None),
    ]
    docs = make_df_with_colliding_columns(spark, rows, DOCUMENTS_SCHEMA)
    columns = docs.columns
    id_counts_by_stage = [Counter(row[0] for row in rows)]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, "unused"), name)
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    raw, language_filtered, exact_deduped, near_deduped, mixed, encoded = (
        id_counts_by_stage
    )
    assert raw - language_filtered == Counter([100, 101, 102])
    assert language_filtered - exact_deduped == Counter([0, 1, 1])
    assert exact_deduped - near_deduped == Counter([104])
    source_by_id = {row[0]: row[3] for row in rows}
    assert Counter(map(source_by_id.get, mixed.elements())) == {
        None: 3,
        "s0": 29,
        "s1": 59,
    }
    assert encoded == mixed
    assert all(row.round_trips and len(row.token_ids) >= 150 for row in docs.collect())
