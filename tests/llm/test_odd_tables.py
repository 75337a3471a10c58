"""End-to-end query tests on tables with nulls, duplicate rows and colliding column names."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rackpulse.llm.bpe import token_round_trip
from rackpulse.llm.chat import chat_transcripts
from rackpulse.llm.exact_dedup import exact_duplicates
from rackpulse.llm.language_id import document_languages
from rackpulse.llm.mixing import source_mixture
from rackpulse.llm.near_dedup import near_duplicates
from rackpulse.llm.sharding import document_shards
from rackpulse.llm.url_filter import url_verdicts
from rackpulse.llm.vector_search import nearest_embeddings
from tests.llm.corpus import COLLIDING_COLUMNS

TABLES = ("documents", "embeddings", "pages", "labels", "conversations")
OUTPUT_COLUMN_NAMES = (
    "slot",
    "target",
    "kept",
    "held_out",
    "host",
    "rank",
    "part",
    "token_ids",
    "a`b",
)
# Spark cannot compare or hash maps, so they are the worst-case type for extra columns.
EXTRA_COLUMN_VALUE = pa.scalar([("extra", 1)], pa.map_(pa.string(), pa.int32()))

# Maps each row-level query to its input table and expected output for an all-null row.
ROW_LEVEL_QUERIES = {
    document_shards: ("documents", {"size": 1, "text_crc32": 0}),
    source_mixture: ("documents", {"size": 0, "taken": 0}),
    token_round_trip: ("documents", {"n_tokens": 0, "chars_covered": 0}),
    near_duplicates: (
        "documents",
        {"n_shingles": 0, "component_id": None, "kept": True},
    ),
    exact_duplicates: ("documents", {"keep_id": None, "group_size": 2, "kept": True}),
    document_languages: (
        "documents",
        {"lang_pred": "und", "score": 0.0, "held_out": False},
    ),
    url_verdicts: ("pages", {"host": "", "path": "", "rule": None, "verdict": "allow"}),
}
QUERIES = [
    corpus_pipeline.run,
    chat_transcripts,
    nearest_embeddings,
    *ROW_LEVEL_QUERIES,
]


def spoiled(table):
    """Return the first 60 rows with duplicates, nulls and colliding columns added.

    Repeats two rows, adds one row per column with that column null, and adds an all-null row.
    """
    rows = table.slice(0, 60).to_pylist()
    rows_with_nulls = [
        row | {name: None} for row, name in zip(rows[2:], table.column_names)
    ]
    table = pa.Table.from_pylist(
        [*rows, *rows[:2] * 3, *rows_with_nulls, {}], table.schema
    )
    for name in (*COLLIDING_COLUMNS, *OUTPUT_COLUMN_NAMES):
        table = table.append_column(name, pa.repeat(EXTRA_COLUMN_VALUE, len(table)))
    return table


def only_nulls(table):
    return pa.Table.from_pylist([{}, {}], table.schema)


def write_modified_tables(small_dir, output_dir, transform):
    for name in TABLES:
        table = pq.read_table(f"{small_dir}/{name}.parquet").replace_schema_metadata()
        pq.write_table(transform(table), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def spoiled_dir(small_dir, tmp_path_factory):
    return write_modified_tables(small_dir, tmp_path_factory.mktemp("spoiled"), spoiled)


@pytest.fixture(scope="module")
def spoiled_results(compiling, spoiled_dir, run_ahead):
    def run_query(query):
        return query(compiling, spoiled_dir).collect()

    return run_ahead(
        test_odd_rows_and_columns_cost_no_row_its_answer, run_query, "query"
    )


@pytest.fixture(scope="module")
def null_results(spark, small_dir, tmp_path_factory, run_ahead):
    data_dir = write_modified_tables(
        small_dir, tmp_path_factory.mktemp("nulls"), only_nulls
    )

    def run_query(query):
        return query(spark, data_dir).collect()

    return run_ahead(test_rows_of_nulls_have_their_stated_results, run_query, "query")


@pytest.mark.parametrize("query", QUERIES)
def test_odd_rows_and_columns_cost_no_row_its_answer(
    query, spoiled_dir, spoiled_results
):
    def read_ids(table):
        return pq.read_table(f"{spoiled_dir}/{table}.parquet")[0].to_pylist()

    rows = spoiled_results[query,].result()
    id_counts = Counter(row[0] for row in rows)
    if query in ROW_LEVEL_QUERIES:
        assert id_counts == Counter(read_ids(ROW_LEVEL_QUERIES[query][0]))
    elif query is nearest_embeddings:
        assert id_counts == {
            vec_id: 20
            for vec_id in set(read_ids("embeddings")) - {None}
            if vec_id % 20 == 0
        }
    elif query is chat_transcripts:
        assert sum(row.copies for row in rows) == len(set(read_ids("conversations")))
    else:
        assert id_counts and set(id_counts) <= set(read_ids("documents"))
        assert all(
            row.round_trips and row["row"] == row["a`b"] == {"extra": 1} for row in rows
        )


@pytest.mark.parametrize("query", QUERIES)
def test_rows_of_nulls_have_their_stated_results(query, null_results):
    rows = null_results[query,].result()
    if query in ROW_LEVEL_QUERIES:
        expected = ROW_LEVEL_QUERIES[query][1]
        assert [{name: row[name] for name in expected} for row in rows] == [
            expected
        ] * 2
    elif query is chat_transcripts:
        assert [row.text for row in rows] == ["<|im_start|>unknown\n<|im_end|>\n"]
    else:
        assert rows == []
