"""Tests for BPE parity with tiktoken, token offsets and lossless decoding."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import struct
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
import tiktoken

from rackpulse.llm import bpe
from rackpulse.llm.tables import read_table
from tests.builders import collect_sorted
from tests.llm.corpus import TEXTS_SCHEMA, make_df_with_colliding_columns, generate_text

TEXT_FRAGMENTS = [
    *"aZ9'.,_{`@ \t\n\r\v\x00\x1c\x85\xa0\u2003\u2028é語🙂\u0301²",
    "'s",
    "'ll",
    "  ",
    " the",
]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer()


@pytest.fixture(scope="module")
def yardstick():
    lines = Path(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_edge_case_texts_produce_correct_ids_offsets_and_bytes(
    spark, tokenizer, yardstick, monkeypatch
):
    monkeypatch.setattr(bpe, "_WORDS_REMEMBERED", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(2)
    texts = [None] * 50 + [
        "",
        "same",
        "same",
        "<|endoftext|>",
        "x" * 20_000,
        generate_text(1, 50_000),
    ]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 40))) for _ in range(600)
    ]
    documents_df = make_df_with_colliding_columns(
        session, [(None, text) for text in texts], TEXTS_SCHEMA, "tokens", "token_ids"
    )
    rows = bpe.decode(
        bpe.encode(documents_df.coalesce(1), tokenizer), tokenizer
    ).collect()

    assert [row.text for row in rows] == texts
    for row in rows:
        text = row.text or ""
        assert row.token_ids == yardstick.encode_ordinary(text)
        assert (row.decoded_bytes, row.decoded_text, row.tokens) == (
            text.encode(),
            text,
            "extra",
        )
        byte_to_char_index = [
            index for index, character in enumerate(text) for _ in character.encode()
        ]
        byte_offsets = accumulate(
            map(len, yardstick.decode_tokens_bytes(row.token_ids)), initial=0
        )
        expected_spans = [
            (byte_to_char_index[start], byte_to_char_index[end - 1] + 1)
            for start, end in pairwise(byte_offsets)
        ]
        assert list(zip(row.token_starts, row.token_ends)) == expected_spans


def test_encode_adds_only_requested_columns(spark, tokenizer, yardstick):
    texts = [None, "", "same", "same", "é語🙂 \n", generate_text(2, 20_000)]
    documents_df = make_df_with_colliding_columns(
        spark, enumerate(texts), TEXTS_SCHEMA, "packed_ids", "token_ids"
    )
    output_columns = ["packed_ids", "decoded_bytes", "round_trips"]
    rows = sorted(bpe.encode(documents_df, tokenizer, output_columns).collect())

    assert [row.text for row in rows] == texts
    for row in rows:
        text = row.text or ""
        ids = yardstick.encode_ordinary(text)
        assert row.packed_ids == struct.pack(f"<{len(ids)}I", *ids)
        assert (row.decoded_bytes, row.round_trips, row.token_ids) == (
            text.encode(),
            True,
            "extra",
        )
    assert (
        bpe.encode(documents_df, tokenizer, ["round_trips"])
        .filter("round_trips")
        .count()
        == 6
    )
    with pytest.raises(ValueError, match="choose results"):
        bpe.encode(documents_df, tokenizer, ["ids"])


def test_decode_preserves_partial_utf8_bytes_and_replaces_unknown_ids(
    spark, tokenizer, yardstick
):
    ids = yardstick.encode_ordinary("a🙂")
    sequences = [ids[:-1], ids[-1:], None, [64, None, -1, 10**6]]
    tokens_df = make_df_with_colliding_columns(
        spark, enumerate(sequences), "n int, token_ids array<int>", "decoded_text"
    )
    head_row, tail_row, null_row, unknown_row = sorted(
        bpe.decode(tokens_df, tokenizer).collect()
    )
    assert head_row.decoded_bytes + tail_row.decoded_bytes == "a🙂".encode()
    assert head_row.decoded_text == "a\ufffd" and set(tail_row.decoded_text) == {
        "\ufffd"
    }
    assert (null_row.decoded_text, unknown_row.decoded_text) == ("", "a" + "\ufffd" * 3)


def test_token_round_trip_hashes_full_documents(spark, small_dir, yardstick):
    expected = []
    for doc_id, text in collect_sorted(
        read_table(spark, small_dir, "documents").select("doc_id", "text")
    ):
        ids = yardstick.encode_ordinary(text)
        contents = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        digests = (hashlib.sha256(content).hexdigest() for content in contents)
        expected.append((doc_id, len(ids), *digests, len(text)))
    assert collect_sorted(bpe.token_round_trip(spark, small_dir)) == expected
