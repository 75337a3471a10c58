"""Tests for deduplicating chat snapshots to the longest conversations. All turns are synthetic."""

from __future__ import annotations

import random
from collections import Counter

from rackpulse.llm.chat import format_conversations
from tests.builders import make_df
from tests.llm.corpus import make_df_with_colliding_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_drops_prefix_snapshots_and_splits_long_conversations(spark):
    rng = random.Random(1)
    turn_choices = [("user", "hi"), ("assistant", "hi"), ("assistant", "héllo 🙂")]
    logs = {
        n: tuple(rng.choices(turn_choices, k=rng.randint(1, 5))) for n in range(150)
    }
    logs[150] = tuple(rng.choices(turn_choices, k=400))
    logs[151] = logs[150][:399]
    rows = [
        (n, 3 * index + n, *turn)
        for n, log in logs.items()
        for index, turn in enumerate(log)
    ]
    rng.shuffle(rows)
    parts = sorted(
        format_conversations(
            make_df(spark, rows, TURNS_SCHEMA), row_chars=500
        ).collect()
    )

    prefixes = {log[:end] for log in logs.values() for end in range(len(log))}
    min_id_by_log = {log: n for n, log in reversed(logs.items()) if log not in prefixes}
    assert {part.conv_id for part in parts} == set(min_id_by_log.values())
    for log, conv_id in min_id_by_log.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert "".join(part.text for part in conv_parts) == render_chatml(log)
        assert sum(part.n_turns for part in conv_parts) == len(log)
        assert {part.copies for part in conv_parts} == {Counter(logs.values())[log]}
        training_targets = [
            part.text[start:end]
            for part in conv_parts
            for start, end in part.trained_spans
        ]
        assert training_targets == [
            f"{text}<|im_end|>\n" for role, text in log if role == "assistant"
        ]
    assert max(len(part.text) for part in parts) < 550


def test_handles_nulls_ties_and_duplicate_turns(spark):
    long_text = "word " * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, None, None),
        (1, 5, None, None),
        (None, 0, "user", ""),
    ]
    rows += [(2, 0, "user", long_text), (2, 1, "user", "more")]
    rows += [
        (3, 0, "user", "a"),
        (3, 0, "user", "b"),
        (4, 9, "user", "b"),
        (4, 9, "user", "a"),
    ]
    result = format_conversations(
        make_df_with_colliding_columns(
            spark, rows, TURNS_SCHEMA, "log", "part", "place"
        )
    ).collect()
    texts = {(row.conv_id, row.part): row.text for row in result}
    tied_turns = [("user", "a"), ("user", "b")]
    assert texts.pop((3, 0)) in (
        render_chatml(tied_turns),
        render_chatml(tied_turns[::-1]),
    )
    assert texts == {
        (1, 0): render_chatml([("unknown", ""), ("user", "last")]),
        (None, 0): render_chatml([("user", "")]),
        (2, 0): render_chatml([("user", long_text)]),
        (2, 1): render_chatml([("user", "more")]),
    }
