"""Tests for held-out accuracy, calibration and rejection, using synthetic languages."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from rackpulse.llm import subword_model
from rackpulse.llm.language_id import LanguageIdentifier, document_languages
from rackpulse.llm.tables import read_table
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    TEXTS_SCHEMA,
    make_df_with_colliding_columns,
    generate_text,
)

LANGUAGES = sorted(SYLLABLES)


@pytest.fixture(scope="module")
def identifier(spark):
    true_langs = ["ka"] * 900 + ["vé"] * 80 + ["zr"] * 20
    rows = [
        (n, generate_text(n, 3 + n % 50, lang), lang, None)
        for n, lang in enumerate(true_langs)
    ]
    rows += [rows[0]] * 400 + [
        (None, None, "xx", None),
        (1, "123", "xx", None),
        (2, "a", None, None),
    ]
    return LanguageIdentifier.train(
        make_df_with_colliding_columns(spark, rows, DOCUMENTS_SCHEMA, "draw"),
        sample_size=300,
    )


def test_identifies_unseen_texts_including_rare_languages(spark, identifier):
    rows = [
        (n, generate_text(5000 + n, 20, LANGUAGES[n % 3]).upper()) for n in range(150)
    ]
    predictions = identifier.identify(make_df(spark, rows, TEXTS_SCHEMA)).collect()
    assert identifier.languages == tuple(LANGUAGES)
    assert all(
        row.lang_pred == LANGUAGES[row.doc_id % 3] and not row.rejected
        for row in predictions
    )


def test_rejects_non_alphabetic_and_unknown_language_texts_and_scores_long_texts_in_full(
    spark, identifier
):
    mixed_language_text = (
        generate_text(1, 15_000, "ka") + " " + generate_text(2, 150_000, "zr")
    )
    texts = [
        None,
        "",
        "12 ... \u0301 🙂",
        "Это другой язык",
        "完全不同的语言",
        mixed_language_text,
    ]
    documents_df = make_df_with_colliding_columns(
        spark, enumerate(texts), TEXTS_SCHEMA, "judgement", "rejected"
    )
    predictions = collect_sorted(
        identifier.identify(documents_df).select(
            "doc_id", "lang_pred", "score", "rejected"
        )
    )
    assert predictions[:3] == [(n, "und", 0.0, True) for n in range(3)]
    assert all(
        lang in LANGUAGES and score < 0.5 and rejected
        for _, lang, score, rejected in predictions[3:5]
    )
    assert predictions[5][1] == "zr"
    accepted_df = identifier.keep_accepted(documents_df)
    assert accepted_df.columns == documents_df.columns and [
        row.doc_id for row in accepted_df.collect()
    ] == [5]


def test_scores_are_calibrated_under_label_noise(spark):
    rng = random.Random(4)
    true_langs = [LANGUAGES[n % 3] for n in range(2400)]
    noisy_labels = [
        lang if rng.random() < 0.55 else rng.choice(LANGUAGES) for lang in true_langs
    ]
    rows = [
        (n, generate_text(n, 40, true_langs[n]), noisy_labels[n], None)
        for n in range(2400)
    ]
    identifier = LanguageIdentifier.train(make_df(spark, rows[:1800], DOCUMENTS_SCHEMA))
    predictions = identifier.identify(
        make_df(spark, rows[1800:], DOCUMENTS_SCHEMA)
    ).toPandas()
    assert predictions.score.mean() == pytest.approx(
        (predictions.lang == predictions.lang_pred).mean(), abs=0.07
    )
    assert predictions.rejected.mean() < 0.03


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("ka", ("ka", 1.0))]
)
def test_does_not_reject_when_trained_on_too_few_labels(spark, lang, expected):
    documents_df = make_df(spark, [(1, "kaki mo", lang, None)], DOCUMENTS_SCHEMA)
    predictions_df = LanguageIdentifier.train(documents_df).identify(documents_df)
    assert collect_sorted(predictions_df.select("lang_pred", "score", "rejected")) == [
        (*expected, False)
    ]


def test_subwords_are_independent_of_chunk_boundaries(monkeypatch):
    hasher = subword_model.SubwordHasher()
    expected = Counter(np.concatenate(list(hasher.subwords(generate_text(1)))))
    monkeypatch.setattr(subword_model, "_CHARS_PER_STEP", 7)
    assert Counter(np.concatenate(list(hasher.subwords(generate_text(1))))) == expected


def test_accuracy_on_held_out_sample_documents(spark, medium_dir):
    ground_truth = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "lang").collect()
    )
    rows = document_languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == ground_truth[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
    assert (
        len(rows) == len(ground_truth)
        and np.mean([row.rejected for row in rows]) < 0.02
    )
