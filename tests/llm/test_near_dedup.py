"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest

from rackpulse.llm.minhash import CirculantMinHash, SimilarityConfig
from rackpulse.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    make_df_with_colliding_columns,
    apply_random_edits,
    generate_text,
)


def brute_force_dedup(texts, width):
    shingles = []
    for text in texts:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        starts = range(max(1, len(words) - width + 1) if words else 0)
        shingles.append({tuple(words[start : start + width]) for start in starts})
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def test_signatures_estimate_jaccard_and_use_a_circulant_permutation():
    hasher = CirculantMinHash(SimilarityConfig())
    hashes = np.random.default_rng(1).integers(
        1 << 63, size=(200, 100), dtype=np.uint64
    )
    left, right = (
        np.stack([hasher.signature(row[part]) for row in hashes])
        for part in (slice(0, 90), slice(10, 100))
    )
    assert np.mean(left == right) == pytest.approx(0.8, abs=0.01)
    assert (hasher.buckets(left) == hasher.buckets(right)).any(axis=1).all()
    sketches = [
        hasher.sketches(signatures, np.full(200, 90)) for signatures in (left, right)
    ]
    assert (hasher.may_link(sketches[0][:, None], sketches[1]) == np.eye(200)).all()

    adjacent = np.argsort(hasher._tables[0])[[-1, 0]].astype(np.uint64)
    assert list(hasher.signature(adjacent[:1])[1:]) == list(
        hasher.signature(adjacent[1:])[:-1]
    )


@pytest.mark.parametrize(("width", "batch_rows"), [(2, 6), (5, 256)])
def test_components_match_brute_force_for_transitive_and_borderline_duplicates(
    spark, width, batch_rows
):
    base_text = generate_text(1, 120)
    words = [f"w{n}" for n in range(400)]
    texts = [apply_random_edits(base_text, n % 13, seed=n) for n in range(130)]
    texts += [" ".join(words[start : start + 100]) for start in range(290, 0, -10)]
    texts += [
        f"{generate_text(2, 70)} {generate_text(100 + n, 8 + n % 9)}" for n in range(40)
    ]
    texts += [generate_text(200 + n) for n in range(20)] + [base_text] * 30
    texts += [None, "", " \n", "", "One", "oNE\t", "É", "é", "a b", "a\u00a0b", "a  b"]
    texts += ["p q r s t u", "p q r s t", "p q r s t u v w x", "p q r s t u v w"]
    texts += [
        generate_text(3, 30_000),
        apply_random_edits(generate_text(3, 30_000), 300, seed=1),
        generate_text(3, 15_000),
    ]
    documents = make_df(spark, enumerate(texts), TEXTS_SCHEMA)
    result_df = find_near_duplicates(documents, SimilarityConfig(width), batch_rows)
    assert collect_sorted(result_df) == brute_force_dedup(texts, width)


def test_keeps_one_full_row_per_component_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 200) for seed in (1, 2, 3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (9, apply_random_edits(text_a, 1, 0)),
        (5, text_b),
        (None, text_c),
    ]
    rows += [(7, None), (8, None), (8, None)]
    documents = make_df_with_colliding_columns(
        spark, rows, TEXTS_SCHEMA, "node", "component", "keeper", "signed"
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    expected = [
        (None, text_c),
        *sorted([(5, text_a), (5, text_b)]),
        (7, None),
        (8, None),
    ]
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == expected
