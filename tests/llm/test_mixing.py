"""Tests that source mixtures meet their targets using full epochs, then quality-weighted sampling."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rackpulse.llm.mixing import round_robin_weights, mix, named_weights, plan_mixture
from tests.builders import make_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_df_with_colliding_columns,
    generate_text,
)


def compute_expected_targets(sizes, weights, budget):
    """Compute per-source targets, capping each at three epochs and redistributing the excess."""
    targets = {}
    while True:
        uncapped = sizes.keys() - targets.keys()
        share = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if share * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {source: share * weights[source] for source in uncapped}
        targets |= capped


def test_targets_are_capped_redistributed_and_met_within_half_a_document(spark):
    counts = {"Z": 300, "a": 40, "b": 4, "blank": 0, "é": 25, None: 70}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, generate_text(n, 5 + n % 11), None, source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (900, None, None, "blank"),
        (901, " \t", None, "blank"),
        (902, "", None, "a"),
    ]
    rows += [
        (None, "no\u00a0id at\vall", None, "a"),
        (903, "#$ %", None, "Z"),
        rows[0],
        rows[0],
    ]
    planned = plan_mixture(
        make_df_with_colliding_columns(spark, rows, DOCUMENTS_SCHEMA),
        round_robin_weights([1, 2, 3]),
    ).collect()

    sizes = Counter({source: 0 for source in counts})
    for _, text, _, source in rows:
        sizes[source] += len((text or "").encode().split())
    targets = compute_expected_targets(
        sizes, dict(zip(counts, [1, 2, 3] * 2)), sizes.total()
    )
    assert Counter(row[:4] for row in planned) == Counter(rows)
    assert targets["b"] == 3 * sizes["b"] and targets["Z"] < sizes["Z"]
    for source, target in targets.items():
        source_rows = [row for row in planned if row.source == source]
        epochs = target // sizes[source] if sizes[source] else 0
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 3)}
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 15 / 2
    assert len({row.copies for row in planned if row.doc_id == 0}) == 1


def test_mix_favours_quality_preserves_columns_and_is_independent_of_partitioning(
    spark,
):
    rows = [(n, "a word", None, "web") for n in range(2000)]
    rows += [
        (5000, "long " * 100_000, None, "books"),
        (5001, "a word", None, "unlisted"),
    ]
    documents = make_df_with_colliding_columns(spark, rows, DOCUMENTS_SCHEMA)
    quality = F.when(F.col("doc_id") % 4 == 0, 9).when(F.col("doc_id") % 4 == 1, 1)
    weights = named_weights({"web": 1, "books": 1000.0})

    def count_sampled_ids(df):
        mixed_df = mix(df, weights, budget=200_200, quality=quality)
        assert mixed_df.columns == df.columns
        return Counter(row.doc_id for row in mixed_df.select("doc_id").collect())

    copies = count_sampled_ids(documents)
    assert copies == count_sampled_ids(documents.repartition(5))
    assert copies.pop(5000) == 2 and copies.total() == 100
    quality_group_counts = Counter(doc_id % 4 for doc_id in copies)
    assert set(quality_group_counts) == {0, 1} and 80 <= quality_group_counts[0] <= 97


def test_duplicate_rows_are_partially_sampled_to_meet_budget(spark):
    rows = [
        (7, "the same page", f"lang{n % 3}", source)
        for n in range(300)
        for source in "ab"
    ]
    rows += [(None, "no id", None, None)] * 200 + [
        (n, "x", None, "c") for n in range(500)
    ]
    documents = make_df_with_colliding_columns(
        spark, rows, DOCUMENTS_SCHEMA, "serial", "drawn", "room"
    )
    weights = named_weights({"a": 150, "b": 1200, "c": 70}, others=100)

    planned = plan_mixture(documents, weights, budget=1520).collect()
    assert Counter(row[:4] for row in planned) == Counter(rows)
    sampled_sizes = Counter()
    for row in planned:
        sampled_sizes[row.source] += row.size * row.copies
    assert sampled_sizes == {"a": 150, "b": 1200, "c": 70, None: 100}

    mixed = mix(documents, weights, budget=1520).collect()
    assert Counter(row.source for row in mixed) == {
        "a": 50,
        "b": 400,
        "c": 70,
        None: 50,
    }
    assert Counter(mixed) == Counter(
        mix(documents.repartition(5), weights, budget=1520).collect()
    )


def test_budget_above_all_caps_uses_max_epochs_without_python_udfs(spark, capsys):
    documents = make_df(
        spark, [(1, "one two", None, "a"), (2, "three", None, "b")], DOCUMENTS_SCHEMA
    )
    planned_df = plan_mixture(documents, named_weights({}, others=1.0), budget=1e9)
    assert [(row.target, row.copies) for row in sorted(planned_df.collect())] == [
        (6, 3),
        (3, 3),
    ]
    planned_df.explain()
    assert "Python" not in capsys.readouterr().out
