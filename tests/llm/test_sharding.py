"""Tests that the permutation is bijective and shards are balanced, gapless and deterministic."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from rackpulse.llm import sharding
from rackpulse.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import TEXTS_SCHEMA, make_df_with_colliding_columns, generate_text

ROWS = [(n, generate_text(n, 5)) for n in range(40)] + [(7, "copy")] * 25
ROWS += [(None, None), (None, None), (50, ""), (50, None), (51, "long " * 200_000)]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=3)
    positions = permutation.forward(np.arange(size))
    assert sorted(positions) == list(range(size))
    assert list(permutation.backward(positions)) == list(range(size))


def test_permutation_shuffles_by_seed_and_supports_large_domains():
    indices = np.arange(10_000)
    positions_a, positions_b = (
        FeistelPermutation(10_000, seed).forward(indices) for seed in (1, 2)
    )
    assert (
        np.abs(np.corrcoef([indices, positions_a, positions_b]) - np.eye(3)).max()
        < 0.04
    )
    large_permutation = FeistelPermutation(3 * 10**12)
    assert list(large_permutation.backward(large_permutation.forward(indices))) == list(
        indices
    )
    with pytest.raises(ValueError):
        large_permutation.forward(np.array([-1]))


def test_edge_case_and_duplicate_rows_get_unique_deterministic_slots(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(sharding, "_COPIES_PER_RUN", 10)
    documents = make_df_with_colliding_columns(spark, ROWS, TEXTS_SCHEMA)
    sharded_df = assign_shards(documents, shards=3, seed=5)
    rows = sharded_df.collect()
    assert sharded_df.columns == [
        *documents.drop("Shard").columns,
        "row_number",
        "shard",
        "slot",
    ]
    assert Counter(row[:2] for row in rows) == Counter(ROWS)
    positions = np.array([row.slot * 3 + row.shard for row in rows])
    assert sorted(positions) == list(range(len(ROWS)))
    row_numbers = FeistelPermutation(len(ROWS), 5).backward(positions)
    assert list(row_numbers) == [row.row_number for row in rows]

    reordered_df = make_df_with_colliding_columns(
        spark, ROWS[::-1], TEXTS_SCHEMA
    ).repartition(4)
    assert set(assign_shards(reordered_df, shards=3, seed=5).collect()) == set(rows)

    write_shards(sharded_df, f"{tmp_path}/shards")
    part_files = sorted(tmp_path.glob("shards/shard=1/part-*"))
    slots = [
        slot for path in part_files for slot in pq.read_table(path)["slot"].to_pylist()
    ]
    assert slots == list(range(23))
