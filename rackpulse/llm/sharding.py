"""Deterministically shuffle a corpus into shards with equal row counts.

Row numbers are derived from row content, so they do not depend on file layout or partitioning. A
keyed permutation maps each row number to a position, and integer division gives the shard and slot.
A data loader can therefore map a row to its location, and back, without a lookup table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.llm.hashing import hash_columns, mix64
from rackpulse.llm.rows import pack, unpack_with_results
from rackpulse.llm.tables import read_table
from rackpulse.llm.text import null_to_empty
from rackpulse.operators.running_totals import with_exclusive_prefix_sums
from rackpulse.sources.scratch import materialize

_RESULT_COLUMNS = ("row_number", "shard", "slot")
_COPIES_PER_RUN = 10_000


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``range(size)`` that uses constant memory.

    A Feistel network permutes the integers below the next power of four. Out-of-range results are
    permuted again until they are in range (cycle walking: Black and Rogaway, 2002), which takes
    fewer than four steps on average.
    """

    size: int
    seed: int = 0
    rounds: int = 8

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map indices to their permuted positions."""
        return self._walk(
            indices, lambda values: self._network(values, self._round_keys())
        )

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map permuted positions back to their original indices."""
        return self._walk(
            positions, lambda values: self._network(values, self._round_keys()[::-1])
        )

    def _round_keys(self) -> np.ndarray:
        return np.random.SeedSequence(self.seed).generate_state(self.rounds, np.uint64)

    def _network(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for key in keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        return (right << half_bits) | left

    def _walk(
        self, start: np.ndarray, step: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(start).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = step(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add each row's global ``row_number``, its ``shard`` and its ``slot`` in that shard.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The row number at a
    given shard and slot is ``FeistelPermutation(count, seed).backward(slot * shards + shard)``.

    Any schema is supported, including nulls and text of any length. Duplicate rows get consecutive
    row numbers and therefore separate slots. Existing columns with the output names are
    overwritten. Empty input returns an empty DataFrame. ``rows`` is evaluated twice and must be
    deterministic.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    numbered, row_count = _assign_row_numbers(pack(rows.drop(*_RESULT_COLUMNS)))
    permutation = FeistelPermutation(row_count, seed)

    @F.pandas_udf("long")
    def position_udf(row_numbers: pd.Series) -> pd.Series:
        return pd.Series(permutation.forward(row_numbers.to_numpy()))

    sharded = numbered.withColumn("position", position_udf("row_number")).withColumns(
        {
            "shard": (F.col("position") % shards).cast("int"),
            "slot": F.expr(f"position DIV {shards}"),
        }
    )
    return unpack_with_results(sharded, *_RESULT_COLUMNS)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, sorted by slot within and across files."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _assign_row_numbers(packed: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with a contiguous ``row_number`` in digest order, and the row count."""
    hashed = packed.withColumn("digest", hash_columns("row"))
    digest_counts = hashed.groupBy("digest").agg(F.count("*").alias("copies"))
    ranges = with_exclusive_prefix_sums(
        digest_counts, ["digest"], {"first": F.col("copies")}
    )
    ranges = materialize(ranges, "row-numbers")
    deduplicated = hashed.dropDuplicates(["digest"]).join(ranges, "digest")

    # Shuffle each distinct row once, then re-expand it. Heavily duplicated rows span several tasks.
    last = F.col("first") + F.col("copies") - 1
    extra_run_starts = F.sequence(
        F.col("first") + _COPIES_PER_RUN, last, F.lit(_COPIES_PER_RUN)
    )
    skewed = deduplicated.where(F.col("copies") > _COPIES_PER_RUN)
    runs = deduplicated.withColumn("start", F.col("first")).union(
        skewed.withColumn("start", F.explode(extra_run_starts)).repartition("start")
    )
    row_numbers = F.sequence(
        "start", F.least(last, F.col("start") + _COPIES_PER_RUN - 1)
    )
    row_count = ranges.agg(F.sum("copies")).first()[0] or 0
    return runs.select("row", F.explode(row_numbers).alias("row_number")), row_count


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards and return each one's location, size and checksum."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"), shards=8)
    content = null_to_empty("text").cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )
