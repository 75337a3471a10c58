"""Repartitioning helpers that keep cores busy and limit memory use per task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackpulse.sources.files import escape_glob

ROWS_PER_TASK = 500_000

# A typical line contains a timestamp, a short server name and a value.
_ESTIMATED_BYTES_PER_LINE = 32


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input before expensive per-row work if most cores would otherwise be idle.

    A compressed file or a topic partition is read by a single task. Large inputs already have
    enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )


def estimate_source_rows(df: DataFrame) -> int:
    """Estimate the row count of the input files of ``df`` without evaluating it.

    Parquet row counts come from file footers. Other formats are estimated from file size.
    """
    spark, row_count = df.sparkSession, 0
    paths = [escape_glob(unquote(uri)) for uri in df.inputFiles()]
    if parquet_paths := [path for path in paths if path.endswith(".parquet")]:
        row_count += spark.read.schema("unread int").parquet(*parquet_paths).count()
    if text_paths := [path for path in paths if not path.endswith(".parquet")]:
        total_bytes = (
            spark.read.format("binaryFile")
            .load(text_paths)
            .agg(F.sum("length"))
            .first()[0]
        )
        row_count += (total_bytes or 0) // _ESTIMATED_BYTES_PER_LINE
    return row_count


def repartition_by_source_size(
    df: DataFrame, keys: Sequence[str], by_range: bool = False
) -> DataFrame:
    """Hash- or range-partition ``df`` by ``keys``, scaling the partition count with source size.

    Adaptive query execution sizes partitions by compressed bytes. Telemetry compresses so well that
    one task would get millions of rows, which need at least 30 times that size to sort or group.
    """
    repartition = df.repartitionByRange if by_range else df.repartition
    num_partitions = math.ceil(estimate_source_rows(df) / ROWS_PER_TASK)
    if num_partitions <= 1:
        return repartition(*keys)
    return repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )
