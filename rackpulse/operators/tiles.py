"""Pairwise comparison of rows and their candidates in tiles of bounded size.

A join would emit a row for every candidate pair. Instead, each task compares two small chunks with
matrix operations and returns only a summary. Large cells are split into multiple tiles.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackpulse.sources.scratch import materialize

_TILE_KEY = ("cell", "left_chunk", "right_chunk")


def compare_in_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    compare_fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Apply ``compare_fn`` per tile, covering each left-right pair in a ``cell`` exactly once.

    Both inputs need ``id`` and ``cell`` columns and are scanned twice. Each side of a tile is
    non-empty and limited to roughly ``tile_rows`` rows.
    """

    def count_chunks(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / tile_rows).alias(f"{side}_chunks")
        )

    chunk_counts = count_chunks(left_df, "left").join(
        count_chunks(right_df, "right"), "cell"
    )
    chunk_counts = materialize(chunk_counts, "tile-layout")
    # An explicit partition count stops AQE from coalescing tiles that are small but compute-heavy.
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        other_chunk_ids = F.sequence(
            F.lit(0).cast("long"), F.col(f"{other_side}_chunks") - 1
        )
        return (
            df.toDF(*df.columns)
            .join(chunk_counts, "cell")
            .withColumn(
                f"{side}_chunk", F.pmod(F.xxhash64("id"), F.col(f"{side}_chunks"))
            )
            .withColumn(f"{other_side}_chunk", F.explode(other_chunk_ids))
            .drop("left_chunks", "right_chunks")
            .repartition(num_partitions, *_TILE_KEY)
        )

    def compare_if_nonempty(
        left_pdf: pd.DataFrame, right_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if left_pdf.empty or right_pdf.empty:
            return pd.DataFrame()
        return compare_fn(left_pdf, right_pdf)

    left_tiles = assign_tiles(left_df, "left", "right").groupBy(*_TILE_KEY)
    right_tiles = assign_tiles(right_df, "right", "left").groupBy(*_TILE_KEY)
    return left_tiles.cogroup(right_tiles).applyInPandas(compare_if_nonempty, schema)
