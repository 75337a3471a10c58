"""Prefix sums over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackpulse.sources.scratch import materialize


def with_exclusive_prefix_sums(
    df: DataFrame,
    order_cols: Sequence[str],
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a column per entry in ``amounts`` with its sum over the preceding rows of the group.

    A plain window would send a whole group to one task. Instead, rows are range-partitioned into
    blocks that are summed independently, and only the block totals are accumulated across a group.
    ``order_cols`` must uniquely identify the rows of a group, and amounts must be non-null.
    """
    partitioned_df = df.repartitionByRange(*within, *order_cols)
    blocks = materialize(
        partitioned_df.withColumn("_block", F.spark_partition_id()), "sorted-blocks"
    )
    blocks = blocks.withColumn("_piece", F.struct(*within, "_block"))

    def with_preceding_frame(window: Window) -> Window:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    group_cols = [F.col("_piece")[name] for name in within] or [
        F.col("_piece").isNull()
    ]
    preceding_blocks = with_preceding_frame(
        Window.partitionBy(*group_cols).orderBy("_piece._block")
    )
    block_totals = blocks.groupBy("_piece").agg(
        *(F.sum(amounts[name]).alias(name) for name in amounts)
    )
    offset = F.struct(
        *(F.sum(name).over(preceding_blocks).alias(name) for name in amounts)
    )
    has_preceding_block = F.count("*").over(preceding_blocks) > 0
    block_offsets = block_totals.select(
        "_piece", offset.alias("_carried"), has_preceding_block.alias("_continues")
    )
    # Only a block's first group can start in an earlier block, so the broadcast has at most one
    # row per shuffle partition.
    joined_df = blocks.join(
        F.broadcast(block_offsets.filter("_continues")), "_piece", "left"
    )

    preceding_rows = with_preceding_frame(
        Window.partitionBy("_piece").orderBy(*order_cols)
    )

    def compute_prefix_sum(name: str) -> Column:
        local_sum = F.sum(amounts[name]).over(preceding_rows)
        return (F.zeroifnull(F.col("_carried")[name]) + F.zeroifnull(local_sum)).alias(
            name
        )

    return joined_df.select(*df.columns, *map(compute_prefix_sum, amounts))
