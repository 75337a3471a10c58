"""Sliding time window aggregation without joining samples to a table of windows.

The windows containing a timestamp are computed arithmetically. Rows are shuffled once, by key and
*block* (about an hour of window starts), and only then exploded into their windows. Exploded rows
and gap-filled windows are therefore never shuffled, and no task receives a key's entire history.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackpulse.functions.clock import HOUR, floor_to_multiple
from rackpulse.sources.splits import repartition_by_source_size

_WINDOWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class TimeSpan:
    """The min and max timestamp of a dataset in seconds; both are None if none is valid."""

    earliest: int | None
    latest: int | None

    @classmethod
    def of(
        cls, rows: DataFrame, start_col: str = "ts_sec", end_col: str = "ts_sec"
    ) -> TimeSpan:
        return cls(*rows.agg(F.min(start_col), F.max(end_col)).first())

    @property
    def is_empty(self) -> bool:
        return self.earliest is None

    def __or__(self, other: TimeSpan) -> TimeSpan:
        """Return the smallest span that covers both spans."""
        if self.is_empty or other.is_empty:
            return other if self.is_empty else self
        return TimeSpan(
            min(self.earliest, other.earliest), max(self.latest, other.latest)
        )


@dataclass(frozen=True)
class WindowGrid:
    """Half-open sliding windows of ``size`` seconds, starting every ``slide`` seconds.

    Windows start at every multiple of ``slide`` unless the grid is bounded by ``starts``.
    """

    size: int = 30
    slide: int = 10
    starts: range | None = None

    def __post_init__(self) -> None:
        if self.size < 1 or self.slide < 1:
            raise ValueError("window size and slide must be at least one second")

    def anchored_in(self, span: TimeSpan) -> WindowGrid:
        """Return a grid with window starts from ``span.earliest`` to ``span.latest`` (exclusive)."""
        bounds = (0, 0) if span.is_empty else (span.earliest, span.latest)
        return replace(self, starts=range(*bounds, self.slide))

    def aligned_over(self, span: TimeSpan) -> WindowGrid:
        """Return a slide-aligned grid with a window start for each slide that overlaps the span."""
        if span.is_empty:
            return replace(self, starts=range(0, 0, self.slide))
        first_start = span.earliest - span.earliest % self.slide
        return replace(self, starts=range(first_start, span.latest + 1, self.slide))

    @property
    def pane(self) -> int:
        """The pane size: the longest interval whose timestamps all belong to the same windows."""
        return math.gcd(self.size, self.slide)

    @property
    def block(self) -> int:
        """The block size: the range of window starts aggregated together, in seconds."""
        return max(HOUR, self.size, self.slide) // self.slide * self.slide

    def starts_holding(self, timestamp: Column) -> tuple[Column, Column]:
        """Return the first and last start of windows containing a timestamp; first > last if none."""
        first_start = self._floor(timestamp - self.size, self.slide) + self.slide
        last_start = self._floor(timestamp, self.slide)
        if self.starts is None:
            return first_start, last_start
        min_start, max_start = self.start_bounds()
        return F.greatest(first_start, min_start), F.least(last_start, max_start)

    def start_bounds(self) -> tuple[Column, Column]:
        """Return the first and last window start of a bounded grid; first > last if it is empty."""
        last_start = self.starts.start + (len(self.starts) - 1) * self.slide
        return F.lit(self.starts.start).cast("long"), F.lit(last_start).cast("long")

    def block_of(self, window_start: Column) -> Column:
        """Return the start of the block that contains ``window_start``."""
        return self._floor(window_start, self.block)

    def _floor(self, timestamp: Column, step: int) -> Column:
        offset = 0 if self.starts is None else self.starts.start % self.slide
        return floor_to_multiple(timestamp - offset, step) + offset


def assign_window_ranges(rows: DataFrame, grid: WindowGrid) -> DataFrame:
    """Replace each row's ``ts_sec`` with the windows that contain it, as one range per block."""
    timestamped = rows.filter(F.col("ts_sec").isNotNull())
    return _split_at_block_boundaries(
        timestamped, grid, *grid.starts_holding(F.col("ts_sec"))
    ).drop("ts_sec")


def assign_full_grid_ranges(keys_df: DataFrame, grid: WindowGrid) -> DataFrame:
    """Assign every window of a bounded grid to each row, as one range per block."""
    return _split_at_block_boundaries(keys_df, grid, *grid.start_bounds())


def explode_windows(ranges: DataFrame, grid: WindowGrid) -> DataFrame:
    """Explode each window range into one row per window, identified by ``win_start``."""
    starts = F.sequence("from_start", "to_start", F.lit(grid.slide))
    return ranges.withColumn("win_start", F.explode(starts)).drop(
        "from_start", "to_start"
    )


def aggregate_ranges(
    ranges: DataFrame,
    keys: Sequence[str],
    grid: WindowGrid,
    aggregates: Sequence[Column],
    ordered: bool = False,
    result_rows: int = 0,
) -> DataFrame:
    """Aggregate rows with assigned window ranges by key and ``win_start``.

    If ``ordered`` is set, the single shuffle uses range partitioning, so the result is sorted by key
    and ``win_start`` without a second shuffle. Adaptive query execution sizes tasks by shuffle bytes,
    a poor estimate when one row expands to a whole block. Pass ``result_rows`` to size tasks by
    output row count; otherwise they are sized by source row count.
    """
    partition_args = [*keys, "block"]
    if result_rows > _WINDOWS_PER_TASK:
        parallelism = ranges.sparkSession.sparkContext.defaultParallelism
        partition_args.insert(
            0, max(parallelism, math.ceil(result_rows / _WINDOWS_PER_TASK))
        )
    repartition = ranges.repartitionByRange if ordered else ranges.repartition
    partitioned = (
        repartition(*partition_args)
        if result_rows
        else repartition_by_source_size(ranges, partition_args, ordered)
    )
    exploded = explode_windows(partitioned, grid)
    windows = (
        exploded.groupBy(*keys, "block", "win_start").agg(*aggregates).drop("block")
    )
    return windows.sortWithinPartitions(*keys, "win_start") if ordered else windows


def aggregate_windows(
    rows: DataFrame,
    keys: Sequence[str],
    grid: WindowGrid,
    aggregates: Sequence[Column],
    ordered: bool = False,
) -> DataFrame:
    """Aggregate rows by key and sliding window, omitting empty windows.

    Pre-aggregate ``rows`` to a few per key and second to keep the size of each block bounded.
    """
    return aggregate_ranges(
        assign_window_ranges(rows, grid), keys, grid, aggregates, ordered
    )


def _split_at_block_boundaries(
    rows: DataFrame, grid: WindowGrid, first_start: Column, last_start: Column
) -> DataFrame:
    ranges = rows.withColumns({"from_start": first_start, "to_start": last_start})
    first_start = F.col("from_start")
    last_start = F.col("to_start")
    block = F.col("block")
    blocks = F.sequence(
        grid.block_of(first_start), grid.block_of(last_start), F.lit(grid.block)
    )
    return ranges.withColumn(
        "block", F.explode(F.when(first_start <= last_start, blocks))
    ).withColumns(
        {
            "from_start": F.greatest(first_start, block),
            "to_start": F.least(last_start, block + (grid.block - grid.slide)),
        }
    )
