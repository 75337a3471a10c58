"""Incremental refresh of a stored network and disk report.

The report is partitioned by *block*, about an hour of windows. A server's block is *stale* if a new
sample falls into it, or if it is missing rows because the server is new or the grid has grown.
Only stale blocks are recomputed, using just the time range of the landed tables they depend on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.clock import timestamp_string_between
from rackpulse.metrics import NET_DISK, Thresholds
from rackpulse.operators.readings import parse_samples
from rackpulse.operators.routing import NET_DISK_CONSUMER
from rackpulse.operators.windows import (
    TimeSpan,
    WindowGrid,
    aggregate_ranges,
    assign_full_grid_ranges,
    assign_window_ranges,
)
from rackpulse.plans.reports.net_disk import (
    PEAK_COLUMN,
    NetDiskReportInput,
    pane_peaks,
    peak_aggregates,
    report_rows,
)
from rackpulse.sources.files import HadoopPath, OwnedFolder
from rackpulse.sources.samples import load_landed
from rackpulse.sources.scratch import materialize, create_scratch_folder
from rackpulse.sources.tables import Table
from rackpulse.sources.topics import load_records

_REPORT_SCHEMA = """
    server_id string, win_start bigint, window_start string, window_end string,
    max_net_in double, max_disk_io double, alert string, block bigint
"""
_BLOCK_KEY = ["server_id", "block"]
_BUILT = "_BUILT"
_PENDING_REFRESHES_DIR = "_refreshes"
_CLOSED_MARKER = "_CLOSED"


class StoredReport:
    """The network and disk report as a table. Use the same grid and thresholds for every run."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Thresholds = Thresholds(),
        grid: WindowGrid = WindowGrid(),
    ):
        self.table = Table(spark, path, _REPORT_SCHEMA, ["block"])
        self.thresholds = thresholds
        self.grid = grid

    def read(self) -> DataFrame:
        return self.table.read().drop("block")

    def build(self, landed: DataFrame) -> None:
        """Overwrite the table with the report built from ``landed``."""
        report = NetDiskReportInput.of(landed, self.grid).report(self.thresholds)
        self.table.overwrite(self._in_blocks(report))
        (self.table.folder / _BUILT).touch()

    def refresh(self, landed: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Upsert the report rows changed by ``new_rows`` and return them with their ``action``.

        ``landed`` must contain all earlier rows and may also include ``new_rows``. Rerunning an
        interrupted refresh completes it.
        """
        self.table.recover()
        if self.table.is_empty() or not (self.table.folder / _BUILT).exists():
            self.build(landed.unionByName(new_rows))
            return self.read().withColumn("action", F.lit("inserted"))

        interrupted_markers = self._stopped_refreshes()
        stored_blocks = (
            self._counted_blocks() if interrupted_markers else self._complete_blocks()
        )
        recomputed, stored = self._recompute_stale(
            landed, NetDiskReportInput.of(new_rows, self.grid), stored_blocks
        )
        changes = materialize(_find_changed_rows(recomputed, stored), "report-changes")
        updates = changes.filter(F.col("action") == "updated").drop("action")

        def apply_updates(existing: DataFrame) -> DataFrame:
            return existing.join(
                updates, _report_join_condition(existing, updates), "left_anti"
            ).unionByName(updates)

        pending_marker = OwnedFolder(
            self.table.spark,
            f"{self.table.folder.path}/{_PENDING_REFRESHES_DIR}/{uuid.uuid4()}",
        )
        self.table.rewrite(self.table.partitions_of(updates), apply_updates)
        self.table.append(changes.filter(F.col("action") == "inserted"))
        for marker in interrupted_markers:
            (marker / _CLOSED_MARKER).touch()
        pending_marker.remove()
        return changes.drop("block")

    def _stopped_refreshes(self) -> list[HadoopPath]:
        pending_dir = self.table.folder / _PENDING_REFRESHES_DIR
        markers = (pending_dir / name for name in pending_dir.names())
        return [marker for marker in markers if not (marker / _CLOSED_MARKER).exists()]

    def _counted_blocks(self) -> DataFrame:
        """Compute the stored row count and window range per server and block.

        Requires a full scan because an interrupted refresh can leave rows missing in any block.
        """
        bounds = F.min("win_start").alias("first"), F.max("win_start").alias("last")
        return (
            self.table.read()
            .groupBy(*_BLOCK_KEY)
            .agg(F.count("*").alias("rows"), *bounds)
        )

    def _complete_blocks(self) -> DataFrame:
        """Infer the row count and window range per server and block of a complete report.

        The first and last partitions are enough to determine its servers and grid.
        """
        blocks = sorted(map(int, self.table.partition_names()))
        boundary_rows = self.table.read().filter(
            F.col("block").isin(blocks[0], blocks[-1])
        )
        grid = self.grid.aligned_over(
            TimeSpan.of(boundary_rows, "win_start", "win_start")
        )
        ranges = assign_full_grid_ranges(
            boundary_rows.select("server_id").distinct(), grid
        )
        stored_ranges = ranges.filter(F.col("block").isin(blocks)).withColumn(
            "rows", _expected_row_count(grid)
        )
        return stored_ranges.withColumnsRenamed(
            {"from_start": "first", "to_start": "last"}
        )

    def _recompute_stale(
        self, landed: DataFrame, new_input: NetDiskReportInput, stored_blocks: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the recomputed rows of stale blocks and the stored rows of their partitions."""
        stored_blocks = materialize(stored_blocks, "stored-blocks")
        grid = self.grid.aligned_over(
            TimeSpan.of(stored_blocks, "first", "last") | new_input.span
        )
        stale_blocks = materialize(
            _find_stale_blocks(stored_blocks, new_input, grid), "stale-blocks"
        )

        # New servers have no earlier samples, so they do not need to widen the scan range.
        scan_span = TimeSpan.of(
            stale_blocks.join(stored_blocks, "server_id", "left_semi"),
            "from_start",
            "to_start",
        )
        panes = new_input.panes
        if not scan_span.is_empty:
            time_filter = timestamp_string_between(
                F.col("time_text"), scan_span.earliest, scan_span.latest + grid.size
            )
            panes = panes.unionByName(
                pane_peaks(parse_samples(landed.filter(time_filter)), grid)
            )

        ranges = assign_window_ranges(panes, grid).join(
            stale_blocks, _BLOCK_KEY, "left_semi"
        )
        dense_ranges = ranges.unionByName(stale_blocks, allowMissingColumns=True)
        max_rows = stale_blocks.count() * grid.block // grid.slide
        windows = aggregate_ranges(
            dense_ranges, ["server_id"], grid, peak_aggregates(), result_rows=max_rows
        )
        recomputed = self._in_blocks(report_rows(windows, grid, self.thresholds))
        return recomputed, self.table.read().filter(
            self.table.partitions_of(stale_blocks)
        )

    def _in_blocks(self, report: DataFrame) -> DataFrame:
        return report.withColumn("block", self.grid.block_of(F.col("win_start")))


def _find_stale_blocks(
    stored_blocks: DataFrame, new_input: NetDiskReportInput, grid: WindowGrid
) -> DataFrame:
    servers = (
        stored_blocks.select("server_id")
        .union(new_input.panes.select("server_id"))
        .distinct()
    )
    affected_blocks = assign_window_ranges(new_input.panes, grid).select(
        *_BLOCK_KEY, F.lit(True).alias("sampled")
    )
    agg_columns = ("from_start", "to_start", "rows", "sampled")
    # Union and group instead of joining, because an equi-join would not match null server IDs.
    blocks = (
        assign_full_grid_ranges(servers, grid)
        .unionByName(
            stored_blocks.select(*_BLOCK_KEY, "rows"), allowMissingColumns=True
        )
        .unionByName(affected_blocks, allowMissingColumns=True)
        .groupBy(*_BLOCK_KEY)
        .agg(*(F.max(name).alias(name) for name in agg_columns))
    )
    is_stale = F.col("sampled") | ~F.col("rows").eqNullSafe(_expected_row_count(grid))
    return blocks.filter(is_stale).drop("rows", "sampled")


def _expected_row_count(grid: WindowGrid) -> Column:
    return (F.col("to_start") - F.col("from_start")) / grid.slide + 1


def _report_join_condition(left: DataFrame, right: DataFrame) -> Column:
    same_server = left["server_id"].eqNullSafe(right["server_id"])
    return same_server & (left["win_start"] == right["win_start"])


def _find_changed_rows(recomputed: DataFrame, stored: DataFrame) -> DataFrame:
    report_values = F.struct(*PEAK_COLUMN.values(), "alert")
    previous = stored.select("server_id", "win_start", report_values.alias("before"))
    action = F.when(F.col("before").isNull(), "inserted").otherwise("updated")
    joined = recomputed.join(
        previous, _report_join_condition(recomputed, previous), "left"
    )
    return joined.filter(~report_values.eqNullSafe(F.col("before"))).select(
        *(recomputed[name] for name in recomputed.columns), action.alias("action")
    )


@named_query
def net_disk_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network and disk report rows changed by ingesting the retained messages."""
    landed = load_landed(spark, data_dir, NET_DISK)
    report = StoredReport(spark, f"{create_scratch_folder(spark, 'refresh')}/report")
    report.build(landed)
    return report.refresh(
        landed, NET_DISK_CONSUMER.landed_rows(load_records(spark, data_dir))
    )
