"""Merge-on-read result tables in which each micro-batch writes only its changed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackpulse.sources.files import HadoopPath, OwnedFolder
from rackpulse.sources.tables import Table

BATCHES_PER_FOLD = 100


class LiveTable:
    """A table with compacted hourly Parquet partitions in ``folded`` and deltas in ``recent``.

    Each batch writes one delta folder, and the rows with a key's highest ``revision`` are current.
    Once enough batches accumulate, they are compacted into the affected hourly partitions and a
    new round of batches begins.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self.spark = spark
        self.folder = HadoopPath(spark, path)
        self.key = [*key, "hour_start"]
        self._folded = Table(
            spark, f"{path}/folded", f"{schema}, revision bigint", ["hour_start"]
        )
        self._round = max(map(int, (self.folder / "recent").names()), default=0)
        self._own_round: OwnedFolder | None = None

    def is_empty(self) -> bool:
        return self._folded.is_empty() and not self._batches()

    def read(self, before: str | None = None) -> DataFrame:
        """Return the current rows, excluding any from a previous attempt of batch ``before``."""
        rows = self._folded.read()
        batches = self._batches(before)
        if batches:
            rows = rows.union(self._scan(batches))
        if len(batches) + (not self._folded.is_empty()) > 1:
            revision_window = Window.partitionBy(*self.key).orderBy(F.desc("revision"))
            rows = rows.withColumn("revision", F.rank().over(revision_window)).filter(
                "revision = 1"
            )
        return rows.drop("revision")

    def hours(self, before: str | None = None) -> set[int]:
        """Return the distinct ``hour_start`` values of the rows returned by :meth:`read`."""
        batches = self._batches(before)
        delta_hours = (
            self._scan(batches).agg(F.collect_set("hour_start")).first()[0]
            if batches
            else ()
        )
        return {*map(int, self._folded.partition_names()), *delta_hours}

    def begin(self, batch_name: str) -> DataFrame:
        """Prepare for a batch, compacting if needed, and return the pre-batch snapshot."""
        batches = self._batches()
        # A new batch name means no batch in this round will be retried, so compaction is safe.
        if len(batches) >= BATCHES_PER_FOLD and batch_name not in batches:
            self._fold(self._scan(batches))
        if not self._recent().exists():
            self._own_round = OwnedFolder(self.spark, self._recent().path)
        return self.read(before=batch_name)

    def write(self, rows: DataFrame, batch_name: str) -> None:
        """Upsert ``rows``, replacing all existing rows for their keys. Call :meth:`begin` first."""
        revision = (self._round << 32) + len(self._batches(batch_name))
        versioned = rows.withColumn("revision", F.lit(revision))
        typed = versioned.select(
            *(F.col(field.name).cast(field.dataType) for field in self._folded.schema)
        )
        typed.hint("rebalance").write.mode("overwrite").parquet(
            (self._recent() / batch_name).path
        )

    def _fold(self, deltas: DataFrame) -> None:
        def merge_latest_revisions(existing: DataFrame) -> DataFrame:
            latest_revision = F.max("revision").over(Window.partitionBy(*self.key))
            return (
                existing.union(deltas)
                .withColumn("latest", latest_revision)
                .filter("revision = latest")
            )

        self._folded.rewrite(
            self._folded.partitions_of(deltas),
            merge_latest_revisions,
            f"round-{self._round}",
        )
        self._round += 1
        compacted_round, self._own_round = self._own_round, OwnedFolder(
            self.spark, self._recent().path
        )
        if compacted_round:
            compacted_round.remove()

    def _recent(self) -> HadoopPath:
        return self.folder / f"recent/{self._round}"

    def _batches(self, exclude: str | None = None) -> list[str]:
        return [name for name in self._recent().names() if name != exclude]

    def _scan(self, batches: Sequence[str]) -> DataFrame:
        folder = self._recent().path
        return self.spark.read.schema(self._folded.schema).parquet(
            *(f"{folder}/{batch_name}" for batch_name in batches)
        )
