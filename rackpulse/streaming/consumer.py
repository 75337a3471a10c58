"""Run streaming jobs that consume topics in micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rackpulse.sources.csv_files import BATCH_FOLDER_PREFIX
from rackpulse.sources.files import HadoopPath
from rackpulse.sources.scratch import create_scratch_folder
from rackpulse.sources.splits import ensure_parallelism
from rackpulse.sources.tables import Table
from rackpulse.sources.topics import BatchSize, open_topics, topics_path
from rackpulse.streaming.live_tables import LiveTable


@dataclass(frozen=True)
class StreamConfig:
    """Source, checkpoint and trigger settings for a streaming job.

    Without an ``interval``, the job processes the available data and exits. With one, such as
    ``"10 seconds"``, it keeps running. Setting ``stop`` shuts it down after the current batch.
    A restarted job always resumes from ``checkpoint``, regardless of how it terminated.
    """

    source: str
    checkpoint: str
    batch: BatchSize = BatchSize()
    interval: str | None = None
    stop: Event = field(default_factory=Event)

    def records(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        return open_topics(spark, self.source).stream(topics, self.batch)

    def check_continues(self, table: Table | LiveTable) -> None:
        """Raise if the table has rows but the checkpoint is empty, to avoid double counting."""
        if (
            not table.is_empty()
            and not HadoopPath(table.spark, self.checkpoint).names()
        ):
            raise ValueError(
                f"{table.folder.path} has rows, but {self.checkpoint} has no progress"
            )

    def run(self, writer: DataStreamWriter) -> None:
        """Run a streaming query until it completes, fails or ``stop`` is set."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
        try:
            while not query.awaitTermination(1):
                if self.stop.is_set():
                    _await_current_batch(query)
                    break
        finally:
            query.stop()


def _await_current_batch(query: StreamingQuery) -> None:
    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return progress and progress["batchId"]

    initial_batch_id = get_last_batch_id()
    while query.status["isTriggerActive"] and get_last_batch_id() == initial_batch_id:
        query.awaitTermination(1)


def consume(
    spark: SparkSession,
    config: StreamConfig,
    batch_handler: Callable[[DataFrame, str], None],
    topics: Sequence[str] | None = None,
) -> None:
    """Call ``batch_handler(batch_df, batch_name)`` for each micro-batch.

    Offsets are committed only after ``batch_handler`` returns, so no records are left buffered when
    the job stops. An interrupted batch is replayed with the same records and the same name.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with every new checkpoint; the query ID keeps batch names unique.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_handler(ensure_parallelism(batch_df), f"{query_id}-{batch_id:08d}")

    config.run(config.records(spark, topics).writeStream.foreachBatch(process_batch))


def write_batch_folder(df: DataFrame, output_dir: str, batch_name: str) -> None:
    """Write ``df`` to a per-batch folder, overwriting any previous attempt at that batch."""
    df.hint("rebalance").write.mode("overwrite").parquet(
        f"{output_dir}/{BATCH_FOLDER_PREFIX}{batch_name}"
    )


def replay(spark: SparkSession, data_dir: str) -> tuple[StreamConfig, str]:
    """Return a stream config that replays a data folder's records, and a scratch output path."""
    scratch_dir = create_scratch_folder(spark, "stream")
    return (
        StreamConfig(topics_path(spark, data_dir), f"{scratch_dir}/progress"),
        f"{scratch_dir}/output",
    )
