"""Topics backed by Kafka or by a folder that emulates it.

Both return records with ``topic``, ``partition_id``, ``msg_offset``, ``appended_at`` and
``payload`` columns.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rackpulse.metrics import TOPIC
from rackpulse.sources.files import HadoopPath
from rackpulse.sources.samples import table_path
from rackpulse.sources.schemas import TOPIC_RECORDS_SCHEMA
from rackpulse.sources.splits import ensure_parallelism

KAFKA_CONNECTOR = "kafka"

# Consumers read whole files, so this limits how much each batch and task decodes and caches.
RECORDS_PER_FILE = 100_000

_KAFKA_SCHEME = "kafka://"
_TOPIC_FOLDER = "sent_to"


@dataclass(frozen=True)
class BatchSize:
    """Size limits for a consumer's micro-batches.

    ``rows`` caps the records per Kafka batch and per landed file. Folder sources are read in whole
    files, at most ``files`` per batch.
    """

    rows: int = 5_000_000
    files: int = 1000


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package."""

    spark: SparkSession
    bootstrap_servers: str

    def read(self) -> DataFrame:
        """Read all retained records from the metric topics as a batch."""
        return self._records(self.spark.read, None)

    def stream(self, topics: Sequence[str] | None, batch_size: BatchSize) -> DataFrame:
        """Stream records from the earliest retained offset. Defaults to all metric topics."""
        reader = self.spark.readStream.option("maxOffsetsPerTrigger", batch_size.rows)
        return self._records(reader, topics)

    def _records(
        self, reader: DataFrameReader | DataStreamReader, topics: Sequence[str] | None
    ) -> DataFrame:
        records_df = (
            reader.format(KAFKA_CONNECTOR)
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("subscribe", ",".join(topics or TOPIC.values()))
            .option("startingOffsets", "earliest")
            .load()
        )
        return records_df.select(
            "topic",
            F.col("partition").cast("long").alias("partition_id"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("appended_at"),
            F.col("value").cast("string").alias("payload"),
        )

    def has_publication(self, publication_name: str) -> bool:
        """Return False: Kafka does not track publications, so delivery is at-least-once."""
        return False

    def message_count(self, publication_name: str) -> int | None:
        """Return None: Kafka does not track publications, so the count is unknown."""
        return None

    def publish(self, messages_df: DataFrame, publication_name: str) -> None:
        """Publish messages without keys, blocking until the brokers acknowledge all of them."""
        producer_options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.acks": "all",
            # Producer batching: gzip, 64 KiB batches, 5 ms linger time.
            "kafka.compression.type": "gzip",
            "kafka.batch.size": 65536,
            "kafka.linger.ms": 5,
        }
        output_df = messages_df.select("topic", F.col("payload").alias("value"))
        output_df.write.format(KAFKA_CONNECTOR).mode("append").options(
            **producer_options
        ).save()


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as Parquet records in a single file or a directory tree."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all records as a batch."""
        reader = self.spark.read.schema(TOPIC_RECORDS_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.path)

    def stream(self, topics: Sequence[str] | None, batch_size: BatchSize) -> DataFrame:
        """Stream records starting from the oldest file. Defaults to all topics."""
        source = HadoopPath(self.spark, self.path)
        records_df = (
            self.spark.readStream.schema(TOPIC_RECORDS_SCHEMA).options(
                recursiveFileLookup=True, maxFilesPerTrigger=batch_size.files
            )
            # The file source accepts a folder or a glob pattern, but not a plain file path.
            .parquet(source.as_pattern() if source.is_file() else source.path)
        )
        if not topics:
            return records_df
        # Published files are partitioned by topic, so files of other topics can be skipped.
        path_topic = F.regexp_extract(
            "_metadata.file_path", f"/{_TOPIC_FOLDER}=([^/]+)/", 1
        )
        return records_df.filter(
            path_topic.isin("", *topics) & F.col("topic").isin(*topics)
        )

    def has_publication(self, publication_name: str) -> bool:
        return HadoopPath(self.spark, f"{self.path}/{publication_name}").exists()

    def message_count(self, publication_name: str) -> int | None:
        """Count the messages in a publication using its Parquet footers."""
        return (
            FolderTopics(self.spark, f"{self.path}/{publication_name}").read().count()
        )

    def publish(self, messages_df: DataFrame, publication_name: str) -> None:
        """Atomically publish a subfolder of gzip-compressed files partitioned by topic.

        Each task writes its own topic partition, with an ID distinct from other publications.
        """
        base_partition_id = zlib.crc32(publication_name.encode()) << 24
        records_df = messages_df.select(
            "topic",
            (F.spark_partition_id().cast("long") + base_partition_id).alias(
                "partition_id"
            ),
            F.monotonically_increasing_id().alias("msg_offset"),
            F.current_timestamp().alias("appended_at"),
            "payload",
            F.col("topic").alias(_TOPIC_FOLDER),
        )
        root = HadoopPath(self.spark, self.path)
        staging_dir = root / f"_publishing-{uuid.uuid4().hex}"
        writer = records_df.write.option("zlib.compress.level", "BEST_SPEED")
        writer.option("maxRecordsPerFile", RECORDS_PER_FILE)
        writer.parquet(staging_dir.path, partitionBy=_TOPIC_FOLDER, compression="gzip")
        staging_dir.rename_to(root / publication_name)


def open_topics(spark: SparkSession, address: str) -> KafkaTopics | FolderTopics:
    """Return the topic backend for ``kafka://host:port[,host:port]`` or a file system path."""
    if address.startswith(_KAFKA_SCHEME):
        return KafkaTopics(spark, address.removeprefix(_KAFKA_SCHEME))
    return FolderTopics(spark, address)


def read_records(spark: SparkSession, address: str) -> DataFrame:
    """Read all records at an address, repartitioning if needed for parallel decoding."""
    return ensure_parallelism(open_topics(spark, address).read())


def topics_path(spark: SparkSession, data_dir: str) -> str:
    """Resolve the path of the topic records in a data folder."""
    return table_path(spark, data_dir, "topic_messages")


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic records from a data folder using :func:`read_records`."""
    return read_records(spark, topics_path(spark, data_dir))
