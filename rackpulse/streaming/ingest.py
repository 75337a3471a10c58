"""Consumers that ingest messages into one CSV table (with headers) per metric.

Each micro-batch is decoded once and written to its own subfolder of each table. A retried batch
overwrites its subfolders, so no rows are lost or duplicated. The output folder can be used as the
data directory for all reports and analyses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.operators.routing import (
    CPU_MEM_CONSUMER,
    NET_DISK_CONSUMER,
    QUARANTINE,
    Consumer,
)
from rackpulse.sources.csv_files import BATCH_FOLDER_PREFIX, csv_writer
from rackpulse.sources.files import HadoopPath
from rackpulse.sources.samples import landed_name, read_table
from rackpulse.sources.schemas import LANDED_SCHEMAS, MESSAGE_SCHEMA, RECORD_KEY
from rackpulse.sources.scratch import cached
from rackpulse.streaming.consumer import (
    StreamConfig,
    consume,
    replay,
    write_batch_folder,
)

# Landed files are not splittable, so cap each one at roughly 30 MB.
ROWS_PER_FILE = 500_000


def select_metric_rows(routed: DataFrame, metric: str) -> DataFrame:
    """Select the messages routed to a metric's table and rename columns to match its schema."""
    time_col, *other_cols, value_col = LANDED_SCHEMAS[metric].names
    return routed.filter(F.col("destination") == metric).select(
        F.col("timestamp").alias(time_col), *other_cols, F.col("value").alias(value_col)
    )


def run_ingest(
    spark: SparkSession, consumer: Consumer, subscription: StreamConfig, output: str
) -> dict[str, str]:
    """Ingest a consumer's topics into ``output`` and return the path of each metric's table.

    Records that cannot be routed go to ``quarantine/<consumer>`` and do not fail the job.
    """
    table_paths = {
        metric: f"{output}/{landed_name(metric)}" for metric in consumer.metrics
    }
    for path in table_paths.values():
        HadoopPath(spark, path).make_folder()

    def process_batch(records: DataFrame, batch_name: str) -> None:
        reason = (
            F.when(F.col("decodes"), "no_metric")
            .otherwise("undecodable")
            .alias("reason")
        )
        error_details = F.when(
            F.col("destination") == QUARANTINE, F.struct(*RECORD_KEY, reason, "payload")
        )
        routed = consumer.route(records).select(
            "destination", *MESSAGE_SCHEMA.names, error_details.alias("fault")
        )
        with cached(routed):
            for metric, path in table_paths.items():
                writer = csv_writer(select_metric_rows(routed, metric)).mode(
                    "overwrite"
                )
                writer.option(
                    "maxRecordsPerFile", min(subscription.batch.rows, ROWS_PER_FILE)
                )
                writer.save(f"{path}/{BATCH_FOLDER_PREFIX}{batch_name}")
            invalid_records = routed.filter(F.col("destination") == QUARANTINE).select(
                "fault.*"
            )
            write_batch_folder(
                invalid_records, f"{output}/quarantine/{consumer.name}", batch_name
            )

    consume(spark, subscription, process_batch, consumer.topics)
    return table_paths


def read_landed_messages(
    spark: SparkSession, consumer: Consumer, output: str
) -> DataFrame:
    """Union a consumer's two tables, with each table's metric in the ``target`` column."""

    def read_metric_table(metric: str) -> DataFrame:
        *string_cols, value_col = LANDED_SCHEMAS[metric].names
        table = read_table(
            spark, f"{output}/{landed_name(metric)}", LANDED_SCHEMAS[metric]
        )
        numeric_value = F.col(value_col).cast("double").alias("value")
        return table.select(F.lit(metric).alias("target"), *string_cols, numeric_value)

    first, second = map(read_metric_table, consumer.metrics)
    return first.unionByName(second)


@named_query
def ingest_cpu_mem_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the CPU and memory tables, dropping other metrics."""
    subscription, output = replay(spark, data_dir)
    run_ingest(spark, CPU_MEM_CONSUMER, subscription, output)
    return read_landed_messages(spark, CPU_MEM_CONSUMER, output)


@named_query
def ingest_net_disk_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the network and disk tables; non-'net' metrics go to the disk table."""
    subscription, output = replay(spark, data_dir)
    run_ingest(spark, NET_DISK_CONSUMER, subscription, output)
    return read_landed_messages(spark, NET_DISK_CONSUMER, output)
