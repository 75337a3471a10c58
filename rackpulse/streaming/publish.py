"""Publish a day's wide sample file as one message per row and metric."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rackpulse.catalog import named_query
from rackpulse.metrics import METRICS
from rackpulse.operators.messages import decode, encode, wide_to_messages
from rackpulse.sources.files import HadoopPath
from rackpulse.sources.samples import WIDE_SAMPLES_DATE, read_table, table_path
from rackpulse.sources.schemas import MESSAGE_SCHEMA, WIDE_SAMPLES_SCHEMA
from rackpulse.sources.scratch import create_scratch_folder
from rackpulse.sources.splits import ensure_parallelism
from rackpulse.sources.topics import FolderTopics, open_topics

log = logging.getLogger(__name__)


def get_publication_id(spark: SparkSession, source: str, run_date: date) -> str:
    """Build an idempotency key from the run date and the sample file's fingerprint."""
    return f"{run_date.isoformat()}-{HadoopPath(spark, source).fingerprint()}"


def run_publish(
    spark: SparkSession, source: str, destination: str, run_date: date | None = None
) -> int:
    """Publish a wide sample file to the four topics and return the number of source rows sent.

    The file contains only times of day, so ``run_date`` (today by default) supplies the date. If
    the destination folder already has this version of the file for this date, publishing is
    skipped and 0 is returned.
    """
    run_date = run_date or date.today()
    topics = open_topics(spark, destination)
    publication_id = get_publication_id(spark, source, run_date)
    if topics.has_publication(publication_id):
        log.info("%s was already published for %s", source, run_date)
        return 0
    wide_samples = read_table(spark, source, WIDE_SAMPLES_SCHEMA)
    topics.publish(
        encode(wide_to_messages(ensure_parallelism(wide_samples), run_date)),
        publication_id,
    )
    message_count = topics.message_count(publication_id)
    row_count = (
        wide_samples.count() if message_count is None else message_count // len(METRICS)
    )
    log.info("%d rows of %s sent to %s", row_count, source, destination)
    return row_count


@named_query
def publish_metric_messages(
    spark: SparkSession, data_dir: str, run_date: date = WIDE_SAMPLES_DATE
) -> DataFrame:
    """Publish the wide sample file to the four topics and return the decoded messages."""
    destination = create_scratch_folder(spark, "topics")
    run_publish(
        spark, table_path(spark, data_dir, "wide_samples"), destination, run_date
    )
    published = FolderTopics(spark, destination).read()
    return decode(published).select("topic", *MESSAGE_SCHEMA.names, "payload")
