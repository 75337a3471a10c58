"""Repair and republish quarantined messages that can be fixed unambiguously.

The output directory contains a ``ledger`` with the outcome of every processed record, in one
subdirectory per run, and a ``quarantine`` of unrecoverable records. Each run writes its records to
the ledger before publishing any, so a later run knows what to skip and what to resume.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rackpulse.catalog import named_query
from rackpulse.metrics import TOPIC
from rackpulse.operators.messages import decode, encode, with_rejection_reason
from rackpulse.operators.readings import READING_KEY
from rackpulse.plans.quality.topics import open_quarantine, run_message_quarantine
from rackpulse.sources.files import HadoopPath
from rackpulse.sources.schemas import RECORD_KEY
from rackpulse.sources.scratch import materialize, create_scratch_folder
from rackpulse.sources.topics import load_records, open_topics

_OUTCOMES_SCHEMA = """
    topic string, partition_id bigint, msg_offset bigint, reason string, remaining_reason string,
    metric string, server_id string, ts_sec bigint, value double, timestamp string, payload string
"""
_FINISHED = "_FINISHED"
_JSON_ARRAY_PATTERN = r"(?s)\A[ \t\r\n]*\[(.*)\][ \t\r\n]*\z"
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)Z\z"


def repair_records(quarantined: DataFrame) -> DataFrame:
    """Repair quarantined records, adding message fields or, if still invalid, ``remaining_reason``.

    Single-element JSON arrays are unwrapped. Metric names are trimmed and lowercased (ASCII only),
    and a missing metric is inferred from the topic. ``yyyy-MM-ddTHH:mm:ssZ`` timestamps become
    ``yyyy-MM-dd HH:mm:ss``. No other repairs are attempted, and ``payload`` is left unchanged.
    """
    unwrapped = quarantined.select(
        F.struct(*RECORD_KEY, "reason", "payload").alias("record"),
        F.regexp_replace("payload", _JSON_ARRAY_PATTERN, "$1").alias("payload"),
    )
    normalised_metric = F.translate(
        F.trim("metric"), string.ascii_uppercase, string.ascii_lowercase
    )
    topic_defaults = (
        F.when(F.col("record.topic") == topic, metric)
        for metric, topic in TOPIC.items()
    )
    repaired = decode(unwrapped).withColumns(
        {
            "metric": F.coalesce(normalised_metric, *topic_defaults),
            "timestamp": F.regexp_replace("timestamp", _ISO_TIMESTAMP_PATTERN, "$1 $2"),
        }
    )
    remaining_reason = F.col("reason")
    fields = (*READING_KEY, "value", "timestamp")
    message_columns = (
        F.when(remaining_reason.isNull(), F.col(name)).alias(name) for name in fields
    )
    validated = with_rejection_reason(repaired)
    return validated.select(
        "record.*", remaining_reason.alias("remaining_reason"), *message_columns
    )


def run_quarantine_replay(
    spark: SparkSession, quarantine_path: str, destination: str, output_path: str
) -> DataFrame:
    """Repair and publish unprocessed records where possible, and return the outcomes of all runs.

    Rerunning or resuming with the same ``output_path`` is idempotent for a directory destination.
    Kafka receives duplicates only if a run was interrupted before it was marked as finished.
    """
    if not HadoopPath(spark, quarantine_path).exists():
        raise FileNotFoundError(quarantine_path)
    ledger = HadoopPath(spark, f"{output_path}/ledger")
    ledger.make_folder()
    quarantined = open_quarantine(spark, quarantine_path).read()
    unprocessed = materialize(
        quarantined.join(_read_outcomes(ledger), list(RECORD_KEY), "left_anti"),
        "faulty",
    )
    if not unprocessed.isEmpty():
        run_id = f"replay-{uuid.uuid4().hex}"
        staging_dir = ledger / f"_{run_id}"
        repair_records(unprocessed).select(
            StructType.fromDDL(_OUTCOMES_SCHEMA).names
        ).write.parquet(staging_dir.path)
        staging_dir.rename_to(ledger / run_id)

    topics = open_topics(spark, destination)
    dead_letter_table = open_quarantine(spark, f"{output_path}/quarantine")
    for run_id in ledger.names():
        run_dir = ledger / run_id
        if run_id.startswith("_") or (run_dir / _FINISHED).exists():
            continue
        outcomes = _read_outcomes(run_dir).withColumn(
            "reason", F.col("remaining_reason")
        )
        unrecoverable = outcomes.filter("reason IS NOT NULL").select(
            dead_letter_table.schema.names
        )
        dead_letter_table.append_missing(
            unrecoverable, RECORD_KEY, ordered_by="msg_offset"
        )
        if not topics.has_publication(run_id):
            topics.publish(encode(outcomes.filter("reason IS NULL")), run_id)
        (run_dir / _FINISHED).touch()
    return _read_outcomes(ledger).drop("timestamp", "payload")


def _read_outcomes(directory: HadoopPath) -> DataFrame:
    return directory.spark.read.schema(_OUTCOMES_SCHEMA).parquet(
        directory.path, recursiveFileLookup=True
    )


@named_query
def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined record with its recovered reading or remaining rejection reason."""
    scratch_dir = create_scratch_folder(spark, "replay")
    run_message_quarantine(load_records(spark, data_dir), f"{scratch_dir}/faulty")
    return run_quarantine_replay(
        spark, f"{scratch_dir}/faulty", f"{scratch_dir}/topics", scratch_dir
    )
