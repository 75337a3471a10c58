"""Test the Kafka source and sink with a fake connector that needs no broker."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from rackpulse.operators.shipping import register_module_by_value
from rackpulse.sources.schemas import TOPIC_RECORDS_SCHEMA, WIDE_SAMPLES_SCHEMA
from rackpulse.sources.topics import BatchSize, open_topics
from rackpulse.streaming.publish import run_publish
from tests.builders import write_csv

register_module_by_value(__name__)


class RecordingSink(DataSourceWriter):
    """Write a task's rows and options to the directory passed as `kafka.bootstrap.servers`."""

    def __init__(self, options):
        self.options = dict(options)

    def write(self, rows):
        records = [row.asDict() for row in rows]
        if records:
            output_path = Path(self.options["kafka.bootstrap.servers"]) / "sent.json"
            output_path.write_text(
                json.dumps({"options": self.options, "rows": records})
            )
        return WriterCommitMessage()


class EchoingSource(DataSourceReader):
    """Yield one record whose value is the reader options encoded as JSON."""

    def __init__(self, options):
        self.options = dict(options)

    def read(self, partition):
        yield json.dumps(self.options).encode(), "topic-cpu", 3, 7, None


class FakeKafkaDataSource(DataSource):
    def schema(self):
        return "value binary, topic string, partition int, offset long, timestamp timestamp"

    def reader(self, schema):
        return EchoingSource(self.options)

    def writer(self, schema, overwrite):
        return RecordingSink(self.options)


@pytest.fixture(autouse=True)
def connector(spark, monkeypatch):
    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(
        "rackpulse.sources.topics.KAFKA_CONNECTOR", FakeKafkaDataSource.name()
    )


def test_publishes_compressed_messages_without_keys(spark, tmp_path):
    source_path = write_csv(
        tmp_path / "wide.csv",
        WIDE_SAMPLES_SCHEMA.names,
        [("10:00:00", "a", 1, 2, 3, 4)],
    )
    assert run_publish(spark, source_path, f"kafka://{tmp_path}", date(2020, 1, 1)) == 1
    sent = json.loads((tmp_path / "sent.json").read_text())
    assert sent["options"]["kafka.compression.type"] == "gzip"
    assert all(row.keys() == {"topic", "value"} for row in sent["rows"])
    values_by_topic = {
        row["topic"]: json.loads(row["value"])["value"] for row in sent["rows"]
    }
    assert values_by_topic == {
        "topic-cpu": 1,
        "topic-mem": 2,
        "topic-net": 3,
        "topic-disk": 4,
    }


def test_reads_from_earliest_offset_with_topic_records_schema(spark):
    topics = open_topics(spark, "kafka://one:9092,two:9092")
    (record,) = topics.read().collect()
    assert record[:3] == ("topic-cpu", 3, 7)
    assert json.loads(record.payload) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "topic-cpu,topic-mem,topic-net,topic-disk",
        "startingoffsets": "earliest",
    }
    stream_df = topics.stream(["topic-cpu"], BatchSize())
    assert stream_df.isStreaming and stream_df.schema == TOPIC_RECORDS_SCHEMA
