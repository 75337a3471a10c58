"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: type[DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in columns.items()]
    )


def text_schema(*names: str) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in names])


WIDE_SAMPLES_SCHEMA = _build_schema(
    ts=StringType,
    server_id=StringType,
    cpu_pct=DoubleType,
    mem_pct=DoubleType,
    net_in=DoubleType,
    disk_io=DoubleType,
)
SAMPLE_FILE_LINES_SCHEMA = _build_schema(
    file_name=StringType, line_no=LongType, line_text=StringType
)
TOPIC_RECORDS_SCHEMA = _build_schema(
    topic=StringType,
    partition_id=LongType,
    msg_offset=LongType,
    appended_at=TimestampType,
    payload=StringType,
)
MESSAGE_SCHEMA = text_schema("timestamp", "server_id", "metric", "value")

# Tables landed by the consumers. The first column is the sample's time and the last is its value.
LANDED_SCHEMAS = {
    "cpu": text_schema("ts", "server_id", "cpu_pct"),
    "mem": text_schema("ts", "server_id", "mem_pct"),
    "net": MESSAGE_SCHEMA,
    "disk": MESSAGE_SCHEMA,
}

RECORD_KEY = ("topic", "partition_id", "msg_offset")
