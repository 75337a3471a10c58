"""Helpers for building small input tables."""

from __future__ import annotations

import csv
import json
import re
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rackpulse.sources import schemas

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
READINGS_SCHEMA = "metric string, server_id string, ts_sec bigint, value double"
SCHEMAS = {
    "wide_samples": schemas.WIDE_SAMPLES_SCHEMA,
    "sample_file_lines": schemas.SAMPLE_FILE_LINES_SCHEMA,
    "topic_messages": schemas.TOPIC_RECORDS_SCHEMA,
    **{
        f"{metric}_samples": schema for metric, schema in schemas.LANDED_SCHEMAS.items()
    },
}


def epoch_to_datetime(second: float) -> datetime:
    return EPOCH + timedelta(seconds=second)


def time_text(second: int) -> str:
    return epoch_to_datetime(second).strftime("%Y-%m-%d %H:%M:%S")


def make_landed_row(
    metric: str, timestamp: str | None, server: str | None, value: object
) -> tuple:
    raw_value = None if value is None else str(value)
    return (
        (timestamp, server, raw_value)
        if metric in ("cpu", "mem")
        else (timestamp, server, metric, raw_value)
    )


def make_landed_tables(readings: Iterable[tuple]) -> dict[str, list[tuple]]:
    """Build landed tables from (metric, server, second, value) tuples."""
    tables: dict[str, list[tuple]] = {}
    for metric, server, second, value in readings:
        row = make_landed_row(metric, time_text(second), server, value)
        tables.setdefault(f"{metric}_samples", []).append(row)
    return tables


def records(readings: Iterable[tuple], first_offset: int = 0) -> list[tuple]:
    """Build topic records from (metric, server, second, value) tuples, with no ingestion delay."""
    rows = []
    for offset, (metric, server, second, value) in enumerate(readings, first_offset):
        fields = dict(
            timestamp=time_text(second), server_id=server, metric=metric, value=value
        )
        rows.append(
            (
                f"topic-{metric}",
                0,
                offset,
                epoch_to_datetime(second),
                json.dumps(fields),
            )
        )
    return rows


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = READINGS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, StructType.fromDDL(schema)))


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def long_series(spark: SparkSession, data_dir: Path, num_seconds: int) -> DataFrame:
    """Return a Parquet-backed series of constant synthetic readings for one server, one per second."""
    columns = {
        "metric": pa.repeat("cpu", num_seconds),
        "server_id": pa.repeat("a", num_seconds),
        "ts_sec": np.arange(num_seconds),
        "value": pa.repeat(60.0, num_seconds),
    }
    pq.write_table(pa.table(columns), data_dir / "series.parquet")
    return spark.read.parquet(f"{data_dir}/series.parquet")


def get_shuffle_partition_counts(df: DataFrame, last_key: str, capsys) -> list[int]:
    """Return the partition count of each shuffle whose keys end in ``last_key``, in execution order."""
    capsys.readouterr()
    df.explain()
    exchange_pattern = rf"Exchange \w+partitioning\(.*\b{last_key}#\d+L[ A-Z]*, (\d+)\)"
    return [
        int(count)
        for count in reversed(re.findall(exchange_pattern, capsys.readouterr().out))
    ]


def write_records(path: Path, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schemas.TOPIC_RECORDS_SCHEMA), path)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_csv(path: Path, header: Sequence[str], rows: Iterable[Sequence]) -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])
    return str(path)


def read_csv_parts(directory: Path) -> list[list[list[str]]]:
    """Return the rows of each CSV part file, with files ordered by name."""
    parts = []
    for path in sorted(directory.glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    return parts


def read_csv_rows(directory: Path) -> list[list[str]]:
    return [row for part in read_csv_parts(directory) for row in part[1:]]
