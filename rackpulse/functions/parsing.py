"""Strict parsers for telemetry fields. Malformed input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's casts also accept "2025-3-9T1:2", "1f" and "0x1p3", so validate the format first.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_NUMERIC_CHARS_PATTERN = r"\A[0-9.eE+ -]+\z"

_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def epoch_seconds(text: Column) -> Column:
    """Parse a valid UTC timestamp in exactly ``yyyy-MM-dd HH:mm:ss`` format to epoch seconds."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.unix_timestamp(text.try_cast("timestamp_ntz"))
    )


def parse_decimal(text: Column, data_type: str = "double") -> Column:
    """Parse a number in decimal notation, ignoring surrounding spaces. Overflow yields infinity."""
    return F.when(text.rlike(_NUMERIC_CHARS_PATTERN), text.try_cast(data_type))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def concat_date_time(day: Column, time_of_day: Column) -> Column:
    """Concatenate a date and a trimmed time into a timestamp string; null if either is null."""
    return F.concat(day, F.lit(" "), F.btrim(time_of_day, F.lit(_WHITESPACE)))


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. It
    does not inline through a generator, so the columns are emitted as generator output.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(columns_struct)))
