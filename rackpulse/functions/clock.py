"""Arithmetic on epoch seconds. All times are UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_END_OF_YEAR_9999 = 253_402_300_799


def floor_to_multiple(column: Column | str, step: Column | int) -> Column:
    """Round ``column`` down (toward negative infinity) to a multiple of ``step``."""
    column = F.col(column) if isinstance(column, str) else column
    return column - F.pmod(column, F.lit(step))


def utc_day(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date((floor_to_multiple(seconds, DAY) / DAY).cast("int"))


def time_of_day(seconds: Column) -> Column:
    """Format epoch seconds as ``HH:mm:ss``."""
    zero_padded = F.split(F.lit(" ".join(f"{number:02}" for number in range(60))), " ")

    def format_field(unit: int, period: int) -> Column:
        return zero_padded[(F.pmod(seconds, F.lit(period)) / unit).cast("int")]

    return F.concat_ws(
        ":",
        format_field(HOUR, DAY),
        format_field(MINUTE, HOUR),
        format_field(1, MINUTE),
    )


def timestamp_string_between(text: Column, earliest: int, latest: int) -> Column:
    """Build a pushdown range predicate on raw strings; valid timestamps sort lexicographically."""

    def format_timestamp(seconds: int) -> Column:
        instant = F.lit(min(seconds, _END_OF_YEAR_9999)).cast("long")
        return F.concat_ws(" ", utc_day(instant).cast("string"), time_of_day(instant))

    return text.between(format_timestamp(earliest), format_timestamp(latest))
