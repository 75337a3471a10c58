"""Leading key columns shared by all reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rackpulse.functions.clock import time_of_day
from rackpulse.operators.windows import WindowGrid


def window_label_columns(grid: WindowGrid) -> list[Column]:
    """Return the start and end of the window at ``win_start``, formatted as times of day."""
    start = F.col("win_start")
    return [
        time_of_day(start).alias("window_start"),
        time_of_day(start + grid.size).alias("window_end"),
    ]


def report_key_columns(grid: WindowGrid) -> list[Column]:
    """Return the server ID, the window start in epoch seconds, and the window labels."""
    return [F.col("server_id"), F.col("win_start"), *window_label_columns(grid)]
