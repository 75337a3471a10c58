"""The four metrics that every server reports, and their alert thresholds."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("cpu", "mem", "net", "disk")
CPU_MEM = ("cpu", "mem")
NET_DISK = ("net", "disk")

# Each metric's column in a wide-format sample file, and its message topic.
WIDE_COLUMN = {"cpu": "cpu_pct", "mem": "mem_pct", "net": "net_in", "disk": "disk_io"}
TOPIC = {
    "cpu": "topic-cpu",
    "mem": "topic-mem",
    "net": "topic-net",
    "disk": "topic-disk",
}


@dataclass(frozen=True)
class Thresholds:
    """Per-metric alert thresholds. An alert fires when a metric is strictly above its threshold.

    Thresholds are positive, so a window without samples, reported as 0.0, never alerts.
    """

    # Default thresholds: percent utilization for CPU and memory, rates for network and disk.
    cpu: float = 81.48
    mem: float = 72.92
    net: float = 4776.43
    disk: float = 4881.54

    def __post_init__(self) -> None:
        for metric, threshold in asdict(self).items():
            if not (math.isfinite(threshold) and threshold > 0):
                raise ValueError(
                    f"the {metric} threshold must be a positive number, not {threshold}"
                )

    def by_metric(self) -> Column:
        """Return each row's threshold based on its ``metric`` column."""
        return F.coalesce(
            *(only(name, F.lit(float(getattr(self, name)))) for name in METRICS)
        )


def only(metric: str, column: Column | str = "value") -> Column:
    """Return ``column`` for rows of the given metric, and null otherwise."""
    return F.when(
        F.col("metric") == metric, F.col(column) if isinstance(column, str) else column
    )
