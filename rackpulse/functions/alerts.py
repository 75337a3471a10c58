"""Threshold rules that map window aggregates to alert labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rackpulse.metrics import Thresholds

# Alert labels as they appear in the reports.
CPU_AND_MEMORY = "High CPU + Memory stress"
CPU_ONLY = "CPU spike suspected"
MEMORY_ONLY = "Memory saturation suspected"
NETWORK_AND_DISK = "Network flood + Disk thrash suspected"
NETWORK_ONLY = "Possible DDoS"
DISK_ONLY = "Disk thrash suspected"

LABELS = (
    CPU_AND_MEMORY,
    CPU_ONLY,
    MEMORY_ONLY,
    NETWORK_AND_DISK,
    NETWORK_ONLY,
    DISK_ONLY,
)


def cpu_mem_alert(cpu: Column, mem: Column, thresholds: Thresholds) -> Column:
    """Return the alert label for window averages; empty if neither is high or either is null."""
    cpu_high = cpu.cast("double") > thresholds.cpu
    mem_high = mem.cast("double") > thresholds.mem
    return (
        F.when(cpu.isNull() | mem.isNull() | ~(cpu_high | mem_high), "")
        .when(~mem_high, CPU_ONLY)
        .when(~cpu_high, MEMORY_ONLY)
        .otherwise(CPU_AND_MEMORY)
    )


def net_disk_alert(net: Column, disk: Column, thresholds: Thresholds) -> Column:
    """Return the alert label for window peaks; null if neither is high. A null peak is not high."""
    net_high = net > thresholds.net
    disk_high = disk > thresholds.disk
    net_high_label = F.when(disk_high, NETWORK_AND_DISK).otherwise(NETWORK_ONLY)
    return F.when(net_high, net_high_label).when(disk_high, DISK_ONLY)
