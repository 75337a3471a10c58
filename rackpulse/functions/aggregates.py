"""Aggregate expressions shared by several analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(column: Column | str) -> Column:
    """Return whether a group has at least two distinct non-null values."""
    return F.min(column) < F.max(column)


def population_std(column: Column | str) -> Column:
    """Return the population stddev, forcing 0 for constant groups to avoid merge rounding error."""
    return F.when(has_multiple_values(column), F.stddev_pop(column)).otherwise(0.0)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))
