"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from rackpulse.sources.files import OwnedFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_folders: list[OwnedFolder] = []
_cached_dfs: list[DataFrame] = []


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is accessible to all executors and deleted on application exit."""
    folder = OwnedFolder(
        spark, f"{_get_shared_root(spark)}/rackpulse-{label}-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    _scratch_folders.append(folder)
    return folder.path


def release_scratch() -> None:
    """Release this process's caches and scratch folders early, invalidating existing results."""
    while _cached_dfs:
        _cached_dfs.pop().unpersist()
    while _scratch_folders:
        _scratch_folders.pop().remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read them back, so they are computed once.

    Unlike a cache, the table survives executor loss, truncates the lineage of iterative jobs, lets
    each reader prune columns and gives the planner an accurate size for choosing join strategies.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def cache_until_release(rows: DataFrame) -> DataFrame:
    """Cache ``rows`` until :func:`release_scratch`. Unlike a scratch table, this preserves order."""
    _cached_dfs.append(rows.persist())
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context; blocks lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _get_local_root().name


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback for an unset checkpoint directory; deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="rackpulse-", ignore_cleanup_errors=True)
