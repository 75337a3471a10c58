"""Partitioned Parquet tables that jobs update incrementally.

They use a standard Hive-style layout that any engine can read. Each table has one writer at a time.
"""

from __future__ import annotations

import operator
import secrets
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rackpulse.sources.files import HadoopPath, OwnedFolder

_CHANGES_DIR = "_changes"
_STAGED = "_STAGED"
_CLOSED = "_CLOSED"


class Table:
    """A Parquet table with an explicit schema and partition columns.

    ``sort_by`` sorts the rows within each file, and ``compression`` overrides the session's codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
        compression: str | None = None,
    ):
        self.spark = spark
        self.folder = HadoopPath(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self._file_options = {"compression": compression} if compression else {}
        self._last_change: OwnedFolder | None = None

    def partition_names(self) -> list[str]:
        """Return the values of the first partition column as they appear in folder names."""
        prefix = f"{self.partition_by[0]}="
        return [
            name[len(prefix) :]
            for name in self.folder.names()
            if name.startswith(prefix)
        ]

    def is_empty(self) -> bool:
        return not self.partition_names()

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if nothing has been written yet."""
        return self._no_rows() if self.is_empty() else self._scan(self.folder)

    def partitions_of(self, df: DataFrame) -> Column:
        """Build a partition filter covering every existing partition that ``df`` would write to."""
        if self.is_empty():
            return F.lit(False)
        *parent_cols, leaf_col = self.partition_by
        partition_rows = df.groupBy(*parent_cols).agg(F.collect_set(leaf_col)).collect()

        def build_predicate(*values: object) -> Column:
            parent_conditions = (
                F.col(name) == value for name, value in zip(parent_cols, values)
            )
            return reduce(
                operator.and_, parent_conditions, F.col(leaf_col).isin(values[-1])
            )

        return reduce(
            operator.or_,
            (build_predicate(*row) for row in partition_rows),
            F.lit(False),
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self.folder.check_replaceable(f"{self.partition_by[0]}=*")
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save()

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save()

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._writer(df).option(*unique_attempt_option()).mode("append").save()

    def append_missing(
        self, df: DataFrame, key_cols: Sequence[str], ordered_by: str
    ) -> None:
        """Idempotently append the distinct rows whose key is not already in the table.

        ``ordered_by`` is a column that is determined by the key and tends to increase between
        appends. Existing files outside its range in ``df`` are skipped.
        """
        new_df = df.distinct()
        if not self.is_empty():
            min_value, max_value = df.agg(F.min(ordered_by), F.max(ordered_by)).first()
            pruning_filter = self.partitions_of(df) & F.col(ordered_by).between(
                min_value, max_value
            )
            new_df = new_df.join(
                self.read().filter(pruning_filter), list(key_cols), "left_anti"
            )
        self.append(new_df)

    def rewrite(
        self,
        partition_filter: Column,
        merge_fn: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> None:
        """Rewrite partitions matching ``partition_filter`` by applying ``merge_fn`` to their rows.

        Partition overwrite is not atomic, so the new rows are staged first. A failure before
        staging completes leaves the table unchanged; a later failure is recovered by the next
        rewrite. With a ``change_id``, the change is applied exactly once regardless of retries.
        """
        self.recover()
        change_dir = self.folder / f"{_CHANGES_DIR}/{change_id or uuid.uuid4().hex}"
        if (change_dir / _CLOSED).exists():
            return
        staging_dir = change_dir / "rows"
        owned_change_dir = (
            None if change_dir.exists() else OwnedFolder(self.spark, change_dir.path)
        )
        owned_staging_dir = (
            None if staging_dir.exists() else OwnedFolder(self.spark, staging_dir.path)
        )
        merged_df = self._conform(merge_fn(self.read().filter(partition_filter)))
        merged_df.write.options(**self._file_options).mode("overwrite").parquet(
            staging_dir.path
        )
        (change_dir / _STAGED).touch()
        self._complete(change_dir)

        # Keep the commit marker for a change_id until the next change shows it won't be retried.
        cleanup_dirs = [
            owned_staging_dir,
            self._last_change,
            None if change_id else owned_change_dir,
        ]
        self._last_change = owned_change_dir if change_id else None
        for folder in filter(None, cleanup_dirs):
            folder.remove()

    def recover(self) -> None:
        """Complete any :meth:`rewrite` that was interrupted while overwriting partitions."""
        for change_id in (self.folder / _CHANGES_DIR).names():
            change_dir = self.folder / f"{_CHANGES_DIR}/{change_id}"
            if (change_dir / _STAGED).exists() and not (change_dir / _CLOSED).exists():
                self._complete(change_dir)

    def _complete(self, change_dir: HadoopPath) -> None:
        self.replace_partitions(self._scan(change_dir / "rows"))
        (change_dir / _CLOSED).touch()

    def _scan(self, folder: HadoopPath) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(folder.path)
            .select(self.schema.names)
        )

    def _no_rows(self) -> DataFrame:
        return self._conform(self.spark.range(0)).limit(0)

    def _conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to the table schema, filling missing columns with null."""
        input_cols = set(df.columns)
        source_exprs = (
            name if name in input_cols else "NULL" for name in self.schema.names
        )
        return df.selectExpr(
            *(
                f"CAST({source_expr} AS {field.dataType.simpleString()}) AS {field.name}"
                for source_expr, field in zip(source_exprs, self.schema)
            )
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalancing coalesces small partitions into few files and still splits large ones.
        rebalanced_df = self._conform(df).hint("rebalance", *self.partition_by)
        if self.sort_by:
            rebalanced_df = rebalanced_df.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        writer = rebalanced_df.write.format("parquet").partitionBy(*self.partition_by)
        return writer.options(path=self.folder.path, **self._file_options)


def unique_attempt_option() -> tuple[str, int]:
    """Return a writer option that prevents an append from committing a killed job's orphaned files.

    Hadoop commits everything in its attempt folder, and by default all jobs share attempt 0.
    """
    return "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**31 - 1)


def mark_withdrawn(
    stored_df: DataFrame, current_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the current rows, plus ``withdrawn`` tombstones for stored rows no longer present.

    Tombstones let readers see retractions and ensure that an emptied partition is still rewritten.
    """
    withdrawn_df = stored_df.join(current_df, list(key_cols), "left_anti").withColumn(
        "withdrawn", F.lit(True)
    )
    return current_df.withColumn("withdrawn", F.lit(False)).unionByName(withdrawn_df)
