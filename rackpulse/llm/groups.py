"""Apply NumPy functions to a large number of small groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GROUPS_PER_BATCH = 256


def map_groups(
    df: DataFrame,
    key_col: str,
    func: Callable[[pa.Table], np.ndarray],
    *output_cols: str,
) -> DataFrame:
    """Group by the integer ``key_col`` and apply ``func`` to each group, which must fit in memory.

    ``func`` returns an integer matrix with one column per name in ``output_cols``. Unlike
    ``applyInArrow``, this sends many groups to Python at once, which matters when most have two
    rows. Keys are assigned to partitions round-robin, so give expensive groups consecutive keys.
    """

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key_col].to_numpy()
            boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            for start, stop in pairwise([0, *boundaries, len(keys)]):
                yield keys[start], batch.slice(start, stop - start)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(split_by_key(batches), key=lambda keyed_batch: keyed_batch[0])
        tables = (
            pa.Table.from_batches(batch for _, batch in group) for _, group in groups
        )
        results = map(func, tables)
        while chunk := list(islice(results, _GROUPS_PER_BATCH)):
            yield pa.record_batch(list(np.concatenate(chunk).T), names=output_cols)

    # A fixed partition count stops AQE from coalescing small but compute-heavy partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.pmod(key_col, F.lit(num_partitions)).cast("int")
    sorted_df = df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        key_col
    )
    return sorted_df.mapInArrow(
        process_partition, ", ".join(f"{col} long" for col in output_cols)
    )
