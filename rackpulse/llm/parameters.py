"""Save and load fitted model parameters on any storage that Spark can write to.

Parameters are stored in a small Parquet table, one row per parameter, in NumPy's ``.npy`` format.
Pickle is disabled, so loading a model cannot execute arbitrary code.
"""

from __future__ import annotations

from io import BytesIO
from typing import Any

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession


def save_parameters(spark: SparkSession, path: str, **parameters: ArrayLike) -> None:
    """Write scalar and array parameters to a new directory."""

    def serialize(value: ArrayLike) -> bytes:
        buffer = BytesIO()
        np.save(buffer, value, allow_pickle=False)
        return buffer.getvalue()

    table = pa.table(
        {"name": list(parameters), "npy": list(map(serialize, parameters.values()))}
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def load_parameters(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the parameters written by :func:`save_parameters`, keyed by name."""
    rows = spark.read.parquet(path).select("name", "npy").collect()
    arrays = {name: np.load(BytesIO(npy), allow_pickle=False) for name, npy in rows}
    return {
        name: array if array.ndim else array.item() for name, array in arrays.items()
    }
