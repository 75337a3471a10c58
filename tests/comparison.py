"""Helpers for comparing a query's result with that of its reference SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Rounding in sums of doubles depends on summation order. All other types must match exactly.
TOLERANCE = {"rtol": 1e-9, "atol": 1e-9}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.select(*actual.columns).toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _describe_columns(actual) == _describe_columns(
        expected
    ), f"{_describe_columns(actual)} != {_describe_columns(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_float64(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                equal_nan=True,
                **TOLERANCE,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                bool,
            )
        mismatch_indices = np.flatnonzero(~matches)
        assert not len(mismatch_indices), (
            f"{field.name} differs in {len(mismatch_indices)} rows, such as "
            f"{actual.take(mismatch_indices[:1]).to_pylist()} != {expected.take(mismatch_indices[:1]).to_pylist()}"
        )


def _describe_columns(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    fields_doubles_last = sorted(
        table.schema, key=lambda field: pa.types.is_float64(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_doubles_last])
