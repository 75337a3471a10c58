"""Test prefix sums against a sequential reference calculation."""

from __future__ import annotations

from pyspark.sql import functions as F

from rackpulse.operators.running_totals import with_exclusive_prefix_sums
from tests.builders import make_df, collect_sorted


def test_prefix_sums_span_partitions_and_treat_null_key_as_a_group(spark):
    rows = [(None if n % 10 else "small", n, n % 7) for n in range(300)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_df(session, rows, "name string, n int, amount int")
    totals_df = with_exclusive_prefix_sums(
        df, ["n"], {"before": F.col("amount")}, within=["name"]
    )
    expected = {
        (*row, sum(r[2] for r in rows[: row[1]] if r[0] == row[0])) for row in rows
    }
    assert set(collect_sorted(totals_df)) == expected
