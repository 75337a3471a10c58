"""Test that time-bucketed operators return the same results for any bucket width."""

from __future__ import annotations

import math
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from rackpulse.operators.intervals import (
    join_overlapping_intervals,
    join_points_in_intervals,
)
from rackpulse.operators.ranks import values_at_ranks
from rackpulse.operators.series import (
    merge_runs,
    time_bucket_window,
    trailing_mean,
    bucket_with_overlap,
    with_next_position,
)
from tests.builders import (
    make_df,
    long_series,
    get_shuffle_partition_counts,
    collect_sorted,
)

_rng = random.Random(2)
SERIES = {
    key: [(second, _rng.choice([1, 1, 1, 2])) for second in sorted(seconds)]
    for key, seconds in {
        "dense": _rng.sample(range(-100, 100), 150),
        "sparse": _rng.sample(range(-900, 900), 25),
        "single": [7],
    }.items()
}
parametrize_widths = pytest.mark.parametrize("width", [1, 16, 10_000])


@pytest.fixture
def rows(spark):
    records = [(key, *point) for key, points in SERIES.items() for point in points]
    return make_df(spark, records, "key string, ts_sec bigint, value int")


@parametrize_widths
def test_next_position_is_found_across_empty_buckets(rows, width):
    expected = [
        (key, second, value, min((ts for ts, _ in points if ts > second), default=None))
        for key, points in sorted(SERIES.items())
        for second, value in points
    ]
    assert collect_sorted(with_next_position(rows, ["key"], width=width)) == expected


@parametrize_widths
def test_bucket_overlap_covers_full_window_frames(rows, width):
    window_spec = time_bucket_window(["key"])
    windowed_df = bucket_with_overlap(rows, behind=20, ahead=5, width=width).select(
        "key",
        "ts_sec",
        F.count("*").over(window_spec.rangeBetween(-20, 5)),
        trailing_mean(F.col("value"), window_spec, 20),
        "borrowed",
    )
    expected = []
    for key, points in sorted(SERIES.items()):
        for second, _ in points:
            trailing_values = [value for ts, value in points if 0 <= second - ts < 20]
            frame_row_count = sum(-20 <= ts - second <= 5 for ts, _ in points)
            expected.append(
                (
                    key,
                    second,
                    frame_row_count,
                    sum(trailing_values) / len(trailing_values),
                    False,
                )
            )
    assert collect_sorted(windowed_df.filter("NOT borrowed")) == expected


@parametrize_widths
@pytest.mark.parametrize("max_gap", [None, 2])
def test_runs_are_merged_across_buckets(rows, width, max_gap):
    expected = []
    for key, points in sorted(SERIES.items()):
        for value, group in groupby(points, key=lambda point: point[1]):
            runs = []
            for second, _ in group:
                if not runs or second - runs[-1][-1] > (max_gap or math.inf):
                    runs.append([])
                runs[-1].append(second)
            expected += [
                (key, run[0], run[-1], len(run), value) for run in runs if len(run) >= 3
            ]

    segments_df = rows.selectExpr(
        "key", "value", "ts_sec AS start", "ts_sec AS end", "1 AS length"
    )
    aggregations = [F.sum("length").alias("length")]
    run_filter = F.col("length") >= 3
    assert (
        collect_sorted(
            merge_runs(
                segments_df,
                ["key"],
                aggregations,
                max_gap,
                ["value"],
                run_filter,
                width,
            )
        )
        == expected
    )


@pytest.mark.parametrize(("seconds", "tasks"), [(2_500_000, 5), (5_000_000, 10)])
def test_merge_runs_shuffle_partitions_scale_with_input_size(
    spark, tmp_path, capsys, seconds, tasks
):
    readings_df = long_series(spark, tmp_path, seconds)
    segments_df = readings_df.selectExpr(
        "server_id", "value", "ts_sec AS start", "ts_sec AS end"
    )
    runs_df = merge_runs(segments_df, ["server_id"], [], same=["value"])
    assert get_shuffle_partition_counts(runs_df, "slab", capsys)[0] == tasks


def test_interval_joins_find_each_match_once(spark, rows):
    def make_random_intervals(count):
        starts = [_rng.randrange(-120, 100) for _ in range(count)]
        return sorted(
            {("dense", start, start + _rng.randrange(1, 60)) for start in starts}
        )

    left = make_random_intervals(20)
    right = make_random_intervals(20)
    left_df = make_df(spark, left, "key string, a bigint, b bigint")
    right_df = make_df(spark, right, "key string, c bigint, d bigint")
    assert collect_sorted(
        join_overlapping_intervals(
            left_df, ("a", "b"), right_df, ("c", "d"), ["key"], width=7
        )
    ) == [
        (key, a, b, c, d, min(b, d) - max(a, c))
        for key, a, b in left
        for _, c, d in right
        if max(a, c) < min(b, d)
    ]
    assert collect_sorted(
        join_points_in_intervals(left_df, ("a", "b"), rows, "ts_sec", ["key"], width=7)
    ) == [
        (key, a, b, *point)
        for key, a, b in left
        for point in SERIES[key]
        if a <= point[0] < b
    ]


@pytest.mark.parametrize("sort_limit", [5, 10_000])
def test_values_at_ranks_is_exact_regardless_of_distribution(spark, sort_limit):
    groups = {
        "crowded": [(50 + _rng.random() ** 9 * 1e-3, 1) for _ in range(400)],
        "equal": [(3.0, 2)] * 40,
        "wide": [
            (_rng.uniform(-1, 1) * 10.0**n, _rng.randint(1, 9)) for n in range(-99, 300)
        ],
    }
    records = [(key, *entry) for key, entries in groups.items() for entry in entries]
    values_df = make_df(spark, records, "key string, value double, weight bigint")
    expected = []
    for key, entries in groups.items():
        sorted_values = sorted(
            value for value, weight in entries for _ in range(weight)
        )
        for percentile in (1, 50, 100):
            value = sorted_values[math.ceil(len(sorted_values) * percentile / 100) - 1]
            expected.append(
                (
                    key,
                    percentile,
                    len(sorted_values),
                    value,
                    sum(v > value for v in sorted_values),
                )
            )

    result_df = values_at_ranks(
        values_df,
        ["key"],
        [1, 50, 100],
        lambda percentile, n: F.ceil(n * percentile / 100),
        sort_limit,
    )
    assert collect_sorted(result_df) == expected
