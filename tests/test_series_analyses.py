"""Test time series analyses on time ranges and values that the sample tables don't cover."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from rackpulse.plans.series.anomalies import with_baselines
from rackpulse.plans.series.baselines import sigma_clip_series
from rackpulse.plans.series.level_shifts import find_level_shifts
from rackpulse.plans.series.resampling import forward_fill
from rackpulse.plans.series.smoothing import smooth
from tests.builders import (
    make_df,
    long_series,
    get_shuffle_partition_counts,
    collect_sorted,
)
from tests.comparison import assert_same_rows


def test_smoothing_matches_ewma_recurrence_across_time_buckets(spark):
    rng = random.Random(4)
    seconds = sorted(rng.sample(range(-3000, 3000), 500)) + [90_000, 90_001]
    values = [rng.uniform(0, 100) for _ in seconds]
    time_constants = {"quick": 1, "slow": 400}
    readings = [("cpu", "a", *point) for point in zip(seconds, values)]
    readings += [("cpu", "flat", second, 0.1) for second in seconds]
    result = collect_sorted(smooth(make_df(spark, readings), time_constants))

    loads, prev_second = [values[0]] * 2, seconds[0]
    for row, second, value in zip(result, seconds, values):
        weights = [
            math.exp((prev_second - second) / tau) for tau in time_constants.values()
        ]
        loads, prev_second = [
            w * load + (1 - w) * value for w, load in zip(weights, loads)
        ], second
        assert row[4:] == pytest.approx(loads, rel=1e-10)
    assert {row[3:] for row in result[len(seconds) :]} == {(0.1, 0.1, 0.1)}


def test_extreme_outlier_does_not_reduce_precision_of_later_baselines(spark):
    values = [1e15, *[0.1] * 12, *(1 + n % 3 / 7 for n in range(20))]
    readings = [("net", "a", 3 * n - 30, value) for n, value in enumerate(values)]
    for n, row in enumerate(
        collect_sorted(with_baselines(make_df(spark, readings), lookback=20))[1:], 1
    ):
        window_values = values[max(0, n - 6) : n]
        expected = (
            len(window_values),
            statistics.mean(window_values),
            statistics.pstdev(window_values),
        )
        assert row[4:] == pytest.approx(expected, rel=1e-12, abs=0)


@pytest.mark.parametrize(("seconds", "tasks"), [(2_500_000, 5), (5_000_000, 10)])
def test_baseline_shuffle_partitions_scale_with_input_size(
    spark, tmp_path, capsys, seconds, tasks
):
    baselines_df = with_baselines(long_series(spark, tmp_path, seconds), lookback=300)
    assert get_shuffle_partition_counts(baselines_df, "slab", capsys) == [tasks]


def test_forward_fill_handles_multi_day_gap(spark):
    filled_df = forward_fill(
        make_df(spark, [("cpu", "a", 5, 1.0), ("cpu", "a", 250_000, 2.0)])
    )
    assert [row[2] for row in collect_sorted(filled_df)] == list(range(10, 250_001, 10))
    assert [row[2:] for row in collect_sorted(filled_df.dropna())] == [
        (10, 1.0, 5),
        (20, 1.0, 15),
        (30, 1.0, 25),
        (250_000, 2.0, 0),
    ]


@pytest.mark.parametrize("max_passes", [2, 20])
def test_distributed_sigma_clipping_matches_in_memory_result(spark, max_passes):
    series = {
        "layered": [n % 7 for n in range(60)] + [50, 1000, -1e5],
        "flat underneath": [0.1] * 40 + [9],
        "on the limit": [0] * 9 + [10],
        "short": [1, 2],
    }
    rows = [
        ("cpu", name, n, float(v))
        for name in series
        for n, v in enumerate(series[name])
    ]
    in_memory_df = sigma_clip_series(make_df(spark, rows), max_passes=max_passes)
    assert_same_rows(
        sigma_clip_series(make_df(spark, rows), max_passes=max_passes, task_limit=5),
        in_memory_df,
    )
    inlier_counts = {row.server_id: row.kept for row in in_memory_df.collect()}
    layered_inlier_count = 63 - min(max_passes, 3)
    assert inlier_counts == {
        "layered": layered_inlier_count,
        "flat underneath": 40,
        "on the limit": 10,
        "short": 2,
    }


def test_distributed_level_shift_detection_matches_in_memory_result(spark):
    series = {
        "steps": [10] * 9 + [40] * 12 + [90] * 8 + [60] * 7,
        "symmetric": [10] * 8 + [50] * 8 + [10] * 8,
        "steady": [30 + n % 2 for n in range(30)],
    }
    readings_df = make_df(
        spark,
        [
            ("cpu", s, 60 * (n - 15), float(v))
            for s in series
            for n, v in enumerate(series[s])
        ],
    )
    in_memory_df = find_level_shifts(readings_df)
    assert_same_rows(find_level_shifts(readings_df, task_limit=18), in_memory_df)
    assert [
        (server, ts // 60 + 15, depth)
        for server, ts, depth, *_ in collect_sorted(in_memory_df)
    ] == [
        ("steps", 9, 2),
        ("steps", 21, 1),
        ("steps", 29, 2),
        ("symmetric", 8, 1),
        ("symmetric", 16, 2),
    ]
