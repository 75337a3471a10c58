"""Tests for sliding window aggregation against a brute-force reference implementation."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rackpulse.operators.windows import (
    TimeSpan,
    WindowGrid,
    aggregate_ranges,
    aggregate_windows,
    assign_full_grid_ranges,
    assign_window_ranges,
)
from rackpulse.plans.alerts.tuning import backtest_thresholds
from tests.builders import (
    make_df,
    long_series,
    get_shuffle_partition_counts,
    collect_sorted,
)

_rng = random.Random(1)
SAMPLES = [(_rng.choice("ab"), _rng.randrange(-4003, 4200), 2**n) for n in range(60)]
SPAN = TimeSpan(min(row[1] for row in SAMPLES), max(row[1] for row in SAMPLES))


def brute_force_windows(starts, size, keys="ab", fill=False):
    windows = []
    for key in keys:
        for start in starts:
            values = [
                value
                for k, ts_sec, value in SAMPLES
                if k == key and 0 <= ts_sec - start < size
            ]
            if values or fill:
                windows.append((key, start, sum(values) or None))
    return windows


@pytest.fixture
def rows(spark):
    return make_df(spark, SAMPLES, "key string, ts_sec bigint, mark bigint")


def sum_by_window(df, grid, **options):
    return aggregate_windows(df, ["key"], grid, [F.sum("mark")], **options)


@pytest.mark.parametrize(
    ("size", "slide"), [(30, 10), (25, 7), (5, 11), (60, 60), (5000, 700)]
)
def test_all_grid_types_match_brute_force(spark, rows, size, slide):
    grid = WindowGrid(size, slide)
    all_starts = range(-2000 * slide, 2000 * slide, slide)
    assert collect_sorted(sum_by_window(rows, grid)) == brute_force_windows(
        all_starts, size
    )

    anchored_windows = sum_by_window(
        rows, grid.anchored_in(SPAN), ordered=True
    ).collect()
    assert anchored_windows == brute_force_windows(
        range(SPAN.earliest, SPAN.latest, slide), size
    )

    keys_df = make_df(spark, zip("abc"), "key string")
    aligned_starts = [
        start for start in all_starts if SPAN.earliest - slide < start <= SPAN.latest
    ]
    grid = grid.aligned_over(SPAN)
    ranges_df = assign_window_ranges(rows, grid).unionByName(
        assign_full_grid_ranges(keys_df, grid), True
    )
    filled_df = aggregate_ranges(ranges_df, ["key"], grid, [F.sum("mark")])
    assert collect_sorted(filled_df) == brute_force_windows(
        aligned_starts, size, "abc", fill=True
    )


def test_partition_count_scales_with_estimated_result_size(rows):
    ranges_df = assign_window_ranges(rows, WindowGrid())
    windows_df = aggregate_ranges(
        ranges_df, ["key"], WindowGrid(), [F.sum("mark")], result_rows=10**8
    )
    assert windows_df.rdd.getNumPartitions() == 100


def test_single_timestamp_span_has_one_aligned_window_and_no_anchored_windows():
    assert list(WindowGrid().aligned_over(TimeSpan(-3, -3)).starts) == [-10]
    assert list(WindowGrid().anchored_in(TimeSpan(-3, -3)).starts) == []


def test_window_grid_rejects_zero_slide():
    with pytest.raises(ValueError):
        WindowGrid(slide=0)


@pytest.mark.parametrize("ordered", [False, True])
@pytest.mark.parametrize(("seconds", "tasks"), [(2_500_000, 5), (5_000_000, 10)])
def test_shuffle_partitions_scale_with_input_size(
    spark, tmp_path, capsys, seconds, tasks, ordered
):
    readings_df = long_series(spark, tmp_path, seconds)
    windows_df = aggregate_windows(
        readings_df, ["server_id"], WindowGrid(), [F.sum("value")], ordered
    )
    assert get_shuffle_partition_counts(windows_df, "block", capsys) == [tasks]


def test_backtest_sorts_long_history_across_multiple_partitions(
    spark, tmp_path, capsys
):
    values_df = long_series(spark, tmp_path, 5_000_000).withColumnRenamed(
        "ts_sec", "win_start"
    )
    history = SimpleNamespace(slide=1, window_values=lambda: values_df)
    assert get_shuffle_partition_counts(
        backtest_thresholds(history), "slab", capsys
    ) == [10]
