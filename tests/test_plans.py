"""Test the physical plan properties that scalability depends on."""

from __future__ import annotations

import re

import pytest

from rackpulse.catalog import get_named_queries
from rackpulse.plans.reports import cpu_mem, net_disk
from rackpulse.sources.scratch import materialize


def get_final_plan(df, capsys):
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("cpu_mem_report", 1, 1),
        ("net_disk_aligned_samples", 2, 1),
        ("server_health_report", 4, 2),
        ("rolling_anomalies", 4, 2),
        ("resample_forward_fill", 4, 4),
        ("smoothed_load", 4, 3),
    ],
)
def test_queries_scan_tables_once_and_avoid_python_udfs(
    spark, small_dir, capsys, name, scans, shuffles
):
    plan = get_final_plan(get_named_queries()[name](spark, small_dir), capsys)
    assert plan.count("FileScan") == scans
    assert plan.count("- Exchange ") == shuffles
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


@pytest.mark.parametrize(
    ("module", "name"), [(cpu_mem, "cpu_mem_report"), (net_disk, "net_disk_report")]
)
def test_report_scans_each_input_once_across_all_steps(
    spark, small_dir, capsys, monkeypatch, module, name
):
    plans = []

    def record_plan_and_materialize(df, purpose):
        plans.append(get_final_plan(df, capsys))
        return materialize(df, purpose)

    monkeypatch.setattr(module, "materialize", record_plan_and_materialize)
    plans.append(get_final_plan(get_named_queries()[name](spark, small_dir), capsys))
    assert len(re.findall(r"FileScan parquet \[(?:ts|timestamp)#", "".join(plans))) == 2
    assert plans[0].count("- Exchange ") == 1
    assert not re.search("Cartesian|NestedLoop|Python", "".join(plans))


def test_top_servers_applies_group_limit_before_ranking_shuffle(
    spark, small_dir, capsys
):
    plan = get_final_plan(
        get_named_queries()["top_servers_by_hour"](spark, small_dir), capsys
    )
    assert re.search("WindowGroupLimit .*Partial", plan)
