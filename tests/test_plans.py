"""Physical plans: filters reach the scan, columns are pruned, one scan per report,
no Python in the hot path, bounded broadcasts and partial top-k."""

from __future__ import annotations

import contextlib
import io
import os
import re

from fleetscope.jobs import cleaning as jc
from fleetscope.jobs import positions as jp
from fleetscope.jobs import zones as jz

from .conftest import tables_root


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans(plan: str) -> int:
    """Scan nodes in the plan's detail section (each node is listed there once)."""
    return len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M))


def sf(folder="sf0.01"):
    return os.path.join(tables_root(), folder)


def test_time_filter_is_pushed_into_the_scan(spark):
    plan = plan_of(jp.filter_type_timespan_bbox(spark, sf()))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    for column in ("timestamp", "type", "latitude", "longitude"):
        assert column in pushed


def test_statistics_read_one_column(spark):
    plan = plan_of(jp.measure_statistics(spark, sf()))
    schema_line = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "speed_kmh" in schema_line and "latitude" not in schema_line


def test_report_is_one_scan(spark):
    plan = plan_of(jp.speed_report(spark, sf()))
    assert scans(plan) == 1


def test_batch_reports_have_no_python_and_no_pairing_join(spark):
    plan = plan_of(jp.batch_speed_reports(spark, sf()))
    assert "EvalPython" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert len(re.findall(r"^Location: .*/positions\.parquet", plan, flags=re.M)) == 1


def test_zone_join_is_an_equi_join_on_cells(spark):
    plan = plan_of(jz.zone_speed_stats(spark, sf()))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan


def test_cutoff_is_a_semi_join(spark):
    plan = plan_of(jc.keep_well_sampled(spark, sf()))
    assert "LeftSemi" in plan
    assert "NestedLoopJoin" not in plan


def test_top_k_per_type_limits_before_the_shuffle(spark):
    plan = plan_of(jp.slowest_samples_by_type(spark, sf()))
    assert "WindowGroupLimit" in plan


def test_global_top_k_is_taken_per_partition(spark):
    plan = plan_of(jp.slowest_samples(spark, sf()))
    assert "TakeOrderedAndProject" in plan
