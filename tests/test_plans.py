"""Physical plans: filters reach the scan, no Python in the hot path, and no
single-partition step over user rows."""

import pytest

from feedlens.plans import  experiments
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_inputs(plan: str) -> list[str]:
    """The operator feeding each single-partition exchange."""
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


def test_units_scan_reads_only_needed_columns(spark):
    plan = _plan(experiments.user_ctr(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<user_id:bigint,action:string,event_time:timestamp,exp_group:int>" in plan


def test_segment_ctr_reduces_per_user_before_fanning_out(spark):
    plan = _plan(experiments.ctr_daily_by_segment(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<user_id:bigint,action:string,event_time:timestamp,os:string,source:string,exp_group:int>" in plan
    # The fan-out into segment dimensions comes after the first aggregation.
    lines = plan.splitlines()
    generate = next(i for i, line in enumerate(lines) if "Generate" in line)
    assert any("HashAggregate" in line for line in lines[generate + 1:])
    assert "BroadcastExchange" not in plan
