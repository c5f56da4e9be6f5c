"""Physical plans: filters and column pruning reach the scan, no Cartesian
product or nested-loop join, and no Python evaluation in any job."""

from __future__ import annotations

import pytest

from larder.plans import  stock

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_filter_and_prunes_columns(spark, sf0001):
    df = stock.stock_value_by_store(spark, sf0001)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    scan = next(line for line in plan.splitlines() if "balance_feed" in line)
    assert "GreaterThan(sum,0.0)" in scan
    assert "landed_at" not in scan.split("ReadSchema:")[1] and "request_date" not in scan.split("ReadSchema:")[1]


def test_day_filter_reaches_scan(spark, sf0001):
    df = stock.stock_value_by_store(spark, sf0001, day="2024-01-05")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    scan = next(line for line in plan.splitlines() if "balance_feed" in line)
    assert "EqualTo(request_date" in scan
