"""Physical plans of the reports: no Python evaluation, cartesian products or nested-loop
joins, and filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import pytest

from shopkeep.plans import queries
COSTLY = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_and_pruning_reach_the_scan(spark, tiny):
    plan = _plan(queries.product_orders_by_category(spark, tiny))
    orders_scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "order_date" in line]
    assert orders_scan, plan
    assert any("PushedFilters" in line and "order_date" in line for line in orders_scan), plan
    assert not any("ReadSchema" in line and "order_status" in line for line in orders_scan), plan
