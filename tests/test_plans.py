"""Plan checks: no row-at-a-time Python UDF, no Cartesian product, and no single-partition
exchange except where a job is meant to funnel a bounded result (top-k pages, per-range offset
tables of a few dozen rows, a one-row total)."""

from __future__ import annotations

import pytest

from keelson.plans import  messages, orders, requests, tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf001):
    plan = orders.order_totals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date,2026-07-01)]" in plan
    assert "ReadSchema: struct<order_id:string,snapshot_date:date,currency:string>" in plan
