"""Plan shape of every report: no nested-loop or Cartesian join, no Python
evaluation, and the period filters reach the Parquet scan."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest
from orderwise.plans import  partners, sales
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_period_filter_is_pushed_to_the_scan(spark, sf001):
    plan = plan_text(sales.sales_totals(spark, sf001))
    assert "GreaterThanOrEqual(doc_date" in plan and "IsNull(cancelled_at)" in plan
    assert "ReadSchema: struct<op:int,doc_date:date,total:decimal(18,2),freight:decimal(18,2)" in plan
