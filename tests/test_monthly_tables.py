"""Headers and lines stored by month: what is read, joined and written, on small rows made up for the tests."""

from __future__ import annotations

import os
import re

import pytest
from orderwise.sources.tables import Tables, combine_sources
from tests.helpers import bundle, day, line


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_combined_sources_have_the_optional_tables(spark, sf001):
    from orderwise.plans import stock

    other = bundle(spark, products=[dict(product_id=-1, name="made up", active=True)], listings=[dict(product_id=-1, store_id=1, active=True)])
    both = combine_sources(spark, sf001, other)
    assert both.listings.count() == Tables(spark, sf001).listings.count() + 1
    assert stock.assortment(spark, both).filter("product_id = -1").count() == 1
