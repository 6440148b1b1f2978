"""Forecasts, barter, tickets, tasks and re-queued orders on rows made up for the tests and on the data folders."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderwise.plans import balances, demand, service, storefront
from orderwise.sources.tables import Tables, tables
from tests.helpers import D, bundle, day, ts


def test_forecast_is_no_worse_than_the_mean_and_looks_at_no_later_orders(spark, sf01):
    got = demand.demand_forecast(spark, sf01)
    error = lambda name: F.sum(F.abs(F.col(name) - F.col("actual")))
    forecast, baseline = got.agg(error("forecast"), error("baseline")).first()
    assert forecast <= 1.1 * baseline
    t = tables(spark, sf01)
    early = t.replace(doc_headers=t.doc_headers.where("doc_date <= date'2025-11-30'"))
    columns = ["product_id", "forecast", "baseline"]
    assert sorted(demand.demand_forecast(spark, early).select(columns).collect()) == sorted(got.select(columns).collect())


def test_barter_of_a_partner(spark):
    item = lambda qty, done, price: (1, D(qty), D(done), D(price))
    document = lambda k, op, confirmed, lines: dict(barter_id=k, op=op, partner_id=7, doc_date=day("2025-01-01"), due_date=day("2025-02-01"), confirmed=confirmed, lines=lines)
    t = bundle(spark, barter_documents=[
        document(1, 57, True, [item("4", "4", "10")]), document(2, 507, True, [item("3", "1", "10")]),
        document(3, 507, False, [item("1", "1", "5")]), document(4, 507, True, None),
    ])
    row = balances.barter_balance(spark, t).first()
    assert (row.credit, row.debit, row.open_debit, row.balance, row.balance_after_open, row.owed_by) == (40, 10, 25, 30, 5, "US")


def test_tickets_and_tasks(spark):
    item = lambda k, kind, closed=None, **more: dict(item_id=k, kind=kind, opened_at=ts("2025-01-01 10:00:00"), closed_at=closed and ts(closed), **more)
    t = bundle(spark, work_items=[
        item(1, "ticket ", "2025-01-01 12:00:00", category="Late"), item(2, "TICKET", category=" late"), item(3, "TICKET"),
        item(4, "TASK", "2025-01-02 10:00:00", agent="Ann"), item(5, "task", agent="ann ", status="DELIVERED"),
    ])
    tickets = {(r.split, r.value): (r.n_tickets, r.n_open, r.mean_hours) for r in service.ticket_stats(spark, t).collect()}
    assert tickets["TOTAL", None] == (3, 2, 2.0) and tickets["CATEGORY", "LATE"] == (2, 1, 2.0) and tickets["DAY", "2025-01-01"][0] == 3
    tasks = {(r.level, str(r.day)): (r.n_created, r.n_delivered, r.n_open) for r in service.task_stats(spark, t).collect()}
    assert tasks[0, "None"] == (2, 1, 1) and tasks[2, "2025-01-01"] == (2, 0, 1) and tasks[2, "2025-01-02"] == (0, 1, 0)


def test_requeued_orders_wait_again_and_once(spark, sf001, scratch):
    first = storefront.requeue_orders(spark, sf001, out=f"{scratch}/one")
    new = Tables(spark, f"{scratch}/one").order_extras
    assert first.count() > 0 and new.where("status = 9").isEmpty()
    assert new.join(first.select("doc_id"), "doc_id").where("export_flag is not null or exported_at is not null or status <> 1").isEmpty()
    again = storefront.requeue_orders(spark, f"{scratch}/one", ids=first.select("doc_id"), out=f"{scratch}/two")
    assert again.isEmpty()


def test_feeds_hold_what_is_on_sale(spark, sf001, scratch):
    rows = storefront.storefront_feed(spark, sf001, out=scratch)
    assert spark.read.parquet(f"{scratch}/feeds").count() == rows.where("status = 'ON_SALE'").count() > 0
    assert spark.read.parquet(f"{scratch}/held_back").where("status = 'ON_SALE'").isEmpty()
