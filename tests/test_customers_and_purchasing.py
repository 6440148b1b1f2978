"""Reports on customers, purchases, payments and changed products, on small rows made up for the tests."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from orderwise.operators import catalogue
from orderwise.plans import addresses, balances, customers, finance, margins, purchasing, storefront
from orderwise.sources.tables import Tables
from tests.helpers import D, bundle, day, header, line, ts


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


# Active buyers


def test_active_buyers_are_close_to_the_exact_counts(spark, sf01, scratch):
    got = {r.day: r for r in customers.active_buyers(spark, sf01, out=scratch).collect()}
    orders = Tables(spark, sf01).doc_headers.filter("op in (500, 501, 502, 503) and cancelled_at is null and partner_id is not null")
    days, buys = orders.select(F.col("doc_date").alias("day")).distinct(), orders.select("doc_date", "partner_id").distinct()
    for name, length in (("buyers_30", 30), ("buyers_365", 365)):
        exact = days.join(buys, (F.col("doc_date") <= F.col("day")) & (F.datediff("day", "doc_date") < length)).groupBy("day").agg(F.countDistinct("partner_id").alias("n"))
        for r in exact.collect():
            assert abs(got[r.day][name] - r.n) <= 0.05 * r.n
    assert len(got) == days.count()
    # Any other period comes from the written sketches alone.
    daily = spark.read.parquet(f"{scratch}/daily_buyers.parquet")
    week = customers.distinct_until(daily, {"week": 7}).filter(F.col("day") == F.lit(max(got))).first()
    exact = buys.filter(F.datediff(F.lit(max(got)), "doc_date") < 7).select("partner_id").distinct().count()
    assert abs(week.week - exact) <= 0.05 * exact


# Customer search


@pytest.mark.parametrize("keys", [
    {}, {"name": "silva", "phone": None, "tax_id": None}, {"name": "a%o", "phone": "", "tax_id": None}, {"name": " ", "phone": "(11) 9", "tax_id": "-"},
    {"name": "ma%son", "phone": None, "tax_id": "12"}, {"name": "100%_x\\", "phone": None, "tax_id": None}, {"name": None, "phone": None, "tax_id": None},
    {"name": None, "phone": "98765", "tax_id": "321"}, {"name": "%", "phone": None, "tax_id": None},
])
def test_an_indexed_search_equals_a_scan(spark, index, odd, keys):
    assert rows(customers.search_customers(spark, odd, index=index, **keys)) == rows(customers.search_customers(spark, odd, **keys))


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    return customers.index_customers(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), str(tmp_path_factory.mktemp("search") / "index"))


def test_an_indexed_search_reads_only_partners_that_can_match(spark, odd, index):
    one = next(p for p in Tables(spark, odd).partners.filter("phone is not null").collect() if len(re.sub("[^0-9]", "", p.phone)) > 8)
    found = customers.search_customers(spark, odd, name=None, phone=one.phone, tax_id=None, index=index)
    assert one.partner_id in {r.partner_id for r in found.collect()}
    read = {f.rsplit("/", 2)[1] for f in found.inputFiles() if "/partners.parquet/" in f}
    every = {f for f in os.listdir(f"{index}/partners.parquet") if f.startswith("part=")}
    assert len(read) <= found.count() + 3 < len(every)


# Address book


def test_the_address_book_keeps_its_ids(spark, scratch):
    signup = lambda i, city, state, district, street: dict(signup_id=i, city=city, state=state, district=district, street=street)
    first = [
        signup(1, " São Paulo", "sp", "Centro", "Rua A"), signup(2, "SÃO PAULO", "SP ", "centro ", "RUA A"), signup(3, "São Paulo", None, " ", None),
        signup(4, "Sao Paulo", "SP", "Centro", "x" * 59 + "1"), signup(5, None, "SP", "A district of a long name", "X" * 59 + "2"),
    ]
    run = lambda signups: {r[0]: tuple(r)[1:] for r in addresses.resolve_addresses(spark, bundle(spark, signup_requests=signups), book=scratch).collect()}
    ids = run(first)
    assert ids[1] == ids[2] and None not in ids[1]
    assert ids[3][0] not in (None, ids[1][0]) and ids[3][1:] == (None, None)
    assert ids[4][0] not in (ids[1][0], ids[3][0]) and ids[4][1] == ids[1][1] and ids[4][2] == ids[5][2] and ids[5][0] is None
    book = spark.read.parquet(f"{scratch}/address_book.parquet")
    assert rows(book.groupBy("level").count()) == [("city", 3), ("district", 2), ("street", 2)]
    assert run(first) == ids and spark.read.parquet(f"{scratch}/address_book.parquet").count() == 7
    later = run([*first, signup(6, "Aachen", "", "centro", "A street before all others")])
    assert {k: v for k, v in later.items() if k < 6} == ids and later[6][1] == ids[1][1]
    entries = spark.read.parquet(f"{scratch}/address_book.parquet")
    assert entries.count() == entries.select("level", "id").distinct().count() == 9


# Costs and margins


def stocked(spark, receipts: list[tuple], issues: list[tuple]):
    """Receipts of (date, quantity, unit cost) and issues of (date, quantity) of product 7."""
    heads = [header(k, 100, r[0]) for k, r in enumerate(receipts)] + [header(100 + k, 550, i[0]) for k, i in enumerate(issues)]
    lines = [line(k, 1, 7, r[1], stock_sign=1, unit_cost=r[2] and D(r[2])) for k, r in enumerate(receipts)]
    return bundle(spark, doc_headers=heads, doc_lines=lines + [line(100 + k, 1, 7, i[1]) for k, i in enumerate(issues)])


def test_first_goods_in_are_the_first_out(spark):
    receipts = [("2025-01-10", "10", "1.00"), ("2025-02-10", "5", None), ("2025-03-10", "10", "2.00")]
    issues = [("2025-01-05", "4"), ("2025-01-20", "8"), ("2025-02-01", "2.5"), ("2025-04-01", "20")]
    expected = [
        (7, "2025-01", D("12.0000"), D("10.00"), D("2.0000")), (7, "2025-02", D("2.5000"), D("0.00"), D("2.5000")),
        (7, "2025-04", D("20.0000"), D("20.00"), D("10.0000")),
    ]
    assert rows(purchasing.fifo_cost(spark, stocked(spark, receipts, issues))) == expected
    split = [("2025-01-10", "3.3", "1.00"), ("2025-01-10", "6.7", "1.00"), *receipts[1:]]
    parts = [*issues[:3], ("2025-04-01", "0.5"), ("2025-04-01", "19.5")]
    assert rows(purchasing.fifo_cost(spark, stocked(spark, split, parts))) == expected


def test_later_costs_do_not_change_an_invoices_margin(spark):
    cost = lambda at, amount, kind="cost ": dict(product_id=7, kind=kind, valid_from=ts(at), amount=D(amount))
    costs = [cost("2025-01-01 00:00:00", "2"), cost("2025-01-10 18:00:00", "3"), cost("2025-01-10 18:00:00", "4"), cost("2025-01-09 00:00:00", "9", "PRICE")]
    made = lambda history: bundle(
        spark, price_history=history,
        doc_headers=[header(1, 502, "2025-01-10"), header(2, 550, "2025-01-20", "110", "10", root_id=1), header(3, 550, "2024-12-31", "5", root_id=99)],
        doc_lines=[line(2, 1, 7, "2"), line(2, 2, 7, "5", unit=" kt"), line(2, 3, 8, "1"), line(3, 1, 7)],
    )
    expected = [
        (2, day("2025-01-10"), D("100.00"), D("8.00"), D("92.00"), D("12.5000"), 1),
        (3, day("2024-12-31"), D("5.00"), D("0.00"), D("5.00"), D("500.0000"), 1),
    ]
    assert rows(margins.invoice_margin(spark, made(costs))) == expected
    assert rows(margins.invoice_margin(spark, made([*costs, cost("2025-01-11 00:00:00", "50")]))) == expected


def test_purchase_orders_are_written_per_supplier(spark, sf01, scratch):
    proposal = purchasing.purchase_proposal(spark, sf01, out=scratch)
    read = lambda name: spark.read.parquet(f"{scratch}/{name}.parquet")
    assert read("purchase_lines").count() + read("without_supplier").count() == proposal.count()
    assert read("purchase_orders").agg(F.sum("n_lines")).first()[0] == read("purchase_lines").count()


# Payments, barter and the storefront


def test_a_reference_leads_to_all_entries_of_its_order(spark):
    entry = lambda i, doc, ref: dict(entry_id=i, doc_id=doc, partner_id=1, sign=1, amount=D("1"), bank_ref=ref)
    t = bundle(
        spark, doc_headers=[header(1, 502, "2025-01-10", cancelled_at=ts("2025-01-11 00:00:00")), header(2, 502, "2025-01-12")],
        ledger_entries=[entry(1, 1, "0012-3"), entry(2, 1, None), entry(3, 2, "12"), entry(4, None, "x0012"), entry(5, None, None), entry(6, 9, "00129")],
    )
    found = lambda ref: {r.entry_id: (r.order_date, r.cancelled) for r in finance.trace_payment(spark, t, ref=ref).collect()}
    gone = (day("2025-01-10"), True)
    assert found(" 0012 ") == {1: gone, 2: gone, 4: (None, False), 6: (None, False)}
    assert found("%") == {} and found("").keys() == {1, 2, 3, 4, 6}


def test_catalogue_changes_by_product_day_and_kind(spark):
    change = lambda product, kind, at: dict(product_id=product, kind=kind, valid_from=ts(at), amount=D("1"))
    log = [change(1, " price", "2025-05-01 08:00:00"), change(1, "PRICE", "2025-05-01 09:00:00"), change(2, "Price", "2025-05-02 00:00:00"), change(1, "COST", "2025-12-31 23:59:59")]
    t = bundle(spark, price_history=[*log, log[0], change(3, "PRICE", "2026-01-01 00:00:00"), change(3, "PRICE", "2024-12-31 23:59:59")])
    nine, second, last = ts("2025-05-01 09:00:00"), ts("2025-05-02 00:00:00"), ts("2025-12-31 23:59:59")
    assert set(map(tuple, catalogue.catalogue_changes(spark, t).collect())) == {
        ("PRODUCT", "PRICE", 1, None, nine, 1), ("PRODUCT", "PRICE", 2, None, second, 1), ("PRODUCT", "COST", 1, None, last, 1),
        ("DAY", "PRICE", None, day("2025-05-01"), nine, 1), ("DAY", "PRICE", None, day("2025-05-02"), second, 1), ("DAY", "COST", None, day("2025-12-31"), last, 1),
        ("KIND", "PRICE", None, None, second, 2), ("KIND", "COST", None, None, last, 1),
    }


def test_a_barter_period_ends_where_the_next_begins(spark, sf01):
    first = balances.barter_statement(spark, sf01, start=day("2024-01-01"), end=day("2025-03-31"))
    second = balances.barter_statement(spark, sf01, start=day("2025-04-01"), end=day("2025-12-31"))
    opening = {r.partner_id: r.opening for r in second.collect()}
    assert all(opening[r.partner_id] == r.closing for r in first.collect()) and first.count() > 0


def test_lost_orders_that_count_as_exported_are_written_for_requeueing(spark, scratch):
    extra = lambda i, status, flag=None: dict(doc_id=i, status=status, export_flag=flag)
    t = bundle(
        spark, doc_headers=[header(i, 502, "2025-01-01") for i in (1, 2, 3)] + [header(4, 500, "2025-01-01")],
        order_extras=[extra(1, 3), extra(2, 9), extra(3, None), extra(5, 3, "s"), extra(6, 2, " "), extra(7, None, "S")],
    )
    found = {r.doc_id: (r.issue, r.requeue) for r in storefront.storefront_order_check(spark, t, out=scratch).collect()}
    assert found == {2: ("UNCONFIRMED", False), 3: ("UNKNOWN", False), 5: ("LOST", True), 6: ("LOST", False)}
    assert rows(spark.read.parquet(f"{scratch}/requeue.parquet")) == [(5,)]
