"""Group finding, merging, OR joins, global ranks and the sync queue on made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderwise.operators import relational as R
from orderwise.plans import fulfilment, partners, stock
from tests.helpers import D, bundle, day, header, line, ts


def test_global_rank_over_many_partitions(spark):
    n = 1_000_000
    rows = spark.range(n).select("id", F.xxhash64("id").alias("v"), F.repeat(F.lit("x"), 60).alias("wide"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        ranked = R.global_rank(rows, [F.asc("v"), F.asc("id")])
        assert ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (n, n, 1, n)
        assert ranked.agg(F.countDistinct("id")).first()[0] == n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_or_join_keeps_every_pair_and_one_row_without_match(spark):
    left = spark.createDataFrame([(1, 10, 20), (2, 10, 10), (3, None, 99)], "id int, a int, b int")
    right = spark.createDataFrame([(10, "x"), (10, "y"), (20, "z")], "k int, v string")
    pairs = {(r.id, r.v) for r in R.join_on_any(left, right, ["a", "b"], "k").collect()}
    assert pairs == {(1, "x"), (1, "y"), (1, "z"), (2, "x"), (2, "y")}
    rows = R.join_on_any(left, right, ["a", "b"], "k", how="left").collect()
    assert len(rows) == 6 and [(r.id, r.v) for r in rows if r.v is None] == [(3, None)]


def test_a_chain_of_partners_is_one_group(spark):
    rows = [dict(partner_id=k, kind="CUSTOMER", name="n", registered=day("2025-01-01"), tax_id=str(k // 2), email=f"e{(k + 1) // 2}@x.y") for k in range(2, 152)]
    got = partners.partner_duplicate_groups(spark, bundle(spark, partners=rows)).collect()
    assert {(r.group_id, r.group_size) for r in got} == {(2, 150)} and len(got) == 150


def test_merge_chains_cycles_and_double_survivors(spark):
    pairs = [(k, k + 1) for k in range(10, 130)] + [(1, 2), (2, 3), (3, 1), (5, 6), (5, 7), (8, 8)]
    mapping = spark.createDataFrame(pairs, "duplicate_id long, survivor_id long")
    good, rejected = partners.resolve_chains(mapping)
    assert {tuple(r) for r in good.collect()} == {(k, 130) for k in range(10, 130)}
    assert {(r.duplicate_id, r.reason) for r in rejected.collect()} == {(1, "CYCLE"), (2, "CYCLE"), (3, "CYCLE"), (5, "SEVERAL_SURVIVORS")}


def test_import_gives_linked_signups_one_existing_partner(spark, scratch):
    # Made-up sign-ups: 1 and 2 share a tax id, 2 and 3 a name.
    signup = lambda k, name, tax: dict(signup_id=k, name=name, tax_id=tax, qty=1, unit_price=D(1), total=D(1), pending=True, received_at=ts("2025-05-01 10:00:00"))
    source = bundle(spark, signup_requests=[signup(1, "Ann", "11"), signup(2, "Bea", "11"), signup(3, "Bea", "33")])
    got = partners.import_subscriptions(spark, source, out=f"{scratch}/import").collect()
    written = {r.partner_id for r in spark.read.parquet(f"{scratch}/import/partners.parquet").collect()}
    assert len({r.partner_id for r in got}) == 1 and {r.partner_id for r in got} == written


def test_reshipment_cost_and_reason_are_its_own(spark):
    sent = [header(k, 505, f"2025-0{k}-01", root_id=9, is_gift=True) for k in (1, 2)]
    lines = [line(1, 1, 50, unit="KT"), line(1, 2, 51, qty="2"), line(2, 1, 51)]
    prices = [dict(product_id=p, kind="COST", valid_from=ts("2024-01-01 00:00:00"), amount=D(a)) for p, a in ((50, 8), (51, 4))]
    log = [dict(root_id=9, code=c, source="FLOW", at=ts(at), received_at=ts(at)) for c, at in (("V", "2024-12-01 00:00:00"), ("D", "2025-01-20 00:00:00"))]
    got = fulfilment.reshipments(spark, bundle(spark, doc_headers=sent, doc_lines=lines, price_history=prices, order_log=log)).collect()
    assert {(r.doc_id, r.cost, r.reason) for r in got} == {(1, D(8), "V"), (2, D(4), "D")}


def test_delivered_issues_count_for_one_signup(spark):
    signup = lambda k, at: dict(signup_id=k, name="a", tax_id="1-1", qty=3, unit_price=D(1), total=D(1), received_at=ts(at))
    source = bundle(
        spark, signup_requests=[signup(1, "2025-01-05 00:00:00"), signup(2, "2025-02-05 00:00:00")],
        partners=[dict(partner_id=5, kind="CUSTOMER", name="a", tax_id="11", registered=day("2025-01-01"))],
        doc_headers=[header(1, 550, "2025-03-01", partner_id=5)], doc_lines=[line(1, 1, 1001, qty="4")],
    )
    got = fulfilment.subscriptions_due(spark, source).collect()
    assert [(r.signup_id, r.delivered, r.missing) for r in got] == [(2, 1, 2)]


def test_assortment_matrix(spark):
    listings = [dict(product_id=1, store_id=s, active=a) for s, a in ((1, True), (2, True), (3, None))]
    got = stock.assortment(spark, bundle(spark, listings=listings, stock_levels=[dict(product_id=1, on_hand=D(1), reserved=D(0))])).collect()
    assert [(r.store_1, r.store_2, r.store_3, r.n_stores, r.more_stores_than_units) for r in got] == [(True, True, False, 2, True)]
