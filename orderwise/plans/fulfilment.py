"""Fulfilment, warehouse and freight reports, and the order event log.

The event log is the largest fact after the lines. It is reduced per order
(``groupBy(root_id)`` with conditional aggregates, map-side combined) before
it meets the headers; day-level series are computed on the daily aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwise import config as C
from orderwise.functions.columns import (
    clean, code, in_period, money, not_kit_line, num, on_days, share, ts_lit, whole_hours, zero_if_null,
)
from orderwise.functions.filters import docs_of, paid, sales_orders
from orderwise.operators.catalogue import current_cost
from orderwise.operators.relational import global_rank
from orderwise.session import work_dir
from orderwise.sources.tables import MONEY, NUM, tables

M0, M1 = C.MONTH_START, C.MONTH_END
END_OF_YEAR = dt.datetime(2025, 12, 31, 23, 59, 59)


def events(t) -> DataFrame:
    """The order log with codes and sources trimmed and upper-cased and exact repeats removed."""
    log = t.order_log.select("root_id", "doc_id", code("code").alias("code"), "at", code("source").alias("source"), "received_at")
    return log.dropDuplicates(["root_id", "doc_id", "code", "at", "source"])


def clean_order_log(spark, source, *, out: str | None = None, late_after_hours: int = 1) -> DataFrame:
    """Normalize and de-duplicate the order log, keep the earliest arrival of each
    event, flag late arrivals, and write the result as a Parquet table (returned re-read)."""
    t = tables(spark, source)
    log = t.order_log.select("root_id", "doc_id", code("code").alias("code"), "at", code("source").alias("source"), "received_at")
    one = log.groupBy("root_id", "doc_id", "code", "at", "source").agg(F.min("received_at").alias("received_at"))
    late = F.col("received_at") > F.col("at") + F.expr(f"INTERVAL {int(late_after_hours)} HOURS")
    cleaned = one.withColumn("late", late)
    path = work_dir(spark, "clean_order_log", out)
    cleaned.write.parquet(path)
    return spark.read.parquet(path)


def document_counts(spark, source, *, start=M0, end=M1) -> DataFrame:
    """Pick lists, invoices, receipts and returns per day, and paid orders still open."""
    h = tables(spark, source).doc_headers.filter(F.col("cancelled_at").isNull() & in_period("doc_date", start, end))
    n = lambda cond: F.count(F.when(cond, F.lit(1)))
    per = h.groupBy("doc_date").agg(
        n(F.col("op") == C.PICK_LIST_OP).alias("pick_lists"),
        n(F.col("op") == C.INVOICE_OP).alias("invoices"),
        n(F.col("op").isin(list(C.RECEIPT_OPS))).alias("receipts"),
        n(F.col("op") == C.RETURN_OP).alias("returns"),
        n(F.col("op").isin(list(C.SALES_OPS)) & (F.col("is_open") == True) & paid()).alias("open_paid"),
    )
    return per.filter((F.col("pick_lists") + F.col("invoices") + F.col("receipts") + F.col("returns") + F.col("open_paid")) > 0)


def pick_list_status(spark, source, *, start=M0, end=M1) -> DataFrame:
    """Per pick list: whether an invoice of the same order shares its label, and its open lines."""
    t = tables(spark, source)
    picks = t.doc_headers.filter((F.col("op") == C.PICK_LIST_OP) & in_period("doc_date", start, end)).select(
        "doc_id", "root_id", clean("label").alias("label")
    )
    inv = t.doc_headers.filter(F.col("op") == C.INVOICE_OP).select("root_id", clean("label").alias("label")).filter(
        F.col("label").isNotNull()
    ).distinct().withColumn("invoiced", F.lit(True))
    lines = t.doc_lines.join(picks.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id").agg(
        F.count(F.when(F.col("is_open") == True, F.lit(1))).alias("open_lines")
    )
    rows = picks.join(inv, ["root_id", "label"], "left").join(lines, "doc_id", "left")
    return rows.select(
        "doc_id", "root_id", "label", F.coalesce("invoiced", F.lit(False)).alias("invoiced"),
        F.coalesce("open_lines", F.lit(0)).cast("bigint").alias("open_lines"),
    )


def _stalled(t, as_of: dt.datetime, horizon_days: int, opening: str, closing) -> DataFrame:
    ev = t.order_log.select("root_id", code("code").alias("code"), "at").filter(F.col("at") <= ts_lit(as_of))
    lo = ts_lit(as_of - dt.timedelta(days=horizon_days))
    per = ev.groupBy("root_id").agg(
        F.min(F.when((F.col("code") == opening) & (F.col("at") > lo), F.col("at"))).alias("opened"),
        F.max(F.when(F.col("code").isin(list(closing)), True)).alias("_closed"),
    )
    return per.filter(F.col("opened").isNotNull() & F.col("_closed").isNull()).select("root_id", "opened")


def stalled_orders(
    spark, source, *, as_of: dt.datetime = END_OF_YEAR, horizon_days: int = 40,
    opening: str = C.PICK_MADE, closing=C.FLOW_CLOSING,
) -> DataFrame:
    """Orders with an opening event in the last ``horizon_days`` and no closing
    event, ranked oldest first, with the backlog count on every row."""
    stalled = _stalled(tables(spark, source), as_of, horizon_days, opening, closing)
    stalled = stalled.withColumn("age_hours", whole_hours("opened", ts_lit(as_of)))
    ranked = global_rank(stalled, [F.asc("opened"), F.asc("root_id")], total="backlog")
    return ranked.select("root_id", "opened", "age_hours", "rank", (F.col("rank") <= 10).alias("oldest"), "backlog")


def blocked_demand(spark, source) -> DataFrame:
    """Products holding up open pick lists (no invoice yet), against availability and location."""
    t = tables(spark, source)
    h = t.doc_headers
    invoiced = h.filter(F.col("op") == C.INVOICE_OP).select("root_id").distinct()
    picks = h.filter((F.col("op") == C.PICK_LIST_OP) & (F.col("is_open") == True) & F.col("cancelled_at").isNull()).join(
        invoiced, "root_id", "left_anti"
    ).select("doc_id")
    lines = t.doc_lines.filter((F.col("is_open") == True) & not_kit_line()).join(picks, "doc_id", "left_semi")
    per = lines.groupBy("product_id").agg(F.countDistinct("doc_id").alias("n_pick_lists"), num(F.sum("qty")).alias("qty"))
    stock = t.stock_levels.select("product_id", num(F.col("on_hand") - F.col("reserved")).alias("available"), clean("location").alias("location"))
    rows = per.join(stock, "product_id", "left")
    short = F.col("available").isNull() | (F.col("available") < F.col("qty"))
    return rows.select("product_id", "n_pick_lists", "qty", "available", "location", short.alias("short"))


def warehouse_throughput(spark, source, *, start=M0, end=M1, window_days: int = 7, low_gap: int = 15) -> DataFrame:
    """Printed against invoiced orders per day, the gap band, and each day's printed
    count against the mean of up to ``window_days`` previous days that printed."""
    # Distinct counts already ignore repeated rows, so the log is only filtered, not de-duplicated.
    log = tables(spark, source).order_log.select("root_id", code("code").alias("code"), "at")
    ev = log.filter(F.col("code").isin(C.PRINTED, C.INVOICED)).select("root_id", "code", F.to_date("at").alias("day"))
    daily = ev.groupBy("day").agg(
        F.countDistinct(F.when(F.col("code") == C.PRINTED, F.col("root_id"))).alias("printed"),
        F.countDistinct(F.when(F.col("code") == C.INVOICED, F.col("root_id"))).alias("invoiced"),
    )
    # One row per day of the whole span: a small series, so ordered windows over it are cheap.
    order = Window.orderBy("day")
    daily = daily.withColumn(
        "_before", F.coalesce(F.sum(F.when(F.col("printed") > 0, 1).otherwise(0)).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    active = daily.filter(F.col("printed") > 0).select(
        F.row_number().over(order).alias("_idx"),
        F.avg("printed").over(order.rowsBetween(-(window_days - 1), 0)).alias("_mean"),
    )
    rows = daily.join(active, F.col("_before") == F.col("_idx"), "left").filter(in_period("day", start, end))
    rows = rows.filter((F.col("printed") > 0) | (F.col("invoiced") > 0))
    gap = (F.col("printed") - F.col("invoiced")).cast("bigint")
    band = F.when(gap < 0, "NEG").when(gap <= low_gap, "LOW").otherwise("HIGH")
    trend = F.when(F.col("_mean").isNull(), F.lit(None).cast("double")).otherwise(F.col("printed") / F.col("_mean") - 1)
    return rows.select("day", "printed", "invoiced", gap.alias("gap"), band.alias("band"), trend.cast("double").alias("trend"))


def awaiting_pickup(spark, source, *, as_of: dt.datetime = END_OF_YEAR, seller_id=None) -> DataFrame:
    """Orders waiting for carrier pickup with no later pickup or resolution event."""
    t = tables(spark, source)
    ev = t.order_log.select("root_id", code("code").alias("code"), "at").filter(
        F.col("code").isin(C.CARRIER_WAITING, *C.CARRIER_RESOLVED) & (F.col("at") <= ts_lit(as_of))
    )
    per = ev.groupBy("root_id").agg(
        F.min(F.when(F.col("code") == C.CARRIER_WAITING, F.col("at"))).alias("first_wait"),
        F.max(F.when(F.col("code").isin(list(C.CARRIER_RESOLVED)), True)).alias("_done"),
    ).filter(F.col("first_wait").isNotNull() & F.col("_done").isNull())
    sellers = t.doc_headers.select(F.col("doc_id").alias("root_id"), "seller_id")
    rows = per.join(sellers, "root_id", "left")
    if seller_id is not None:
        rows = rows.filter(F.col("seller_id") == seller_id)
    return rows.select("root_id", "first_wait", "seller_id", whole_hours("first_wait", ts_lit(as_of)).alias("hours_waiting"))


def _order_weights(t, orders: DataFrame) -> DataFrame:
    lines = t.doc_lines.filter(not_kit_line()).select("doc_id", "product_id", "qty").join(orders.select("doc_id"), "doc_id", "left_semi")
    weighted = lines.join(t.products.select("product_id", "weight"), "product_id", "left")
    return weighted.groupBy("doc_id").agg(F.sum(F.col("qty") * F.coalesce(F.col("weight"), F.lit(0))).alias("_w"))


def freight_reconciliation(spark, source, *, start=M0, end=M1) -> DataFrame:
    """Freight charged against freight paid to carriers and the weights, per order plus a total row."""
    t = tables(spark, source)
    o = sales_orders(t.doc_headers, C.SALES_OPS, start, end, None).filter(F.col("carrier_freight").isNotNull())
    o = o.select("doc_id", "freight", "carrier_freight", "carrier_weight")
    rows = o.join(_order_weights(t, o), "doc_id", "left").select(
        "doc_id", F.col("freight").alias("charged"), F.col("carrier_freight").alias("paid"),
        money(F.col("freight") - F.col("carrier_freight")).alias("diff"),
        zero_if_null("_w", NUM).alias("line_weight"), "carrier_weight",
    )
    total = rows.agg(
        F.lit(None).cast("bigint").alias("doc_id"),
        zero_if_null(F.sum("charged")).alias("charged"), zero_if_null(F.sum("paid")).alias("paid"),
        zero_if_null(F.sum("diff")).alias("diff"), zero_if_null(F.sum("line_weight"), NUM).alias("line_weight"),
        zero_if_null(F.sum("carrier_weight"), NUM).alias("carrier_weight"),
    )
    return rows.unionByName(total)


def freight_diagnosis(spark, source, *, start=M0, end=M1) -> DataFrame:
    """Posted orders counted by three freight checks: whether the weight of the lines is
    above the parcel's cubed weight and above the carrier's weight, and whether the freight
    charged is above the freight paid. All three are NULL where any pair ties or lacks a value."""
    t = tables(spark, source)
    posted = t.order_log.filter((code("code") == C.POSTED) & on_days("at", start, end)).select(F.col("root_id").alias("doc_id"))
    o = sales_orders(t.doc_headers, C.ORDER_OPS, None, None, None).filter(F.col("carrier_freight").isNotNull())
    o = o.join(posted, "doc_id", "left_semi").select("doc_id", "freight", "carrier_freight", "carrier_weight")
    rows = o.join(_order_weights(t, o), "doc_id", "left").join(t.order_extras.select("doc_id", "cubed_weight"), "doc_id", "left")
    pairs = {"volume_ok": ("_w", "cubed_weight"), "weight_ok": ("_w", "carrier_weight"), "price_ok": ("freight", "carrier_freight")}
    decided = F.lit(True)
    for a, b in pairs.values():
        decided = decided & F.coalesce(F.col(a) != F.col(b), F.lit(False))
    checks = [F.when(decided, F.col(a) > F.col(b)).alias(name) for name, (a, b) in pairs.items()]
    return rows.select(*checks).groupBy(*pairs).agg(F.count(F.lit(1)).alias("n_orders"))


def freight_cost(spark, source, *, start=C.YEAR_START, end=C.YEAR_END) -> DataFrame:
    """Cost of free shipping and freight collected against freight paid, per month."""
    o = sales_orders(tables(spark, source).doc_headers, C.SALES_OPS, start, end, None)
    free = F.col("freight") == 0
    paid_amt = F.coalesce(F.col("carrier_freight"), F.lit(0))
    per = o.groupBy(F.date_format("doc_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count(F.when(free, F.lit(1))).alias("n_free"),
        zero_if_null(F.sum("freight")).alias("collected"),
        zero_if_null(F.sum(paid_amt)).alias("paid"),
        zero_if_null(F.sum(F.when(free, paid_amt))).alias("free_cost"),
    )
    return per.select(
        "month", "n_orders", "n_free", share("n_free", "n_orders").alias("free_share"), "collected", "paid", "free_cost",
        money(F.col("collected") - F.col("paid")).alias("balance"),
    )


def carrier_manifest(spark, source, *, carrier: str = "POSTAL PAC", start=M0, end=M1) -> DataFrame:
    """Invoices handed to one carrier in a period with the freight and total of their order."""
    h = tables(spark, source).doc_headers
    inv = h.filter(
        (F.col("op") == C.INVOICE_OP) & F.col("cancelled_at").isNull() & in_period("doc_date", start, end)
        & (code("carrier") == F.lit(carrier.strip().upper()))
    ).select("doc_id", "root_id", "label", "doc_date")
    orders = h.filter(F.col("op").isin(list(C.ORDER_OPS))).select(
        F.col("doc_id").alias("root_id"), F.col("freight").alias("order_freight"), F.col("total").alias("order_total")
    )
    return inv.join(orders, "root_id", "left").select("doc_id", "root_id", "label", "doc_date", "order_freight", "order_total")


def reshipments(spark, source, *, start=C.YEAR_START, end=C.YEAR_END, kind: str = "goods") -> DataFrame:
    """Free-of-charge pick lists (reshipments) whose order was not cancelled, with
    freight paid, goods cost at current cost and the reason: the last flow event
    of the order before the reshipment. ``kind`` 'goods' leaves out, and
    'subscriptions' keeps only, reshipments holding the subscription magazine."""
    t = tables(spark, source)
    h = t.doc_headers
    res = h.filter((F.col("op") == C.PICK_LIST_OP) & (F.col("is_gift") == True) & F.col("cancelled_at").isNull()
                   & in_period("doc_date", start, end)).select("doc_id", "root_id", "doc_date", "seller_id", "carrier_freight", "created_at")
    cancelled = t.order_log.filter(code("code") == C.CANCELLED).select("root_id").distinct()
    res = res.join(cancelled, "root_id", "left_anti")
    # A kit's components carry its cost; its own line would count it twice.
    sent = t.doc_lines.select("doc_id", "product_id", "qty", not_kit_line().alias("_own")).join(res.select("doc_id"), "doc_id", "left_semi")
    lines = sent.withColumn("qty", F.when(F.col("_own"), F.col("qty")).otherwise(F.lit(0)))
    costed = lines.join(current_cost(t), "product_id", "left").groupBy("doc_id").agg(
        F.sum(F.col("qty") * F.coalesce(F.col("cost"), F.lit(0))).alias("_c"),
        F.max(F.when(F.col("product_id") == C.MAGAZINE_PRODUCT, True)).alias("_mag"),
    )
    ev = t.order_log.filter(code("source") == "FLOW").select("root_id", code("code").alias("code"), "at").join(
        res.select("doc_id", "root_id", "created_at"), "root_id"
    ).filter(F.col("at") <= F.col("created_at"))
    reason = ev.groupBy("doc_id").agg(F.max(F.struct("at", "code")).alias("_last"))
    rows = res.join(costed, "doc_id", "left").join(reason, "doc_id", "left")
    is_sub = F.coalesce(F.col("_mag"), F.lit(False))
    rows = rows.filter(is_sub if kind == "subscriptions" else ~is_sub)
    return rows.select(
        "doc_id", "root_id", "doc_date", "seller_id", F.col("carrier_freight").alias("freight"),
        F.round(F.coalesce(F.col("_c"), F.lit(0)), 2).cast(MONEY).alias("cost"), F.col("_last.code").alias("reason"),
    )


def returns_report(spark, source, *, start=C.YEAR_START, end=C.YEAR_END) -> DataFrame:
    """Returned orders with the return event, value and the order's freight."""
    t = tables(spark, source)
    h = t.doc_headers
    ret = h.filter((F.col("op") == C.RETURN_OP) & in_period("doc_date", start, end)).select("doc_id", "root_id", "doc_date", F.col("total").alias("value"))
    orders = h.select(F.col("doc_id").alias("root_id"), F.col("freight").alias("order_freight"))
    ev = t.order_log.filter(code("code") == C.RETURNED).groupBy("root_id").agg(F.min("at").alias("returned_at"))
    return ret.join(orders, "root_id", "left").join(ev, "root_id", "left").select(
        "doc_id", "root_id", "doc_date", "value", "order_freight", "returned_at"
    )


def subscriptions_due(spark, source, *, as_of: dt.date = C.YEAR_END) -> DataFrame:
    """Subscription issues whose month has come and that no invoice has delivered.

    Each sign-up with a quantity subscribes to that many monthly issues of the
    magazine, the first in the month the sign-up arrived. Issues delivered are
    the magazine units on invoices to partners sharing the sign-up's tax id;
    they go to its sign-ups in the order of arrival, each issue to one of them.
    One row per sign-up with issues due: issues_due (months come so far, up to
    the quantity), delivered, and missing = issues_due - delivered.
    """
    t = tables(spark, source)
    su = t.signup_requests.filter(F.col("qty").isNotNull() & (F.col("qty") > 0)).select(
        "signup_id", "qty", F.regexp_replace("tax_id", r"[^0-9]", "").alias("tax_key"),
        F.trunc(F.to_date("received_at"), "month").alias("first_month"), "received_at",
    )
    months_come = F.months_between(F.trunc(F.lit(as_of), "month"), F.col("first_month")).cast("int") + 1
    su = su.withColumn("issues_due", F.least(F.col("qty"), F.greatest(months_come, F.lit(0))).cast("bigint")).filter(F.col("issues_due") > 0)
    partners = t.partners.select("partner_id", F.regexp_replace("tax_id", r"[^0-9]", "").alias("tax_key")).filter(F.col("tax_key") != "")
    inv = docs_of(t.doc_headers, [C.INVOICE_OP]).filter(F.col("doc_date") <= F.lit(as_of)).select("doc_id", "partner_id")
    mag = t.doc_lines.filter(F.col("product_id") == C.MAGAZINE_PRODUCT).select("doc_id", "qty").join(inv, "doc_id")
    per_partner = mag.groupBy("partner_id").agg(F.sum("qty").alias("_d"))
    per_key = per_partner.join(partners, "partner_id").groupBy("tax_key").agg(F.sum("_d").alias("_d"))
    rows = su.join(per_key, "tax_key", "left")
    earlier = Window.partitionBy("tax_key").orderBy("received_at", "signup_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before", F.coalesce(F.sum("issues_due").over(earlier), F.lit(0)))
    left = F.coalesce(F.col("_d"), F.lit(0)).cast("bigint") - F.col("_before")
    delivered = F.least(F.greatest(left, F.lit(0)), F.col("issues_due"))
    rows = rows.select("signup_id", "first_month", "qty", "issues_due", delivered.alias("delivered"))
    return rows.withColumn("missing", F.col("issues_due") - F.col("delivered")).filter(F.col("missing") > 0)


# Reference SQL (DuckDB) for the default parameters.

CLEAN_ORDER_LOG_SQL = """
SELECT root_id, doc_id, upper(trim(code)) AS code, "at", upper(trim(source)) AS source, min(received_at) AS received_at,
       min(received_at) > "at" + INTERVAL 1 HOUR AS late
FROM order_log GROUP BY root_id, doc_id, upper(trim(code)), "at", upper(trim(source))
"""

DOCUMENT_COUNTS_SQL = """
SELECT * FROM (
  SELECT doc_date,
         count(*) FILTER (WHERE op = 505)::BIGINT AS pick_lists, count(*) FILTER (WHERE op = 550)::BIGINT AS invoices,
         count(*) FILTER (WHERE op IN (100, 101, 111))::BIGINT AS receipts, count(*) FILTER (WHERE op = 600)::BIGINT AS returns,
         count(*) FILTER (WHERE op IN (500, 501, 502, 503) AND is_open AND upper(trim(pay_state)) = 'E')::BIGINT AS open_paid
  FROM doc_headers WHERE cancelled_at IS NULL AND doc_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
  GROUP BY doc_date
) WHERE pick_lists + invoices + receipts + returns + open_paid > 0
"""

PICK_LIST_STATUS_SQL = """
SELECT p.doc_id, p.root_id, trim(p.label) AS label,
       coalesce(trim(p.label) IS NOT NULL AND EXISTS (
         SELECT 1 FROM doc_headers i WHERE i.op = 550 AND i.root_id = p.root_id AND trim(i.label) = trim(p.label)), false) AS invoiced,
       (SELECT count(*) FROM doc_lines l WHERE l.doc_id = p.doc_id AND l.is_open)::BIGINT AS open_lines
FROM doc_headers p WHERE p.op = 505 AND p.doc_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
"""

STALLED_ORDERS_SQL = """
WITH e AS (
  SELECT root_id, upper(trim(code)) AS c, "at" FROM order_log WHERE "at" <= TIMESTAMP '2025-12-31 23:59:59'
), s AS (
  SELECT root_id, min("at") FILTER (WHERE c = 'E' AND "at" > TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 40 DAY) AS opened,
         count(*) FILTER (WHERE c IN ('V', 'T', 'C', 'N', 'R', 'F')) AS closed
  FROM e GROUP BY root_id
)
SELECT root_id, opened, CAST(floor(epoch(TIMESTAMP '2025-12-31 23:59:59' - opened) / 3600) AS BIGINT) AS age_hours,
       CAST(row_number() OVER (ORDER BY opened, root_id) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY opened, root_id) <= 10 AS oldest,
       count(*) OVER ()::BIGINT AS backlog
FROM s WHERE opened IS NOT NULL AND closed = 0
"""

BLOCKED_DEMAND_SQL = """
WITH p AS (
  SELECT doc_id FROM doc_headers h WHERE op = 505 AND is_open AND cancelled_at IS NULL
    AND NOT EXISTS (SELECT 1 FROM doc_headers i WHERE i.op = 550 AND i.root_id = h.root_id)
), d AS (
  SELECT l.product_id, count(DISTINCT l.doc_id)::BIGINT AS n_pick_lists, CAST(sum(l.qty) AS DECIMAL(18,4)) AS qty
  FROM doc_lines l JOIN p USING (doc_id) WHERE l.is_open AND coalesce(upper(trim(l.unit)) <> 'KT', true)
  GROUP BY l.product_id
)
SELECT d.product_id, d.n_pick_lists, d.qty, CAST(s.on_hand - s.reserved AS DECIMAL(18,4)) AS available, trim(s.location) AS location,
       (s.product_id IS NULL OR s.on_hand - s.reserved < d.qty) AS short
FROM d LEFT JOIN stock_levels s USING (product_id)
"""

WAREHOUSE_THROUGHPUT_SQL = """
WITH e AS (
  SELECT DISTINCT root_id, upper(trim(code)) AS c, CAST("at" AS DATE) AS day FROM order_log
  WHERE upper(trim(code)) IN ('I', 'V')
), d AS (
  SELECT day, count(DISTINCT root_id) FILTER (WHERE c = 'I')::BIGINT AS printed,
         count(DISTINCT root_id) FILTER (WHERE c = 'V')::BIGINT AS invoiced
  FROM e GROUP BY day
), t AS (
  SELECT d.*, (SELECT avg(printed) FROM (SELECT printed FROM d d2 WHERE d2.day < d.day AND d2.printed > 0 ORDER BY d2.day DESC LIMIT 7)) AS m
  FROM d
)
SELECT day, printed, invoiced, printed - invoiced AS gap,
       CASE WHEN printed - invoiced < 0 THEN 'NEG' WHEN printed - invoiced <= 15 THEN 'LOW' ELSE 'HIGH' END AS band,
       CASE WHEN m IS NULL THEN NULL ELSE printed / m - 1 END::DOUBLE AS trend
FROM t WHERE day BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' AND (printed > 0 OR invoiced > 0)
"""

AWAITING_PICKUP_SQL = """
WITH e AS (
  SELECT root_id, upper(trim(code)) AS c, "at" FROM order_log
  WHERE upper(trim(code)) IN ('W', 'B', 'K', 'L', 'R') AND "at" <= TIMESTAMP '2025-12-31 23:59:59'
), w AS (
  SELECT root_id, min("at") FILTER (WHERE c = 'W') AS first_wait, count(*) FILTER (WHERE c <> 'W') AS done FROM e GROUP BY root_id
)
SELECT w.root_id, w.first_wait, h.seller_id,
       CAST(floor(epoch(TIMESTAMP '2025-12-31 23:59:59' - w.first_wait) / 3600) AS BIGINT) AS hours_waiting
FROM w LEFT JOIN doc_headers h ON h.doc_id = w.root_id
WHERE w.first_wait IS NOT NULL AND w.done = 0
"""

FREIGHT_RECONCILIATION_SQL = """
WITH o AS (
  SELECT doc_id, freight, carrier_freight, carrier_weight FROM doc_headers
  WHERE op IN (500, 501, 502, 503) AND cancelled_at IS NULL AND doc_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
    AND carrier_freight IS NOT NULL
), w AS (
  SELECT l.doc_id, sum(l.qty * coalesce(p.weight, 0)) AS w FROM doc_lines l JOIN o USING (doc_id)
  LEFT JOIN products p ON p.product_id = l.product_id
  WHERE coalesce(upper(trim(l.unit)) <> 'KT', true) GROUP BY l.doc_id
), r AS (
  SELECT o.doc_id, o.freight AS charged, o.carrier_freight AS paid, CAST(o.freight - o.carrier_freight AS DECIMAL(18,2)) AS diff,
         CAST(coalesce(w.w, 0) AS DECIMAL(18,4)) AS line_weight, o.carrier_weight
  FROM o LEFT JOIN w USING (doc_id)
)
SELECT * FROM r
UNION ALL
SELECT NULL, CAST(coalesce(sum(charged), 0) AS DECIMAL(18,2)), CAST(coalesce(sum(paid), 0) AS DECIMAL(18,2)),
       CAST(coalesce(sum(diff), 0) AS DECIMAL(18,2)), CAST(coalesce(sum(line_weight), 0) AS DECIMAL(18,4)),
       CAST(coalesce(sum(carrier_weight), 0) AS DECIMAL(18,4))
FROM r
"""

FREIGHT_COST_SQL = """
SELECT strftime(doc_date, '%Y-%m') AS month, count(*)::BIGINT AS n_orders, count(*) FILTER (WHERE freight = 0)::BIGINT AS n_free,
       (count(*) FILTER (WHERE freight = 0))::DOUBLE / count(*) AS free_share,
       CAST(sum(freight) AS DECIMAL(18,2)) AS collected, CAST(sum(coalesce(carrier_freight, 0)) AS DECIMAL(18,2)) AS paid,
       CAST(coalesce(sum(coalesce(carrier_freight, 0)) FILTER (WHERE freight = 0), 0) AS DECIMAL(18,2)) AS free_cost,
       CAST(sum(freight) - sum(coalesce(carrier_freight, 0)) AS DECIMAL(18,2)) AS balance
FROM doc_headers
WHERE op IN (500, 501, 502, 503) AND cancelled_at IS NULL AND doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY 1
"""

CARRIER_MANIFEST_SQL = """
SELECT i.doc_id, i.root_id, i.label, i.doc_date, o.freight AS order_freight, o.total AS order_total
FROM doc_headers i LEFT JOIN doc_headers o ON o.doc_id = i.root_id AND o.op IN (500, 501, 502, 503, 515)
WHERE i.op = 550 AND i.cancelled_at IS NULL AND i.doc_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
  AND upper(trim(i.carrier)) = 'POSTAL PAC'
"""

RETURNS_REPORT_SQL = """
SELECT r.doc_id, r.root_id, r.doc_date, r.total AS value, o.freight AS order_freight,
       (SELECT min("at") FROM order_log e WHERE e.root_id = r.root_id AND upper(trim(e.code)) = 'D') AS returned_at
FROM doc_headers r LEFT JOIN doc_headers o ON o.doc_id = r.root_id
WHERE r.op = 600 AND r.doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""

FREIGHT_DIAGNOSIS_SQL = """
WITH o AS (
  SELECT doc_id, freight, carrier_freight, carrier_weight FROM doc_headers h
  WHERE op IN (500, 501, 502, 503, 515) AND cancelled_at IS NULL AND carrier_freight IS NOT NULL AND EXISTS (
    SELECT 1 FROM order_log e WHERE e.root_id = h.doc_id AND upper(trim(e.code)) = 'T'
      AND CAST(e."at" AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31')
), w AS (
  SELECT l.doc_id, sum(l.qty * coalesce(p.weight, 0)) AS w FROM doc_lines l JOIN o USING (doc_id)
  LEFT JOIN products p USING (product_id) WHERE coalesce(upper(trim(l.unit)) <> 'KT', true) GROUP BY 1
), c AS (
  SELECT w.w > x.cubed_weight AS v, w.w > o.carrier_weight AS g, o.freight > o.carrier_freight AS p,
         coalesce(w.w <> x.cubed_weight AND w.w <> o.carrier_weight AND o.freight <> o.carrier_freight, false) AS decided
  FROM o LEFT JOIN w USING (doc_id) LEFT JOIN order_extras x USING (doc_id)
)
SELECT CASE WHEN decided THEN v END AS volume_ok, CASE WHEN decided THEN g END AS weight_ok, CASE WHEN decided THEN p END AS price_ok,
       count(*)::BIGINT AS n_orders
FROM c GROUP BY 1, 2, 3
"""

RESHIPMENTS_SQL = """
WITH cost AS (
  SELECT product_id, max(amount) AS cost FROM (
    SELECT product_id, amount, valid_from, max(valid_from) OVER (PARTITION BY product_id) AS latest
    FROM price_history WHERE upper(trim(kind)) = 'COST'
  ) WHERE valid_from = latest GROUP BY product_id
), r AS (
  SELECT doc_id, root_id, doc_date, seller_id, carrier_freight AS freight, created_at FROM doc_headers h
  WHERE op = 505 AND is_gift AND cancelled_at IS NULL AND doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    AND NOT EXISTS (SELECT 1 FROM order_log e WHERE e.root_id = h.root_id AND upper(trim(e.code)) = 'C')
), c AS (
  SELECT l.doc_id, sum(l.qty * coalesce(cost.cost, 0)) FILTER (WHERE coalesce(upper(trim(l.unit)) <> 'KT', true)) AS c, bool_or(l.product_id = 1001) AS mag
  FROM doc_lines l JOIN r USING (doc_id) LEFT JOIN cost USING (product_id) GROUP BY 1
), ev AS (
  SELECT r.doc_id, arg_max(upper(trim(e.code)), (e."at", upper(trim(e.code)))) AS reason
  FROM r JOIN order_log e ON e.root_id = r.root_id AND upper(trim(e.source)) = 'FLOW' AND e."at" <= r.created_at
  GROUP BY 1
)
SELECT r.doc_id, r.root_id, r.doc_date, r.seller_id, r.freight, CAST(round(coalesce(c.c, 0), 2) AS DECIMAL(18,2)) AS cost, ev.reason
FROM r LEFT JOIN c USING (doc_id) LEFT JOIN ev USING (doc_id) WHERE NOT coalesce(c.mag, false)
"""

SUBSCRIPTIONS_DUE_SQL = """
WITH su AS (
  SELECT signup_id, qty, regexp_replace(tax_id, '[^0-9]', '', 'g') AS k,
         CAST(date_trunc('month', CAST(received_at AS DATE)) AS DATE) AS first_month, received_at
  FROM signup_requests WHERE qty IS NOT NULL AND qty > 0
), s2 AS (
  SELECT *, least(qty, greatest(datediff('month', first_month, DATE '2025-12-01') + 1, 0)) AS due FROM su
), p AS (
  SELECT partner_id, regexp_replace(tax_id, '[^0-9]', '', 'g') AS k FROM partners WHERE regexp_replace(tax_id, '[^0-9]', '', 'g') <> ''
), d AS (
  SELECT h.partner_id, sum(l.qty) AS q FROM doc_lines l JOIN doc_headers h USING (doc_id)
  WHERE h.op = 550 AND h.cancelled_at IS NULL AND h.doc_date <= DATE '2025-12-31' AND l.product_id = 1001 GROUP BY 1
), dk AS (SELECT p.k, CAST(trunc(sum(d.q)) AS BIGINT) AS q FROM d JOIN p USING (partner_id) GROUP BY 1), s3 AS (
  SELECT s2.*, coalesce(dk.q, 0) AS q,
         coalesce(sum(due) OVER (PARTITION BY k ORDER BY received_at, signup_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM s2 LEFT JOIN dk USING (k) WHERE due > 0
), s4 AS (SELECT *, least(greatest(q - earlier, 0), due) AS delivered FROM s3)
SELECT signup_id, first_month, qty, CAST(due AS BIGINT) AS issues_due, CAST(delivered AS BIGINT) AS delivered,
       CAST(due - delivered AS BIGINT) AS missing
FROM s4 WHERE due > delivered
"""
