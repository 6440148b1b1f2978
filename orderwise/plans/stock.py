"""Stock, kits and purchasing.

Facts (lines) are filtered through their headers with semi-joins and reduced
to one row per product before any dimension join; horizons and periods are
computed in one scan with conditional sums.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwise import config as C
from orderwise.functions.columns import (
    clean, code, in_period, money, not_kit_line, num, on_days, ratio, round_money, zero_if_null,
)
from orderwise.functions.filters import docs_of, paid, sales_orders
from orderwise.operators.catalogue import (
    AVAILABLE_STOCK_SQL, availability, current_cost, item_available, kit_capacity_rows,
)
from orderwise.operators.relational import drill_levels, global_rank, sequence_gaps
from orderwise.sources.tables import MONEY, NUM, tables


def stock_position(spark, source) -> DataFrame:
    """On hand, reserved, available, minimum, last count and reorder flag per stocked product."""
    t = tables(spark, source)
    rows = t.stock_levels.join(t.products.select("product_id", "min_stock"), "product_id", "left")
    available = num(F.col("on_hand") - F.col("reserved"))
    reorder = F.when(F.col("min_stock").isNotNull(), available <= F.col("min_stock")).otherwise(available < 0)
    return rows.select(
        "product_id", "on_hand", "reserved", available.alias("available"), "min_stock", "counted_at", reorder.alias("reorder")
    )


def stock_valuation(spark, source) -> DataFrame:
    """Positive stock at current cost per product with its group, ranked by value; top 15 flagged."""
    t = tables(spark, source)
    s = t.stock_levels.filter(F.col("on_hand") > 0).select("product_id", "on_hand")
    rows = s.join(t.products.select("product_id", "group_id"), "product_id", "left").join(current_cost(t), "product_id", "left")
    rows = rows.withColumn("value", round_money(F.coalesce(F.col("on_hand") * F.col("cost"), F.lit(0))))
    ranked = global_rank(rows, [F.desc("value"), F.asc("product_id")])
    return ranked.select("product_id", "group_id", "on_hand", "cost", "value", "rank", (F.col("rank") <= 15).alias("top15"))


def _open_purchases(t) -> DataFrame:
    po = docs_of(t.doc_headers, C.PURCHASE_ORDER_OPS).filter(F.col("is_open") == True).select("doc_id", "expected_date")
    lines = t.doc_lines.select("doc_id", "product_id", (F.col("qty") - F.col("delivered_qty")).alias("_left")).join(po, "doc_id")
    return lines.groupBy("product_id").agg(
        num(F.sum(F.when(F.col("_left") > 0, F.col("_left")).otherwise(F.lit(0)))).alias("open_qty"),
        F.min("expected_date").alias("next_date"),
    )


def replenishment(spark, source, *, mode: str = "minimum") -> DataFrame:
    """Products short of stock ('negative': available < 0; 'minimum': at or under
    the minimum) with open purchase quantity, next delivery date and projected balance."""
    t = tables(spark, source)
    rows = item_available(t).join(t.products.select("product_id", "min_stock"), "product_id", "left")
    if mode == "negative":
        rows = rows.filter(F.col("available") < 0)
    else:
        rows = rows.filter(
            F.when(F.col("min_stock").isNotNull(), F.col("available") <= F.col("min_stock")).otherwise(F.col("available") < 0)
        )
    rows = rows.join(_open_purchases(t), "product_id", "left")
    open_qty = zero_if_null("open_qty", NUM)
    return rows.select(
        "product_id", "available", "min_stock", open_qty.alias("open_qty"), "next_date",
        num(F.col("available") + open_qty).alias("projected"),
    )


def stockouts(spark, source, *, as_of: dt.date = C.YEAR_END) -> DataFrame:
    """Active items and kits with less than one unit available, with their paid sales of the last 30 days."""
    t = tables(spark, source)
    avail = availability(t).filter(F.col("available") < 1)
    active = t.products.filter(F.col("active") == True).select("product_id")
    out = avail.join(active, "product_id", "left_semi")
    orders = sales_orders(t.doc_headers, C.SALES_OPS, as_of - dt.timedelta(days=29), as_of, None).filter(paid()).select("doc_id")
    sold = t.doc_lines.filter(code("role") == C.SOLD_ROLE).join(orders, "doc_id", "left_semi")
    per = sold.groupBy("product_id").agg(F.sum("qty").alias("_q"))
    return out.join(per, "product_id", "left").select("product_id", "kind", "available", zero_if_null("_q", NUM).alias("qty_30d"))


def unlisted_stock(spark, source, *, as_of: dt.date = C.YEAR_END, days: int = 30) -> DataFrame:
    """Products with stock on hand, or received in the last ``days`` days, that no
    store lists; ``reason`` tells whether the product could be listed at all."""
    t = tables(spark, source)
    stocked = t.stock_levels.filter(F.col("on_hand") > 0).select("product_id", "on_hand")
    receipts = docs_of(t.doc_headers, C.RECEIPT_OPS).filter(
        in_period("doc_date", as_of - dt.timedelta(days=days - 1), as_of)
    ).select("doc_id", "doc_date")
    received = t.doc_lines.select("doc_id", "product_id").join(receipts, "doc_id").groupBy("product_id").agg(
        F.max("doc_date").alias("last_received")
    )
    cand = stocked.join(received, "product_id", "full")
    prods = t.products.select("product_id", clean("name").alias("name"), "active")
    rows = cand.join(prods, "product_id", "left").join(t.listings.filter("active").select("product_id"), "product_id", "left_anti")
    reason = F.when(F.col("active").isNull(), "NOT_IN_CATALOGUE").when(~F.col("active"), "INACTIVE").otherwise("NOT_LISTED")
    return rows.select(
        "product_id", "name", zero_if_null("on_hand", NUM).alias("on_hand"), "last_received", reason.alias("reason")
    )


def assortment(spark, source) -> DataFrame:
    """Product by store matrix of active listings: one ``store_<id>`` column per store, with each
    product's units on hand, location, number of stores, and a flag when more stores offer it than
    there are units. The columns are the stores of the listings, of which there are few."""
    t = tables(spark, source)
    listed = t.listings.filter(F.col("active") == True).select("product_id", "store_id").distinct()
    stores = sorted(r.store_id for r in t.listings.where("store_id is not null").select("store_id").distinct().collect())
    offers = [F.coalesce(F.max(F.col("store_id") == store), F.lit(False)).alias(f"store_{store}") for store in stores]
    matrix = listed.groupBy("product_id").agg(*offers, F.count(F.lit(1)).alias("n_stores"))
    stock = t.stock_levels.select("product_id", "on_hand", clean("location").alias("location"))
    over = F.col("n_stores") > F.coalesce(F.col("on_hand"), F.lit(0))
    return matrix.join(stock, "product_id", "left").withColumn("more_stores_than_units", over)


def supplier_products(spark, source, *, start=C.YEAR_START, end=C.YEAR_END) -> DataFrame:
    """What was bought from each supplier per month and product, with cost, tax and mean unit cost."""
    t = tables(spark, source).between(start, end)
    receipts = docs_of(t.doc_headers, C.RECEIPT_OPS).filter(in_period("doc_date", start, end))
    receipts = receipts.select("doc_id", "partner_id", F.date_format("doc_date", "yyyy-MM").alias("month"))
    lines = t.doc_lines.select("doc_id", "product_id", "qty", "total", "tax").join(receipts, "doc_id")
    per = lines.groupBy("partner_id", "month", "product_id").agg(
        F.countDistinct("doc_id").alias("n_docs"), num(F.sum("qty")).alias("qty"), money(F.sum("total")).alias("cost"), money(F.sum("tax")).alias("tax")
    )
    return per.withColumn("unit_cost", F.when(F.col("qty") != 0, ratio("cost", "qty", 4, NUM)))


def kit_capacity(spark, source) -> DataFrame:
    """How many of each kit can be assembled, and which component limits it."""
    rows = kit_capacity_rows(tables(spark, source))
    per = rows.groupBy("kit_id").agg(
        F.min(F.struct("capacity", "component_id")).alias("_min"), F.count(F.lit(1)).alias("n_components")
    )
    return per.select(
        "kit_id", F.col("_min.capacity").alias("capacity"), "n_components", F.col("_min.component_id").alias("limiting_component")
    )


def explode_kits(spark, source, *, demand: DataFrame | None = None, default_kits: int = 10) -> DataFrame:
    """Component quantities needed for a demand of kits (``kit_id, wanted``);
    by default every kit with ``default_kits`` wanted."""
    bom = tables(spark, source).kit_components
    if demand is None:
        demand = bom.select("kit_id").distinct().withColumn("wanted", F.lit(default_kits))
    rows = bom.join(demand, "kit_id")
    return rows.groupBy("component_id").agg(num(F.sum(F.col("wanted") * F.col("qty"))).alias("qty"))


def discontinued_in_kits(spark, source) -> DataFrame:
    """Discontinued ('D.' names) products still in active kits, or with nothing reserved."""
    t = tables(spark, source)
    disc = t.products.filter(code("name").startswith("D.")).select("product_id")
    active_kits = t.products.filter(F.col("active") == True).select(F.col("product_id").alias("kit_id"))
    in_kits = (
        t.kit_components.join(active_kits, "kit_id", "left_semi")
        .groupBy(F.col("component_id").alias("product_id"))
        .agg(F.countDistinct("kit_id").alias("_k"))
    )
    rows = disc.join(in_kits, "product_id", "left").join(t.stock_levels.select("product_id", "reserved"), "product_id", "left")
    n = F.coalesce(F.col("_k"), F.lit(0)).cast("bigint")
    rows = rows.select("product_id", n.alias("in_kits"), "reserved")
    rows = rows.filter((F.col("in_kits") > 0) | F.col("reserved").isNull() | (F.col("reserved") == 0))
    return rows.withColumn("reason", F.when(F.col("in_kits") > 0, "IN_KIT").otherwise("NOT_RESERVED"))


def count_coverage(spark, source, *, start=dt.date(2025, 10, 1), end=C.YEAR_END) -> DataFrame:
    """Share of each brand's stocked products whose last count falls in the period."""
    t = tables(spark, source)
    rows = t.stock_levels.select("product_id", "counted_at").join(t.products.select("product_id", clean("brand").alias("brand")), "product_id")
    inside = F.col("counted_at").isNotNull() & on_days("counted_at", start, end)
    per = rows.groupBy("brand").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count(F.when(inside, F.lit(1))).alias("n_counted"),
        F.max(F.when(inside, F.col("counted_at"))).alias("last_count"),
    )
    return per.select("brand", "n_products", "n_counted", ratio(F.col("n_counted") * 100, "n_products", 2, MONEY).alias("pct"), "last_count")


VELOCITY_HORIZONS = (7, 15, 30, 45, 60, 90, 120, 150, 180)


def stock_velocity(spark, source, *, as_of: dt.date = C.YEAR_END, horizons: Iterable[int] = VELOCITY_HORIZONS) -> DataFrame:
    """Outflow per product over each horizon (days ending at ``as_of``) in one scan, with daily means."""
    t = tables(spark, source)
    horizons = list(horizons)
    longest = max(horizons)
    h = t.doc_headers.filter(F.col("cancelled_at").isNull() & in_period("doc_date", as_of - dt.timedelta(days=longest - 1), as_of))
    lines = t.doc_lines.filter((F.col("stock_sign") == -1) & (F.col("is_reserve") == False) & not_kit_line())
    rows = lines.select("doc_id", "product_id", "qty").join(h.select("doc_id", "doc_date"), "doc_id")
    age = F.datediff(F.lit(as_of), F.col("doc_date"))
    per = rows.groupBy("product_id").agg(
        *[num(zero_if_null(F.sum(F.when(age < H, F.col("qty"))), NUM)).alias(f"out_{H}") for H in horizons]
    )
    per = per.filter(F.col(f"out_{longest}") > 0)
    means = []
    if 30 in horizons:
        means.append(num(F.round(F.col("out_30") / 30, 4)).alias("mean_30"))
    means.append(num(F.round(F.col(f"out_{longest}") / longest, 4)).alias(f"mean_{longest}"))
    return per.select("product_id", *[f"out_{H}" for H in horizons], *means)


def purchase_cadence(spark, source, *, as_of: dt.date = C.YEAR_END, days: int = 180) -> DataFrame:
    """Receipt dates of each product over the window with days since the previous receipt."""
    t = tables(spark, source)
    h = t.doc_headers.filter(F.col("op").isin(list(C.RECEIPT_OPS)) & in_period("doc_date", as_of - dt.timedelta(days=days - 1), as_of))
    rows = t.doc_lines.select("doc_id", "product_id", "qty").join(h.select("doc_id", "doc_date"), "doc_id")
    per = rows.groupBy("product_id", "doc_date").agg(num(F.sum("qty")).alias("qty"))
    last = F.max("doc_date").over(Window.partitionBy("product_id"))
    return sequence_gaps(per, ["product_id"], "doc_date").select(
        "product_id", "doc_date", "qty", "days_since", (F.col("doc_date") == last).alias("is_last")
    )


def stock_movements(spark, source, *, since: dt.date = dt.date(2025, 10, 1)) -> DataFrame:
    """Signed inflow, outflow and net per product, operation and confirmation state."""
    t = tables(spark, source)
    h = t.doc_headers.filter((F.col("doc_date") >= F.lit(since)) & F.col("cancelled_at").isNull()).select("doc_id", "op", "confirmed")
    lines = t.doc_lines.filter(F.col("stock_sign").isin(1, -1) & not_kit_line()).select("doc_id", "product_id", "qty", "stock_sign")
    rows = lines.join(h, "doc_id")
    per = rows.groupBy("product_id", "op", "confirmed").agg(
        zero_if_null(F.sum(F.when(F.col("stock_sign") == 1, F.col("qty"))), NUM).alias("qty_in"),
        zero_if_null(F.sum(F.when(F.col("stock_sign") == -1, F.col("qty"))), NUM).alias("qty_out"),
        F.countDistinct("doc_id").alias("n_docs"),
    )
    return per.select("product_id", "op", "confirmed", "qty_in", "qty_out", num(F.col("qty_in") - F.col("qty_out")).alias("net"), "n_docs")


def supplier_purchases(spark, source, *, start=C.YEAR_START, end=C.YEAR_END) -> DataFrame:
    """Purchase spend and taxes per supplier and month."""
    t = tables(spark, source).between(start, end)
    r = docs_of(t.doc_headers, C.RECEIPT_OPS).filter(in_period("doc_date", start, end))
    per = r.groupBy("partner_id", F.date_format("doc_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_docs"), money(F.sum("total")).alias("spend"), money(F.sum("tax")).alias("tax")
    )
    names = t.partners.select("partner_id", clean("name").alias("supplier"))
    return per.join(names, "partner_id", "left").select("partner_id", "month", "supplier", "n_docs", "spend", "tax")


def expected_receipts(spark, source, *, day: dt.date = C.YEAR_END) -> DataFrame:
    """Open purchase lines and quantity due per supplier on or before ``day``."""
    t = tables(spark, source)
    po = docs_of(t.doc_headers, C.PURCHASE_ORDER_OPS).filter((F.col("is_open") == True) & (F.col("expected_date") <= F.lit(day)))
    lines = t.doc_lines.filter(F.col("qty") > F.col("delivered_qty")).select("doc_id", (F.col("qty") - F.col("delivered_qty")).alias("due"))
    rows = lines.join(po.select("doc_id", "partner_id", "expected_date"), "doc_id")
    return rows.groupBy("partner_id").agg(
        F.countDistinct("doc_id").alias("n_orders"), F.count(F.lit(1)).alias("n_lines"),
        num(F.sum("due")).alias("qty_due"), F.min("expected_date").alias("first_due"),
    )


def internal_consumption(spark, source, *, start=C.YEAR_START, end=C.YEAR_END) -> DataFrame:
    """Cost of undelivered requisitions and of discarded goods per operation and
    requester, with per-operation subtotals and a grand total (``rollup``)."""
    t = tables(spark, source).between(start, end)
    h = docs_of(t.doc_headers, [C.REQUISITION_OP, C.DISCARD_OP]).filter(in_period("doc_date", start, end)).select("doc_id", "op", "seller_id")
    rows = t.doc_lines.select("doc_id", "qty", "delivered_qty", "unit_price").join(h, "doc_id")
    left = F.col("qty") - F.col("delivered_qty")
    counted = F.when(F.col("op") == C.REQUISITION_OP, F.when(left > 0, left).otherwise(F.lit(0))).otherwise(F.col("qty"))
    rows = rows.withColumn("_q", counted)
    agg = drill_levels(
        rows, ["op", "seller_id"],
        F.count(F.when(F.col("_q") > 0, F.lit(1))).alias("n_lines"),
        num(F.sum("_q")).alias("qty"),
        round_money(F.sum(F.col("_q") * F.col("unit_price"))).alias("value"),
    )
    return agg.select("level", "op", "seller_id", "n_lines", "qty", "value")


_COST = """
  SELECT product_id, CAST(max(amount) AS DECIMAL(18,4)) AS cost FROM (
    SELECT product_id, amount, valid_from, max(valid_from) OVER (PARTITION BY product_id) AS latest
    FROM price_history WHERE upper(trim(kind)) = 'COST'
  ) WHERE valid_from = latest GROUP BY product_id
"""

STOCK_POSITION_SQL = """
SELECT s.product_id, s.on_hand, s.reserved, CAST(s.on_hand - s.reserved AS DECIMAL(18,4)) AS available, p.min_stock, s.counted_at,
       CASE WHEN p.min_stock IS NOT NULL THEN s.on_hand - s.reserved <= p.min_stock ELSE s.on_hand - s.reserved < 0 END AS reorder
FROM stock_levels s LEFT JOIN products p USING (product_id)
"""

STOCK_VALUATION_SQL = f"""
WITH cost AS ({_COST}),
v AS (
  SELECT s.product_id, p.group_id, s.on_hand, cost.cost,
         CAST(coalesce(round(s.on_hand * cost.cost, 2), 0) AS DECIMAL(18,2)) AS value
  FROM stock_levels s LEFT JOIN products p USING (product_id) LEFT JOIN cost USING (product_id)
  WHERE s.on_hand > 0
)
SELECT product_id, group_id, on_hand, cost, value,
       CAST(row_number() OVER (ORDER BY value DESC, product_id) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY value DESC, product_id) <= 15 AS top15
FROM v
"""

REPLENISHMENT_SQL = """
WITH po AS (
  SELECT l.product_id,
         sum(CASE WHEN l.qty - l.delivered_qty > 0 THEN l.qty - l.delivered_qty ELSE 0 END) AS open_qty,
         min(h.expected_date) AS next_date
  FROM doc_lines l JOIN doc_headers h USING (doc_id)
  WHERE h.op IN (52, 53, 55) AND h.is_open AND h.cancelled_at IS NULL
  GROUP BY l.product_id
), a AS (
  SELECT s.product_id, s.on_hand - s.reserved AS available, p.min_stock
  FROM stock_levels s LEFT JOIN products p USING (product_id)
)
SELECT a.product_id, CAST(a.available AS DECIMAL(18,4)) AS available, a.min_stock,
       CAST(coalesce(po.open_qty, 0) AS DECIMAL(18,4)) AS open_qty, po.next_date,
       CAST(a.available + coalesce(po.open_qty, 0) AS DECIMAL(18,4)) AS projected
FROM a LEFT JOIN po USING (product_id)
WHERE CASE WHEN a.min_stock IS NOT NULL THEN a.available <= a.min_stock ELSE a.available < 0 END
"""

STOCKOUTS_SQL = f"""
WITH avail AS ({AVAILABLE_STOCK_SQL}),
sold AS (
  SELECT l.product_id, sum(l.qty) AS q FROM doc_lines l JOIN doc_headers h USING (doc_id)
  WHERE h.op IN (500, 501, 502, 503) AND h.cancelled_at IS NULL AND upper(trim(h.pay_state)) = 'E'
    AND h.doc_date > DATE '2025-12-31' - INTERVAL 30 DAY AND h.doc_date <= DATE '2025-12-31'
    AND upper(trim(l.role)) = 'R'
  GROUP BY l.product_id
)
SELECT a.product_id, a.kind, a.available, CAST(coalesce(sold.q, 0) AS DECIMAL(18,4)) AS qty_30d
FROM avail a JOIN products p USING (product_id) LEFT JOIN sold USING (product_id)
WHERE p.active AND a.available < 1
"""

KIT_CAPACITY_SQL = """
WITH c AS (
  SELECT k.kit_id, k.component_id,
         CAST(CASE WHEN p.allow_negative THEN 1000 ELSE floor(coalesce(s.on_hand - s.reserved, 0) / k.qty) END AS DECIMAL(18,4)) AS capacity
  FROM kit_components k LEFT JOIN stock_levels s ON s.product_id = k.component_id
  LEFT JOIN products p ON p.product_id = k.component_id
  WHERE k.qty > 0
)
SELECT kit_id, min(capacity) AS capacity, count(*)::BIGINT AS n_components,
       arg_min(component_id, (capacity, component_id)) AS limiting_component
FROM c GROUP BY kit_id
"""

EXPLODE_KITS_SQL = """
SELECT component_id, CAST(sum(10 * qty) AS DECIMAL(18,4)) AS qty FROM kit_components GROUP BY component_id
"""

DISCONTINUED_IN_KITS_SQL = """
WITH d AS (SELECT product_id FROM products WHERE starts_with(upper(trim(name)), 'D.')),
k AS (
  SELECT k.component_id AS product_id, count(DISTINCT k.kit_id) AS n
  FROM kit_components k JOIN products p ON p.product_id = k.kit_id WHERE p.active GROUP BY 1
)
SELECT d.product_id, CAST(coalesce(k.n, 0) AS BIGINT) AS in_kits, s.reserved,
       CASE WHEN coalesce(k.n, 0) > 0 THEN 'IN_KIT' ELSE 'NOT_RESERVED' END AS reason
FROM d LEFT JOIN k USING (product_id) LEFT JOIN stock_levels s USING (product_id)
WHERE coalesce(k.n, 0) > 0 OR s.reserved IS NULL OR s.reserved = 0
"""

COUNT_COVERAGE_SQL = """
SELECT trim(p.brand) AS brand, count(*)::BIGINT AS n_products,
       count(*) FILTER (WHERE CAST(s.counted_at AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-12-31')::BIGINT AS n_counted,
       CAST(round(100.0 * count(*) FILTER (WHERE CAST(s.counted_at AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-12-31') / count(*), 2) AS DECIMAL(18,2)) AS pct,
       max(s.counted_at) FILTER (WHERE CAST(s.counted_at AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-12-31') AS last_count
FROM stock_levels s JOIN products p USING (product_id)
GROUP BY 1
"""

STOCK_VELOCITY_SQL = """
WITH r AS (
  SELECT l.product_id, l.qty, DATE '2025-12-31' - h.doc_date AS age
  FROM doc_lines l JOIN doc_headers h USING (doc_id)
  WHERE l.stock_sign = -1 AND NOT l.is_reserve AND coalesce(upper(trim(l.unit)) <> 'KT', true) AND h.cancelled_at IS NULL
    AND h.doc_date <= DATE '2025-12-31' AND h.doc_date > DATE '2025-12-31' - INTERVAL 180 DAY
), a AS (
  SELECT product_id,
    CAST(coalesce(sum(qty) FILTER (WHERE age < 7), 0) AS DECIMAL(18,4)) AS out_7,
    CAST(coalesce(sum(qty) FILTER (WHERE age < 15), 0) AS DECIMAL(18,4)) AS out_15,
    CAST(coalesce(sum(qty) FILTER (WHERE age < 30), 0) AS DECIMAL(18,4)) AS out_30,
    CAST(coalesce(sum(qty) FILTER (WHERE age < 45), 0) AS DECIMAL(18,4)) AS out_45,
    CAST(coalesce(sum(qty) FILTER (WHERE age < 60), 0) AS DECIMAL(18,4)) AS out_60,
    CAST(coalesce(sum(qty) FILTER (WHERE age < 90), 0) AS DECIMAL(18,4)) AS out_90,
    CAST(coalesce(sum(qty) FILTER (WHERE age < 120), 0) AS DECIMAL(18,4)) AS out_120,
    CAST(coalesce(sum(qty) FILTER (WHERE age < 150), 0) AS DECIMAL(18,4)) AS out_150,
    CAST(coalesce(sum(qty), 0) AS DECIMAL(18,4)) AS out_180
  FROM r GROUP BY product_id
)
SELECT *, CAST(round(out_30 / 30, 4) AS DECIMAL(18,4)) AS mean_30, CAST(round(out_180 / 180, 4) AS DECIMAL(18,4)) AS mean_180
FROM a WHERE out_180 > 0
"""

PURCHASE_CADENCE_SQL = """
WITH d AS (
  SELECT l.product_id, h.doc_date, CAST(sum(l.qty) AS DECIMAL(18,4)) AS qty
  FROM doc_lines l JOIN doc_headers h USING (doc_id)
  WHERE h.op IN (100, 101, 111) AND h.doc_date <= DATE '2025-12-31' AND h.doc_date > DATE '2025-12-31' - INTERVAL 180 DAY
  GROUP BY ALL
)
SELECT product_id, doc_date, qty,
       CAST(coalesce(doc_date - lag(doc_date) OVER (PARTITION BY product_id ORDER BY doc_date), 0) AS INTEGER) AS days_since,
       doc_date = max(doc_date) OVER (PARTITION BY product_id) AS is_last
FROM d
"""

STOCK_MOVEMENTS_SQL = """
SELECT l.product_id, h.op, h.confirmed,
       CAST(coalesce(sum(l.qty) FILTER (WHERE l.stock_sign = 1), 0) AS DECIMAL(18,4)) AS qty_in,
       CAST(coalesce(sum(l.qty) FILTER (WHERE l.stock_sign = -1), 0) AS DECIMAL(18,4)) AS qty_out,
       CAST(coalesce(sum(l.qty) FILTER (WHERE l.stock_sign = 1), 0) - coalesce(sum(l.qty) FILTER (WHERE l.stock_sign = -1), 0) AS DECIMAL(18,4)) AS net,
       count(DISTINCT l.doc_id)::BIGINT AS n_docs
FROM doc_lines l JOIN doc_headers h USING (doc_id)
WHERE l.stock_sign IN (1, -1) AND coalesce(upper(trim(l.unit)) <> 'KT', true)
  AND h.doc_date >= DATE '2025-10-01' AND h.cancelled_at IS NULL
GROUP BY ALL
"""

SUPPLIER_PURCHASES_SQL = """
SELECT h.partner_id, strftime(h.doc_date, '%Y-%m') AS month, trim(p.name) AS supplier, count(*)::BIGINT AS n_docs,
       CAST(sum(h.total) AS DECIMAL(18,2)) AS spend, CAST(sum(h.tax) AS DECIMAL(18,2)) AS tax
FROM doc_headers h LEFT JOIN partners p USING (partner_id)
WHERE h.op IN (100, 101, 111) AND h.cancelled_at IS NULL AND h.doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY ALL
"""

EXPECTED_RECEIPTS_SQL = """
SELECT h.partner_id, count(DISTINCT h.doc_id)::BIGINT AS n_orders, count(*)::BIGINT AS n_lines,
       CAST(sum(l.qty - l.delivered_qty) AS DECIMAL(18,4)) AS qty_due, min(h.expected_date) AS first_due
FROM doc_headers h JOIN doc_lines l USING (doc_id)
WHERE h.op IN (52, 53, 55) AND h.is_open AND h.cancelled_at IS NULL AND h.expected_date <= DATE '2025-12-31'
  AND l.qty > l.delivered_qty
GROUP BY h.partner_id
"""

INTERNAL_CONSUMPTION_SQL = """
WITH r AS (
  SELECT h.op, h.seller_id, l.unit_price,
         CASE WHEN h.op = 250 THEN greatest(l.qty - l.delivered_qty, 0) ELSE l.qty END AS q
  FROM doc_headers h JOIN doc_lines l USING (doc_id)
  WHERE h.op IN (250, 351) AND h.cancelled_at IS NULL AND h.doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT CAST(2 - grouping(op) - grouping(seller_id) AS INTEGER) AS level, op, seller_id,
       count(*) FILTER (WHERE q > 0)::BIGINT AS n_lines, CAST(sum(q) AS DECIMAL(18,4)) AS qty,
       CAST(round(sum(q * unit_price), 2) AS DECIMAL(18,2)) AS value
FROM r GROUP BY ROLLUP (op, seller_id)
"""

UNLISTED_STOCK_SQL = """
WITH st AS (SELECT product_id, on_hand FROM stock_levels WHERE on_hand > 0),
rc AS (
  SELECT l.product_id, max(h.doc_date) AS last_received FROM doc_lines l JOIN doc_headers h USING (doc_id)
  WHERE h.op IN (100, 101, 111) AND h.cancelled_at IS NULL AND h.doc_date BETWEEN DATE '2025-12-02' AND DATE '2025-12-31'
  GROUP BY 1
), c AS (SELECT product_id, st.on_hand, rc.last_received FROM st FULL JOIN rc USING (product_id))
SELECT c.product_id, trim(p.name) AS name, CAST(coalesce(c.on_hand, 0) AS DECIMAL(18,4)) AS on_hand, c.last_received,
       CASE WHEN p.product_id IS NULL THEN 'NOT_IN_CATALOGUE' WHEN p.active THEN 'NOT_LISTED' ELSE 'INACTIVE' END AS reason
FROM c LEFT JOIN products p USING (product_id) WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.active AND l.product_id = c.product_id)
"""

SUPPLIER_PRODUCTS_SQL = """
SELECT h.partner_id, strftime(h.doc_date, '%Y-%m') AS month, l.product_id, count(DISTINCT h.doc_id) AS n_docs,
       CAST(sum(l.qty) AS DECIMAL(18,4)) AS qty, CAST(sum(l.total) AS DECIMAL(18,2)) AS cost, CAST(sum(l.tax) AS DECIMAL(18,2)) AS tax,
       CAST(round(CAST(sum(l.total) AS DOUBLE) / nullif(CAST(sum(l.qty) AS DOUBLE), 0) + 1e-9, 4) AS DECIMAL(18,4)) AS unit_cost
FROM doc_headers h JOIN doc_lines l USING (doc_id)
WHERE h.op IN (100, 101, 111) AND h.cancelled_at IS NULL AND h.doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY 1, 2, 3
"""
