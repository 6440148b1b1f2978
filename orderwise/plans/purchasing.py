"""What to buy, and what the goods that left the stock have cost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwise import config as C
from orderwise.functions.columns import code, not_kit_line, num, round_money
from orderwise.session import work_dir
from orderwise.sources.snapshots import write_tables
from orderwise.sources.tables import MONEY, tables


def purchase_proposal(spark, source, *, as_of: dt.date = C.YEAR_END, days: int = 30, out: str | None = None) -> DataFrame:
    """What to buy for every active product that runs short, from whom and at what price.

    A product needs what left the stock in the last ``days`` days plus its minimum, less what is
    available and what is already ordered. Supplier and price are those of its latest receipt. Writes
    ``purchase_orders`` (one per supplier), their ``purchase_lines`` and the products ``without_supplier``.
    """
    t = tables(spark, source)
    live = t.doc_headers.filter(F.col("cancelled_at").isNull())
    lines = t.doc_lines.filter(not_kit_line())
    since = as_of - dt.timedelta(days=days)
    recent = live.filter((F.col("doc_date") > F.lit(since)) & (F.col("doc_date") <= F.lit(as_of))).select("doc_id")
    gone = lines.filter((F.col("stock_sign") == -1) & (F.col("is_reserve") == False)).join(recent, "doc_id", "left_semi")
    gone = gone.groupBy("product_id").agg(F.sum("qty").alias("gone"))
    ordered = lines.filter((F.col("is_open") == True) & (F.col("qty") > F.col("delivered_qty"))).join(
        live.filter(F.col("op").isin(list(C.PURCHASE_ORDER_OPS))).select("doc_id"), "doc_id", "left_semi"
    ).groupBy("product_id").agg(F.sum(F.col("qty") - F.col("delivered_qty")).alias("coming"))
    receipts = live.filter(F.col("op").isin(list(C.RECEIPT_OPS)) & F.col("partner_id").isNotNull() & (F.col("doc_date") <= F.lit(as_of)))
    bought = lines.select("doc_id", "seq", "product_id", "unit_price").join(receipts.select("doc_id", "doc_date", "partner_id"), "doc_id")
    latest = bought.groupBy("product_id").agg(F.max(F.struct("doc_date", "doc_id", "seq", "partner_id", "unit_price")).alias("latest"))

    products = t.products.filter((F.col("active") == True) & not_kit_line()).select("product_id", "min_stock")
    stock = t.stock_levels.select("product_id", (F.col("on_hand") - F.col("reserved")).alias("available"))
    rows = products.join(stock, "product_id", "left").join(gone, "product_id", "left").join(ordered, "product_id", "left")
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    rows = rows.withColumn("need", num(zero("gone") + zero("min_stock") - zero("available") - zero("coming"))).filter(F.col("need") > 0)
    rows = rows.join(latest, "product_id", "left").withColumn("order_qty", num(F.ceil("need")))
    result = rows.select(
        "product_id", "need", "order_qty", F.col("latest.partner_id").alias("supplier_id"), F.col("latest.unit_price").alias("unit_price"),
        round_money(F.col("order_qty") * F.col("latest.unit_price")).alias("value"),
    )
    path = work_dir(spark, "purchase_proposal", out)
    write_tables({"proposal": result}, path)
    result = spark.read.parquet(f"{path}/proposal.parquet")
    supplied = result.filter(F.col("supplier_id").isNotNull())
    orders = supplied.groupBy("supplier_id").agg(F.lit(as_of).alias("doc_date"), F.count("*").alias("n_lines"), F.sum("value").cast(MONEY).alias("total"))
    write_tables({"purchase_orders": orders, "purchase_lines": supplied, "without_supplier": result.filter(F.col("supplier_id").isNull())}, path)
    return result


EXACT = "decimal(38,4)"


def _queue(rows: DataFrame) -> tuple[Column, Column]:
    """Where a row's quantity begins and ends in its product's queue, by date, document and line.

    ``rows`` has ``before``, the quantity of earlier days, so a window never holds more than a day.
    """
    so_far = Window.partitionBy("product_id", "doc_date").orderBy("doc_id", "seq").rowsBetween(Window.unboundedPreceding, 0)
    end = (F.col("before") + F.sum("qty").over(so_far)).cast(EXACT)
    return (end - F.col("qty")).cast(EXACT), end


def fifo_cost(spark, source) -> DataFrame:
    """Cost of all goods that left the stock, first in first out, per product and month.

    The n-th unit issued takes the cost of the n-th unit received, even if that came later. A month's
    issues are one stretch of the issue queue, so each receipt meets only the few months whose stretch it
    overlaps, and no two long queues are compared. Units without a receipt or a cost are ``uncosted_qty``.
    """
    t = tables(spark, source)
    docs = t.doc_headers.filter(F.col("cancelled_at").isNull()).select("doc_id", "doc_date")
    moves = t.doc_lines.filter((F.col("qty") > 0) & F.col("stock_sign").isin(1, -1) & not_kit_line()).select(
        "doc_id", "seq", "product_id", "qty", "stock_sign", "unit_cost"
    ).join(docs, "doc_id")

    earlier = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    issued = moves.filter("stock_sign = -1").groupBy("product_id", F.date_format("doc_date", "yyyy-MM").alias("month")).agg(F.sum("qty").cast(EXACT).alias("issued"))
    issued = issued.withColumn("first", F.coalesce(F.sum("issued").over(earlier), F.lit(0)).cast(EXACT))
    months = issued.groupBy("product_id").agg(
        F.collect_list(F.struct("month", "first", (F.col("first") + F.col("issued")).cast(EXACT).alias("last"))).alias("months")  # one per month
    )

    received = moves.filter("stock_sign = 1")
    past = Window.partitionBy("product_id").orderBy("doc_date").rowsBetween(Window.unboundedPreceding, -1)
    days = received.groupBy("product_id", "doc_date").agg(F.sum("qty").alias("_day")).withColumn("before", F.coalesce(F.sum("_day").over(past), F.lit(0)))
    start, end = _queue(received)
    queued = received.join(days.drop("_day"), ["product_id", "doc_date"]).withColumns({"start": start, "end": end}).filter(F.col("unit_cost").isNotNull())
    met = queued.join(months, "product_id").select("product_id", "unit_cost", "start", "end", F.explode(
        F.filter("months", lambda m: (m["first"] < F.col("end")) & (m["last"] > F.col("start")))
    ).alias("m"))
    taken = num(F.least("end", "m.last") - F.greatest("start", "m.first"))
    costs = met.groupBy("product_id", F.col("m.month").alias("month")).agg(F.sum(taken * F.col("unit_cost")).alias("cost"), F.sum(taken).alias("costed"))
    zero = F.lit(0)
    return issued.join(costs, ["product_id", "month"], "left").select(
        "product_id", "month", num("issued").alias("issued_qty"), round_money(F.coalesce("cost", zero)).alias("cost"),
        num(F.col("issued") - F.coalesce("costed", zero)).alias("uncosted_qty"),
    )


PURCHASE_PROPOSAL_SQL = """
WITH l AS (
  SELECT l.*, h.op, h.doc_date, h.partner_id FROM doc_lines l JOIN doc_headers h USING (doc_id)
  WHERE h.cancelled_at IS NULL AND coalesce(upper(trim(l.unit)) <> 'KT', true)
), gone AS (
  SELECT product_id, sum(qty) AS q FROM l WHERE stock_sign = -1 AND NOT is_reserve AND doc_date > DATE '2025-12-01' AND doc_date <= DATE '2025-12-31' GROUP BY 1
), coming AS (
  SELECT product_id, sum(qty - delivered_qty) AS q FROM l WHERE op IN (52, 53, 55) AND is_open AND qty > delivered_qty GROUP BY 1
), r AS (
  SELECT product_id, partner_id, unit_price, row_number() OVER (PARTITION BY product_id ORDER BY doc_date DESC, doc_id DESC, seq DESC) AS n
  FROM l WHERE op IN (100, 101, 111) AND partner_id IS NOT NULL AND doc_date <= DATE '2025-12-31'
), n AS (
  SELECT p.product_id, CAST(coalesce(g.q, 0) + coalesce(p.min_stock, 0) - coalesce(s.on_hand - s.reserved, 0) - coalesce(c.q, 0) AS DECIMAL(18,4)) AS need
  FROM products p LEFT JOIN stock_levels s USING (product_id) LEFT JOIN gone g USING (product_id) LEFT JOIN coming c USING (product_id)
  WHERE p.active AND upper(trim(p.unit)) <> 'KT'
)
SELECT n.product_id, n.need, CAST(ceil(n.need) AS DECIMAL(18,4)) AS order_qty, r.partner_id AS supplier_id, r.unit_price,
       CAST(round(CAST(ceil(n.need) AS DECIMAL(18,0)) * r.unit_price, 2) AS DECIMAL(18,2)) AS value
FROM n LEFT JOIN r ON r.product_id = n.product_id AND r.n = 1 WHERE n.need > 0
"""

FIFO_COST_SQL = """
WITH m AS (
  SELECT l.product_id, h.doc_date, l.stock_sign, l.qty, l.unit_cost,
         sum(l.qty) OVER (PARTITION BY l.product_id, l.stock_sign ORDER BY h.doc_date, l.doc_id, l.seq ROWS UNBOUNDED PRECEDING) AS e
  FROM doc_lines l JOIN doc_headers h USING (doc_id)
  WHERE h.cancelled_at IS NULL AND l.qty > 0 AND l.stock_sign IN (1, -1) AND coalesce(upper(trim(l.unit)) <> 'KT', true)
), i AS (
  SELECT product_id, strftime(doc_date, '%Y-%m') AS month, min(e - qty) AS s, max(e) AS e, sum(qty) AS q FROM m WHERE stock_sign = -1 GROUP BY 1, 2
), c AS (
  SELECT i.product_id, i.month, sum(least(i.e, r.e) - greatest(i.s, r.e - r.qty)) AS q, sum((least(i.e, r.e) - greatest(i.s, r.e - r.qty)) * r.unit_cost) AS cost
  FROM i JOIN m r ON r.product_id = i.product_id AND r.stock_sign = 1 AND r.unit_cost IS NOT NULL AND r.e > i.s AND r.e - r.qty < i.e GROUP BY 1, 2
)
SELECT i.product_id, i.month, CAST(i.q AS DECIMAL(18,4)) AS issued_qty, CAST(round(coalesce(c.cost, 0), 2) AS DECIMAL(18,2)) AS cost,
       CAST(i.q - coalesce(c.q, 0) AS DECIMAL(18,4)) AS uncosted_qty
FROM i LEFT JOIN c ON c.product_id = i.product_id AND c.month = i.month
"""
