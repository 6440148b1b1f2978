"""Commissions, royalties and margins.

Money is kept in exact decimals and rounded half up where each figure is
defined to be rounded (per instalment, per line, per component), so totals add
up the way the statements do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwise import config as C
from orderwise.functions.columns import (
    clean, code, exact_div, in_period, money, not_kit_line, num, on_days, ratio, round_money, share,
)
from orderwise.functions.filters import paid, sales_orders
from orderwise.operators.catalogue import AVAILABLE_STOCK_SQL, availability, current_cost, current_price, display_name
from orderwise.operators.relational import as_of_join
from orderwise.sources.tables import MONEY, NUM, tables

M0, M1 = C.MONTH_START, C.MONTH_END


def commissions_order_basis(spark, source, *, ops=C.SALES_OPS, start=M0, end=M1) -> DataFrame:
    """1% of paid order value net of freight, per seller."""
    o = sales_orders(tables(spark, source).doc_headers, ops, start, end, None).filter(paid() & F.col("seller_id").isNotNull())
    per = o.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n_orders"), money(F.sum(F.col("total") - F.col("freight"))).alias("base"))
    return per.withColumn("commission", round_money(F.col("base") / 100))


def _cash_instalments(t, start, end, cutoff, seller_id=None) -> DataFrame:
    """Settled income instalments of live sales orders with a positive total, with
    the order's freight and total and the instalment's commission."""
    ledger = t.ledger_entries.filter(
        (F.col("sign") == 1) & F.col("settled_at").isNotNull() & on_days("settled_at", start, end) & F.col("doc_id").isNotNull()
    ).select("entry_id", "doc_id", "settled_at", "amount")
    orders = sales_orders(t.doc_headers, C.SALES_OPS, None, None, None).filter(F.col("total") > 0)
    if cutoff is not None:
        orders = orders.filter(F.col("doc_date") >= F.lit(cutoff))
    if seller_id is not None:
        orders = orders.filter(F.col("seller_id") == seller_id)
    orders = orders.select("doc_id", "seller_id", "doc_date", "freight", "total")
    rows = ledger.join(orders, "doc_id")
    freight_share = exact_div(F.col("freight") * F.col("amount"), F.col("total"))
    commission = round_money((F.col("amount") - freight_share) / 100)
    return rows.withColumn("commission", commission)


def commissions_cash_basis(spark, source, *, start=M0, end=M1, cutoff: dt.date | None = None) -> DataFrame:
    """1% of settled instalments net of their freight share, per seller."""
    rows = _cash_instalments(tables(spark, source), start, end, cutoff).filter(F.col("seller_id").isNotNull())
    return rows.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n_instalments"), money(F.sum("commission")).alias("commission"))


def commission_statement(spark, source, *, seller_id=C.WEB_SELLER, start=M0, end=M1, cutoff: dt.date | None = None) -> DataFrame:
    """One seller's commission per settled instalment; it sums to the cash-basis figure."""
    rows = _cash_instalments(tables(spark, source), start, end, cutoff, seller_id)
    return rows.select("entry_id", "doc_id", "doc_date", "settled_at", "amount", "freight", "total", "commission")


def _author_products(t) -> DataFrame:
    return t.products.filter(
        F.col("author_id").isNotNull() & F.col("royalty_kind").isNotNull() & F.col("royalty_rate").isNotNull()
    ).select("product_id", "author_id", code("royalty_kind").alias("kind"), F.col("royalty_rate").alias("rate"))


def royalties(spark, source, *, start=C.YEAR_START, end=C.YEAR_END) -> DataFrame:
    """Author royalties per author and product on invoiced sales: percent of gross
    line value (kind P) or amount per unit (kind V); gifts and the author's own
    purchases are left out."""
    t = tables(spark, source).between(start, end)
    inv = t.doc_headers.filter(
        (F.col("op") == C.INVOICE_OP) & F.col("cancelled_at").isNull() & (F.col("confirmed") == True)
        & in_period("doc_date", start, end) & ~F.coalesce(F.col("is_gift"), F.lit(False))
    ).select("doc_id", "partner_id")
    authored = _author_products(t).filter(F.col("kind").isin("P", "V"))
    lines = t.doc_lines.filter(code("role").isin(C.SOLD_ROLE, C.COMPONENT_ROLE)).select("doc_id", "product_id", "qty", "total")
    rows = lines.join(authored, "product_id").join(inv, "doc_id").filter(~F.col("partner_id").eqNullSafe(F.col("author_id")))
    royalty = F.when(F.col("kind") == "P", F.round(F.col("total") * F.col("rate") / 100, 2)).otherwise(
        F.round(F.col("qty") * F.col("rate"), 2)
    )
    return rows.groupBy("author_id", "product_id").agg(
        num(F.sum("qty")).alias("qty"), money(F.sum("total")).alias("gross"), money(F.sum(royalty)).alias("royalty")
    )


def royalties_order_basis(spark, source, *, start=C.YEAR_START, end=C.YEAR_END) -> DataFrame:
    """Author royalties per author and product on paid sales orders, before invoicing;
    rounded once on the sums. Gifts and the author's own purchases count."""
    t = tables(spark, source).between(start, end)
    orders = sales_orders(t.doc_headers, C.ORDER_OPS, start, end, None).filter(paid()).select("doc_id")
    authored = _author_products(t).filter(F.col("kind").isin("P", "V") & F.col("rate").isNotNull())
    per = t.doc_lines.select("doc_id", "product_id", "qty", "total").join(orders, "doc_id", "left_semi").groupBy("product_id").agg(
        F.sum("qty").alias("qty"), F.sum("total").alias("gross")
    )
    rows = per.join(authored, "product_id")
    royalty = F.when(F.col("kind") == "P", F.col("gross") * F.col("rate") / 100).otherwise(F.col("qty") * F.col("rate"))
    return rows.select("author_id", "product_id", num("qty").alias("qty"), money("gross").alias("gross"), F.round(royalty, 2).cast(MONEY).alias("royalty"))


def order_margin_lines(spark, source, *, doc_id: int | None = None, start=M0, end=M1) -> DataFrame:
    """The lines behind each sales order's margin: price, quantity, value and current cost."""
    t = tables(spark, source).between(start, end)
    orders = sales_orders(t.doc_headers, C.SALES_OPS, start, end, None).select("doc_id")
    if doc_id is not None:
        orders = orders.filter(F.col("doc_id") == doc_id)
    lines = t.doc_lines.filter(not_kit_line()).select("doc_id", "seq", "product_id", "unit_price", "qty", "total").join(orders, "doc_id", "left_semi")
    names = t.products.select("product_id", display_name().alias("name"))
    rows = lines.join(names, "product_id", "left").join(current_cost(t), "product_id", "left")
    cost = F.round(F.col("qty") * F.coalesce(F.col("cost"), F.lit(0)), 2).cast(MONEY)
    return rows.select("doc_id", "seq", "product_id", "name", "unit_price", "qty", "total", F.col("cost").cast(NUM).alias("current_cost"), cost.alias("cost"))


def royalty_rate_card(spark, source) -> DataFrame:
    """Unit royalty of each author product at its current price."""
    t = tables(spark, source)
    rows = _author_products(t).join(current_price(t), "product_id", "left")
    unit = (
        F.when(F.col("kind") == "P", F.round(F.col("price") * F.col("rate") / 100, 2))
        .when(F.col("kind") == "V", F.round(F.col("rate"), 2))
    )
    return rows.select("product_id", "author_id", "price", unit.cast(MONEY).alias("unit_royalty"))


def order_margin(spark, source, *, start=M0, end=M1) -> DataFrame:
    """Per sales order: cost at current cost, margin and markup on goods and on total."""
    t = tables(spark, source).between(start, end)
    o = sales_orders(t.doc_headers, C.SALES_OPS, start, end, None).select("doc_id", "total", "freight")
    lines = t.doc_lines.filter(not_kit_line()).select("doc_id", "product_id", "qty").join(o.select("doc_id"), "doc_id", "left_semi")
    costed = lines.join(current_cost(t), "product_id", "left")
    cost = costed.groupBy("doc_id").agg(F.sum(F.col("qty") * F.coalesce(F.col("cost"), F.lit(0))).alias("_c"))
    rows = o.join(cost, "doc_id", "left")
    c = round_money(F.coalesce(F.col("_c"), F.lit(0)))
    rows = rows.withColumn("cost", F.when(c == 0, F.lit(0.01)).otherwise(c).cast(MONEY)).withColumn(
        "goods", money(F.col("total") - F.col("freight"))
    )
    return rows.select(
        "doc_id", "cost", "goods", "total",
        money(F.col("goods") - F.col("cost")).alias("margin_goods"),
        money(F.col("total") - F.col("cost")).alias("margin_total"),
        ratio("goods", "cost", 4, NUM).alias("markup_goods"),
        ratio("total", "cost", 4, NUM).alias("markup_total"),
    )


def catalogue_margin(spark, source) -> DataFrame:
    """Current price, cost, markup, gross margin, tax class and availability of every active product."""
    t = tables(spark, source)
    p = t.products.filter(F.col("active") == True).select("product_id", "tax_group")
    rows = p.join(current_price(t), "product_id", "left").join(current_cost(t), "product_id", "left").join(
        availability(t).select("product_id", "available"), "product_id", "left"
    )
    markup = F.when(F.col("price").isNull(), F.lit(0)).otherwise(ratio("price", "cost", 4))
    return rows.select(
        "product_id", "price", "cost", markup.cast(NUM).alias("markup"),
        num(F.col("price") - F.col("cost")).alias("gross_margin"), "tax_group", "available",
    )


# Kit profitability rates: state sales tax, two federal contributions, and other deductions.
KIT_TAX_RATES = {"tax_a": "0.18", "tax_b": "0.0065", "tax_c": "0.03"}
KIT_DEDUCTION_RATE = "0.15"


def kit_profitability(spark, source, *, tax_a: bool = True, tax_b: bool = True, tax_c: bool = True) -> DataFrame:
    """Kit profit from component prices less taxes, deductions and component cost,
    each rounded per component; any tax can be switched off."""
    t = tables(spark, source)
    comp = t.kit_components.join(current_cost(t).withColumnRenamed("product_id", "component_id"), "component_id", "left")
    price = F.coalesce(F.col("price"), F.lit(0)).cast(MONEY)
    enabled = {"tax_a": tax_a, "tax_b": tax_b, "tax_c": tax_c}
    taxes = F.lit(0).cast(MONEY)
    for name, rate in KIT_TAX_RATES.items():
        if enabled[name]:
            taxes = taxes + F.round(price * F.lit(rate).cast("decimal(10,4)"), 2)
    deductions = F.round(price * F.lit(KIT_DEDUCTION_RATE).cast("decimal(10,4)"), 2)
    cost = F.round(F.coalesce(F.col("cost"), F.lit(0)) * F.col("qty"), 2)
    rows = comp.select("kit_id", price.alias("p"), taxes.alias("tx"), deductions.alias("dd"), cost.alias("cc"))
    per = rows.groupBy("kit_id").agg(
        F.sum("p").alias("price"), F.sum("tx").alias("taxes"), F.sum("dd").alias("deductions"), F.sum("cc").alias("cost")
    )
    return per.select(
        "kit_id", money("price").alias("price"), money("taxes").alias("taxes"), money("deductions").alias("deductions"),
        money("cost").alias("cost"),
        money(F.col("price") - F.col("taxes") - F.col("deductions") - F.col("cost")).alias("net"),
    )


def invoice_margin(spark, source) -> DataFrame:
    """Margin and markup of every live invoice on its invoiced value, at the costs that were valid
    on the day of its order. Costs that take effect later never change it."""
    t = tables(spark, source)
    invoices = t.doc_headers.filter((F.col("op") == C.INVOICE_OP) & F.col("cancelled_at").isNull())
    orders = t.doc_headers.select(F.col("doc_id").alias("root_id"), F.col("doc_date").alias("_ordered"))
    invoices = invoices.join(orders, "root_id", "left").select(
        "doc_id", F.coalesce("_ordered", "doc_date").alias("order_date"), money(F.col("total") - F.col("freight")).alias("goods")
    )
    lines = t.doc_lines.filter(not_kit_line()).select("doc_id", "product_id", "qty").join(invoices.select("doc_id", "order_date"), "doc_id")
    costs = t.price_history.filter(code("kind") == "COST")
    costed = as_of_join(lines, costs, "product_id", "order_date", "valid_from", "amount")
    per = costed.groupBy("doc_id").agg(
        round_money(F.coalesce(F.sum(F.col("qty") * F.col("amount")), F.lit(0))).alias("cost"), F.count_if(F.col("amount").isNull()).alias("uncosted_lines")
    )
    rows = invoices.join(per, "doc_id", "left").withColumn("cost", money(F.coalesce("cost", F.lit(0))))
    divisor = F.when(F.col("cost") == 0, F.lit("0.01").cast(MONEY)).otherwise(F.col("cost"))
    return rows.select(
        "doc_id", "order_date", "goods", "cost", money(F.col("goods") - F.col("cost")).alias("margin"),
        ratio("goods", divisor, 4, NUM).alias("markup"), F.coalesce("uncosted_lines", F.lit(0)).alias("uncosted_lines"),
    )


def brand_margin(spark, source, *, start=C.YEAR_START, end=C.YEAR_END) -> DataFrame:
    """Per brand: value sold against value bought and against cost of goods sold."""
    t = tables(spark, source).between(start, end)
    h = t.doc_headers.filter(in_period("doc_date", start, end))
    sales = sales_orders(h, C.SALES_OPS, None, None, None).select("doc_id", F.lit("S").alias("_side"))
    receipts = h.filter(F.col("op").isin(list(C.RECEIPT_OPS))).select("doc_id", F.lit("B").alias("_side"))
    lines = t.doc_lines.select("doc_id", "product_id", code("role").alias("role"), "unit", "qty", "total", "discount")
    rows = lines.join(sales.unionByName(receipts), "doc_id")
    is_sale = F.col("_side") == "S"
    # Lines are reduced to one row per product before the cost join, so a product
    # on a large share of lines meets its cost once (cost x summed quantity is exact).
    per_product = rows.groupBy("product_id").agg(
        F.sum(F.when(is_sale & (F.col("role") == C.SOLD_ROLE), F.col("total") - F.col("discount"))).alias("sold"),
        F.sum(F.when(F.col("_side") == "B", F.col("total"))).alias("bought"),
        F.sum(F.when(is_sale & F.col("role").isin(C.SOLD_ROLE, C.COMPONENT_ROLE) & not_kit_line(), F.col("qty"))).alias("_cogs_qty"),
        F.max(F.when(is_sale & (F.col("role") == C.SOLD_ROLE), True)).alias("_has_sold"),
        F.max(F.when(F.col("_side") == "B", True)).alias("_has_bought"),
    )
    per_product = per_product.join(current_cost(t), "product_id", "left").withColumn("cogs", F.col("_cogs_qty") * F.col("cost"))
    brands = t.products.select("product_id", clean("brand").alias("brand"))
    per = per_product.join(brands, "product_id", "left").groupBy("brand").agg(
        money(F.coalesce(F.sum("sold"), F.lit(0))).alias("sold"),
        money(F.coalesce(F.sum("bought"), F.lit(0))).alias("bought"),
        round_money(F.coalesce(F.sum("cogs"), F.lit(0))).alias("cogs"),
        F.max(F.coalesce("_has_sold", "_has_bought")).alias("_any"),
    ).filter(F.col("_any") == True)
    whole = F.sum("sold").over(Window.partitionBy())
    return per.select(
        "brand", "sold", "bought", "cogs", money(F.col("sold") - F.col("cogs")).alias("margin"),
        ratio("sold", "cogs", 4, NUM).alias("markup"), share("sold", whole).alias("share"),
    )


_COST = """
  SELECT product_id, CAST(max(amount) AS DECIMAL(18,4)) AS cost FROM (
    SELECT product_id, amount, valid_from, max(valid_from) OVER (PARTITION BY product_id) AS latest
    FROM price_history WHERE upper(trim(kind)) = 'COST'
  ) WHERE valid_from = latest GROUP BY product_id
"""
_PRICE = _COST.replace("'COST'", "'PRICE'").replace("AS cost", "AS price")

COMMISSIONS_ORDER_BASIS_SQL = """
SELECT seller_id, count(*)::BIGINT AS n_orders, CAST(sum(total - freight) AS DECIMAL(18,2)) AS base,
       CAST(round(sum(total - freight) / 100, 2) AS DECIMAL(18,2)) AS commission
FROM doc_headers
WHERE op IN (500, 501, 502, 503) AND cancelled_at IS NULL AND upper(trim(pay_state)) = 'E'
  AND doc_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' AND seller_id IS NOT NULL
GROUP BY seller_id
"""

_INSTALMENTS = """
  SELECT e.entry_id, e.doc_id, h.doc_date, e.settled_at, e.amount, h.freight, h.total, h.seller_id,
         CAST(round((e.amount * h.total - h.freight * e.amount) / (100 * h.total), 2) AS DECIMAL(18,2)) AS commission
  FROM ledger_entries e JOIN doc_headers h ON h.doc_id = e.doc_id
  WHERE e.sign = 1 AND e.settled_at IS NOT NULL
    AND CAST(e.settled_at AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
    AND h.op IN (500, 501, 502, 503) AND h.cancelled_at IS NULL AND h.total > 0
"""

COMMISSIONS_CASH_BASIS_SQL = f"""
SELECT seller_id, count(*)::BIGINT AS n_instalments, CAST(sum(commission) AS DECIMAL(18,2)) AS commission
FROM ({_INSTALMENTS}) i WHERE seller_id IS NOT NULL GROUP BY seller_id
"""

COMMISSION_STATEMENT_SQL = f"""
SELECT entry_id, doc_id, doc_date, settled_at, amount, freight, total, commission
FROM ({_INSTALMENTS}) i WHERE seller_id = 3
"""

ROYALTIES_SQL = """
WITH inv AS (
  SELECT doc_id, partner_id FROM doc_headers
  WHERE op = 550 AND cancelled_at IS NULL AND confirmed AND doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    AND NOT coalesce(is_gift, false)
), ap AS (
  SELECT product_id, author_id, upper(trim(royalty_kind)) AS kind, royalty_rate AS rate FROM products
  WHERE author_id IS NOT NULL AND royalty_kind IS NOT NULL AND royalty_rate IS NOT NULL
    AND upper(trim(royalty_kind)) IN ('P', 'V')
)
SELECT ap.author_id, l.product_id, CAST(sum(l.qty) AS DECIMAL(18,4)) AS qty, CAST(sum(l.total) AS DECIMAL(18,2)) AS gross,
       CAST(sum(CASE WHEN ap.kind = 'P' THEN round(l.total * ap.rate / 100, 2) ELSE round(l.qty * ap.rate, 2) END) AS DECIMAL(18,2)) AS royalty
FROM doc_lines l JOIN inv USING (doc_id) JOIN ap ON ap.product_id = l.product_id
WHERE upper(trim(l.role)) IN ('R', 'D') AND inv.partner_id IS DISTINCT FROM ap.author_id
GROUP BY ALL
"""

ROYALTY_RATE_CARD_SQL = f"""
WITH price AS ({_PRICE})
SELECT p.product_id, p.author_id, price.price,
       CAST(CASE upper(trim(p.royalty_kind)) WHEN 'P' THEN round(price.price * p.royalty_rate / 100, 2)
                                             WHEN 'V' THEN round(p.royalty_rate, 2) END AS DECIMAL(18,2)) AS unit_royalty
FROM products p LEFT JOIN price USING (product_id)
WHERE p.author_id IS NOT NULL AND p.royalty_kind IS NOT NULL AND p.royalty_rate IS NOT NULL
"""

ORDER_MARGIN_SQL = f"""
WITH cost AS ({_COST}),
o AS (
  SELECT doc_id, total, freight FROM doc_headers
  WHERE op IN (500, 501, 502, 503) AND cancelled_at IS NULL AND doc_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
), c AS (
  SELECT o.doc_id, round(coalesce(sum(l.qty * coalesce(cost.cost, 0)), 0), 2) AS c
  FROM o LEFT JOIN doc_lines l ON l.doc_id = o.doc_id AND coalesce(upper(trim(l.unit)) <> 'KT', true)
  LEFT JOIN cost ON cost.product_id = l.product_id
  GROUP BY o.doc_id
), m AS (
  SELECT o.doc_id, CAST(CASE WHEN c.c = 0 THEN 0.01 ELSE c.c END AS DECIMAL(18,2)) AS cost,
         CAST(o.total - o.freight AS DECIMAL(18,2)) AS goods, o.total
  FROM o JOIN c USING (doc_id)
)
SELECT doc_id, cost, goods, total, CAST(goods - cost AS DECIMAL(18,2)) AS margin_goods,
       CAST(total - cost AS DECIMAL(18,2)) AS margin_total,
       CAST(round(goods / cost, 4) AS DECIMAL(18,4)) AS markup_goods, CAST(round(total / cost, 4) AS DECIMAL(18,4)) AS markup_total
FROM m
"""

KIT_PROFITABILITY_SQL = f"""
WITH cost AS ({_COST}),
r AS (
  SELECT k.kit_id, coalesce(k.price, 0) AS p,
         round(coalesce(k.price, 0) * 0.18, 2) + round(coalesce(k.price, 0) * 0.0065, 2) + round(coalesce(k.price, 0) * 0.03, 2) AS tx,
         round(coalesce(k.price, 0) * 0.15, 2) AS dd,
         round(coalesce(cost.cost, 0) * k.qty, 2) AS cc
  FROM kit_components k LEFT JOIN cost ON cost.product_id = k.component_id
)
SELECT kit_id, CAST(sum(p) AS DECIMAL(18,2)) AS price, CAST(sum(tx) AS DECIMAL(18,2)) AS taxes,
       CAST(sum(dd) AS DECIMAL(18,2)) AS deductions, CAST(sum(cc) AS DECIMAL(18,2)) AS cost,
       CAST(sum(p) - sum(tx) - sum(dd) - sum(cc) AS DECIMAL(18,2)) AS net
FROM r GROUP BY kit_id
"""

CATALOGUE_MARGIN_SQL = f"""
WITH cost AS ({_COST}), price AS ({_PRICE}), avail AS ({AVAILABLE_STOCK_SQL})
SELECT p.product_id, price.price, cost.cost,
       CAST(CASE WHEN cost.cost IS NULL OR cost.cost = 0 OR price.price IS NULL THEN 0 ELSE round(price.price / cost.cost, 4) END AS DECIMAL(18,4)) AS markup,
       CAST(price.price - cost.cost AS DECIMAL(18,4)) AS gross_margin, p.tax_group, a.available
FROM products p LEFT JOIN price USING (product_id) LEFT JOIN cost USING (product_id) LEFT JOIN avail a USING (product_id)
WHERE p.active
"""

BRAND_MARGIN_SQL = f"""
WITH cost AS ({_COST}),
h AS (SELECT * FROM doc_headers WHERE doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
s AS (
  SELECT l.product_id, upper(trim(l.role)) AS role, l.unit, l.qty, l.total, l.discount
  FROM doc_lines l JOIN h USING (doc_id) WHERE h.op IN (500, 501, 502, 503) AND h.cancelled_at IS NULL
), b AS (
  SELECT l.product_id, l.total FROM doc_lines l JOIN h USING (doc_id) WHERE h.op IN (100, 101, 111)
), per AS (
  SELECT trim(p.brand) AS brand, sum(s.total - s.discount) AS sold, NULL AS bought, NULL AS cogs
  FROM s LEFT JOIN products p USING (product_id) WHERE s.role = 'R' GROUP BY 1
  UNION ALL
  SELECT trim(p.brand), NULL, sum(b.total), NULL FROM b LEFT JOIN products p USING (product_id) GROUP BY 1
  UNION ALL
  SELECT trim(p.brand), NULL, NULL, sum(s.qty * cost.cost)
  FROM s LEFT JOIN products p USING (product_id) LEFT JOIN cost USING (product_id)
  WHERE s.role IN ('R', 'D') AND coalesce(upper(trim(s.unit)) <> 'KT', true) GROUP BY 1
), g AS (
  SELECT brand, CAST(coalesce(sum(sold), 0) AS DECIMAL(18,2)) AS sold, CAST(coalesce(sum(bought), 0) AS DECIMAL(18,2)) AS bought,
         CAST(round(coalesce(sum(cogs), 0), 2) AS DECIMAL(18,2)) AS cogs,
         count(sold) + count(bought) AS present
  FROM per GROUP BY brand
)
SELECT brand, sold, bought, cogs, CAST(sold - cogs AS DECIMAL(18,2)) AS margin,
       CAST(CASE WHEN cogs = 0 THEN 0 ELSE round(sold / cogs, 4) END AS DECIMAL(18,4)) AS markup,
       CASE WHEN sum(sold) OVER () = 0 THEN 0.0 ELSE sold::DOUBLE / (sum(sold) OVER ())::DOUBLE END AS share
FROM g WHERE present > 0
"""

ROYALTIES_ORDER_BASIS_SQL = """
WITH s AS (
  SELECT l.product_id, sum(l.qty) AS q, sum(l.total) AS g FROM doc_lines l JOIN doc_headers h USING (doc_id)
  WHERE h.op IN (500, 501, 502, 503, 515) AND h.cancelled_at IS NULL AND upper(trim(h.pay_state)) = 'E'
    AND h.doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  GROUP BY 1
)
SELECT p.author_id, product_id, CAST(q AS DECIMAL(18,4)) AS qty, CAST(g AS DECIMAL(18,2)) AS gross,
       CAST(round(CASE upper(trim(p.royalty_kind)) WHEN 'P' THEN CAST(g AS DECIMAL(24,2)) * p.royalty_rate * 0.01
            ELSE CAST(q AS DECIMAL(18,4)) * p.royalty_rate END, 2) AS DECIMAL(18,2)) AS royalty
FROM s JOIN products p USING (product_id)
WHERE p.author_id IS NOT NULL AND p.royalty_rate IS NOT NULL AND upper(trim(p.royalty_kind)) IN ('P', 'V')
"""

ORDER_MARGIN_LINES_SQL = """
WITH cost AS (
  SELECT product_id, max(amount) AS cost FROM (
    SELECT product_id, amount, valid_from, max(valid_from) OVER (PARTITION BY product_id) AS latest
    FROM price_history WHERE upper(trim(kind)) = 'COST'
  ) WHERE valid_from = latest GROUP BY product_id
)
SELECT l.doc_id, l.seq, l.product_id, trim(p.name) || coalesce(' ' || nullif(trim(p.complement), ''), '') AS name,
       l.unit_price, l.qty, l.total, c.cost AS current_cost, CAST(round(l.qty * coalesce(c.cost, 0), 2) AS DECIMAL(18,2)) AS cost
FROM doc_lines l JOIN doc_headers h USING (doc_id) LEFT JOIN products p USING (product_id) LEFT JOIN cost c USING (product_id)
WHERE h.op IN (500, 501, 502, 503) AND h.cancelled_at IS NULL AND h.doc_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
  AND coalesce(upper(trim(l.unit)) <> 'KT', true)
"""

INVOICE_MARGIN_SQL = """
WITH i AS (
  SELECT v.doc_id, coalesce(o.doc_date, v.doc_date) AS order_date, CAST(v.total - v.freight AS DECIMAL(18,2)) AS goods
  FROM doc_headers v LEFT JOIN doc_headers o ON o.doc_id = v.root_id WHERE v.op = 550 AND v.cancelled_at IS NULL
), l AS (
  SELECT i.doc_id, i.order_date, l.seq, l.product_id, l.qty FROM doc_lines l JOIN i USING (doc_id) WHERE coalesce(upper(trim(l.unit)) <> 'KT', true)
), d AS (SELECT DISTINCT product_id, order_date FROM l), v AS (
  SELECT d.product_id, d.order_date, p.amount,
         row_number() OVER (PARTITION BY d.product_id, d.order_date ORDER BY p.valid_from DESC, p.amount DESC) AS n
  FROM d JOIN price_history p ON p.product_id = d.product_id AND upper(trim(p.kind)) = 'COST' AND CAST(p.valid_from AS DATE) <= d.order_date
), c AS (
  SELECT l.doc_id, CAST(round(coalesce(sum(l.qty * v.amount), 0), 2) AS DECIMAL(18,2)) AS cost, count(*) - count(v.amount) AS missing
  FROM l LEFT JOIN v ON v.product_id = l.product_id AND v.order_date = l.order_date AND v.n = 1 GROUP BY l.doc_id
), m AS (SELECT i.*, coalesce(c.cost, 0) AS cost, coalesce(c.missing, 0) AS missing FROM i LEFT JOIN c USING (doc_id))
SELECT doc_id, order_date, goods, CAST(cost AS DECIMAL(18,2)) AS cost, CAST(goods - cost AS DECIMAL(18,2)) AS margin,
       -- Whole cents keep the half-up rounding exact.
       CAST(CAST(sign(goods) * ((CAST(abs(goods) * 100 AS HUGEINT) * 20000 + cents) // (2 * cents)) AS DECIMAL(38,0)) / 10000 AS DECIMAL(18,4)) AS markup,
       CAST(missing AS BIGINT) AS uncosted_lines
FROM (SELECT *, CAST(greatest(cost * 100, 1) AS HUGEINT) AS cents FROM m)
"""
