"""Cash, payables, bank slips and tax.

Ledger entries are filtered on their settlement or due dates (half-open
timestamp ranges reach the Parquet scan) and aggregated before joining
partners or headers, so the generic consumer partner never forms a hot join key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwise import config as C
from orderwise.functions.columns import (
    clean, code, exact_div, ts_lit, in_period, money, not_kit_line, on_days, ratio, round_money, zero_if_null,
)
from orderwise.functions.filters import docs_of, sales_orders
from orderwise.operators.catalogue import current_cost
from orderwise.sources.tables import MONEY, tables

M0, M1 = C.MONTH_START, C.MONTH_END


def settled_entries(t, start, end) -> DataFrame:
    """Settled, non-forecast ledger entries whose settlement date lies in [start, end]."""
    return t.ledger_entries.filter(
        F.col("settled_at").isNotNull() & (F.col("is_forecast") == False) & on_days("settled_at", start, end)
    )


def cash_book(spark, source, *, side: str = "income", accounts=None, start=M0, end=M1) -> DataFrame:
    """Settled income (or expense) by account, instrument and cost centre."""
    sign = 1 if side == "income" else -1
    e = settled_entries(tables(spark, source), start, end).filter(F.col("sign") == sign)
    if accounts is not None:
        e = e.filter(code("account").isin([a.strip().upper() for a in accounts]))
    per = e.groupBy(code("account").alias("account"), code("instrument").alias("instrument"), "centre_id").agg(
        F.count(F.lit(1)).alias("n_entries"), money(F.sum("settled_amount")).alias("value")
    )
    return per.withColumn("signed", money(F.col("value") * sign))


def _income_expense(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        zero_if_null(F.sum(F.when(F.col("sign") == 1, F.col("settled_amount")))).alias("income"),
        zero_if_null(F.sum(F.when(F.col("sign") == -1, F.col("settled_amount")))).alias("expense"),
    ).withColumn("net", money(F.col("income") - F.col("expense")))


def net_cash_daily(spark, source, *, start=M0, end=M1) -> DataFrame:
    """Settled income minus expense per day with the period total on every row."""
    e = settled_entries(tables(spark, source), start, end).withColumn("day", F.to_date("settled_at"))
    per = _income_expense(e, "day")
    # One row per day of the period, so the total over it is a tiny window.
    return per.withColumn("period_net", money(F.sum("net").over(Window.partitionBy())))


def cash_by_cost_centre(spark, source, *, start=M0, end=M1) -> DataFrame:
    """Settled income and expense per cost centre and account, with centre subtotals (account NULL)."""
    e = settled_entries(tables(spark, source), start, end).withColumn("account", code("account"))
    agg = e.rollup("centre_id", "account").agg(
        F.grouping_id().alias("_gid"),
        zero_if_null(F.sum(F.when(F.col("sign") == 1, F.col("settled_amount")))).alias("income"),
        zero_if_null(F.sum(F.when(F.col("sign") == -1, F.col("settled_amount")))).alias("expense"),
    ).filter(F.col("_gid") < 3)
    return agg.select("centre_id", "account", "income", "expense", money(F.col("income") - F.col("expense")).alias("net"))


def allocated_ledger(spark, source, *, start=C.YEAR_START, end=C.YEAR_END) -> DataFrame:
    """Spread entries over cost centres by their split percentages and roll them up
    to the parent centre named by the centre's first digit."""
    e = tables(spark, source).ledger_entries.filter((F.col("is_forecast") == False) & in_period("due_date", start, end))
    signed = F.col("sign") * F.col("amount")
    has_splits = F.col("splits").isNotNull() & (F.size("splits") > 0)
    split = e.filter(has_splits).select("entry_id", signed.alias("_v"), F.explode("splits").alias("_s")).select(
        "entry_id", F.col("_s.centre_id").alias("centre_id"), F.round(F.col("_v") * F.col("_s.percent") / 100, 2).alias("share")
    )
    whole = e.filter(~has_splits).select("entry_id", "centre_id", signed.alias("share"))
    shares = split.unionByName(whole)
    parent = (F.substring(F.col("centre_id").cast("string"), 1, 1).cast("int") * 100).alias("parent")
    return shares.groupBy(parent, "centre_id").agg(
        F.countDistinct("entry_id").alias("n_entries"), money(F.sum("share")).alias("amount")
    )


def income_statement(spark, source, *, start=C.YEAR_START, end=C.YEAR_END) -> DataFrame:
    """Year income statement: revenue per sales channel, cost of goods (negative),
    and signed settled totals per ledger category."""
    t = tables(spark, source).between(start, end)
    o = sales_orders(t.doc_headers, C.SALES_OPS, start, end, None)
    revenue = o.groupBy("op").agg(money(F.sum(F.col("total") - F.col("freight"))).alias("amount")).select(
        F.lit("REVENUE").alias("section"), F.col("op").cast("string").alias("label"), "amount"
    )
    lines = t.doc_lines.filter(code("role").isin(C.SOLD_ROLE, C.COMPONENT_ROLE) & not_kit_line()).join(
        o.select("doc_id"), "doc_id", "left_semi"
    )
    # Quantities are summed per product before the cost join (cost x summed quantity is exact).
    per_product = lines.groupBy("product_id").agg(F.sum("qty").alias("_q"), F.count(F.lit(1)).alias("_n"))
    cogs = per_product.join(current_cost(t), "product_id", "left").agg(
        F.sum(F.col("_q") * F.col("cost")).alias("_c"), F.sum("_n").alias("_n")
    ).filter(F.col("_n") > 0).select(
        F.lit("COGS").alias("section"), F.lit("ALL").alias("label"), (-round_money(F.coalesce("_c", F.lit(0)))).cast(MONEY).alias("amount")
    )
    cats = settled_entries(t, start, end).groupBy("category_id").agg(
        money(F.sum(F.col("sign") * F.col("settled_amount"))).alias("amount")
    ).select(F.lit("CATEGORY").alias("section"), F.col("category_id").cast("string").alias("label"), "amount")
    return revenue.unionByName(cogs).unionByName(cats)


def payables_calendar(spark, source, *, as_of: dt.date = dt.date(2025, 12, 1), until: dt.date = dt.date(2026, 2, 28)) -> DataFrame:
    """Unsettled payables per week (Saturday to Friday, dated by its Monday) and supplier."""
    t = tables(spark, source)
    e = t.ledger_entries.filter(
        (F.col("sign") == -1) & F.col("settled_at").isNull() & (F.col("is_forecast") == False) & in_period("due_date", as_of, until)
    )
    week = F.to_date(F.date_trunc("week", F.date_add("due_date", 2)))
    per = e.groupBy(week.alias("week"), "partner_id").agg(F.count(F.lit(1)).alias("n_entries"), money(F.sum("amount")).alias("amount"))
    names = t.partners.select("partner_id", clean("name").alias("supplier"))
    return per.join(names, "partner_id", "left").select("week", "partner_id", "supplier", "n_entries", "amount")


def slip_conversion(spark, source, *, start=C.YEAR_START, end=C.YEAR_END) -> DataFrame:
    """Share of bank-slip order value that gets paid, per month and for the whole period."""
    o = sales_orders(tables(spark, source).doc_headers, C.SALES_OPS, start, end, None, live=None).filter(code("instrument") == "SLIP")
    klass = (
        F.when(F.col("cancelled_at").isNotNull(), "CANCELLED")
        .when(code("pay_state") == C.PAID, "PAID")
        .when(code("pay_state") == C.PENDING, "PENDING")
    )
    o = o.withColumn("_k", klass).filter(F.col("_k").isNotNull()).withColumn("month", F.date_format("doc_date", "yyyy-MM"))
    aggs = []
    for k in ("PAID", "PENDING", "CANCELLED"):
        aggs += [
            F.count(F.when(F.col("_k") == k, F.lit(1))).alias(f"{k.lower()}_n"),
            zero_if_null(F.sum(F.when(F.col("_k") == k, F.col("total")))).alias(f"{k.lower()}_value"),
        ]
    per = o.rollup("month").agg(*aggs)
    whole = F.col("paid_value") + F.col("pending_value") + F.col("cancelled_value")
    return per.withColumn("rate", ratio(F.col("paid_value") * 100, whole, 2, MONEY))


def payment_exceptions(spark, source, *, as_of: dt.date = C.YEAR_END) -> DataFrame:
    """Web bank slips due and unpaid, and instalments settled for less than their amount."""
    t = tables(spark, source)
    e = t.ledger_entries.filter(F.col("sign") == 1)
    web = docs_of(t.doc_headers, [C.WEB_OP]).select("doc_id")
    unpaid = e.filter(
        (code("instrument") == "SLIP") & F.col("settled_at").isNull() & (F.col("due_date") < F.lit(as_of))
    ).join(web, "doc_id", "left_semi").withColumn("kind", F.lit("UNPAID_SLIP"))
    short = e.filter(F.col("settled_amount") < F.col("amount")).withColumn("kind", F.lit("SHORT"))
    rows = unpaid.unionByName(short)
    return rows.select(
        "entry_id", "kind", "doc_id", "partner_id", "due_date", "amount", "settled_amount",
        money(F.col("amount") - F.coalesce(F.col("settled_amount"), F.lit(0))).alias("missing"),
    )


def trace_payment(spark, source, *, ref: str = "") -> DataFrame:
    """The order behind a bank slip reference and all entries of that order.

    An entry matches when its reference contains ``ref`` (trimmed, leading zeros kept; an empty text
    matches every reference). Matching entries come with all other entries of the same
    document, its date and whether it was cancelled.
    """
    t = tables(spark, source)
    matching = F.coalesce(F.contains("bank_ref", F.lit(ref.strip())), F.lit(False))
    entries = t.ledger_entries.withColumn("_found", matching)
    orders = entries.filter("_found and doc_id is not null").select("doc_id", F.lit(True).alias("_order")).distinct()
    found = entries.join(orders, "doc_id", "left").filter("_found or _order")
    docs = t.doc_headers.select("doc_id", F.col("doc_date").alias("order_date"), F.col("cancelled_at").isNotNull().alias("_cancelled"))
    return found.join(docs, "doc_id", "left").select(
        "entry_id", "doc_id", "partner_id", "amount", "settled_at", "order_date", F.coalesce("_cancelled", F.lit(False)).alias("cancelled")
    )


def invoice_tax(spark, source, *, start=M0, end=M1) -> DataFrame:
    """Tax base and tax of approved invoices from their headers and from their non-kit lines."""
    t = tables(spark, source).between(start, end)
    inv = t.doc_headers.filter(
        (F.col("op") == C.INVOICE_OP) & (code("einvoice_state") == "A") & F.col("cancelled_at").isNull() & in_period("doc_date", start, end)
    ).select("doc_id", F.col("tax_base").alias("header_base"), F.col("tax").alias("header_tax"))
    lines = t.doc_lines.filter(not_kit_line()).join(inv.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id").agg(
        F.sum("tax_base").alias("_b"), F.sum("tax").alias("_t")
    )
    rows = inv.join(lines, "doc_id", "left")
    return rows.select(
        "doc_id", "header_base", "header_tax", zero_if_null("_b").alias("line_base"), zero_if_null("_t").alias("line_tax"),
        money(F.col("header_tax") - F.coalesce(F.col("_t"), F.lit(0))).alias("diff_tax"),
    )


def invoice_approval(spark, source, *, start=C.YEAR_START, end=C.YEAR_END) -> DataFrame:
    """Approved against rejected electronic invoice value per payment instrument."""
    inv = tables(spark, source).doc_headers.filter(
        (F.col("op") == C.INVOICE_OP) & F.col("cancelled_at").isNull() & in_period("doc_date", start, end)
    )
    st = code("einvoice_state")
    return inv.groupBy(code("instrument").alias("instrument")).agg(
        F.count(F.when(st == "A", F.lit(1))).alias("approved_n"),
        zero_if_null(F.sum(F.when(st == "A", F.col("total")))).alias("approved_value"),
        F.count(F.when(st == "R", F.lit(1))).alias("rejected_n"),
        zero_if_null(F.sum(F.when(st == "R", F.col("total")))).alias("rejected_value"),
        F.count(F.when(st.isNull() | ~st.isin("A", "R"), F.lit(1))).alias("none_n"),
    )


def tax_assessment(spark, source, *, start=M0, end=M1) -> DataFrame:
    """Tax debit on outgoing invoices and credit on purchase receipts per operation and partner state."""
    t = tables(spark, source).between(start, end)
    d = t.doc_headers.filter(
        F.col("cancelled_at").isNull() & (F.col("confirmed") == True) & in_period("doc_date", start, end)
        & F.col("op").isin(C.INVOICE_OP, *C.RECEIPT_OPS)
    )
    side = F.when(F.col("op") == C.INVOICE_OP, "DEBIT").otherwise("CREDIT")
    per = d.groupBy(side.alias("side"), "op", "partner_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("tax_base").alias("_b"), F.sum("tax").alias("_t")
    )
    states = t.partners.select("partner_id", code("state").alias("state"))
    rows = per.join(states, "partner_id", "left")
    return rows.groupBy("side", "op", "state").agg(
        F.sum("_n").cast("bigint").alias("n_docs"), money(F.sum("_b")).alias("tax_base"), money(F.sum("_t")).alias("tax")
    )


def service_billing(spark, source, *, start=C.YEAR_START, end=C.YEAR_END) -> DataFrame:
    """Spread each order's total evenly over its ledger instalments.

    Each instalment gets round(total / n, 2); the last one by due date (then
    entry id) takes the rounding remainder, so the shares add up to the total.
    """
    t = tables(spark, source)
    o = sales_orders(t.doc_headers, C.SALES_OPS, start, end, None).select("doc_id", "total")
    e = t.ledger_entries.filter(F.col("sign") == 1).select("entry_id", "doc_id", "due_date")
    rows = e.join(o, "doc_id")
    w = Window.partitionBy("doc_id")
    ordered = w.orderBy(F.desc("due_date"), F.desc("entry_id"))
    rows = rows.withColumn("n_instalments", F.count(F.lit(1)).over(w)).withColumn("_pos", F.row_number().over(ordered))
    even = round_money(exact_div("total", "n_instalments"))
    last = money(F.col("total") - even * (F.col("n_instalments") - 1))
    return rows.select(
        "doc_id", "entry_id", "due_date", "total", F.col("n_instalments").cast("bigint").alias("n_instalments"),
        F.when(F.col("_pos") == 1, last).otherwise(even).cast(MONEY).alias("billed"),
    )


def bank_balances(spark, source, *, start=M0, end=M1) -> DataFrame:
    """Balance of each account at the end of the period from all settled entries up
    to then, with the period's inflow and outflow, beside the total of all accounts."""
    t = tables(spark, source)
    e = t.ledger_entries.filter(F.col("settled_at").isNotNull() & (F.col("is_forecast") == False)).filter(
        F.col("settled_at") < ts_lit(end + dt.timedelta(days=1))
    )
    inside = on_days("settled_at", start, end)
    signed = F.col("sign") * F.col("settled_amount")
    per = e.groupBy(code("account").alias("account")).agg(
        zero_if_null(F.sum(F.when(inside & (F.col("sign") == 1), F.col("settled_amount")))).alias("inflow"),
        zero_if_null(F.sum(F.when(inside & (F.col("sign") == -1), F.col("settled_amount")))).alias("outflow"),
        money(F.sum(signed)).alias("balance"),
    )
    # One row per account: the total over them is a tiny window.
    return per.withColumn("all_accounts", money(F.sum("balance").over(Window.partitionBy())))


_SETTLED_DEC = """
  SELECT * FROM ledger_entries WHERE settled_at IS NOT NULL AND NOT is_forecast
    AND CAST(settled_at AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
"""

CASH_BOOK_SQL = f"""
SELECT upper(trim(account)) AS account, upper(trim(instrument)) AS instrument, centre_id, count(*)::BIGINT AS n_entries,
       CAST(sum(settled_amount) AS DECIMAL(18,2)) AS value, CAST(sum(settled_amount) AS DECIMAL(18,2)) AS signed
FROM ({_SETTLED_DEC}) e WHERE sign = 1 GROUP BY ALL
"""

NET_CASH_DAILY_SQL = f"""
WITH d AS (
  SELECT CAST(settled_at AS DATE) AS day,
         CAST(coalesce(sum(settled_amount) FILTER (WHERE sign = 1), 0) AS DECIMAL(18,2)) AS income,
         CAST(coalesce(sum(settled_amount) FILTER (WHERE sign = -1), 0) AS DECIMAL(18,2)) AS expense
  FROM ({_SETTLED_DEC}) e GROUP BY 1
)
SELECT day, income, expense, CAST(income - expense AS DECIMAL(18,2)) AS net,
       CAST(sum(income - expense) OVER () AS DECIMAL(18,2)) AS period_net
FROM d
"""

CASH_BY_COST_CENTRE_SQL = f"""
WITH e AS (SELECT centre_id, upper(trim(account)) AS account, sign, settled_amount FROM ({_SETTLED_DEC}) x)
SELECT centre_id, account,
       CAST(coalesce(sum(settled_amount) FILTER (WHERE sign = 1), 0) AS DECIMAL(18,2)) AS income,
       CAST(coalesce(sum(settled_amount) FILTER (WHERE sign = -1), 0) AS DECIMAL(18,2)) AS expense,
       CAST(coalesce(sum(settled_amount) FILTER (WHERE sign = 1), 0) - coalesce(sum(settled_amount) FILTER (WHERE sign = -1), 0) AS DECIMAL(18,2)) AS net
FROM e GROUP BY GROUPING SETS ((centre_id, account), (centre_id))
"""

ALLOCATED_LEDGER_SQL = """
WITH e AS (
  SELECT * FROM ledger_entries WHERE NOT is_forecast AND due_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), s AS (
  SELECT entry_id, u.s.centre_id AS centre_id, round(sign * amount * u.s.percent / 100, 2) AS share
  FROM e, LATERAL (SELECT unnest(e.splits) AS s) u
  WHERE e.splits IS NOT NULL AND len(e.splits) > 0
  UNION ALL
  SELECT entry_id, centre_id, sign * amount FROM e WHERE e.splits IS NULL OR len(e.splits) = 0
)
SELECT CAST(CAST(substr(CAST(centre_id AS VARCHAR), 1, 1) AS INTEGER) * 100 AS INTEGER) AS parent, centre_id,
       count(DISTINCT entry_id)::BIGINT AS n_entries, CAST(sum(share) AS DECIMAL(18,2)) AS amount
FROM s GROUP BY ALL
"""

_COST = """
  SELECT product_id, CAST(max(amount) AS DECIMAL(18,4)) AS cost FROM (
    SELECT product_id, amount, valid_from, max(valid_from) OVER (PARTITION BY product_id) AS latest
    FROM price_history WHERE upper(trim(kind)) = 'COST'
  ) WHERE valid_from = latest GROUP BY product_id
"""

INCOME_STATEMENT_SQL = f"""
WITH o AS (
  SELECT * FROM doc_headers WHERE op IN (500, 501, 502, 503) AND cancelled_at IS NULL
    AND doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), cost AS ({_COST})
SELECT 'REVENUE' AS section, CAST(op AS VARCHAR) AS label, CAST(sum(total - freight) AS DECIMAL(18,2)) AS amount FROM o GROUP BY op
UNION ALL
SELECT 'COGS', 'ALL', CAST(-round(coalesce(sum(l.qty * cost.cost), 0), 2) AS DECIMAL(18,2))
FROM doc_lines l JOIN o USING (doc_id) LEFT JOIN cost USING (product_id)
WHERE upper(trim(l.role)) IN ('R', 'D') AND coalesce(upper(trim(l.unit)) <> 'KT', true)
HAVING count(*) > 0
UNION ALL
SELECT 'CATEGORY', CAST(category_id AS VARCHAR), CAST(sum(sign * settled_amount) AS DECIMAL(18,2))
FROM ledger_entries WHERE settled_at IS NOT NULL AND NOT is_forecast
  AND CAST(settled_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY category_id
"""

PAYABLES_CALENDAR_SQL = """
SELECT CAST(date_trunc('week', due_date + INTERVAL 2 DAY) AS DATE) AS week, e.partner_id, trim(p.name) AS supplier,
       count(*)::BIGINT AS n_entries, CAST(sum(e.amount) AS DECIMAL(18,2)) AS amount
FROM ledger_entries e LEFT JOIN partners p USING (partner_id)
WHERE e.sign = -1 AND e.settled_at IS NULL AND NOT e.is_forecast AND e.due_date BETWEEN DATE '2025-12-01' AND DATE '2026-02-28'
GROUP BY ALL
"""

SLIP_CONVERSION_SQL = """
WITH o AS (
  SELECT strftime(doc_date, '%Y-%m') AS month, total,
         CASE WHEN cancelled_at IS NOT NULL THEN 'C' WHEN upper(trim(pay_state)) = 'E' THEN 'E'
              WHEN upper(trim(pay_state)) = 'P' THEN 'P' END AS k
  FROM doc_headers
  WHERE op IN (500, 501, 502, 503) AND upper(trim(instrument)) = 'SLIP' AND doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), g AS (
  SELECT month,
         count(*) FILTER (WHERE k = 'E')::BIGINT AS paid_n, CAST(coalesce(sum(total) FILTER (WHERE k = 'E'), 0) AS DECIMAL(18,2)) AS paid_value,
         count(*) FILTER (WHERE k = 'P')::BIGINT AS pending_n, CAST(coalesce(sum(total) FILTER (WHERE k = 'P'), 0) AS DECIMAL(18,2)) AS pending_value,
         count(*) FILTER (WHERE k = 'C')::BIGINT AS cancelled_n, CAST(coalesce(sum(total) FILTER (WHERE k = 'C'), 0) AS DECIMAL(18,2)) AS cancelled_value
  FROM o WHERE k IS NOT NULL GROUP BY ROLLUP (month)
)
SELECT *, CAST(CASE WHEN paid_value + pending_value + cancelled_value = 0 THEN 0
                    ELSE round(100 * paid_value / (paid_value + pending_value + cancelled_value), 2) END AS DECIMAL(18,2)) AS rate
FROM g
"""

PAYMENT_EXCEPTIONS_SQL = """
SELECT entry_id, 'UNPAID_SLIP' AS kind, doc_id, partner_id, due_date, amount, settled_amount,
       CAST(amount - coalesce(settled_amount, 0) AS DECIMAL(18,2)) AS missing
FROM ledger_entries e
WHERE sign = 1 AND upper(trim(instrument)) = 'SLIP' AND settled_at IS NULL AND due_date < DATE '2025-12-31'
  AND EXISTS (SELECT 1 FROM doc_headers h WHERE h.doc_id = e.doc_id AND h.op = 502 AND h.cancelled_at IS NULL)
UNION ALL
SELECT entry_id, 'SHORT', doc_id, partner_id, due_date, amount, settled_amount, CAST(amount - coalesce(settled_amount, 0) AS DECIMAL(18,2))
FROM ledger_entries WHERE sign = 1 AND settled_amount < amount
"""

TRACE_PAYMENT_SQL = """
SELECT e.entry_id, e.doc_id, e.partner_id, e.amount, e.settled_at, h.doc_date AS order_date, h.cancelled_at IS NOT NULL AS cancelled
FROM ledger_entries e LEFT JOIN doc_headers h USING (doc_id)
WHERE e.bank_ref IS NOT NULL OR e.doc_id IN (SELECT doc_id FROM ledger_entries WHERE bank_ref IS NOT NULL AND doc_id IS NOT NULL)
"""

INVOICE_TAX_SQL = """
SELECT h.doc_id, h.tax_base AS header_base, h.tax AS header_tax,
       CAST(coalesce(sum(l.tax_base), 0) AS DECIMAL(18,2)) AS line_base, CAST(coalesce(sum(l.tax), 0) AS DECIMAL(18,2)) AS line_tax,
       CAST(h.tax - coalesce(sum(l.tax), 0) AS DECIMAL(18,2)) AS diff_tax
FROM doc_headers h LEFT JOIN doc_lines l ON l.doc_id = h.doc_id AND coalesce(upper(trim(l.unit)) <> 'KT', true)
WHERE h.op = 550 AND upper(trim(h.einvoice_state)) = 'A' AND h.cancelled_at IS NULL
  AND h.doc_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
GROUP BY h.doc_id, h.tax_base, h.tax
"""

INVOICE_APPROVAL_SQL = """
SELECT upper(trim(instrument)) AS instrument,
       count(*) FILTER (WHERE upper(trim(einvoice_state)) = 'A')::BIGINT AS approved_n,
       CAST(coalesce(sum(total) FILTER (WHERE upper(trim(einvoice_state)) = 'A'), 0) AS DECIMAL(18,2)) AS approved_value,
       count(*) FILTER (WHERE upper(trim(einvoice_state)) = 'R')::BIGINT AS rejected_n,
       CAST(coalesce(sum(total) FILTER (WHERE upper(trim(einvoice_state)) = 'R'), 0) AS DECIMAL(18,2)) AS rejected_value,
       count(*) FILTER (WHERE einvoice_state IS NULL OR upper(trim(einvoice_state)) NOT IN ('A', 'R'))::BIGINT AS none_n
FROM doc_headers
WHERE op = 550 AND cancelled_at IS NULL AND doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY 1
"""

TAX_ASSESSMENT_SQL = """
SELECT CASE WHEN h.op = 550 THEN 'DEBIT' ELSE 'CREDIT' END AS side, h.op, upper(trim(p.state)) AS state,
       count(*)::BIGINT AS n_docs, CAST(sum(h.tax_base) AS DECIMAL(18,2)) AS tax_base, CAST(sum(h.tax) AS DECIMAL(18,2)) AS tax
FROM doc_headers h LEFT JOIN partners p USING (partner_id)
WHERE h.cancelled_at IS NULL AND h.confirmed AND h.doc_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
  AND h.op IN (550, 100, 101, 111)
GROUP BY ALL
"""

BANK_BALANCES_SQL = """
SELECT upper(trim(account)) AS account,
       CAST(coalesce(sum(settled_amount) FILTER (WHERE sign = 1 AND CAST(settled_at AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'), 0) AS DECIMAL(18,2)) AS inflow,
       CAST(coalesce(sum(settled_amount) FILTER (WHERE sign = -1 AND CAST(settled_at AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'), 0) AS DECIMAL(18,2)) AS outflow,
       CAST(sum(sign * settled_amount) AS DECIMAL(18,2)) AS balance,
       CAST(sum(sum(sign * settled_amount)) OVER () AS DECIMAL(18,2)) AS all_accounts
FROM ledger_entries WHERE settled_at IS NOT NULL AND NOT is_forecast AND settled_at < TIMESTAMP '2026-01-01 00:00:00'
GROUP BY 1
"""

SERVICE_BILLING_SQL = """
WITH o AS (
  SELECT doc_id, total FROM doc_headers
  WHERE op IN (500, 501, 502, 503) AND cancelled_at IS NULL AND doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), e AS (
  SELECT e.doc_id, e.entry_id, e.due_date, o.total, count(*) OVER (PARTITION BY e.doc_id) AS n,
         row_number() OVER (PARTITION BY e.doc_id ORDER BY e.due_date DESC, e.entry_id DESC) AS pos
  FROM ledger_entries e JOIN o USING (doc_id) WHERE e.sign = 1
)
SELECT doc_id, entry_id, due_date, total, n::BIGINT AS n_instalments,
       CAST(CASE WHEN pos = 1 THEN total - even * (n - 1) ELSE even END AS DECIMAL(18,2)) AS billed
FROM (
  -- total / n rounded half up in whole cents, kept exact
  SELECT *, CAST((2 * CAST(total * 100 AS BIGINT) + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS even FROM e
)
"""
