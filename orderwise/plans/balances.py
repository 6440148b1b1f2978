"""Whether orders and barter balance with the money and goods received for them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwise import config as C
from orderwise.functions.columns import code, money, round_money
from orderwise.sources.tables import tables


def order_cash_reconciliation(spark, source) -> DataFrame:
    """Every sales order's value beside its instalments and the cash received, with what does not agree.

    Instalments are the order's income entries that are no forecast; they are summed per order
    before the join. ``state_conflict`` marks live orders whose payment state and cash disagree.
    """
    t = tables(spark, source)
    entries = t.ledger_entries.where((F.col("sign") == 1) & (F.col("is_forecast") == False) & F.col("doc_id").isNotNull())
    per = entries.groupBy("doc_id").agg(
        F.count("*").alias("n_entries"), F.sum("amount").alias("billed"), F.sum(F.when(F.col("settled_at").isNotNull(), F.col("settled_amount"))).alias("received")
    )
    orders = t.doc_headers.where(F.col("op").isin(list(C.SALES_OPS))).select("doc_id", "total", "cancelled_at", "pay_state")
    rows = orders.join(per, "doc_id", "left").withColumns({
        "n_entries": F.coalesce("n_entries", F.lit(0)).cast("long"), "billed": money(F.coalesce("billed", F.lit(0))), "received": money(F.coalesce("received", F.lit(0))),
    })
    total, received, live = F.col("total"), F.col("received"), F.col("cancelled_at").isNull()
    status = (
        F.when(~live & (received > 0), "REFUND_DUE").when(~live, "CANCELLED")
        .when(F.col("n_entries") == 0, "UNBILLED").when(F.col("billed") != total, "MISBILLED")
        .when(received == total, "PAID").when(received > total, "OVERPAID").when(received > 0, "PART_PAID").otherwise("UNPAID")
    )
    marked_paid = F.coalesce(code("pay_state") == C.PAID, F.lit(False))
    return rows.select(
        "doc_id", "total", "n_entries", "billed", "received", status.alias("status"), (live & (marked_paid != (received >= total))).alias("state_conflict")
    )


def barter_balance(spark, source) -> DataFrame:
    """Goods bartered with each partner: value taken from it (credit) less value given to it (debit).

    Confirmed documents count with what was delivered. What is promised to the partner but not
    delivered, or stands on an unconfirmed document, is the open debit, which
    ``balance_after_open`` takes off as well. ``owed_by`` names the side that still has to give.
    Documents without a partner are summed under NULL.
    """
    docs = tables(spark, source).barter_documents.where(F.col("op").isin(C.BARTER_GIVEN_OP, C.BARTER_TAKEN_OP))
    exact = "decimal(38,8)"

    def worth(qty) -> Column:
        add = lambda total, item: (total + F.coalesce(qty(item) * item["unit_price"], F.lit(0))).cast(exact)
        return F.coalesce(F.aggregate("lines", F.lit(0).cast(exact), add), F.lit(0))

    done = worth(lambda item: item["delivered_qty"])
    left = worth(lambda item: F.greatest(item["qty"] - item["delivered_qty"], F.lit(0)))
    rows = docs.select("partner_id", "confirmed", (F.col("op") == C.BARTER_GIVEN_OP).alias("given"), done.alias("done"), left.alias("left"))
    given, confirmed = F.col("given"), F.col("confirmed")
    total = lambda when, value: round_money(F.coalesce(F.sum(F.when(when, value)), F.lit(0)))
    per = rows.groupBy("partner_id").agg(
        total(~given & confirmed, F.col("done")).alias("credit"),
        total(given & confirmed, F.col("done")).alias("debit"),
        total(given, F.col("left") + F.when(confirmed, 0).otherwise(F.col("done"))).alias("open_debit"),
    )
    balance = F.col("credit") - F.col("debit")
    owed_by = F.when(balance > 0, "US").when(balance < 0, "PARTNER").otherwise("NOBODY")
    return per.withColumns({"balance": money(balance), "balance_after_open": money(balance - F.col("open_debit")), "owed_by": owed_by})


ORDER_CASH_RECONCILIATION_SQL = """
WITH e AS (
  SELECT doc_id, count(*) AS n, coalesce(sum(amount), 0) AS billed, coalesce(sum(settled_amount) FILTER (WHERE settled_at IS NOT NULL), 0) AS received
  FROM ledger_entries WHERE sign = 1 AND NOT is_forecast GROUP BY 1
), o AS (
  SELECT h.doc_id, h.total, coalesce(e.n, 0) AS n, coalesce(e.billed, 0) AS billed, coalesce(e.received, 0) AS received,
         h.cancelled_at IS NULL AS live, coalesce(upper(trim(h.pay_state)) = 'E', false) AS paid
  FROM doc_headers h LEFT JOIN e USING (doc_id) WHERE h.op IN (500, 501, 502, 503)
)
SELECT doc_id, total, n AS n_entries, CAST(billed AS DECIMAL(18,2)) AS billed, CAST(received AS DECIMAL(18,2)) AS received,
       CASE WHEN NOT live THEN CASE WHEN received > 0 THEN 'REFUND_DUE' ELSE 'CANCELLED' END
            WHEN n = 0 THEN 'UNBILLED' WHEN billed <> total THEN 'MISBILLED' WHEN received = total THEN 'PAID'
            WHEN received > total THEN 'OVERPAID' WHEN received > 0 THEN 'PART_PAID' ELSE 'UNPAID' END AS status,
       live AND paid <> (received >= total) AS state_conflict
FROM o
"""


def barter_statement(spark, source, *, start: dt.date = C.YEAR_START, end: dt.date = C.YEAR_END) -> DataFrame:
    """Barter account of every partner from ``start`` to ``end``: opening balance, credit for goods given to it,
    debit for goods taken from it, and closing balance. Confirmed documents count at the day they are due."""
    docs = tables(spark, source).barter_documents.filter(
        (F.col("confirmed") == True) & F.col("partner_id").isNotNull() & F.col("op").isin(C.BARTER_GIVEN_OP, C.BARTER_TAKEN_OP) & (F.col("due_date") <= F.lit(end))
    )
    worth = F.aggregate(
        "lines", F.lit(0).cast("decimal(38,8)"),
        lambda total, item: (total + F.coalesce(item["qty"] * item["unit_price"], F.lit(0))).cast("decimal(38,8)"),
    )
    rows = docs.select("partner_id", round_money(F.coalesce(worth, F.lit(0))).alias("value"), (F.col("op") == C.BARTER_GIVEN_OP).alias("credit"), (F.col("due_date") < F.lit(start)).alias("past"))
    total = lambda when, value=F.col("value"): money(F.coalesce(F.sum(F.when(when, value)), F.lit(0)))
    signed = F.when(F.col("credit"), F.col("value")).otherwise(-F.col("value"))
    per = rows.groupBy("partner_id").agg(
        total(F.col("past"), signed).alias("opening"), total(~F.col("past") & F.col("credit")).alias("credit"), total(~F.col("past") & ~F.col("credit")).alias("debit")
    )
    return per.withColumn("closing", money(F.col("opening") + F.col("credit") - F.col("debit")))


BARTER_STATEMENT_SQL = """
WITH d AS (
  SELECT barter_id, partner_id, op, due_date, unnest(CASE WHEN len(lines) > 0 THEN lines ELSE [NULL] END) AS l
  FROM barter_documents WHERE confirmed AND partner_id IS NOT NULL AND op IN (507, 57) AND due_date <= DATE '2025-12-31'
), v AS (
  SELECT barter_id, partner_id, due_date < DATE '2025-01-01' AS past, op = 507 AS credit, round(coalesce(sum(l.qty * l.unit_price), 0), 2) AS value
  FROM d GROUP BY ALL
), p AS (
  SELECT partner_id, coalesce(sum(CASE WHEN credit THEN value ELSE -value END) FILTER (WHERE past), 0) AS o,
         coalesce(sum(value) FILTER (WHERE NOT past AND credit), 0) AS c, coalesce(sum(value) FILTER (WHERE NOT past AND NOT credit), 0) AS d
  FROM v GROUP BY partner_id
)
SELECT partner_id, CAST(o AS DECIMAL(18,2)) AS opening, CAST(c AS DECIMAL(18,2)) AS credit, CAST(d AS DECIMAL(18,2)) AS debit, CAST(o + c - d AS DECIMAL(18,2)) AS closing FROM p
"""
