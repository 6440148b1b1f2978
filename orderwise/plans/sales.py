"""Sales, customer and marketing reports.

Every report filters the header table first (the filter and the needed columns
reach the Parquet scan), aggregates facts before joining dimensions so hot keys
such as the generic consumer partner collapse map-side, and leaves the join
strategy to adaptive execution, which broadcasts a side only once its runtime
size is known to be small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwise import config as C
from orderwise.functions.columns import (
    clean, code, epoch_micros, ts_lit, in_period, money, not_kit_line, num, on_days, ratio, share,
    zero_if_null, glob_to_like,
)
from orderwise.functions.filters import sales_orders
from orderwise.operators.catalogue import AVAILABLE_STOCK_SQL, availability, display_name
from orderwise.operators.relational import drill_levels, top_k
from orderwise.sources.tables import MONEY, tables

Y0, Y1 = C.YEAR_START, C.YEAR_END


def _sum_money(c) -> "F.Column":
    return zero_if_null(F.sum(c), MONEY)


def sales_totals(spark, source, *, ops=C.SALES_OPS, start=Y0, end=Y1, states=C.DEFAULT_PAY_STATES) -> DataFrame:
    """Goods, freight, revenue, order count and average ticket; always one row."""
    o = sales_orders(tables(spark, source).doc_headers, ops, start, end, states)
    agg = o.agg(F.count(F.lit(1)).alias("n_orders"), _sum_money("total").alias("revenue"), _sum_money("freight").alias("freight"))
    return agg.select(
        "n_orders",
        money(F.col("revenue") - F.col("freight")).alias("goods"),
        "freight",
        "revenue",
        ratio("revenue", "n_orders", 2, MONEY).alias("avg_ticket"),
    )


def sales_by_seller(
    spark, source, *, ops=C.SALES_OPS, start=Y0, end=Y1, states=C.DEFAULT_PAY_STATES, supervisor_id=None
) -> DataFrame:
    """Revenue per seller (seller 22 left out); NULL seller is one row."""
    t = tables(spark, source).between(start, end)
    o = sales_orders(t.doc_headers, ops, start, end, states)
    o = o.filter(F.col("seller_id").isNull() | (F.col("seller_id") != C.EXCLUDED_SELLER))
    per = o.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("total").alias("revenue"), F.sum(F.col("total") - F.col("freight")).alias("goods")
    )
    sellers = t.sellers.select("seller_id", clean("name").alias("name"), "supervisor_id")
    out = per.join(sellers, "seller_id", "left")
    if supervisor_id is not None:
        out = out.filter(F.col("supervisor_id") == supervisor_id)
    return out.select("seller_id", "name", "n_orders", money("revenue").alias("revenue"), money("goods").alias("goods"))


def sales_by_product(
    spark, source, *, ops=C.SALES_OPS, start=Y0, end=Y1, states=C.DEFAULT_PAY_STATES, by: str = "product"
) -> DataFrame:
    """Quantity, line count, net value and orders per product (sold lines only),
    or per product group over sold and component lines with ``by='group'``."""
    t = tables(spark, source).between(start, end)
    orders = sales_orders(t.doc_headers, ops, start, end, states).select("doc_id")
    roles = [C.SOLD_ROLE] if by == "product" else [C.SOLD_ROLE, C.COMPONENT_ROLE]
    lines = t.doc_lines.filter(code("role").isin(roles)).join(orders, "doc_id", "left_semi")
    measures = [
        F.count(F.lit(1)).alias("n_lines"),
        num(F.sum("qty")).alias("qty"),
        money(F.sum(F.col("total") - F.col("discount"))).alias("net"),
        F.countDistinct("doc_id").alias("n_orders"),
    ]
    if by == "group":
        groups = t.products.select("product_id", "group_id")
        return lines.join(groups, "product_id", "left").groupBy("group_id").agg(*measures)
    per = lines.groupBy("product_id").agg(*measures)
    names = t.products.select("product_id", display_name().alias("name"))
    return per.join(names, "product_id", "left").select("product_id", "name", "n_lines", "qty", "net", "n_orders")


def best_sellers(
    spark, source, *, k: int = 300, supplier=None, ops=C.SALES_OPS, start=Y0, end=Y1, states=C.DEFAULT_PAY_STATES
) -> DataFrame:
    """Top ``k`` products by quantity, kit components counted, ties by product id."""
    t = tables(spark, source)
    sold = t.between(start, end)
    orders = sales_orders(sold.doc_headers, ops, start, end, states).select("doc_id")
    lines = sold.doc_lines.filter(code("role").isin(C.SOLD_ROLE, C.COMPONENT_ROLE) & not_kit_line()).join(
        orders, "doc_id", "left_semi"
    )
    if supplier is not None:
        receipts = t.doc_headers.filter(F.col("op").isin(list(C.RECEIPT_OPS)) & (F.col("partner_id") == supplier))
        bought = t.doc_lines.join(receipts.select("doc_id"), "doc_id", "left_semi").select("product_id").distinct()
        lines = lines.join(bought, "product_id", "left_semi")
    per = lines.groupBy("product_id").agg(num(F.sum("qty")).alias("qty"))
    return top_k(per, k, [F.desc("qty"), F.asc("product_id")]).select("rank", "product_id", "qty")


def sales_over_time(
    spark, source, *, grain: str = "day", ops=C.SALES_OPS, start=Y0, end=Y1, states=C.DEFAULT_PAY_STATES
) -> DataFrame:
    """Revenue and orders per day, or per hour of day of placement across all days."""
    o = sales_orders(tables(spark, source).doc_headers, ops, start, end, states)
    if grain == "hour":
        bucket = F.lpad(F.hour("created_at").cast("string"), 2, "0")
    else:
        bucket = F.date_format("doc_date", "yyyy-MM-dd")
    return o.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        money(F.sum("total")).alias("revenue"),
        money(F.sum(F.col("total") - F.col("freight"))).alias("goods"),
    )


# Card brand words removed from payment-terms labels.
CARD_BRANDS = ("VISA", "MASTER", "ELO", "AMEX")


def terms_label(c="terms") -> "F.Column":
    brands = "|".join(CARD_BRANDS)
    stripped = F.regexp_replace(code(c), rf"\b({brands})\b", "")
    return F.trim(F.regexp_replace(stripped, r"\s+", " "))


def payment_mix(
    spark, source, *, by: str = "terms", ops=C.SALES_OPS, start=Y0, end=Y1, states=C.DEFAULT_PAY_STATES
) -> DataFrame:
    """Revenue, orders and share by payment state, terms (card brands stripped) or instrument."""
    o = sales_orders(tables(spark, source).doc_headers, ops, start, end, states)
    label = {"terms": terms_label(), "state": code("pay_state"), "instrument": code("instrument")}[by]
    per = o.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("n_orders"), money(F.sum("total")).alias("revenue"))
    # The total spans the handful of label rows only, so this window is tiny.
    whole = F.sum("revenue").over(Window.partitionBy())
    return per.select("label", "n_orders", "revenue", share("revenue", whole).alias("share"))


def sales_by_referral(spark, source, *, ops=C.SALES_OPS, start=Y0, end=Y1, states=C.DEFAULT_PAY_STATES) -> DataFrame:
    """Revenue and orders by how the customer heard of the shop."""
    t = tables(spark, source).between(start, end)
    o = sales_orders(t.doc_headers, ops, start, end, states)
    per_partner = o.groupBy("partner_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("rev"))
    partners = t.partners.select("partner_id", code("referral").alias("referral"))
    rows = per_partner.join(partners, "partner_id", "left")
    return rows.groupBy("referral").agg(
        F.sum("n").cast("bigint").alias("n_orders"),
        F.count("partner_id").alias("n_customers"),
        money(F.sum("rev")).alias("revenue"),
    )


def new_vs_returning(spark, source, *, ops=C.SALES_OPS, start=Y0, end=Y1, states=C.DEFAULT_PAY_STATES) -> DataFrame:
    """Orders and revenue of new customers (registered on or after the order date),
    returning ones, and orders without a known partner."""
    t = tables(spark, source)
    o = sales_orders(t.doc_headers, ops, start, end, states)
    per = o.groupBy("partner_id", "doc_date").agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("rev"))
    rows = per.join(t.partners.select("partner_id", "registered"), "partner_id", "left")
    segment = (
        F.when(F.col("registered").isNull(), F.lit("UNKNOWN"))
        .when(F.col("registered") >= F.col("doc_date"), F.lit("NEW"))
        .otherwise(F.lit("RETURNING"))
    )
    return rows.groupBy(segment.alias("segment")).agg(
        F.sum("n").cast("bigint").alias("n_orders"), money(F.sum("rev")).alias("revenue")
    )


def compare_periods(
    spark,
    source,
    *,
    p1=(dt.date(2024, 11, 1), dt.date(2024, 11, 30)),
    p2=(dt.date(2025, 11, 1), dt.date(2025, 11, 30)),
    ops=C.SALES_OPS,
) -> DataFrame:
    """Two periods side by side from one scan; an order in both counts in both."""
    o = sales_orders(tables(spark, source).doc_headers, ops, None, None, None)
    o = o.filter(in_period("doc_date", *p1) | in_period("doc_date", *p2))
    aggs = []
    for tag, (s, e) in (("p1", p1), ("p2", p2)):
        inside = in_period("doc_date", s, e)
        aggs += [
            F.count(F.when(inside, F.lit(1))).alias(f"{tag}_n"),
            _sum_money(F.when(inside, F.col("total"))).alias(f"{tag}_rev"),
            _sum_money(F.when(inside, F.col("freight"))).alias(f"{tag}_fr"),
        ]
    one = o.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(tag).alias("period"), F.lit(s).alias("start"), F.lit(e).alias("end"),
                F.col(f"{tag}_n").alias("n_orders"), F.col(f"{tag}_rev").alias("revenue"),
                F.col(f"{tag}_fr").alias("freight"),
            )
            for tag, (s, e) in (("p1", p1), ("p2", p2))
        ]
    )
    out = one.select(F.inline(rows))
    return out.withColumn("avg_ticket", ratio("revenue", "n_orders", 2, MONEY))


def marketplace_sales(spark, source, *, channels: Iterable[str] | None = None, start=Y0, end=Y1) -> DataFrame:
    """Web orders of affiliate sellers per marketplace channel and day."""
    t = tables(spark, source).between(start, end)
    o = sales_orders(t.doc_headers, [C.WEB_OP], start, end, None)
    per = o.groupBy("seller_id", "doc_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total").alias("rev"), F.sum(F.col("total") - F.col("freight")).alias("goods")
    )
    sellers = t.sellers.filter(F.col("affiliate").isNotNull()).select("seller_id", code("affiliate").alias("channel"))
    if channels is not None:
        sellers = sellers.filter(F.col("channel").isin([c.strip().upper() for c in channels]))
    rows = per.join(sellers, "seller_id")
    return rows.groupBy("channel", "doc_date").agg(
        F.sum("n").cast("bigint").alias("n_orders"), money(F.sum("rev")).alias("revenue"), money(F.sum("goods")).alias("goods")
    )


def campaign_attribution(spark, source, *, start=Y0, end=Y1) -> DataFrame:
    """Orders, goods, freight and ticket by origin > medium > campaign with subtotals
    and a grand total (``rollup``); ``level`` counts the kept columns."""
    o = sales_orders(tables(spark, source).doc_headers, C.SALES_OPS, start, end, None)
    o = o.select(code("origin").alias("origin"), code("medium").alias("medium"), code("campaign").alias("campaign"), "total", "freight")
    agg = drill_levels(
        o, ["origin", "medium", "campaign"],
        F.count(F.lit(1)).alias("n_orders"),
        money(F.sum(F.col("total") - F.col("freight"))).alias("goods"),
        money(F.sum("freight")).alias("freight"),
    )
    return agg.select(
        "level", "origin", "medium", "campaign", "n_orders", "goods", "freight",
        ratio(F.col("goods") + F.col("freight"), "n_orders", 2, MONEY).alias("avg_ticket"),
    )


def _conversion(orders, calls) -> "F.Column":
    o, c = F.col(orders) if isinstance(orders, str) else orders, F.col(calls) if isinstance(calls, str) else calls
    exact = (o * 100).cast("decimal(20,0)") / c.cast("decimal(20,0)")
    return F.when((c == 0) | c.isNull(), F.lit(0)).otherwise(F.round(exact, 2)).cast(MONEY)


def call_conversion(spark, source, *, start=Y0, end=Y1) -> DataFrame:
    """Calls, orders and orders per hundred calls per medium and phone line of done slots."""
    s = tables(spark, source).media_slots
    s = s.filter(on_days("at", start, end) & (code("status") == F.lit("DONE")))
    per = s.groupBy("medium", "phone_number").agg(
        F.count(F.lit(1)).alias("n_slots"),
        F.sum("calls").cast("bigint").alias("calls"),
        F.sum("orders").cast("bigint").alias("orders"),
    )
    return per.withColumn("conversion", _conversion("orders", "calls"))


NON_PAYMENT = "NON-PAYMENT"


def cancellations_by_seller(spark, source, *, start=Y0, end=Y1, ops=C.SALES_OPS) -> DataFrame:
    """Non-payment cancellations per seller with value and rate over all its orders."""
    o = sales_orders(tables(spark, source).doc_headers, ops, start, end, None, live=None)
    cancelled = F.col("cancelled_at").isNotNull() & (code("cancel_reason") == F.lit(NON_PAYMENT))
    per = o.groupBy("seller_id").agg(
        F.count(F.when(cancelled, F.lit(1))).alias("n_cancelled"),
        _sum_money(F.when(cancelled, F.col("total"))).alias("cancelled_value"),
        F.count(F.lit(1)).alias("n_orders"),
    )
    return per.withColumn("cancel_rate", share("n_cancelled", "n_orders"))


def cancelled_products(spark, source, *, ops=C.SALES_OPS, start=C.YEAR_START, end=C.YEAR_END) -> DataFrame:
    """Orders cancelled for non-payment by product (kind PRODUCT) and by order day (kind DAY)."""
    t = tables(spark, source).between(start, end)
    orders = sales_orders(t.doc_headers, ops, start, end, None, live=False).filter(code("cancel_reason") == "NON-PAYMENT").select("doc_id", "doc_date")
    lines = t.doc_lines.filter(code("role") == C.SOLD_ROLE).select("doc_id", "product_id", "qty", (F.col("total") - F.col("discount")).alias("value"))
    rows = orders.join(lines, "doc_id", "left")
    sums = [F.countDistinct("doc_id").alias("n_orders"), num(F.coalesce(F.sum("qty"), F.lit(0))).alias("qty"), money(F.coalesce(F.sum("value"), F.lit(0))).alias("value")]
    by_product = rows.filter(F.col("qty").isNotNull()).groupBy("product_id").agg(*sums)
    by_day = rows.groupBy("doc_date").agg(*sums)
    columns = ["n_orders", "qty", "value"]
    return by_product.select(F.lit("PRODUCT").alias("kind"), "product_id", F.lit(None).cast("date").alias("doc_date"), *columns).unionByName(
        by_day.select(F.lit("DAY").alias("kind"), F.lit(None).cast("bigint").alias("product_id"), "doc_date", *columns)
    )


def channel_products(spark, source, *, start=C.YEAR_START, end=C.YEAR_END) -> DataFrame:
    """Products sold through each marketplace channel and through each web campaign."""
    t = tables(spark, source).between(start, end)
    web = sales_orders(t.doc_headers, [C.WEB_OP], start, end, None)
    sellers = t.sellers.select("seller_id", code("affiliate").alias("affiliate"))
    web = web.join(sellers, "seller_id", "left")
    kind = lambda name, source_, medium, campaign: F.struct(
        F.lit(name).alias("kind"), source_.alias("source"), medium.cast("string").alias("medium"), campaign.cast("string").alias("campaign")
    )
    channels = F.array(
        kind("MARKETPLACE", F.col("affiliate"), F.lit(None), F.lit(None)), kind("CAMPAIGN", code("origin"), code("medium"), code("campaign"))
    )
    orders = web.select("doc_id", F.explode(F.filter(channels, lambda c: c["source"].isNotNull())).alias("c")).select("doc_id", "c.*")
    lines = t.doc_lines.filter(code("role") == C.SOLD_ROLE).select("doc_id", "product_id", "qty", (F.col("total") - F.col("discount")).alias("net"))
    return orders.join(lines, "doc_id").groupBy("kind", "source", "medium", "campaign", "product_id").agg(
        F.countDistinct("doc_id").alias("n_orders"), num(F.sum("qty")).alias("qty"), money(F.sum("net")).alias("net")
    )


def cancellation_summary(spark, source, *, start=Y0, end=Y1, ops=C.SALES_OPS) -> DataFrame:
    """Count, value, distinct days and sellers of cancellations in a period, any reason."""
    h = tables(spark, source).doc_headers
    c = h.filter(F.col("op").isin(list(ops)) & F.col("cancelled_at").isNotNull() & on_days("cancelled_at", start, end))
    one = c.agg(
        F.count(F.lit(1)).alias("n_cancelled"),
        _sum_money("total").alias("value"),
        F.countDistinct(F.to_date("cancelled_at")).alias("n_days"),
        F.countDistinct("seller_id").alias("n_sellers"),
    )
    def per(a: str, b: str) -> "F.Column":
        return F.when(F.col(b) == 0, F.lit(0)).otherwise(F.expr(f"{a} div {b}")).cast("bigint")

    return one.select(
        "n_cancelled", "value", "n_days", "n_sellers",
        per("n_cancelled", "n_days").alias("per_day"), per("n_cancelled", "n_sellers").alias("per_seller"),
    )


def gross_vs_cancelled(spark, source, *, start=Y0, end=Y1) -> DataFrame:
    """Live and cancelled value per seller side by side."""
    o = sales_orders(tables(spark, source).doc_headers, C.SALES_OPS, start, end, None, live=None)
    live = F.col("cancelled_at").isNull()
    per = o.groupBy("seller_id").agg(
        F.count(F.when(live, F.lit(1))).alias("live_orders"),
        _sum_money(F.when(live, F.col("total"))).alias("live_value"),
        F.count(F.when(~live, F.lit(1))).alias("cancelled_orders"),
        _sum_money(F.when(~live, F.col("total"))).alias("cancelled_value"),
    )
    return per.withColumn("gross_value", money(F.col("live_value") + F.col("cancelled_value")))


def seller_orders(spark, source, *, seller_id=C.WEB_SELLER, start=Y0, end=Y1, state: str = "live") -> DataFrame:
    """One seller's live or cancelled orders with terms and header and line discounts."""
    t = tables(spark, source).between(start, end)
    o = sales_orders(t.doc_headers, C.SALES_OPS, start, end, None, live=(state == "live"))
    o = o.filter(F.col("seller_id") == seller_id)
    line_disc = t.doc_lines.join(o.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id").agg(F.sum("discount").alias("_ld"))
    return o.join(line_disc, "doc_id", "left").select(
        "doc_id", "doc_date", "partner_id", clean("terms").alias("terms"), "total",
        F.col("discount").alias("header_discount"), zero_if_null("_ld").alias("line_discount"),
        code("pay_state").alias("pay_state"),
    )


def open_orders_with_product(spark, source, *, product_id=C.MAGAZINE_PRODUCT, seller_id=None) -> DataFrame:
    """Open live orders holding a product, directly or as a kit component."""
    t = tables(spark, source)
    o = t.doc_headers.filter(
        F.col("op").isin(list(C.ORDER_OPS)) & (F.col("is_open") == True) & F.col("cancelled_at").isNull()
    )
    if seller_id is not None:
        o = o.filter(F.col("seller_id") == seller_id)
    lines = t.doc_lines.filter((F.col("product_id") == product_id) & code("role").isin(C.SOLD_ROLE, C.COMPONENT_ROLE))
    qty = lines.groupBy("doc_id").agg(num(F.sum("qty")).alias("qty"))
    return o.select("doc_id", "doc_date", "seller_id", "partner_id").join(qty, "doc_id")


def buyer_audience(
    spark, source, *, product_id=C.MAGAZINE_PRODUCT, start=Y0, end=Y1, opt_in_only: bool = False
) -> DataFrame:
    """Distinct buyers of a product with contacts and address (the generic consumer
    left out); a buyer missing from the partner table keeps its id with empty contacts."""
    t = tables(spark, source).between(start, end)
    o = sales_orders(t.doc_headers, C.SALES_OPS, start, end, None)
    o = o.filter(F.col("partner_id").isNotNull() & (F.col("partner_id") != C.GENERIC_PARTNER))
    lines = t.doc_lines.filter((F.col("product_id") == product_id) & code("role").isin(C.SOLD_ROLE, C.COMPONENT_ROLE))
    buying = o.select("doc_id", "partner_id").join(lines.select("doc_id"), "doc_id", "left_semi")
    per = buying.groupBy("partner_id").agg(F.count(F.lit(1)).alias("n_orders"))
    p = t.partners.select(
        "partner_id", clean("name").alias("name"), F.lower(clean("email")).alias("email"), "phone", "city", "state", "opt_in"
    )
    rows = per.join(p, "partner_id", "left")
    if opt_in_only:
        rows = rows.filter(F.col("opt_in") == True)
    return rows.select("partner_id", "name", "email", "phone", "city", "state", "n_orders")


def _digits(c) -> "F.Column":
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"[^0-9]", "")


def find_customers(spark, source, *, name=None, partner_id=None, tax_id=None, phone=None, doc_id=None) -> DataFrame:
    """Partners found by the first supplied key among name, id, tax id, phone and order number."""
    t = tables(spark, source)
    p = t.partners
    filled = lambda v: v is not None and str(v).strip() != ""
    if filled(name):
        p = p.filter(clean("name").ilike(glob_to_like(str(name).strip())))
    elif filled(partner_id):
        p = p.filter(F.col("partner_id") == int(partner_id))
    elif filled(tax_id):
        digits = "".join(ch for ch in str(tax_id) if ch.isdigit())
        p = p.filter((_digits("tax_id") == F.lit(digits)) & (F.lit(digits) != ""))
    elif filled(phone):
        digits = "".join(ch for ch in str(phone) if ch.isdigit())
        p = p.filter(_digits("phone").endswith(F.lit(digits)) & (F.lit(digits) != ""))
    elif filled(doc_id):
        owner = t.doc_headers.filter(F.col("doc_id") == int(doc_id)).select("partner_id")
        p = p.join(owner, "partner_id", "left_semi")
    else:
        p = p.filter(F.lit(False))
    orders = t.doc_headers.filter(F.col("op").isin(list(C.SALES_OPS))).join(p.select("partner_id"), "partner_id", "left_semi")
    n = orders.groupBy("partner_id").agg(F.count(F.lit(1)).alias("_n"))
    return p.join(n, "partner_id", "left").select(
        "partner_id", "name", "tax_id", "phone", "email", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_orders")
    )


def order_status(spark, source) -> DataFrame:
    """Stage of each sales order from its document chain, its last logged event,
    payment label and the shipping label of its latest invoice."""
    t = tables(spark, source)
    h = t.doc_headers
    orders = h.filter(F.col("op").isin(list(C.ORDER_OPS)))
    chain = h.filter(F.col("op").isin(C.RETURN_OP, C.INVOICE_OP, C.PICK_LIST_OP)).groupBy(F.col("root_id").alias("doc_id")).agg(
        F.max(F.when(F.col("op") == C.RETURN_OP, True)).alias("_ret"),
        F.max(F.when(F.col("op") == C.INVOICE_OP, True)).alias("_inv"),
        F.max(F.when(F.col("op") == C.PICK_LIST_OP, True)).alias("_pick"),
        F.max(F.when(F.col("op") == C.INVOICE_OP, F.struct("doc_id", "label"))).alias("_last_inv"),
    )
    micros = epoch_micros("at")
    events = t.order_log.groupBy(F.col("root_id").alias("doc_id")).agg(
        F.min(F.struct((-micros).alias("k"), code("code").alias("c"))).alias("_ev")
    )
    rows = orders.select("doc_id", "cancelled_at", "pay_state").join(chain, "doc_id", "left").join(events, "doc_id", "left")
    stage = (
        F.when(F.col("cancelled_at").isNotNull(), "CANCELLED")
        .when(F.col("_ret") == True, "RETURNED")
        .when(F.col("_inv") == True, "INVOICED")
        .when(F.col("_pick") == True, "PICKING")
        .otherwise("OPEN")
    )
    payment = F.when(code("pay_state") == "E", "PAID").when(code("pay_state") == "P", "PENDING").otherwise("UNKNOWN")
    return rows.select(
        "doc_id", stage.alias("stage"), F.col("_ev.c").alias("last_event"), payment.alias("payment"),
        F.col("_last_inv.label").alias("label"),
    )


def media_schedule(spark, source, *, start=C.MONTH_START, end=C.MONTH_END, brand=None) -> DataFrame:
    """Media slots of a period with product, brand and flags for missing product,
    no stock and inactive product."""
    t = tables(spark, source)
    s = t.media_slots.filter(on_days("at", start, end))
    prods = t.products.select("product_id", clean("brand").alias("brand"), "active", F.lit(True).alias("_known"))
    avail = availability(t).select("product_id", "available")
    rows = s.join(prods, "product_id", "left").join(avail, "product_id", "left")
    if brand is not None:
        rows = rows.filter(F.upper(F.col("brand")) == F.lit(brand.strip().upper()))
    no_product = F.col("_known").isNull()
    return rows.select(
        "slot_id", "at", "medium", code("status").alias("status"), "product_id", "brand",
        no_product.alias("no_product"),
        (~no_product & F.coalesce(F.col("available") <= 0, F.lit(False))).alias("no_stock"),
        (~no_product & (F.col("active") == False)).alias("inactive"),
    )


def media_exposure(
    spark, source, *, as_of: dt.datetime = dt.datetime(2025, 12, 31), horizons: Iterable[int] = (7, 15, 30)
) -> DataFrame:
    """Past and planned slots per product, directly or through a kit holding it,
    for each horizon; a slot counts once per product."""
    t = tables(spark, source)
    horizons = list(horizons)
    longest = max(horizons)
    lo, hi = as_of - dt.timedelta(days=longest), as_of + dt.timedelta(days=longest)
    s = t.media_slots.filter(
        (code("status") != "CANCELLED") & F.col("product_id").isNotNull()
        & (F.col("at") >= ts_lit(lo)) & (F.col("at") < ts_lit(hi))
    ).select("slot_id", "product_id", "at")
    via_kit = s.join(t.kit_components.select(F.col("kit_id").alias("product_id"), "component_id"), "product_id").select(
        "slot_id", F.col("component_id").alias("product_id"), "at"
    )
    exposed = s.unionByName(via_kit).distinct()
    a = ts_lit(as_of)
    aggs = []
    for h in horizons:
        d = F.expr(f"INTERVAL {int(h)} DAYS")
        aggs.append(F.count(F.when((F.col("at") >= a - d) & (F.col("at") < a), 1)).alias(f"past_{h}"))
    for h in horizons:
        d = F.expr(f"INTERVAL {int(h)} DAYS")
        aggs.append(F.count(F.when((F.col("at") >= a) & (F.col("at") < a + d), 1)).alias(f"ahead_{h}"))
    per = exposed.groupBy("product_id").agg(*aggs)
    any_count = None
    for c in per.columns[1:]:
        any_count = (F.col(c) > 0) if any_count is None else (any_count | (F.col(c) > 0))
    return per.filter(any_count)


def approx_monthly_buyers(spark, source, *, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers and sold products per month (HyperLogLog++ with
    relative standard deviation ``rsd``; the sketches merge map-side)."""
    t = tables(spark, source)
    o = sales_orders(t.doc_headers, C.SALES_OPS, None, None, None).select(
        "doc_id", "partner_id", F.date_format("doc_date", "yyyy-MM").alias("month")
    )
    buyers = o.groupBy("month").agg(F.approx_count_distinct("partner_id", rsd).cast("double").alias("buyers"))
    lines = t.doc_lines.filter(code("role") == C.SOLD_ROLE).select("doc_id", "product_id").join(o.select("doc_id", "month"), "doc_id")
    prods = lines.groupBy("month").agg(F.approx_count_distinct("product_id", rsd).cast("double").alias("products"))
    return buyers.join(prods, "month", "left").select("month", "buyers", F.coalesce("products", F.lit(0.0)).alias("products"))


# Order-log codes shown on the order timeline, with their column names.
TIMELINE_EVENTS = (
    ("P", "placed_at"), ("E", "picked_at"), ("I", "printed_at"), ("V", "invoiced_at"),
    ("T", "posted_at"), ("D", "returned_at"), ("C", "cancel_logged_at"),
)


def order_timeline(spark, source) -> DataFrame:
    """Timeline of every sales order: the first time each flow event was logged,
    the shipping label of its latest invoice, and whole hours from placement to
    posting. The log is reduced per order with conditional minimums (one pass,
    map-side combined) before it meets the headers."""
    t = tables(spark, source)
    log = t.order_log.select("root_id", code("code").alias("code"), "at")
    firsts = log.groupBy(F.col("root_id").alias("doc_id")).agg(
        *[F.min(F.when(F.col("code") == c, F.col("at"))).alias(name) for c, name in TIMELINE_EVENTS]
    )
    invoices = t.doc_headers.filter(F.col("op") == C.INVOICE_OP).groupBy(F.col("root_id").alias("doc_id")).agg(
        F.max(F.struct("doc_id", "label")).alias("_inv")
    )
    orders = t.doc_headers.filter(F.col("op").isin(list(C.ORDER_OPS))).select("doc_id", "op", "doc_date")
    rows = orders.join(firsts, "doc_id", "left").join(invoices, "doc_id", "left")
    hours = F.when(F.col("posted_at") >= F.col("placed_at"), F.timestamp_diff("HOUR", F.col("placed_at"), F.col("posted_at")))
    return rows.select(
        "doc_id", "op", "doc_date", *[name for _, name in TIMELINE_EVENTS],
        F.col("_inv.label").alias("label"), hours.cast("bigint").alias("hours_to_post"),
    )


# Reference SQL (DuckDB) for the default parameters of each report above.

def _cents_div(num: str, den: str) -> str:
    """DuckDB text for round(num / den, 2) half up in exact integer cents (DuckDB
    divides decimals in floating point, which misrounds exact halves)."""
    c = f"CAST(({num}) * 100 AS HUGEINT)"
    return f"CAST(sign({c}) * ((2 * abs({c}) + ({den})) // (2 * ({den}))) AS DECIMAL(38,0)) * 0.01"


_SALES = (
    "op IN (500, 501, 502, 503) AND cancelled_at IS NULL AND doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' "
    "AND (upper(trim(pay_state)) IN ('E', 'P') OR pay_state IS NULL)"
)

SALES_TOTALS_SQL = f"""
SELECT count(*)::BIGINT AS n_orders,
       CAST(coalesce(sum(total), 0) - coalesce(sum(freight), 0) AS DECIMAL(18,2)) AS goods,
       CAST(coalesce(sum(freight), 0) AS DECIMAL(18,2)) AS freight,
       CAST(coalesce(sum(total), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE {_cents_div("sum(total)", "count(*)")} END AS DECIMAL(18,2)) AS avg_ticket
FROM doc_headers WHERE {_SALES}
"""

SALES_BY_SELLER_SQL = f"""
SELECT h.seller_id, trim(s.name) AS name, count(*)::BIGINT AS n_orders,
       CAST(sum(h.total) AS DECIMAL(18,2)) AS revenue, CAST(sum(h.total - h.freight) AS DECIMAL(18,2)) AS goods
FROM doc_headers h LEFT JOIN sellers s ON s.seller_id = h.seller_id
WHERE {_SALES} AND (h.seller_id IS NULL OR h.seller_id <> 22)
GROUP BY h.seller_id, trim(s.name)
"""

SALES_BY_PRODUCT_SQL = f"""
SELECT l.product_id,
       CASE WHEN p.product_id IS NULL THEN NULL
            WHEN p.complement IS NOT NULL AND trim(p.complement) <> '' THEN trim(p.name) || ' ' || trim(p.complement)
            ELSE trim(p.name) END AS name,
       count(*)::BIGINT AS n_lines, CAST(sum(l.qty) AS DECIMAL(18,4)) AS qty,
       CAST(sum(l.total - l.discount) AS DECIMAL(18,2)) AS net, count(DISTINCT l.doc_id)::BIGINT AS n_orders
FROM doc_lines l JOIN (SELECT doc_id FROM doc_headers WHERE {_SALES}) o USING (doc_id)
LEFT JOIN products p ON p.product_id = l.product_id
WHERE upper(trim(l.role)) = 'R'
GROUP BY ALL
"""

BEST_SELLERS_SQL = f"""
WITH per AS (
  SELECT l.product_id, CAST(sum(l.qty) AS DECIMAL(18,4)) AS qty
  FROM doc_lines l JOIN (SELECT doc_id FROM doc_headers WHERE {_SALES}) o USING (doc_id)
  WHERE upper(trim(l.role)) IN ('R', 'D') AND coalesce(upper(trim(l.unit)) <> 'KT', true)
  GROUP BY l.product_id
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY qty DESC, product_id) AS INTEGER) AS rank, product_id, qty FROM per
) WHERE rank <= 300
"""

SALES_OVER_TIME_SQL = f"""
SELECT strftime(doc_date, '%Y-%m-%d') AS bucket, count(*)::BIGINT AS n_orders,
       CAST(sum(total) AS DECIMAL(18,2)) AS revenue, CAST(sum(total - freight) AS DECIMAL(18,2)) AS goods
FROM doc_headers WHERE {_SALES} GROUP BY 1
"""

PAYMENT_MIX_SQL = f"""
WITH per AS (
  SELECT trim(regexp_replace(regexp_replace(upper(trim(terms)), '\\b(VISA|MASTER|ELO|AMEX)\\b', '', 'g'), '\\s+', ' ', 'g')) AS label,
         count(*)::BIGINT AS n_orders, CAST(sum(total) AS DECIMAL(18,2)) AS revenue
  FROM doc_headers WHERE {_SALES} GROUP BY 1
)
SELECT label, n_orders, revenue,
       CASE WHEN sum(revenue) OVER () = 0 THEN 0.0 ELSE revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE END AS share
FROM per
"""

SALES_BY_REFERRAL_SQL = f"""
SELECT upper(trim(p.referral)) AS referral, count(*)::BIGINT AS n_orders,
       count(DISTINCT h.partner_id)::BIGINT AS n_customers, CAST(sum(h.total) AS DECIMAL(18,2)) AS revenue
FROM doc_headers h LEFT JOIN partners p ON p.partner_id = h.partner_id
WHERE {_SALES} GROUP BY 1
"""

NEW_VS_RETURNING_SQL = f"""
SELECT CASE WHEN p.partner_id IS NULL THEN 'UNKNOWN' WHEN p.registered >= h.doc_date THEN 'NEW' ELSE 'RETURNING' END AS segment,
       count(*)::BIGINT AS n_orders, CAST(sum(h.total) AS DECIMAL(18,2)) AS revenue
FROM doc_headers h LEFT JOIN partners p ON p.partner_id = h.partner_id
WHERE {_SALES} GROUP BY 1
"""

COMPARE_PERIODS_SQL = f"""
WITH periods(period, "start", "end") AS (
  VALUES ('p1', DATE '2024-11-01', DATE '2024-11-30'), ('p2', DATE '2025-11-01', DATE '2025-11-30')
)
SELECT p.period, p."start", p."end", count(h.doc_id)::BIGINT AS n_orders,
       CAST(coalesce(sum(h.total), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(h.freight), 0) AS DECIMAL(18,2)) AS freight,
       CAST(CASE WHEN count(h.doc_id) = 0 THEN 0 ELSE {_cents_div("sum(h.total)", "count(h.doc_id)")} END AS DECIMAL(18,2)) AS avg_ticket
FROM periods p LEFT JOIN doc_headers h
  ON h.doc_date BETWEEN p."start" AND p."end" AND h.op IN (500, 501, 502, 503) AND h.cancelled_at IS NULL
GROUP BY ALL
"""

MARKETPLACE_SALES_SQL = """
SELECT upper(trim(s.affiliate)) AS channel, h.doc_date, count(*)::BIGINT AS n_orders,
       CAST(sum(h.total) AS DECIMAL(18,2)) AS revenue, CAST(sum(h.total - h.freight) AS DECIMAL(18,2)) AS goods
FROM doc_headers h JOIN sellers s ON s.seller_id = h.seller_id
WHERE h.op = 502 AND h.cancelled_at IS NULL AND h.doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  AND s.affiliate IS NOT NULL
GROUP BY ALL
"""

CAMPAIGN_ATTRIBUTION_SQL = f"""
WITH o AS (
  SELECT upper(trim(origin)) AS origin, upper(trim(medium)) AS medium, upper(trim(campaign)) AS campaign, total, freight
  FROM doc_headers
  WHERE op IN (500, 501, 502, 503) AND cancelled_at IS NULL AND doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT CAST(3 - (grouping(origin) + grouping(medium) + grouping(campaign)) AS INTEGER) AS level,
       origin, medium, campaign, count(*)::BIGINT AS n_orders,
       CAST(sum(total - freight) AS DECIMAL(18,2)) AS goods, CAST(sum(freight) AS DECIMAL(18,2)) AS freight,
       CAST({_cents_div("sum(total)", "count(*)")} AS DECIMAL(18,2)) AS avg_ticket
FROM o GROUP BY ROLLUP (origin, medium, campaign)
"""

CALL_CONVERSION_SQL = """
SELECT medium, phone_number, count(*)::BIGINT AS n_slots, sum(calls)::BIGINT AS calls, sum(orders)::BIGINT AS orders,
       CAST(CASE WHEN sum(calls) = 0 THEN 0 ELSE round(100.0 * sum(orders) / sum(calls), 2) END AS DECIMAL(18,2)) AS conversion
FROM media_slots
WHERE "at" >= TIMESTAMP '2025-01-01 00:00:00' AND "at" < TIMESTAMP '2026-01-01 00:00:00' AND upper(trim(status)) = 'DONE'
GROUP BY ALL
"""

CANCELLATIONS_BY_SELLER_SQL = """
SELECT seller_id,
       count(*) FILTER (WHERE cancelled_at IS NOT NULL AND upper(trim(cancel_reason)) = 'NON-PAYMENT')::BIGINT AS n_cancelled,
       CAST(coalesce(sum(total) FILTER (WHERE cancelled_at IS NOT NULL AND upper(trim(cancel_reason)) = 'NON-PAYMENT'), 0) AS DECIMAL(18,2)) AS cancelled_value,
       count(*)::BIGINT AS n_orders,
       (count(*) FILTER (WHERE cancelled_at IS NOT NULL AND upper(trim(cancel_reason)) = 'NON-PAYMENT'))::DOUBLE / count(*) AS cancel_rate
FROM doc_headers
WHERE op IN (500, 501, 502, 503) AND doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY seller_id
"""

CANCELLATION_SUMMARY_SQL = """
WITH c AS (
  SELECT * FROM doc_headers
  WHERE op IN (500, 501, 502, 503) AND cancelled_at IS NOT NULL
    AND CAST(cancelled_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT count(*)::BIGINT AS n_cancelled, CAST(coalesce(sum(total), 0) AS DECIMAL(18,2)) AS value,
       count(DISTINCT CAST(cancelled_at AS DATE))::BIGINT AS n_days, count(DISTINCT seller_id)::BIGINT AS n_sellers,
       CAST(CASE WHEN count(DISTINCT CAST(cancelled_at AS DATE)) = 0 THEN 0 ELSE count(*) // count(DISTINCT CAST(cancelled_at AS DATE)) END AS BIGINT) AS per_day,
       CAST(CASE WHEN count(DISTINCT seller_id) = 0 THEN 0 ELSE count(*) // count(DISTINCT seller_id) END AS BIGINT) AS per_seller
FROM c
"""

GROSS_VS_CANCELLED_SQL = """
SELECT seller_id,
       count(*) FILTER (WHERE cancelled_at IS NULL)::BIGINT AS live_orders,
       CAST(coalesce(sum(total) FILTER (WHERE cancelled_at IS NULL), 0) AS DECIMAL(18,2)) AS live_value,
       count(*) FILTER (WHERE cancelled_at IS NOT NULL)::BIGINT AS cancelled_orders,
       CAST(coalesce(sum(total) FILTER (WHERE cancelled_at IS NOT NULL), 0) AS DECIMAL(18,2)) AS cancelled_value,
       CAST(sum(total) AS DECIMAL(18,2)) AS gross_value
FROM doc_headers
WHERE op IN (500, 501, 502, 503) AND doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY seller_id
"""

SELLER_ORDERS_SQL = """
SELECT h.doc_id, h.doc_date, h.partner_id, trim(h.terms) AS terms, h.total, h.discount AS header_discount,
       CAST(coalesce((SELECT sum(l.discount) FROM doc_lines l WHERE l.doc_id = h.doc_id), 0) AS DECIMAL(18,2)) AS line_discount,
       upper(trim(h.pay_state)) AS pay_state
FROM doc_headers h
WHERE h.op IN (500, 501, 502, 503) AND h.cancelled_at IS NULL AND h.seller_id = 3
  AND h.doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""

OPEN_ORDERS_WITH_PRODUCT_SQL = """
SELECT h.doc_id, h.doc_date, h.seller_id, h.partner_id, CAST(sum(l.qty) AS DECIMAL(18,4)) AS qty
FROM doc_headers h JOIN doc_lines l ON l.doc_id = h.doc_id
WHERE h.op IN (500, 501, 502, 503, 515) AND h.is_open AND h.cancelled_at IS NULL
  AND l.product_id = 1001 AND upper(trim(l.role)) IN ('R', 'D')
GROUP BY ALL
"""

BUYER_AUDIENCE_SQL = """
WITH o AS (
  SELECT h.doc_id, h.partner_id FROM doc_headers h
  WHERE h.op IN (500, 501, 502, 503) AND h.cancelled_at IS NULL
    AND h.doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND h.partner_id <> 1
    AND EXISTS (SELECT 1 FROM doc_lines l WHERE l.doc_id = h.doc_id AND l.product_id = 1001 AND upper(trim(l.role)) IN ('R', 'D'))
)
SELECT o.partner_id, trim(p.name) AS name, lower(trim(p.email)) AS email, p.phone, p.city, p.state, count(*)::BIGINT AS n_orders
FROM o LEFT JOIN partners p ON p.partner_id = o.partner_id
GROUP BY ALL
"""

ORDER_STATUS_SQL = """
WITH ev AS (
  SELECT root_id, upper(trim(code)) AS c, "at",
         row_number() OVER (PARTITION BY root_id ORDER BY "at" DESC, upper(trim(code)) ASC) AS rn
  FROM order_log
), inv AS (
  SELECT root_id, label, row_number() OVER (PARTITION BY root_id ORDER BY doc_id DESC) AS rn
  FROM doc_headers WHERE op = 550
)
SELECT o.doc_id,
       CASE WHEN o.cancelled_at IS NOT NULL THEN 'CANCELLED'
            WHEN EXISTS (SELECT 1 FROM doc_headers d WHERE d.root_id = o.doc_id AND d.op = 600) THEN 'RETURNED'
            WHEN EXISTS (SELECT 1 FROM doc_headers d WHERE d.root_id = o.doc_id AND d.op = 550) THEN 'INVOICED'
            WHEN EXISTS (SELECT 1 FROM doc_headers d WHERE d.root_id = o.doc_id AND d.op = 505) THEN 'PICKING'
            ELSE 'OPEN' END AS stage,
       ev.c AS last_event,
       CASE upper(trim(o.pay_state)) WHEN 'E' THEN 'PAID' WHEN 'P' THEN 'PENDING' ELSE 'UNKNOWN' END AS payment,
       inv.label
FROM doc_headers o
LEFT JOIN ev ON ev.root_id = o.doc_id AND ev.rn = 1
LEFT JOIN inv ON inv.root_id = o.doc_id AND inv.rn = 1
WHERE o.op IN (500, 501, 502, 503, 515)
"""

MEDIA_SCHEDULE_SQL = f"""
WITH avail AS ({AVAILABLE_STOCK_SQL})
SELECT s.slot_id, s.at, s.medium, upper(trim(s.status)) AS status, s.product_id, trim(p.brand) AS brand,
       p.product_id IS NULL AS no_product,
       coalesce(p.product_id IS NOT NULL AND a.available <= 0, false) AS no_stock,
       coalesce(p.product_id IS NOT NULL AND NOT p.active, false) AS inactive
FROM media_slots s LEFT JOIN products p ON p.product_id = s.product_id
LEFT JOIN avail a ON a.product_id = s.product_id
WHERE s.at >= TIMESTAMP '2025-12-01 00:00:00' AND s.at < TIMESTAMP '2026-01-01 00:00:00'
"""

MEDIA_EXPOSURE_SQL = """
WITH s AS (
  SELECT slot_id, product_id, "at" FROM media_slots WHERE upper(trim(status)) <> 'CANCELLED' AND product_id IS NOT NULL
), e AS (
  SELECT slot_id, product_id, "at" FROM s
  UNION
  SELECT s.slot_id, k.component_id, s."at" FROM s JOIN kit_components k ON k.kit_id = s.product_id
), agg AS (
  SELECT product_id,
    count(*) FILTER (WHERE "at" >= TIMESTAMP '2025-12-31' - INTERVAL 7 DAY AND "at" < TIMESTAMP '2025-12-31')::BIGINT AS past_7,
    count(*) FILTER (WHERE "at" >= TIMESTAMP '2025-12-31' - INTERVAL 15 DAY AND "at" < TIMESTAMP '2025-12-31')::BIGINT AS past_15,
    count(*) FILTER (WHERE "at" >= TIMESTAMP '2025-12-31' - INTERVAL 30 DAY AND "at" < TIMESTAMP '2025-12-31')::BIGINT AS past_30,
    count(*) FILTER (WHERE "at" >= TIMESTAMP '2025-12-31' AND "at" < TIMESTAMP '2025-12-31' + INTERVAL 7 DAY)::BIGINT AS ahead_7,
    count(*) FILTER (WHERE "at" >= TIMESTAMP '2025-12-31' AND "at" < TIMESTAMP '2025-12-31' + INTERVAL 15 DAY)::BIGINT AS ahead_15,
    count(*) FILTER (WHERE "at" >= TIMESTAMP '2025-12-31' AND "at" < TIMESTAMP '2025-12-31' + INTERVAL 30 DAY)::BIGINT AS ahead_30
  FROM e GROUP BY product_id
)
SELECT * FROM agg WHERE past_7 + past_15 + past_30 + ahead_7 + ahead_15 + ahead_30 > 0
"""

# Exact counts that the approximate report must stay within 5% of.
EXACT_MONTHLY_BUYERS_SQL = """
WITH o AS (
  SELECT doc_id, partner_id, strftime(doc_date, '%Y-%m') AS month FROM doc_headers
  WHERE op IN (500, 501, 502, 503) AND cancelled_at IS NULL
)
SELECT o.month, count(DISTINCT o.partner_id)::DOUBLE AS buyers,
       (SELECT count(DISTINCT l.product_id) FROM doc_lines l JOIN o o2 USING (doc_id)
        WHERE o2.month = o.month AND upper(trim(l.role)) = 'R')::DOUBLE AS products
FROM o GROUP BY o.month
"""

# With no search key given, no partner is found.
FIND_CUSTOMERS_SQL = """
SELECT partner_id, name, tax_id, phone, email, 0::BIGINT AS n_orders FROM partners WHERE false
"""

ORDER_TIMELINE_SQL = """
WITH e AS (SELECT root_id AS doc_id, upper(trim(code)) AS c, "at" FROM order_log),
f AS (
  SELECT doc_id,
         min("at") FILTER (WHERE c = 'P') AS placed_at, min("at") FILTER (WHERE c = 'E') AS picked_at,
         min("at") FILTER (WHERE c = 'I') AS printed_at, min("at") FILTER (WHERE c = 'V') AS invoiced_at,
         min("at") FILTER (WHERE c = 'T') AS posted_at, min("at") FILTER (WHERE c = 'D') AS returned_at,
         min("at") FILTER (WHERE c = 'C') AS cancel_logged_at
  FROM e GROUP BY doc_id
), inv AS (
  SELECT root_id AS doc_id, arg_max(label, doc_id) AS label FROM doc_headers WHERE op = 550 GROUP BY root_id
)
SELECT o.doc_id, o.op, o.doc_date, f.placed_at, f.picked_at, f.printed_at, f.invoiced_at, f.posted_at, f.returned_at,
       f.cancel_logged_at, inv.label,
       CASE WHEN f.posted_at >= f.placed_at THEN CAST(floor(epoch(f.posted_at - f.placed_at) / 3600) AS BIGINT) END AS hours_to_post
FROM doc_headers o LEFT JOIN f USING (doc_id) LEFT JOIN inv USING (doc_id)
WHERE o.op IN (500, 501, 502, 503, 515)
"""

CANCELLED_PRODUCTS_SQL = """
WITH o AS (
  SELECT doc_id, doc_date FROM doc_headers WHERE op IN (500, 501, 502, 503) AND cancelled_at IS NOT NULL
    AND doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND upper(trim(cancel_reason)) = 'NON-PAYMENT'
), r AS (
  SELECT o.*, l.product_id, l.qty, l.total - l.discount AS v FROM o LEFT JOIN doc_lines l ON l.doc_id = o.doc_id AND upper(trim(l.role)) = 'R'
)
SELECT 'PRODUCT' AS kind, product_id, CAST(NULL AS DATE) AS doc_date, count(DISTINCT doc_id) AS n_orders,
       CAST(sum(qty) AS DECIMAL(18,4)) AS qty, CAST(sum(v) AS DECIMAL(18,2)) AS value FROM r WHERE qty IS NOT NULL GROUP BY product_id
UNION ALL
SELECT 'DAY', NULL, doc_date, count(DISTINCT doc_id), CAST(coalesce(sum(qty), 0) AS DECIMAL(18,4)), CAST(coalesce(sum(v), 0) AS DECIMAL(18,2))
FROM r GROUP BY doc_date
"""

CHANNEL_PRODUCTS_SQL = """
WITH o AS (
  SELECT h.doc_id, upper(trim(s.affiliate)) AS a, upper(trim(h.origin)) AS o, upper(trim(h.medium)) AS m, upper(trim(h.campaign)) AS c
  FROM doc_headers h LEFT JOIN sellers s USING (seller_id)
  WHERE h.op = 502 AND h.cancelled_at IS NULL AND h.doc_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), k AS (
  SELECT doc_id, 'MARKETPLACE' AS kind, a AS source, CAST(NULL AS VARCHAR) AS medium, CAST(NULL AS VARCHAR) AS campaign FROM o WHERE a IS NOT NULL
  UNION ALL SELECT doc_id, 'CAMPAIGN', o, m, c FROM o WHERE o IS NOT NULL
)
SELECT k.kind, k.source, k.medium, k.campaign, l.product_id, count(DISTINCT k.doc_id) AS n_orders,
       CAST(sum(l.qty) AS DECIMAL(18,4)) AS qty, CAST(sum(l.total - l.discount) AS DECIMAL(18,2)) AS net
FROM k JOIN doc_lines l ON l.doc_id = k.doc_id AND upper(trim(l.role)) = 'R' GROUP BY 1, 2, 3, 4, 5
"""
