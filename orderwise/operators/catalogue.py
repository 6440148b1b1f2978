"""Product facts many reports share: current cost and price, availability, display names.

Each is computed once as a DataFrame and joined where needed, instead of a
scalar function evaluated per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwise import config as C
from orderwise.functions.columns import clean, code, glob_to_like, on_days
from orderwise.operators.relational import top_of_key
from orderwise.sources.tables import NUM, Tables, tables


def current_amount(price_history: DataFrame, kind: str, name: str = "amount") -> DataFrame:
    """``product_id, <name>``: the amount of the latest ``kind`` row (COST or PRICE)
    per product; among rows on the latest stamp the highest amount."""
    rows = price_history.filter(code("kind") == F.lit(kind)).select("product_id", "valid_from", "amount")
    top = top_of_key(rows, ["product_id"], ["valid_from"], ["amount"])
    return top.select("product_id", F.col("amount").cast(NUM).alias(name))


def current_cost(t: Tables, name: str = "cost") -> DataFrame:
    return current_amount(t.price_history, "COST", name)


def current_price(t: Tables, name: str = "price") -> DataFrame:
    return current_amount(t.price_history, "PRICE", name)


def item_available(t: Tables) -> DataFrame:
    """``product_id, available`` = on hand less reserved, for products with a stock row."""
    return t.stock_levels.select("product_id", (F.col("on_hand") - F.col("reserved")).cast(NUM).alias("available"))


def kit_capacity_rows(t: Tables) -> DataFrame:
    """Per kit component with qty > 0: ``kit_id, component_id, qty, capacity`` where
    capacity = floor(component availability / qty), or 1000 when the component may
    go negative. A component without a stock row has 0 available."""
    comp = t.kit_components.filter(F.col("qty") > 0).select("kit_id", "component_id", "qty")
    avail = item_available(t).withColumnRenamed("product_id", "component_id")
    neg = t.products.select(F.col("product_id").alias("component_id"), "allow_negative")
    rows = comp.join(avail, "component_id", "left").join(neg, "component_id", "left")
    capacity = F.when(F.col("allow_negative") == F.lit(True), F.lit(C.NEGATIVE_ALLOWED_CAPACITY)).otherwise(
        F.floor(F.coalesce(F.col("available"), F.lit(0)) / F.col("qty"))
    )
    return rows.select("kit_id", "component_id", "qty", capacity.cast(NUM).alias("capacity"))


def kit_available(t: Tables) -> DataFrame:
    """``kit_id, available``: kits that can be assembled from component stock."""
    return kit_capacity_rows(t).groupBy("kit_id").agg(F.min("capacity").alias("available"))


def availability(t: Tables) -> DataFrame:
    """``product_id, kind, available`` for every product: ITEM stock less reserved
    (0 without a stock row), or KIT assemblable count when it has components."""
    kits = t.kit_components.select(F.col("kit_id").alias("product_id")).distinct()
    kit_avail = kit_available(t).withColumnRenamed("kit_id", "product_id")
    products = t.products.select("product_id")
    out = (
        products.join(kits.withColumn("_kit", F.lit(True)), "product_id", "left")
        .join(item_available(t), "product_id", "left")
        .join(kit_avail.withColumnRenamed("available", "_kit_available"), "product_id", "left")
    )
    is_kit = F.col("_kit") == F.lit(True)
    return out.select(
        "product_id",
        F.when(is_kit, F.lit("KIT")).otherwise(F.lit("ITEM")).alias("kind"),
        F.when(is_kit, F.col("_kit_available"))
        .otherwise(F.coalesce(F.col("available"), F.lit(0)))
        .cast(NUM)
        .alias("available"),
    )


def display_name() -> "F.Column":
    """Trimmed name plus one space and the trimmed complement when there is one."""
    comp = clean("complement")
    has = comp.isNotNull() & (comp != F.lit(""))
    return F.when(has, F.concat(clean("name"), F.lit(" "), comp)).otherwise(clean("name"))


def product_display_names(spark, source) -> DataFrame:
    """Display name of every product: trimmed name plus trimmed complement, whole."""
    t = tables(spark, source)
    return t.products.select("product_id", display_name().alias("display_name"))


def available_stock(spark, source) -> DataFrame:
    """Availability of every product: on hand less reserved for items, assemblable count for kits."""
    return availability(tables(spark, source))


def current_cost_price(spark, source) -> DataFrame:
    """Current cost and price per product and kind, with the number of distinct
    amounts tied on the latest stamp (exact repeats count once)."""
    t = tables(spark, source)
    rows = t.price_history.select("product_id", code("kind").alias("kind"), "valid_from", "amount").filter(
        F.col("kind").isin("COST", "PRICE")
    )
    per_stamp = rows.groupBy("product_id", "kind", "valid_from").agg(
        F.max("amount").alias("amount"), F.countDistinct("amount").alias("n_tied")
    )
    top = top_of_key(per_stamp, ["product_id", "kind"], ["valid_from"], ["amount", "n_tied"])
    return top.select(
        "product_id", "kind", "valid_from", F.col("amount").cast(NUM).alias("amount"),
        F.col("n_tied").cast("bigint").alias("n_tied"),
    )


def search_products(spark, source, text: str = "yarn%blue") -> DataFrame:
    """Products whose trimmed name, complement or brand matches ``text`` ('%' is a
    wildcard), ignoring case; ``field`` names the first matching column."""
    t = tables(spark, source)
    pattern = glob_to_like(text)
    hit = {c: F.coalesce(clean(c).ilike(pattern), F.lit(False)) for c in ("name", "complement", "brand")}
    field = (
        F.when(hit["name"], F.lit("NAME"))
        .when(hit["complement"], F.lit("COMPLEMENT"))
        .when(hit["brand"], F.lit("BRAND"))
    )
    return (
        t.products.select("product_id", clean("name").alias("name"), clean("brand").alias("brand"), field.alias("field"))
        .filter(F.col("field").isNotNull())
    )


CURRENT_COST_PRICE_SQL = """
WITH r AS (
  SELECT product_id, upper(trim(kind)) AS kind, valid_from, amount FROM price_history
  WHERE upper(trim(kind)) IN ('COST', 'PRICE')
), latest AS (
  SELECT product_id, kind, max(valid_from) AS valid_from FROM r GROUP BY ALL
)
SELECT l.product_id, l.kind, l.valid_from, CAST(max(r.amount) AS DECIMAL(18,4)) AS amount,
       CAST(count(DISTINCT r.amount) AS BIGINT) AS n_tied
FROM latest l JOIN r USING (product_id, kind, valid_from)
GROUP BY l.product_id, l.kind, l.valid_from
"""

AVAILABLE_STOCK_SQL = """
WITH item AS (
  SELECT product_id, on_hand - reserved AS available FROM stock_levels
), cap AS (
  SELECT k.kit_id,
         min(CASE WHEN p.allow_negative THEN 1000
                  ELSE floor(coalesce(i.available, 0) / k.qty) END) AS available
  FROM kit_components k
  LEFT JOIN item i ON i.product_id = k.component_id
  LEFT JOIN products p ON p.product_id = k.component_id
  WHERE k.qty > 0
  GROUP BY k.kit_id
), kits AS (SELECT DISTINCT kit_id FROM kit_components)
SELECT p.product_id,
       CASE WHEN kits.kit_id IS NOT NULL THEN 'KIT' ELSE 'ITEM' END AS kind,
       CAST(CASE WHEN kits.kit_id IS NOT NULL THEN cap.available ELSE coalesce(i.available, 0) END
            AS DECIMAL(18,4)) AS available
FROM products p
LEFT JOIN kits ON kits.kit_id = p.product_id
LEFT JOIN cap ON cap.kit_id = p.product_id
LEFT JOIN item i ON i.product_id = p.product_id
"""

PRODUCT_DISPLAY_NAMES_SQL = """
SELECT product_id,
       CASE WHEN complement IS NOT NULL AND trim(complement) <> ''
            THEN trim(name) || ' ' || trim(complement) ELSE trim(name) END AS display_name
FROM products
"""

SEARCH_PRODUCTS_SQL = """
SELECT product_id, trim(name) AS name, trim(brand) AS brand,
       CASE WHEN trim(name) ILIKE '%yarn%blue%' THEN 'NAME'
            WHEN trim(complement) ILIKE '%yarn%blue%' THEN 'COMPLEMENT'
            ELSE 'BRAND' END AS field
FROM products
WHERE trim(name) ILIKE '%yarn%blue%' OR trim(complement) ILIKE '%yarn%blue%' OR trim(brand) ILIKE '%yarn%blue%'
"""


def catalogue_changes(spark, source, *, start: dt.date = C.YEAR_START, end: dt.date = C.YEAR_END) -> DataFrame:
    """Changes of product data from ``start`` to ``end``, as the price history logs them.

    One row per kind and product with its last change (section PRODUCT), per kind and day with the
    products changed (DAY), and per kind (KIND). Repeated log rows count once.
    """
    log = tables(spark, source).price_history.filter(on_days("valid_from", start, end)).select(
        code("kind").alias("kind"), "product_id", F.to_date("valid_from").alias("day"), "valid_from"
    )
    # One row per product and day is enough for all three sections.
    daily = log.groupBy("kind", "product_id", "day").agg(F.max("valid_from").alias("valid_from"))
    kind, product, day = F.col("kind"), F.col("product_id"), F.col("day")
    rows = daily.withColumn("changed", product).groupingSets([[kind, product], [kind, day], [kind]], kind, product, day).agg(
        F.grouping("product_id").alias("_no_product"), F.grouping("day").alias("_no_day"),
        F.max("valid_from").alias("last_change"), F.countDistinct("changed").alias("n_products"),
    )
    section = F.when(F.col("_no_product") == 0, "PRODUCT").when(F.col("_no_day") == 0, "DAY").otherwise("KIND")
    return rows.select(section.alias("section"), "kind", "product_id", "day", "last_change", "n_products")


CATALOGUE_CHANGES_SQL = """
WITH c AS (
  SELECT upper(trim(kind)) AS kind, product_id, CAST(valid_from AS DATE) AS day, valid_from FROM price_history
  WHERE valid_from >= DATE '2025-01-01' AND valid_from < DATE '2026-01-01'
)
SELECT 'PRODUCT' AS section, kind, product_id, CAST(NULL AS DATE) AS day, max(valid_from) AS last_change, 1::BIGINT AS n_products
FROM c GROUP BY kind, product_id
UNION ALL SELECT 'DAY', kind, NULL, day, max(valid_from), count(DISTINCT product_id) FROM c GROUP BY kind, day
UNION ALL SELECT 'KIND', kind, NULL, NULL, max(valid_from), count(DISTINCT product_id) FROM c GROUP BY kind
"""
