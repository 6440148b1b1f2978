"""What the storefronts are sent: catalogue feeds, and orders to be taken over again."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwise import config as C
from orderwise.functions.columns import clean
from orderwise.operators.catalogue import availability, current_price, display_name
from orderwise.session import work_dir
from orderwise.sources.snapshots import write_snapshot, write_tables
from orderwise.sources.tables import NUM, tables

WAITING, TAKEN, CHANGED, FAILED = 1, 3, 4, 9  # states of a web order in the exchange with the storefront


def storefront_feed(spark, source, *, out: str | None = None) -> DataFrame:
    """Every actively listed product of every store with name, price, availability and status.

    Products that can be sold are written below ``feeds``, one folder per store; the others
    below ``held_back``, where ``status`` says why. A product that may go negative is on sale
    even without stock. Returned are both together.
    """
    t = tables(spark, source)
    path = work_dir(spark, "storefront_feed", out)
    listed = t.listings.where(F.col("active") == True).select("store_id", "product_id").distinct()
    facts = t.products.select("product_id", display_name().alias("display_name"), "active", "allow_negative", F.lit(True).alias("known"))
    facts = facts.join(current_price(t), "product_id", "left").join(availability(t).drop("kind"), "product_id", "left")
    facts = facts.withColumn("available", F.coalesce("available", F.lit(0)).cast(NUM))
    status = (
        F.when(F.col("known").isNull(), "UNKNOWN")
        .when(F.col("active") == False, "INACTIVE")
        .when(F.col("price").isNull() | (F.col("price") <= 0), "NO_PRICE")
        .when((F.col("available") < 1) & ~F.coalesce("allow_negative", F.lit(False)), "SOLD_OUT")
        .otherwise("ON_SALE")
    )
    rows = listed.join(facts, "product_id", "left")
    rows = rows.select("store_id", "product_id", "display_name", "price", "available", status.alias("status"))
    rows.write.parquet(f"{path}/checked")
    checked = spark.read.schema(rows.schema).parquet(f"{path}/checked")
    on_sale = checked.where("status = 'ON_SALE'").drop("status")
    # Ranges split a large store over several files and keep small ones in few.
    on_sale.repartitionByRange("store_id", "product_id").write.partitionBy("store_id").parquet(f"{path}/feeds")
    checked.where("status <> 'ON_SALE'").write.parquet(f"{path}/held_back")
    return checked


def requeue_orders(spark, source, *, ids: "DataFrame | Iterable[int] | None" = None, out: str | None = None) -> DataFrame:
    """Let the storefront take chosen orders again, by default those whose exchange failed.

    Their export flag and time are cleared and their status is set back to waiting, in a
    snapshot of the data set. Returned are the changed orders with the status they had;
    an order that waits already without a flag is no change, so a second run changes nothing.
    """
    t = tables(spark, source)
    path = work_dir(spark, "requeue_orders", out)
    extras = t.order_extras
    if ids is None:
        chosen = extras.where(F.col("status") == FAILED).select("doc_id")
    elif isinstance(ids, DataFrame):
        chosen = ids.select(F.col(ids.columns[0]).cast("long").alias("doc_id"))
    else:
        chosen = spark.createDataFrame([(int(i),) for i in ids], "doc_id long")
    marked = extras.join(chosen.distinct().withColumn("_chosen", F.lit(True)), "doc_id", "left")
    waits = F.col("export_flag").isNull() & F.col("exported_at").isNull() & (F.col("status") == WAITING)
    # Orders without a status did not come from the web, so no storefront can take them.
    changed = F.coalesce(F.col("_chosen") & F.col("status").isNotNull() & ~waits, F.lit(False))
    new = marked.select(
        "doc_id",
        F.when(~changed, F.col("export_flag")).alias("export_flag"),
        F.when(changed, F.lit(WAITING)).otherwise(F.col("status")).alias("status"),
        F.when(~changed, F.col("exported_at")).alias("exported_at"),
        "cubed_weight",
    )
    write_snapshot(spark, t, {"order_extras": new}, path)
    return marked.where(changed).select("doc_id", F.col("status").alias("old_status"), F.lit(WAITING).alias("status"))


def storefront_order_check(spark, source, *, out: str | None = None) -> DataFrame:
    """Orders on which storefront and order tables disagree, one row each.

    LOST orders of the storefront have no document, the takeover of UNCONFIRMED ones was never confirmed,
    and UNKNOWN web orders are not in the storefront. A lost order that counts as exported would
    not be offered again; such orders are written below ``requeue`` for ``requeue_orders``.
    """
    t = tables(spark, source)
    offered = t.order_extras.where(F.col("status").isNotNull()).select("doc_id", "export_flag", "status", "exported_at", F.lit(True).alias("_offered"))
    headers = t.doc_headers.select("doc_id", F.col("op").alias("_op"))
    both = offered.join(headers, "doc_id", "full")
    issue = (
        F.when(F.col("_op").isNull(), "LOST").when(F.col("_offered") & ~F.col("status").isin(TAKEN, CHANGED), "UNCONFIRMED")
        .when(F.col("_offered").isNull() & (F.col("_op") == C.WEB_OP), "UNKNOWN")
    )
    again = (F.col("issue") == "LOST") & F.coalesce(clean("export_flag") != "", F.lit(False))
    rows = both.withColumn("issue", issue).where(F.col("issue").isNotNull()).select("doc_id", "issue", "status", "exported_at", again.alias("requeue"))
    path = work_dir(spark, "storefront_order_check", out)
    write_tables({"issues": rows}, path)
    found = spark.read.parquet(f"{path}/issues.parquet")
    write_tables({"requeue": found.where("requeue").select("doc_id")}, path)
    return found


STOREFRONT_ORDER_CHECK_SQL = """
SELECT e.doc_id, CASE WHEN h.doc_id IS NULL THEN 'LOST' ELSE 'UNCONFIRMED' END AS issue, e.status, e.exported_at,
       h.doc_id IS NULL AND coalesce(trim(e.export_flag) <> '', false) AS requeue
FROM order_extras e LEFT JOIN doc_headers h USING (doc_id) WHERE e.status IS NOT NULL AND (h.doc_id IS NULL OR e.status NOT IN (3, 4))
UNION ALL
SELECT doc_id, 'UNKNOWN', NULL, NULL, false FROM doc_headers
WHERE op = 502 AND doc_id NOT IN (SELECT doc_id FROM order_extras WHERE status IS NOT NULL)
"""

STOREFRONT_FEED_SQL = """
WITH price AS (
  SELECT product_id, arg_max(amount, (valid_from, amount)) AS price FROM price_history WHERE upper(trim(kind)) = 'PRICE' GROUP BY 1
), item AS (
  SELECT product_id, on_hand - reserved AS available FROM stock_levels
), kit AS (
  SELECT k.kit_id AS product_id,
         min(CASE WHEN k.qty > 0 THEN CASE WHEN p.allow_negative THEN 1000 ELSE floor(coalesce(i.available, 0) / k.qty) END END) AS available
  FROM kit_components k LEFT JOIN item i ON i.product_id = k.component_id LEFT JOIN products p ON p.product_id = k.component_id
  GROUP BY 1
), f AS (
  SELECT p.product_id, trim(p.name) || CASE WHEN trim(p.complement) <> '' THEN ' ' || trim(p.complement) ELSE '' END AS display_name,
         price.price, coalesce(CASE WHEN kit.product_id IS NULL THEN item.available ELSE kit.available END, 0) AS available,
         p.active, coalesce(p.allow_negative, false) AS negative
  FROM products p LEFT JOIN price USING (product_id) LEFT JOIN item ON item.product_id = p.product_id LEFT JOIN kit ON kit.product_id = p.product_id
)
SELECT l.store_id, l.product_id, f.display_name, CAST(f.price AS DECIMAL(18,4)) AS price, CAST(f.available AS DECIMAL(18,4)) AS available,
       CASE WHEN f.product_id IS NULL THEN 'UNKNOWN' WHEN NOT f.active THEN 'INACTIVE' WHEN f.price IS NULL OR f.price <= 0 THEN 'NO_PRICE'
            WHEN f.available < 1 AND NOT f.negative THEN 'SOLD_OUT' ELSE 'ON_SALE' END AS status
FROM (SELECT DISTINCT store_id, product_id FROM listings WHERE active) l LEFT JOIN f USING (product_id)
"""

REQUEUE_ORDERS_SQL = "SELECT doc_id, status AS old_status, 1 AS status FROM order_extras WHERE status = 9"
