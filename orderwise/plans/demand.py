"""What customers buy next and what they buy together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwise import config as C
from orderwise.functions.columns import code, not_kit_line
from orderwise.sources.tables import tables

PERIOD = 30  # days
FOLDS = 3  # past periods on which the ways to forecast are compared


def _guesses(past: Column) -> list[Column]:
    """Forecasts of the next period from the demand of past ones, latest first."""
    mean = lambda n: F.aggregate(F.slice(past, 1, n), F.lit(0.0), lambda a, b: a + b) / n
    middle = lambda n: F.element_at(F.array_sort(F.slice(past, 1, n)), n // 2 + 1)
    whole = F.aggregate(past, F.lit(0.0), lambda a, b: a + b) / F.size(past)
    return [mean(6), mean(3), (mean(6) + whole) / 2, whole, middle(5), (middle(5) + mean(6)) / 2]


def demand_forecast(spark, source, *, cutoff: dt.date = dt.date(2025, 11, 30)) -> DataFrame:
    """Expected demand per product in the 30 days after ``cutoff``, beside its mean and what was sold.

    The demand up to the cutoff is summed per product and period of 30 days. Several plain
    forecasts (means and medians of recent periods and of the whole history) are tried on the
    latest periods, each from the periods before it, and the one with the smallest total error
    is used. Products without a sale in the last six periods are left out.
    """
    t = tables(spark, source)
    orders = t.doc_headers.where(F.col("op").isin(list(C.SALES_OPS)) & F.col("cancelled_at").isNull())
    orders = orders.where(F.col("doc_date") <= F.lit(cutoff + dt.timedelta(days=PERIOD))).select("doc_id", "doc_date")
    lines = t.doc_lines.where(code("role").isin(C.SOLD_ROLE, C.COMPONENT_ROLE) & not_kit_line()).select("doc_id", "product_id", "qty")
    age = F.floor(F.datediff(F.lit(cutoff), "doc_date") / PERIOD).cast("int")  # -1 after the cutoff
    sold = lines.join(orders, "doc_id").groupBy("product_id", age.alias("age")).agg(F.sum("qty").cast("double").alias("qty"))

    first_day = t.doc_headers.agg(F.min("doc_date")).first()[0] or cutoff
    periods = max((cutoff - first_day).days // PERIOD + 1, 6 + FOLDS)
    per = sold.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("age", "qty"))).alias("by_age"))
    recent = F.exists(F.map_keys("by_age"), lambda a: (a >= 0) & (a < 6))
    demand = F.transform(F.sequence(F.lit(0), F.lit(periods - 1)), lambda a: F.coalesce(F.try_element_at("by_age", a), F.lit(0.0)))
    actual = F.coalesce(F.try_element_at("by_age", F.lit(-1)), F.lit(0.0))
    per = per.where(recent).select("product_id", demand.alias("demand"), actual.alias("actual"))

    tried = [_guesses(F.slice("demand", fold + 2, periods)) for fold in range(FOLDS)]
    errors = [F.round(F.sum(sum(F.abs(guess[k] - F.col("demand")[fold]) for fold, guess in enumerate(tried))), 4) for k in range(len(tried[0]))]
    best = per.agg(F.array_min(F.array(*[F.struct(e.alias("error"), F.lit(k).alias("way")) for k, e in enumerate(errors)]))["way"].alias("way"))
    per = per.withColumn("_one", F.lit(1)).join(F.broadcast(best.withColumn("_one", F.lit(1))), "_one")  # one row
    now = _guesses(F.col("demand"))
    baseline = now[0]
    forecast = F.element_at(F.array(*now), F.col("way") + 1)
    return per.select(
        "product_id", F.when(baseline < 0, forecast).otherwise(F.greatest(forecast, F.lit(0.0))).alias("forecast"), baseline.alias("baseline"), "actual"
    )


def cross_sell_pairs(spark, source, *, least_together: int = 3, k: int = 10) -> DataFrame:
    """For each product the ``k`` products most tied to it in live sales orders.

    The lift compares the orders holding both with what chance would give. Products in fewer
    than ``least_together`` orders cannot reach that number with any other, so they are left
    out before products are paired; pairs are counted once and mirrored after counting.
    """
    t = tables(spark, source)
    orders = t.doc_headers.where(F.col("op").isin(list(C.SALES_OPS)) & F.col("cancelled_at").isNull()).select("doc_id")
    items = t.doc_lines.where((code("role") == C.SOLD_ROLE) & F.col("product_id").isNotNull()).select("doc_id", "product_id")
    items = items.join(orders, "doc_id", "left_semi").distinct()
    n_all = items.agg(F.countDistinct("doc_id").alias("n_all"), F.lit(1).alias("_one"))
    counts = items.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= least_together)
    often = items.join(counts.select("product_id"), "product_id", "left_semi")
    pairs = often.join(often.withColumnRenamed("product_id", "other_id"), "doc_id").where("product_id < other_id")
    pairs = pairs.groupBy("product_id", "other_id").agg(F.count("*").alias("n_together")).where(F.col("n_together") >= least_together)
    pairs = pairs.select(F.inline(F.array(F.struct("product_id", "other_id", "n_together"), F.struct(
        F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id"), "n_together"))))
    rows = pairs.join(counts.withColumnRenamed("n", "n_product"), "product_id")
    rows = rows.join(counts.withColumnsRenamed({"product_id": "other_id", "n": "n_other"}), "other_id")
    rows = rows.withColumn("_one", F.lit(1)).join(F.broadcast(n_all), "_one")  # one row
    double = lambda name: F.col(name).cast("double")
    rows = rows.withColumn("lift", double("n_together") * double("n_all") / (double("n_product") * double("n_other")))
    order = Window.partitionBy("product_id").orderBy(F.desc("lift"), F.desc("n_together"), "other_id")
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("product_id", "other_id", "rank", "n_together", "n_product", "n_other", "lift")


CROSS_SELL_PAIRS_SQL = """
WITH b AS (
  SELECT DISTINCT l.doc_id, l.product_id FROM doc_lines l JOIN doc_headers h USING (doc_id)
  WHERE h.op IN (500, 501, 502, 503) AND h.cancelled_at IS NULL AND upper(trim(l.role)) = 'R'
), n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (
  SELECT x.product_id, y.product_id AS other_id, count(*) AS n_together
  FROM b x JOIN b y ON x.doc_id = y.doc_id AND x.product_id <> y.product_id GROUP BY 1, 2 HAVING count(*) >= 3
), r AS (
  SELECT p.*, a.n AS n_product, o.n AS n_other,
         CAST(p.n_together * (SELECT count(DISTINCT doc_id) FROM b) AS DOUBLE) / CAST(a.n * o.n AS DOUBLE) AS lift
  FROM p JOIN n a ON a.product_id = p.product_id JOIN n o ON o.product_id = p.other_id
), k AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY lift DESC, n_together DESC, other_id) AS rank FROM r)
SELECT product_id, other_id, CAST(rank AS INTEGER) AS rank, n_together, n_product, n_other, lift FROM k WHERE rank <= 10
"""
