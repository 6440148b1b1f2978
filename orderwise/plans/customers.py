"""Who buys, comes back and is found again: active buyers, cohorts and customer search."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwise import config as C
from orderwise.functions.columns import money
from orderwise.functions.filters import sales_orders
from orderwise.session import stored, work_dir
from orderwise.sources.tables import tables

# 2^14 registers: estimates are off by 0.8 % on average and by more than 4 % practically never.
PRECISION = 14


def daily_buyers(spark, source) -> DataFrame:
    """``day, buyers``: a distinct-count sketch of each day's buyers, from which any longer period can be counted."""
    orders = sales_orders(tables(spark, source).doc_headers, C.SALES_OPS, None, None, None).filter(F.col("partner_id").isNotNull())
    return orders.groupBy(F.col("doc_date").alias("day")).agg(F.hll_sketch_agg("partner_id", F.lit(PRECISION)).alias("buyers"))


def distinct_until(daily: DataFrame, days: dict[str, int]) -> DataFrame:
    """For every day of ``daily``, the distinct count over the last n days, per name and n of ``days``.

    The days are merged to blocks of 2, 4, 8 ... days first. Any run of days is made of two blocks of each
    size at most, so a year needs about ten merges and not 365.
    """
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    sizes = range(max(days.values()).bit_length() + 1)
    levels = daily.withColumn("size", F.explode(F.lit(list(sizes)))).withColumn("block", F.floor(number / F.pow(F.lit(2), "size")).cast("int"))
    blocks = levels.groupBy("size", "block").agg(F.hll_union_agg("buyers").alias("buyers"))

    def parts(name: str, length: int) -> list[Column]:
        found = []
        for size in sizes:
            first, end = F.ceil((number + 1 - length) / 2**size), F.floor((number + 1) / 2**size)
            block = lambda at: F.struct(F.lit(name).alias("period"), F.lit(size).alias("size"), at.cast("int").alias("block"))
            found += [F.when((first < end) & (first % 2 != 0), block(first)), F.when((first < end) & (end % 2 != 0), block(end - 1))]
        return found

    needed = daily.select("day", F.explode(F.array_compact(F.array(*[p for item in days.items() for p in parts(*item)]))).alias("part")).select("day", "part.*")
    counts = needed.join(blocks, ["size", "block"]).groupBy("day", "period").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("n"))
    return counts.groupBy("day").agg(*[F.max(F.when(F.col("period") == name, F.col("n"))).alias(name) for name in days])


def active_buyers(spark, source, *, out: str | None = None) -> DataFrame:
    """Approximate distinct buyers of the last 30 and the last 365 days, for every day with sales.

    The sketches of the single days are written to ``out`` and are all that the counts read.
    """
    path = f"{work_dir(spark, 'active_buyers', out)}/daily_buyers.parquet"
    daily_buyers(spark, source).write.parquet(path)
    return distinct_until(spark.read.parquet(path), {"buyers_30": 30, "buyers_365": 365})


def customer_cohorts(spark, source) -> DataFrame:
    """Customers by the month of their first order: how many buy again in each later month, and for how much."""
    orders = sales_orders(tables(spark, source).doc_headers, C.SALES_OPS, None, None, None).filter(F.col("partner_id") != C.GENERIC_PARTNER)
    # One row per customer and month, so the windows below are short.
    months = orders.groupBy("partner_id", F.trunc("doc_date", "month").alias("month")).agg(F.sum("total").alias("total"))
    months = months.withColumn("first", F.min("month").over(Window.partitionBy("partner_id")))
    since = F.months_between("month", "first").cast("int")
    per = months.groupBy("first", since.alias("months_since")).agg(F.count("*").alias("buyers"), money(F.sum("total")).alias("revenue"))
    # Every customer buys in the first month, so its buyers are the cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("first"))
    return per.withColumn("cohort_size", size).select(
        F.date_format("first", "yyyy-MM").alias("cohort"), "months_since", "cohort_size", "buyers", "revenue", (F.col("buyers") / F.col("cohort_size")).alias("retention")
    )


# Search of customers by parts of their name, phone or tax id.

FIELDS = ("name", "phone", "tax_id")
PIECE = 3  # letters per piece of the search index


def _searched(field: str) -> Column:
    """The form of a partner's field that is searched: names in lower case, numbers as digits."""
    return F.lower("name") if field == "name" else F.regexp_replace(field, "[^0-9]", "")


def _wanted(name: str | None, phone: str | None, tax_id: str | None) -> dict[str, list[str]]:
    """Per given key the texts that must follow each other in its field."""
    digits = {"phone": re.sub("[^0-9]", "", phone or ""), "tax_id": re.sub("[^0-9]", "", tax_id or "")}
    wanted = {field: [text] for field, text in digits.items() if text}
    return {"name": name.strip().split("%"), **wanted} if name and name.strip() else wanted


def _matches(field: str, texts: list[str]) -> Column:
    literal = (re.sub(r"([\\_])", r"\\\1", text) for text in texts)
    return F.coalesce(F.like(_searched(field), F.lower(F.lit("%" + "%".join(literal) + "%"))), F.lit(False))


def _pieces(text: Column) -> Column:
    """All runs of three letters of a text; a shorter one has none."""
    starts = F.when(F.length(text) >= PIECE, F.sequence(F.lit(1), F.length(text) - (PIECE - 1))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda k: F.substring(text, k, F.lit(PIECE))))


def _part(of: "str | Column", parts: int) -> Column:
    return F.pmod(F.xxhash64(of), F.lit(parts)).cast("int")


def index_customers(spark, source, out: str, *, parts: int = 64) -> str:
    """Write a search index of the partners to the new folder ``out`` and return it.

    It holds every three-letter piece of a partner's name, phone and tax id with the partner's id, and
    a copy of the partners, both dealt to ``parts`` folders by hash. A search opens only the
    folders of its pieces and of the partners that have them all.
    """
    partners = tables(spark, source).partners.select("partner_id", *FIELDS)
    pieces_of = lambda field: F.transform(F.coalesce(_pieces(_searched(field)), F.array()), lambda piece: F.struct(F.lit(field).alias("field"), piece.alias("piece")))
    pieces = partners.select("partner_id", F.explode(F.concat(*map(pieces_of, FIELDS))).alias("p")).select("p.*", "partner_id")
    for name, rows, key in (("pieces", pieces, "piece"), ("partners", partners, "partner_id")):
        rows = rows.withColumn("part", _part(key, parts)).repartitionByRange("part", key).sortWithinPartitions("part", key)
        rows.write.partitionBy("part").parquet(f"{out}/{name}.parquet")
    spark.createDataFrame([(parts,)], "parts int").coalesce(1).write.json(f"{out}/parts")
    return out


def _candidates(spark, index: str, wanted: dict[str, list[str]]) -> DataFrame:
    """Partners of an index that have every piece of at least one key."""
    partners = spark.read.parquet(f"{index}/partners.parquet")
    parts = spark.read.json(f"{index}/parts").first()[0]
    texts = spark.createDataFrame([(f, t) for f, texts in wanted.items() for t in texts], "field string, text string")
    rows = texts.select("field", F.explode(_pieces(F.lower("text"))).alias("piece")).distinct().select("field", "piece", _part("piece", parts).alias("part"))
    asked = rows.collect()  # as many as the search has letters
    if {r.field for r in asked} != wanted.keys():
        return partners  # a key of one or two letters has no piece
    needed = reduce(lambda a, b: a | b, [(F.col("field") == f) & F.col("piece").isin([r.piece for r in asked if r.field == f]) for f in wanted])
    pieces = spark.read.parquet(f"{index}/pieces.parquet").filter(F.col("part").isin([r.part for r in asked]) & needed)
    counts = F.create_map(*[F.lit(x) for f in wanted for x in (f, sum(r.field == f for r in asked))])
    ids = pieces.groupBy("field", "partner_id").agg(F.count("*").alias("n")).filter(F.col("n") == counts[F.col("field")]).select("partner_id").distinct()
    ids = stored(ids, "customer-search")
    folders = [r[0] for r in ids.select(_part("partner_id", parts)).distinct().collect()]  # at most one per folder
    if not folders:
        return partners.limit(0)
    read = spark.read.parquet(*[f"{index}/partners.parquet/part={part}" for part in folders])
    return read.join(ids, "partner_id", "left_semi")


def search_customers(
    spark, source, *, name: str | None = "conceição", phone: str | None = "987", tax_id: str | None = "4321", index: str | None = None
) -> DataFrame:
    """Partners whose name, phone or tax id matches: any one of the given keys is enough.

    A name matches when it contains the text, whatever the case, with '%' for any run of characters; a
    phone or tax id when its digits contain the given ones in a row. With an ``index`` written by
    ``index_customers`` only partners that can match are read, else the partner table is scanned.
    """
    wanted = _wanted(name, phone, tax_id)
    partners = _candidates(spark, index, wanted) if index and wanted else tables(spark, source).partners
    hits = [(_matches(f, wanted[f]) if f in wanted else F.lit(False)).alias(f"by_{f}") for f in FIELDS]
    return partners.select("partner_id", *FIELDS, *hits).filter("by_name or by_phone or by_tax_id")


CUSTOMER_COHORTS_SQL = """
WITH o AS (
  SELECT partner_id, date_trunc('month', doc_date) AS m, total FROM doc_headers
  WHERE op IN (500, 501, 502, 503) AND cancelled_at IS NULL AND partner_id <> 1
), f AS (SELECT partner_id, min(m) AS c FROM o GROUP BY 1), n AS (SELECT c, count(*) AS size FROM f GROUP BY 1)
SELECT strftime(f.c, '%Y-%m') AS cohort, CAST(date_diff('month', f.c, o.m) AS INTEGER) AS months_since, max(n.size)::BIGINT AS cohort_size,
       count(DISTINCT o.partner_id)::BIGINT AS buyers, CAST(sum(o.total) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT o.partner_id)::DOUBLE / max(n.size) AS retention
FROM o JOIN f USING (partner_id) JOIN n ON n.c = f.c GROUP BY 1, 2
"""

SEARCH_CUSTOMERS_SQL = """
WITH p AS (
  SELECT partner_id, name, phone, tax_id, coalesce(lower(name) LIKE '%conceição%', false) AS by_name,
         coalesce(regexp_replace(phone, '[^0-9]', '', 'g') LIKE '%987%', false) AS by_phone,
         coalesce(regexp_replace(tax_id, '[^0-9]', '', 'g') LIKE '%4321%', false) AS by_tax_id
  FROM partners
)
SELECT * FROM p WHERE by_name OR by_phone OR by_tax_id
"""
