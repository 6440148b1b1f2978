"""An address book that grows with the sign-ups: cities, districts and streets with ids that stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwise.operators.relational import global_rank
from orderwise.plans.datasets import read_or_empty
from orderwise.session import stored, work_dir
from orderwise.sources.tables import tables

# Letters of a text that tell two entries apart.
LEVELS = {"city": 19, "district": 19, "street": 59}
BOOK = T.StructType([
    T.StructField("level", T.StringType()), T.StructField("text", T.StringType()), T.StructField("state", T.StringType()), T.StructField("id", T.LongType()),
])


def _entry(level: str) -> Column:
    """The book entry that a sign-up's text stands for, or NULL without a text."""
    text = F.trim(F.substring(F.upper(F.trim(level)), 1, LEVELS[level]))
    state = F.coalesce(F.upper(F.trim("state")), F.lit("")) if level == "city" else F.lit("")
    return F.when(text != "", F.struct(F.lit(level).alias("level"), text.alias("text"), state.alias("state")))


def resolve_addresses(spark, source, *, book: str | None = None) -> DataFrame:
    """City, district and street of every sign-up as ids of the address book in the folder ``book``.

    Texts that differ in case, outer blanks or beyond their first letters share an entry; a city
    belongs to its state. Entries that the book lacks are appended with ids above those it has, so a
    second run adds nothing and later runs keep every id. A missing or blank text has no entry.
    Two runs on one book must not overlap. Returns ``signup_id, city_id, district_id, street_id``.
    """
    path = f"{work_dir(spark, 'resolve_addresses', book)}/address_book.parquet"
    signups = tables(spark, source).signup_requests.select("signup_id", *[_entry(level).alias(level) for level in LEVELS])
    used = signups.select(F.explode(F.array_compact(F.array(*LEVELS))).alias("e")).select("e.*").distinct()
    keys = ["level", "text", "state"]
    known = read_or_empty(spark, path, BOOK)
    new = stored(used.join(known, keys, "left_anti"), "new-addresses")
    if not new.isEmpty():
        highest = known.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        numbered = global_rank(new, [F.asc(k) for k in keys], "_n").select(*keys, (F.lit(highest) + F.col("_n")).cast("long").alias("id"))
        numbered.write.mode("append").parquet(path)
    entries = read_or_empty(spark, path, BOOK)
    # A city holds many sign-ups, so the texts are looked up level by level in joins that can be split.
    for level in LEVELS:
        own = entries.filter(F.col("level") == level).select(F.struct(*keys).alias(level), F.col("id").alias(f"{level}_id"))
        signups = signups.join(own, level, "left").drop(level)
    return signups.select("signup_id", *[f"{level}_id" for level in LEVELS])
