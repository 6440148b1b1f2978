"""Relational building blocks: latest row per key, semi/anti joins, global ranks, upserts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwise.session import stored


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows at the greatest ``order`` per key, ties kept (``rank() == 1``).

    Spark plans the rank filter as a window group limit, so each key's rows are
    cut before the full window is materialised.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rk", F.rank().over(w)).filter(F.col("_rk") == 1).drop("_rk")


def top_of_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key holding ``values`` of the row greatest in ``order`` (then
    greatest in ``values``), as a hash aggregate of ``max(struct)`` with map-side
    partial aggregation instead of a window over the whole table."""
    packed = F.max(F.struct(*[F.col(c) for c in [*order, *values]])).alias("_top")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_top.{c}").alias(c) for c in [*order, *values]])


def having_rows(df: DataFrame, other: DataFrame, on) -> DataFrame:
    """Rows of ``df`` with a match in ``other`` (SQL ``IN`` / ``EXISTS``)."""
    return df.join(other, on, "left_semi")


def lacking_rows(df: DataFrame, other: DataFrame, on) -> DataFrame:
    """Rows of ``df`` with no match in ``other`` (``NOT EXISTS``; NULL keys never match)."""
    return df.join(other, on, "left_anti")


# Ids whose bits are sent to all tasks, some 400 MB; with more of them all rows are shuffled.
MOST_SIFTED = 50_000_000


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", total: str | None = None) -> DataFrame:
    """Number rows 1..N by ``order`` without moving all rows into one task.

    The rows are range-partitioned on the sort key, sorted inside each partition and
    stored with their place: ``monotonically_increasing_id`` holds the partition number
    (high bits) and the position in it (low bits). Counting and numbering both read that
    one copy, so they agree however many partitions there are. Each row is shifted by the
    row count of the partitions before it; that table has one row per partition, so its
    broadcast is bounded by the partition count, not by the data. ``order`` must be a
    total order. With ``total``, the row count N is added.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id())
    ranged = stored(ranged, "rank").withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    )
    counts = ranged.groupBy("_part").agg(F.max("_local").alias("_n"))
    # One row per partition: ordered windows over it are negligible.
    offsets = counts.select(
        "_part",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_off"),
        F.sum("_n").over(Window.partitionBy()).alias("_all"),
    )
    out = ranged.join(F.broadcast(offsets), "_part")
    out = out.withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("int"))
    if total:
        out = out.withColumn(total, F.col("_all").cast("bigint"))
    return out.drop("_mid", "_part", "_local", "_off", "_all")


def sift(rows: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` may be in the first column of ``ids``, and those whose key surely is not.

    So a join with few of the keys has to shuffle few of the rows, and the rest stays where it is. All tasks
    get one bit for the hash of each id, in a field of eight times as many bits; at most an eighth of
    the other rows meets a set bit by chance. ``ids`` is read several times and should be stored.
    """
    n = ids.count()
    if n > MOST_SIFTED:
        return rows, rows.where(F.lit(False))
    bit = lambda c: F.pmod(F.xxhash64(F.col(c).cast("bigint")), F.lit(8 * max(n, 8)))
    place = (F.col("_bit") % 64).cast("int")
    # Spark's shift takes its distance from a column only in SQL.
    field = ids.select(bit(ids.columns[0]).alias("_bit")).withColumn("_place", place).groupBy(F.shiftright("_bit", 6).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, _place)")).alias("_bits")
    )
    met = (F.shiftright(bit(key), 6) == F.col("_word")) & (F.getbit("_bits", (bit(key) % 64).cast("int")) == 1)
    return rows.join(F.broadcast(field), met, "left_semi"), rows.join(F.broadcast(field), met, "left_anti")


def union_distinct(*frames: DataFrame) -> DataFrame:
    """SQL ``UNION``: stacked by column name, repeats removed."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update-else-insert: rows of ``changes`` replace rows of ``target`` with the same key."""
    kept = target.join(changes.select(*keys), list(keys), "left_anti")
    return kept.unionByName(changes.select(*target.columns))



def top_k(df: DataFrame, k: int, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` numbered 1..k; Spark plans the limit as a
    distributed take-ordered, so only k rows per task reach the final merge."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def drill_levels(df: DataFrame, keys: Sequence[str], *measures: Column, name: str = "level") -> DataFrame:
    """``rollup`` over ``keys`` with ``level`` = how many leading keys a row keeps
    (len(keys) for detail rows, 0 for the grand total); a NULL key value stays
    distinct from a rolled-up one through the grouping id."""
    agg = df.rollup(*keys).agg(F.grouping_id().alias("_gid"), *measures)
    n = len(keys)
    level = F.lit(0)
    for kept in range(n, 0, -1):
        gid = (1 << (n - kept)) - 1
        level = F.when(F.col("_gid") == gid, F.lit(kept)).otherwise(level)
    return agg.withColumn(name, level.cast("int")).drop("_gid")


def ancestors(tree: DataFrame, node: str = "node_id", parent: str = "parent_id", depth: int = 3) -> DataFrame:
    """``node, parent, top``: each node's parent and its highest ancestor within
    ``depth`` levels, by chained left self-joins (trees are dimensions, so each
    step joins one pointer per node against the node table)."""
    links = tree.select(F.col(node).alias("_k"), F.col(parent).alias("_up"))
    out = tree.select(node, parent).withColumn("_top", F.col(node)).withColumn("_cur", F.col(parent))
    for _ in range(depth):
        step = out.join(links, out["_cur"] == links["_k"], "left")
        moved = F.col("_cur").isNotNull()
        out = step.select(
            node, parent, F.when(moved, F.col("_cur")).otherwise(F.col("_top")).alias("_top"), F.when(moved, F.col("_up")).alias("_cur")
        )
    return out.select(node, parent, F.col("_top").alias("top"))


def join_on_any(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_key: str, how: str = "inner") -> DataFrame:
    """Join rows of ``left`` to ``right`` when any of ``left_keys`` equals
    ``right_key`` (an OR join) without a nested-loop plan: the candidate keys are
    exploded into an equi-join. Every matching pair of rows appears once; with
    ``how="left"`` a row without any match appears once with NULLs."""
    keys = F.array_distinct(F.array(*[F.col(k) for k in left_keys]))
    if how == "inner":
        keyed = left.withColumn("_key", F.explode(keys))
        return keyed.join(right, keyed["_key"] == right[right_key]).drop("_key")
    if how != "left":
        raise ValueError(f"join type {how} is not supported")
    keyed = left.withColumn("_row", F.monotonically_increasing_id()).withColumn("_key", F.explode(keys))
    joined = keyed.join(right.withColumn("_hit", F.lit(1)), keyed["_key"] == right[right_key], "left")
    row = Window.partitionBy("_row")
    placed = joined.withColumn("_hits", F.count("_hit").over(row)).withColumn("_n", F.row_number().over(row.orderBy("_key")))
    return placed.where("_hit = 1 or (_hits = 0 and _n = 1)").drop("_row", "_key", "_hit", "_hits", "_n")


def label(c: "str | Column", mapping: dict, default=None) -> Column:
    """Code-to-label lookup as a literal map expression (evaluated in generated code)."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    value = F.element_at(F.create_map(*pairs), F.col(c) if isinstance(c, str) else c)
    return value if default is None else F.coalesce(value, F.lit(default))


def optional_filter(df: DataFrame, **conditions) -> DataFrame:
    """Equality filters where an unset value (None or 0) means no filter; a list means membership."""
    for column, value in conditions.items():
        if value is None or (not isinstance(value, bool) and value == 0):
            continue
        if isinstance(value, (list, tuple, set)):
            df = df.filter(F.col(column).isin(list(value)))
        else:
            df = df.filter(F.col(column) == value)
    return df


def sequence_gaps(df: DataFrame, keys: Sequence[str], day: str, name: str = "days_since") -> DataFrame:
    """Days since the previous row of the same key (0 for the first), over a window
    partitioned by the key."""
    prev = F.lag(day).over(Window.partitionBy(*keys).orderBy(day))
    return df.withColumn(name, F.coalesce(F.datediff(F.col(day), prev), F.lit(0)).cast("int"))


def with_total(df: DataFrame, *measures: Column) -> DataFrame:
    """Attach one-row aggregates of ``df`` to every row (a scalar subquery): the
    aggregate row is broadcast through an equi-join on a constant key, so no
    nested-loop join is planned."""
    one = df.agg(*measures).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one), "_one").drop("_one")


def append(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Insert-select: ``rows`` stacked under ``target`` by column name."""
    return target.unionByName(rows.select(*target.columns))


def update_from(target: DataFrame, changes: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Joined update: ``columns`` of matching ``target`` rows take the values of
    ``changes`` (one row per key); other rows are unchanged."""
    renamed = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_hit", F.lit(True))
    out = target.join(renamed, list(keys), "left")
    for c in columns:
        out = out.withColumn(c, F.when(F.col("_hit") == True, F.col(f"_new_{c}")).otherwise(F.col(c)))
    return out.select(*target.columns)


def delete_where(target: DataFrame, doomed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete the ``target`` rows whose key appears in ``doomed``."""
    return target.join(doomed.select(*keys).distinct(), list(keys), "left_anti")


def compare_states(before: DataFrame, after: DataFrame, key: str, missing: dict[str, Column] | None = None) -> DataFrame:
    """What differs between two states of a table with one row per ``key``.

    Returns ``key, change`` (ADDED, REMOVED or CHANGED) and a flag ``<column>_changed`` for every other
    column of ``before``; equal rows are left out. NULLs equal each other. A row that is missing in one
    state counts there with the values of ``missing``, else NULL. Only a hash of each value is shuffled.
    """
    columns, missing = [c for c in before.columns if c != key], missing or {}
    mark = lambda value: F.sha2(F.to_json(F.struct(value.alias("v"))), 256)
    hashed = lambda df, side: df.select(F.col(key), F.struct(*[mark(F.col(c)).alias(c) for c in columns]).alias(side))
    both = hashed(before, "_before").join(hashed(after, "_after"), key, "full")
    value = lambda side, c: F.when(F.col(side).isNull(), mark(missing.get(c, F.lit(None)))).otherwise(F.col(side)[c])
    change = F.when(F.col("_before").isNull(), "ADDED").when(F.col("_after").isNull(), "REMOVED").otherwise("CHANGED")
    rows = both.select(key, change.alias("change"), *[(value("_before", c) != value("_after", c)).alias(f"{c}_changed") for c in columns])
    same = reduce(lambda a, b: a & b, [~F.col(f"{c}_changed") for c in columns], F.lit(True))
    return rows.filter((F.col("change") != "CHANGED") | ~same)


def as_of_join(facts: DataFrame, versions: DataFrame, key: str, day: str, since: str, value: str) -> DataFrame:
    """``facts`` plus the ``value`` that was valid for their ``key`` on their ``day``: the one of the latest
    ``since`` on or before that day, the greatest on a tie, NULL if there is none.

    Facts are first reduced to the days each key is asked for. Those days and the versions are
    put in order per key, where the last version seen is the valid one, and the result is joined
    back by key and day. So no range join is planned, and a key on very many facts
    still has at most two rows per day in its window.
    """
    asked = facts.select(key, F.col(day).alias("_day")).distinct().withColumns({"_asked": F.lit(True), "_value": F.lit(None).cast(versions.schema[value].dataType)})
    known = versions.filter(F.col(since).isNotNull()).groupBy(key, F.to_date(since).alias("_day")).agg(F.max(F.struct(since, value)).alias("_top"))
    known = known.select(key, "_day", F.lit(False).alias("_asked"), F.col("_top")[value].alias("_value"))
    so_far = Window.partitionBy(key).orderBy("_day", "_asked")
    valid = asked.unionByName(known).withColumn(value, F.last("_value", ignorenulls=True).over(so_far)).filter("_asked")
    valid = valid.select(F.col(key).alias("_key"), F.col("_day"), value)
    return facts.join(valid, (facts[key] == F.col("_key")) & (facts[day] == F.col("_day")), "left").drop("_key", "_day")


def version_join(fact: DataFrame, dim: DataFrame, code: str, version: str, how: str = "left") -> DataFrame:
    """Join a versioned dimension on its code and the version stamp the fact row
    carries (an equi-join on both columns, not a range join)."""
    return fact.join(dim, [code, version], how)


def star_join(fact: DataFrame, *dims: tuple[DataFrame, str], how: str = "inner") -> DataFrame:
    """Join a fact to several dimensions, each on its key column. No broadcast is
    forced: adaptive execution broadcasts a dimension once its size is known."""
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, how)
    return out
