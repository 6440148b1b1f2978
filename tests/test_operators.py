"""Relational building blocks on small hand-made frames."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderwise.functions.columns import format_date
from orderwise.operators import relational as R
from tests.helpers import day, ts


def test_global_rank_matches_row_number_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"), F.col("id"))
    ranked = R.global_rank(df, [F.desc("v"), F.asc("id")], total="n")
    expect = df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("v"), F.asc("id"))))
    got = {(r.id, r.rank) for r in ranked.collect()}
    assert got == {(r.id, r.rank) for r in expect.collect()}
    assert {r.n for r in ranked.select("n").distinct().collect()} == {5000}


def test_top_k_and_ties(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 9), (4, 1)], "id int, v int")
    rows = R.top_k(df, 2, [F.desc("v"), F.asc("id")]).orderBy("rank").collect()
    assert [(r.id, r.rank) for r in rows] == [(3, 1), (1, 2)]


def test_latest_per_key_keeps_ties_and_top_of_key_picks_highest(spark):
    df = spark.createDataFrame(
        [(1, 10, 3.0), (1, 10, 4.0), (1, 9, 9.0), (2, 5, 1.0)], "k int, ts int, amount double"
    )
    latest = R.latest_per_key(df, ["k"], [F.desc("ts")])
    assert sorted((r.k, r.amount) for r in latest.collect()) == [(1, 3.0), (1, 4.0), (2, 1.0)]
    top = R.top_of_key(df, ["k"], ["ts"], ["amount"])
    assert sorted((r.k, r.ts, r.amount) for r in top.collect()) == [(1, 10, 4.0), (2, 5, 1.0)]


def test_drill_levels_keeps_null_keys_apart_from_subtotals(spark):
    df = spark.createDataFrame([("A", None, 1), ("A", "x", 2), ("B", "y", 4)], "a string, b string, v int")
    out = R.drill_levels(df, ["a", "b"], F.sum("v").alias("v"))
    rows = sorted((r.level, r.a or "", r.b or "", r.v) for r in out.collect())
    assert rows == [(0, "", "", 7), (1, "A", "", 3), (1, "B", "", 4), (2, "A", "", 1), (2, "A", "x", 2), (2, "B", "y", 4)]


def test_ancestors_up_to_depth(spark):
    tree = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 3), (5, 4)], "node_id int, parent_id int")
    out = {r.node_id: r.top for r in R.ancestors(tree, depth=3).collect()}
    assert out == {1: 1, 2: 1, 3: 1, 4: 1, 5: 2}


def test_join_on_any_meets_each_pair_once(spark):
    left = spark.createDataFrame([(1, 10, 20), (2, 30, 30), (3, 40, 50)], "id int, k1 int, k2 int")
    right = spark.createDataFrame([(10, "a"), (20, "b"), (30, "c")], "key int, tag string")
    out = sorted((r.id, r.tag) for r in R.join_on_any(left, right, ["k1", "k2"], "key").collect())
    assert out == [(1, "a"), (1, "b"), (2, "c")]


def test_label_optional_filter_gaps_and_totals(spark):
    df = spark.createDataFrame([(1, "E", "2025-01-01"), (1, "P", "2025-01-11"), (2, None, "2025-01-14")], "k int, s string, d string")
    df = df.withColumn("d", F.to_date("d"))
    labelled = df.select(R.label("s", {"E": "PAID", "P": "PENDING"}, "UNKNOWN").alias("l")).collect()
    assert [r.l for r in labelled] == ["PAID", "PENDING", "UNKNOWN"]
    assert R.optional_filter(df, k=None, s=0).count() == 3
    assert R.optional_filter(df, k=[1]).count() == 2
    gaps = sorted((r.k, r.days_since) for r in R.sequence_gaps(df, ["k"], "d").collect())
    assert gaps == [(1, 0), (1, 10), (2, 0)]
    total = R.with_total(df, F.count(F.lit(1)).alias("n")).select("n").distinct().collect()
    assert [r.n for r in total] == [3]


def test_upsert_and_union_distinct(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(2, "z"), (3, "w")], "k int, v string")
    assert sorted(tuple(r) for r in R.upsert(a, b, ["k"]).collect()) == [(1, "x"), (2, "z"), (3, "w")]
    assert R.union_distinct(a, a, b).count() == 4


def test_write_helpers(spark):
    t = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], "k int, v string, n int")
    ch = spark.createDataFrame([(2, "z")], "k int, v string")
    assert sorted(tuple(r) for r in R.update_from(t, ch, ["k"], ["v"]).collect()) == [(1, "a", 1), (2, "z", 2)]
    assert [r.k for r in R.delete_where(t, ch, ["k"]).collect()] == [1]
    assert R.append(t, t.select("n", "v", "k")).count() == 4


def test_compare_states(spark):
    schema = "id long, a string, b array<string>"
    before = spark.createDataFrame([(1, "x", ["p"]), (2, None, []), (3, "x", None), (4, "x", ["p", "q"])], schema)
    after = spark.createDataFrame([(2, None, []), (3, None, None), (4, "x", ["q", "p"]), (5, "x", [])], schema)
    missing = {"b": F.array().cast("array<string>")}
    rows = {tuple(r) for r in R.compare_states(before, after, "id", missing).collect()}
    assert rows == {(1, "REMOVED", True, True), (3, "CHANGED", True, False), (4, "CHANGED", False, True), (5, "ADDED", True, False)}
    turned = {"ADDED": "REMOVED", "REMOVED": "ADDED", "CHANGED": "CHANGED"}
    assert {tuple(r) for r in R.compare_states(after, before, "id", missing).collect()} == {(i, turned[c], *f) for i, c, *f in rows}


def test_as_of_join(spark):
    facts = spark.createDataFrame([(1, day("2025-01-01")), (1, day("2025-01-05")), (1, day("2025-01-05")), (1, day("2025-02-01")), (2, day("2025-01-05")), (None, None)], "k long, d date")
    at = lambda text, amount, k=1: (k, ts(text), amount)
    versions = spark.createDataFrame([
        at("2025-01-05 23:00:00", 3), at("2025-01-05 08:00:00", 9), at("2025-01-05 23:00:00", 4), at("2025-01-20 00:00:00", 5),
        at("2025-02-01 12:00:00", None), at("2025-03-01 00:00:00", 7), at("2025-01-06 00:00:00", 1, 2), (None, None, 8),
    ], "k long, since timestamp_ntz, v int")
    joined = R.as_of_join(facts, versions, "k", "d", "since", "v")
    got = sorted(((r.k, str(r.d), r.v) for r in joined.collect()), key=str)
    assert got == sorted([(1, "2025-01-01", None), (1, "2025-01-05", 4), (1, "2025-01-05", 4), (1, "2025-02-01", 5), (2, "2025-01-05", None), (None, "None", None)], key=str)
    assert "NestedLoop" not in joined._jdf.queryExecution().executedPlan().toString()

def test_combine_sources_stacks_each_table(spark, sf001):
    from orderwise.sources.tables import Tables, combine_sources

    both = combine_sources(spark, sf001, sf001)
    assert both.sellers.count() == 2 * Tables(spark, sf001).sellers.count()


def test_version_and_star_joins(spark):
    fact = spark.createDataFrame([(1, 500, 2), (2, 500, 1), (3, 501, 9)], "doc int, op int, op_version int")
    ops = spark.createDataFrame([(500, 1, "web v1"), (500, 2, "web v2"), (501, 1, "phone")], "op int, op_version int, name string")
    got = sorted((r.doc, r.name) for r in R.version_join(fact, ops, "op", "op_version").collect())
    assert got == [(1, "web v2"), (2, "web v1"), (3, None)]
    names = spark.createDataFrame([(1, "a"), (2, "b")], "doc int, who string")
    assert R.star_join(fact, (names, "doc")).count() == 2


def test_matching_and_lacking_rows(spark):
    rows = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    other = spark.createDataFrame([(2,), (2,), (None,)], "k int")
    assert [r.k for r in R.having_rows(rows, other, "k").collect()] == [2]
    assert {r.k for r in R.lacking_rows(rows, other, "k").collect()} == {1, None}


def test_date_styles(spark):
    at = spark.createDataFrame([(ts("2025-03-09 07:05:04.120"),)], "t timestamp_ntz")
    shown = at.select(*[format_date("t", style) for style in (103, 106, 108, 114, 120)]).first()
    assert tuple(shown) == ("09/03/2025", "09 Mar 2025", "07:05:04", "07:05:04:120", "2025-03-09 07:05:04")


def test_sifted_rows_hold_every_match_and_few_others(spark):
    rows = spark.range(-2000, 8000).select(F.when(F.col("id") != 5000, F.col("id")).alias("k"), F.lit("x").alias("v"))
    ids = spark.range(0, 1000).withColumnRenamed("id", "doc_id")
    near, others = R.sift(rows, ids, "k")
    found = [r.k for r in near.collect()]
    assert set(range(1000)) <= set(found) and len(found) < 1000 + 9000 / 6
    assert sorted([*found, *(r.k for r in others.collect())], key=str) == sorted([r.k for r in rows.collect()], key=str)
    none, everything = R.sift(rows, ids.limit(0), "k")
    assert none.isEmpty() and everything.count() == 10_000
