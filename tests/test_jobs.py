"""Invariants of the maintenance jobs and the streams on the generated tables."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwise.plans import partners
from orderwise.sources.tables import TABLE_NAMES, Tables
from orderwise.streaming import live
from tests.helpers import D, day, frame, header, ts
from tests.oracle import assert_matches


def test_import_then_rerun_adds_nothing(spark, sf001, scratch):
    first = partners.import_subscriptions(spark, sf001, out=f"{scratch}/s1")
    rows = first.collect()
    pending = Tables(spark, sf001).signup_requests.filter(F.coalesce("pending", F.lit(True))).count()
    assert len(rows) == pending
    imported = [r for r in rows if r.outcome == "IMPORTED"]
    assert all(r.doc_id is not None for r in imported) and len({r.doc_id for r in imported}) == len(imported)
    assert all(r.doc_id is None for r in rows if r.outcome == "REJECTED")
    before = Tables(spark, sf001)
    top = before.partners.agg(F.max("partner_id")).collect()[0][0]
    created = [r.partner_id for r in rows if r.partner_created]
    assert len(set(created)) == len(created) and all(p > top for p in created)
    after = Tables(spark, f"{scratch}/s1")
    assert after.partners.count() == before.partners.count() + len(created)
    assert after.doc_headers.filter(F.col("op") == 574).count() == len(imported)
    assert after.doc_lines.count() == before.doc_lines.count() + len(imported)
    assert partners.import_subscriptions(spark, f"{scratch}/s1", out=f"{scratch}/s2").count() == 0


def test_merge_keeps_reference_totals_and_rejects_unknown_survivors(spark, sf001, scratch):
    t = Tables(spark, sf001)
    ids = [r.partner_id for r in t.partners.orderBy("partner_id").limit(3).collect()]
    mapping = spark.createDataFrame([(ids[1], ids[0]), (ids[2], ids[1]), (ids[0], -5)], "duplicate_id long, survivor_id long")
    mapping = mapping.filter(F.col("survivor_id") != -5).unionByName(spark.createDataFrame([(10**12, -5)], "duplicate_id long, survivor_id long"))
    out = partners.merge_partners(spark, sf001, mapping=mapping, out=f"{scratch}/m")
    totals = out.agg(F.sum("n_docs"), F.sum("n_entries")).collect()[0]
    assert totals[0] == t.doc_headers.filter(F.col("partner_id").isNotNull()).count()
    assert totals[1] == t.ledger_entries.filter(F.col("partner_id").isNotNull()).count()
    left = {r.partner_id for r in out.collect()}
    assert ids[1] not in left and ids[2] not in left and ids[0] in left
    assert spark.read.parquet(f"{scratch}/m/merge_rejects.parquet").count() == 1


def test_backfill_writes_the_filled_partners(spark, sf001, scratch):
    result = partners.backfill_partners(spark, sf001, out=f"{scratch}/b")
    filled = {r.doc_id: r.partner_id for r in result.filter("filled").collect()}
    headers = Tables(spark, f"{scratch}/b").doc_headers.filter(F.col("doc_id").isin(list(filled) or [-1]))
    assert {r.doc_id: r.partner_id for r in headers.collect()} == filled


def _split(src: str, dest: str, name: str, parts: int, repeat: bool = True, arrival: str | None = None) -> None:
    """Cut a table into part files (and repeat the first one) to feed a stream; ``arrival`` names the column
    whose order the rows arrive in. Files are streamed by age, so each one gets its own time."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    table = table.sort_by(arrival) if arrival else table
    os.makedirs(os.path.join(dest, f"{name}.parquet"), exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts + repeat):
        file = os.path.join(dest, f"{name}.parquet", f"part-{i if i < parts else 999:03d}.parquet")
        pq.write_table(table.slice(i % parts * step, step), file)
        os.utime(file, (1_000_000_000 + i, 1_000_000_000 + i))


def _base_with(spark, sf: str, dest: str, name: str) -> Tables:
    frames = {n: Tables(spark, sf)[n] for n in TABLE_NAMES if n != name}
    return Tables(spark, dest, frames=frames)


def test_live_throughput_restarts_and_ignores_replayed_files(spark, sf001, scratch):
    src, root = f"{scratch}/src", f"{scratch}/live"
    _split(sf001, src, "order_log", 4, repeat=False, arrival="received_at")
    os.rename(f"{src}/order_log.parquet/part-003.parquet", f"{scratch}/last")
    live.live_throughput(spark, src, root=root, max_files=1)
    os.rename(f"{scratch}/last", f"{src}/order_log.parquet/part-003.parquet")
    shutil.copy(f"{src}/order_log.parquet/part-000.parquet", f"{src}/order_log.parquet/part-999.parquet")
    out = live.live_throughput(spark, src, root=root, max_files=1)
    assert_matches(out, sf001, live.LIVE_THROUGHPUT_SQL)


def test_every_part_of_a_live_total_has_a_task_of_its_own(spark, sf001, scratch):
    task = F.udf(lambda: TaskContext.get().taskAttemptId(), "long").asNondeterministic()
    days = live.stream_table(spark, sf001, "doc_headers").groupBy("doc_date").agg(F.count("*").alias("n")).withColumn("task", task())
    schema = T.StructType([T.StructField("doc_date", T.DateType()), T.StructField("n", T.LongType()), T.StructField("task", T.LongType())])
    out = live._keep_totals(spark, days, schema, f"{scratch}/live")
    assert out.select("task").distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_live_daily_revenue_matches_batch_over_many_batches(spark, sf001, scratch):
    src = f"{scratch}/src"
    _split(sf001, src, "doc_headers", 3, arrival="created_at")
    out = live.live_daily_revenue(spark, src, root=f"{scratch}/live", max_files=1)
    assert_matches(out, sf001, live.LIVE_DAILY_REVENUE_SQL)


def test_live_totals_keep_their_state_on_disk(spark, sf001, scratch):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    live.live_daily_revenue(spark, sf001, root=f"{scratch}/live")
    with open(f"{scratch}/live/checkpoint/offsets/0") as first:
        assert "RocksDBStateStoreProvider" in first.read()
    assert spark.conf.get(key) == before


def test_live_daily_revenue_takes_back_cancelled_orders(spark, scratch):
    """Orders arrive up to 14 days late, are cancelled afterwards, and come twice."""
    first, second = header(1, 500, "2025-03-20", "10", "1"), header(2, 502, "2025-03-06", "20", "2")
    gone = header(3, 501, "2025-03-19", "40", "4", cancelled_at=ts("2025-03-19 12:00:00"))
    cancelled = {**first, "cancelled_at": ts("2025-04-01 09:00:00")}
    later = header(4, 503, "2025-04-02", "80", "8")
    files = [[first], [second, gone, first], [later, cancelled], [second, cancelled, gone]]
    for k, rows in enumerate(files):
        frame(spark, "doc_headers", rows).coalesce(1).write.mode("append").parquet(f"{scratch}/src/doc_headers.parquet")
        out = live.live_daily_revenue(spark, f"{scratch}/src", root=f"{scratch}/live")
        if k == 1:
            assert {r.doc_date: r.n_orders for r in out.collect()} == {day("2025-03-20"): 1, day("2025-03-06"): 1}
    assert sorted(map(tuple, out.collect())) == [
        (day("2025-03-06"), 1, D("20.00"), D("18.00")), (day("2025-04-02"), 1, D("80.00"), D("72.00")),
    ]


def test_live_stalled_orders_matches_batch_over_many_batches(spark, sf001, scratch):
    src = f"{scratch}/src"
    _split(sf001, src, "order_log", 3)
    out = live.live_stalled_orders(spark, src, root=f"{scratch}/live", max_files=1)
    assert_matches(out, sf001, live.LIVE_STALLED_ORDERS_SQL)


def test_live_sync_queue_matches_batch_over_many_batches(spark, sf001, scratch):
    src = f"{scratch}/src"
    _split(sf001, src, "doc_headers", 3)
    out = live.live_sync_queue(spark, _base_with(spark, sf001, src, "doc_headers"), root=f"{scratch}/live", max_files=1)
    assert_matches(out, sf001, live.LIVE_SYNC_QUEUE_SQL)


def test_every_report_runs_on_odd_rows(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder")
    from orderwise.plans import finance, fulfilment, margins, sales, stock
    from orderwise.operators import catalogue

    for module in (catalogue, sales, margins, stock, fulfilment, finance):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = fn.__code__
                if code.co_argcount >= 2 and code.co_varnames[:2] == ("spark", "source"):
                    if name == "clean_order_log":
                        continue
                    fn(spark, odd).count()


def test_live_stalled_orders_survives_a_restart(spark, sf001, scratch):
    src = f"{scratch}/src"
    _split(sf001, src, "order_log", 4, repeat=False)
    os.remove(os.path.join(src, "order_log.parquet", "part-003.parquet"))
    root = f"{scratch}/live"
    live.live_stalled_orders(spark, src, root=root, max_files=1)
    _split(sf001, src, "order_log", 4, repeat=True)
    out = live.live_stalled_orders(spark, src, root=root, max_files=1)
    assert_matches(out, sf001, live.LIVE_STALLED_ORDERS_SQL)
