"""Live versions of the dashboards as Structured Streaming jobs.

Each job reads a table as a file stream and keeps its progress in a checkpoint folder, so a
restart resumes where it stopped.

Daily totals are aggregates in Spark's state store: repeats are dropped within the watermark,
which also lets the state of old orders go, and each batch hands over the days whose totals
changed. The newest row of a day holds, so a batch that runs again changes nothing.

The stalled-order job appends what each batch says about an order (first pick-list event, whether
the flow closed, last event) and folds it when asked. Everything is built-in DataFrame work, no
Python UDF.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwise import config as C
from orderwise.functions.columns import code, epoch_micros, money, ts_lit
from orderwise.operators.relational import top_of_key
from orderwise.plans.datasets import read_or_empty
from orderwise.plans.repairs import sync_rows
from orderwise.session import discard, settings, work_dir
from orderwise.sources.tables import SCHEMAS, tables


def stream_table(spark: SparkSession, source, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` of a source as a file stream with its declared schema.

    A table stored as one file is streamed from its folder with a file-name
    filter; a table stored as a folder of part files is streamed directly, a
    new file becoming a new micro-batch.
    """
    path = tables(spark, source).path_of(name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    local = path.startswith("file:") or "://" not in path
    if local and os.path.isfile(path.removeprefix("file:")):
        folder, file_name = os.path.split(path)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def utc_instant(c: "str | F.Column") -> "F.Column":
    """A zone-less timestamp as the instant it names in UTC, whatever the session's time zone.
    Watermarks need an instant, and windows of a day begin at midnight UTC."""
    return F.timestamp_micros(epoch_micros(c))


def day_of(window: str) -> "F.Column":
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(f"{window}.start")) / 86400).cast("int"))


# The state holds a key per order within the watermark, so it lies on the executors' disks, with one bounded cache each.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _keep_totals(spark: SparkSession, daily: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    """Run a streaming aggregate of one row per day and return its table.

    Each batch appends the days whose totals changed, under its number; the newest row of a day
    holds. A batch that runs again after a failure appends equal rows, which changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # The few rows move to one file; the state they come from stays with the task of its partition.
        batch.withColumn("batch", F.lit(batch_id).cast("long")).repartition(1).write.mode("append").parquet(f"{path}/daily")

    with settings(spark, STATE_ON_DISK):
        _run(daily.writeStream.outputMode("update").foreachBatch(write), f"{path}/checkpoint")
    day, *totals = schema.names
    kept = read_or_empty(spark, f"{path}/daily", T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))
    return top_of_key(kept, [day], ["batch"], totals).drop("batch")


# Daily revenue of sales orders.

REVENUE_SCHEMA = T.StructType([
    T.StructField("doc_date", T.DateType()), T.StructField("n_orders", T.LongType()), T.StructField("revenue", T.DecimalType(18, 2)),
    T.StructField("goods", T.DecimalType(18, 2)),
])


def live_daily_revenue(
    spark, source, *, root: str | None = None, max_files: int | None = None, lateness_days: int = 45
) -> DataFrame:
    """Daily order count, revenue and goods of live sales orders as documents arrive.

    An order adds to its day when it first arrives, and takes the same away when it first arrives
    cancelled; an order that is cancelled from the start does both. Repeats of either are dropped, so
    a replayed file changes nothing. Orders may arrive, and be cancelled, up to ``lateness_days`` behind the
    newest order seen; then their state goes and later copies of them are ignored. Returns the maintained table.
    """
    path = work_dir(spark, "live_daily_revenue", root)
    orders = stream_table(spark, source, "doc_headers", max_files).filter(F.col("op").isin(list(C.SALES_OPS)))
    steps = F.array_compact(F.array(F.lit(1), F.when(F.col("cancelled_at").isNotNull(), F.lit(-1))))
    steps = orders.withColumn("created", utc_instant("created_at")).withWatermark("created", f"{int(lateness_days)} days").select(
        "created", "doc_id", "doc_date", "total", "freight", F.explode(steps).alias("step")
    )
    # The table of totals has one row per day and stays in the state store.
    daily = steps.dropDuplicatesWithinWatermark(["doc_id", "step"]).groupBy("doc_date").agg(
        F.sum("step").cast("bigint").alias("n_orders"), money(F.sum(F.col("step") * F.col("total"))).alias("revenue"),
        money(F.sum(F.col("step") * (F.col("total") - F.col("freight")))).alias("goods"),
    )
    return _keep_totals(spark, daily, REVENUE_SCHEMA, path).filter(F.col("n_orders") > 0)


# Orders placed, printed and invoiced per day from the event log.

THROUGHPUT_CODES = {"placed": C.PLACED, "printed": C.PRINTED, "invoiced": C.INVOICED}
THROUGHPUT_SCHEMA = T.StructType([T.StructField("day", T.DateType()), *(T.StructField(name, T.LongType()) for name in THROUGHPUT_CODES)])


def live_throughput(spark, source, *, root: str | None = None, max_files: int | None = None, lateness_days: int = 14) -> DataFrame:
    """Distinct orders placed, printed and invoiced per event day, from the log as it arrives.

    Events may arrive up to ``lateness_days`` behind the newest one seen. A day is a window of the
    stream, and each (order, code, day) counts once in it; when the watermark has passed, the
    state of a day goes and its row stays as it is. So repeats, replays and late rows leave the
    result equal to a count over the whole log.
    """
    path = work_dir(spark, "live_throughput", root)
    events = stream_table(spark, source, "order_log", max_files).withColumn("code", code("code")).filter(
        F.col("code").isin(list(THROUGHPUT_CODES.values()))
    )
    events = events.select("root_id", "code", F.to_date("at").alias("day"), utc_instant("at").alias("event"))
    events = events.withWatermark("event", f"{int(lateness_days)} days").dropDuplicatesWithinWatermark(["root_id", "code", "day"])
    counts = [F.count(F.when(F.col("code") == c, F.lit(1))).alias(name) for name, c in THROUGHPUT_CODES.items()]
    daily = events.groupBy(F.window("event", "1 day").alias("window")).agg(*counts).select(day_of("window").alias("day"), *THROUGHPUT_CODES)
    return _keep_totals(spark, daily, THROUGHPUT_SCHEMA, path)


# Stalled orders: a pick list was made and the flow never closed.

FLOW_SCHEMA = T.StructType([
    T.StructField("root_id", T.LongType()), T.StructField("opened", T.TimestampNTZType()),
    T.StructField("closed", T.BooleanType()), T.StructField("last_at", T.TimestampNTZType()),
    T.StructField("month", T.DateType()),
])


def _flows(events: DataFrame, opened, closed) -> DataFrame:
    """Per order its first opening event, whether its flow closed, and its last event: a minimum, a flag and a
    maximum, so folding repeats or parts in any order gives the same."""
    return events.groupBy("root_id").agg(F.min(opened).alias("opened"), F.max(closed).alias("closed"), F.max("last_at").alias("last_at"))


def live_stalled_orders(
    spark, source, *, root: str | None = None, max_files: int | None = None, horizon_days: int = 40,
    opening: str = C.PICK_MADE, closing=C.FLOW_CLOSING,
) -> DataFrame:
    """Orders with a pick-list event and no closing event, kept current from the log.

    Each batch folds its events to one row per order and appends it under the month of the order's
    last event; nothing stored is read or written again. The result folds the rows of the last two
    horizons once more, so an order expires when its last event lies ``horizon_days`` to twice as
    many days before the newest one, and storage may drop older months at any time. Returned are the
    stalled orders whose first opening event lies within the horizon before the latest event time seen.
    """
    path = work_dir(spark, "live_stalled_orders", root)
    stream = stream_table(spark, source, "order_log", max_files).select("root_id", code("code").alias("code"), F.col("at").alias("last_at"))

    def append(batch: DataFrame, batch_id: int) -> None:
        closed = F.coalesce(F.col("code").isin(list(closing)), F.lit(False))
        flows = _flows(batch, F.when(F.col("code") == opening, F.col("last_at")), closed).withColumn("month", F.trunc("last_at", "month").cast("date"))
        flows.repartitionByRange("month", "root_id").write.mode("append").partitionBy("month").parquet(f"{path}/flows")

    _run(stream.writeStream.foreachBatch(append), f"{path}/checkpoint")
    flows = read_or_empty(spark, f"{path}/flows", FLOW_SCHEMA)
    newest = flows.agg(F.max("month")).first()[0]  # from the folder names
    if newest is not None:
        latest = flows.filter(F.col("month") == F.lit(newest)).agg(F.max("last_at")).first()[0]
        since = latest - dt.timedelta(days=2 * horizon_days)
        flows = flows.filter((F.col("month") >= F.lit(since.date().replace(day=1))) & (F.col("last_at") > ts_lit(since)))
        flows = _flows(flows, F.col("opened"), F.col("closed")).filter(F.col("opened") > ts_lit(latest - dt.timedelta(days=horizon_days)))
    return flows.filter(~F.col("closed")).select("root_id", "opened")


# Storefront stock sync queue.

QUEUE_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("available", T.DecimalType(18, 4)), T.StructField("bucket", T.IntegerType()),
])


def live_sync_queue(spark, source, *, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep the storefront sync queue current from a stream of changed documents:
    each batch's products and the kits holding them, with fresh availability,
    are upserted by product id (a replayed batch writes the same rows)."""
    path = work_dir(spark, "live_sync_queue", root)
    t = tables(spark, source)
    stream = stream_table(spark, source, "doc_headers", max_files).select("doc_id", "doc_date")

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        # Lines stored by month are read for the batch's months only.
        lines = t.between(*batch.agg(F.min("doc_date"), F.max("doc_date")).first()).doc_lines
        products = lines.join(batch.select("doc_id"), "doc_id", "left_semi").select("product_id").distinct()
        rows = sync_rows(t, products).withColumn("bucket", F.pmod(F.xxhash64("product_id"), F.lit(64)).cast("int"))
        run = f"{path}/_staging/{batch_id}-{uuid.uuid4().hex}"
        # Staged once, so availability is not recomputed for each step below.
        rows.select(*QUEUE_SCHEMA.fieldNames()).write.parquet(f"{run}/rows")
        rows = s.read.schema(QUEUE_SCHEMA).parquet(f"{run}/rows")
        buckets = [r[0] for r in rows.select("bucket").distinct().collect()]
        if not buckets:
            return
        current = read_or_empty(s, f"{path}/queue", QUEUE_SCHEMA).filter(F.col("bucket").isin(buckets))
        merged = current.join(rows.select("product_id"), "product_id", "left_anti").unionByName(rows.select(*QUEUE_SCHEMA.fieldNames()))
        merged.write.parquet(f"{run}/queue")
        s.read.schema(QUEUE_SCHEMA).parquet(f"{run}/queue").repartitionByRange("bucket", "product_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "bucket"
        ).parquet(f"{path}/queue")
        discard(s, run)

    _run(stream.writeStream.foreachBatch(merge), f"{path}/checkpoint")
    return read_or_empty(spark, f"{path}/queue", QUEUE_SCHEMA).select("product_id", "kind", "available")


# Batch statements of what each live job converges to over the whole table (DuckDB).

LIVE_DAILY_REVENUE_SQL = """
SELECT doc_date, count(*)::BIGINT AS n_orders, CAST(sum(total) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(total - freight) AS DECIMAL(18,2)) AS goods
FROM doc_headers WHERE op IN (500, 501, 502, 503) AND cancelled_at IS NULL GROUP BY doc_date
"""

LIVE_THROUGHPUT_SQL = """
SELECT CAST("at" AS DATE) AS day,
       count(DISTINCT root_id) FILTER (WHERE upper(trim(code)) = 'P')::BIGINT AS placed,
       count(DISTINCT root_id) FILTER (WHERE upper(trim(code)) = 'I')::BIGINT AS printed,
       count(DISTINCT root_id) FILTER (WHERE upper(trim(code)) = 'V')::BIGINT AS invoiced
FROM order_log WHERE upper(trim(code)) IN ('P', 'I', 'V') GROUP BY 1
"""

LIVE_STALLED_ORDERS_SQL = """
WITH e AS (SELECT root_id, upper(trim(code)) AS c, "at" FROM order_log),
s AS (
  SELECT root_id, min("at") FILTER (WHERE c = 'E') AS opened,
         count(*) FILTER (WHERE c IN ('V', 'T', 'C', 'N', 'R', 'F')) AS closed
  FROM e GROUP BY root_id
)
SELECT root_id, opened FROM s
WHERE opened IS NOT NULL AND closed = 0 AND opened > (SELECT max("at") FROM order_log) - INTERVAL 40 DAY
"""

LIVE_SYNC_QUEUE_SQL = """
WITH prods AS (SELECT DISTINCT product_id FROM doc_lines),
w AS (
  SELECT product_id FROM prods
  UNION SELECT kit_id FROM kit_components WHERE component_id IN (SELECT product_id FROM prods)
), item AS (
  SELECT product_id, on_hand - reserved AS available FROM stock_levels
), cap AS (
  SELECT k.kit_id, min(CASE WHEN p.allow_negative THEN 1000 ELSE floor(coalesce(i.available, 0) / k.qty) END) AS available
  FROM kit_components k LEFT JOIN item i ON i.product_id = k.component_id LEFT JOIN products p ON p.product_id = k.component_id
  WHERE k.qty > 0 GROUP BY k.kit_id
)
SELECT w.product_id,
       CASE WHEN w.product_id IN (SELECT kit_id FROM kit_components) THEN 'KIT' ELSE 'ITEM' END AS kind,
       CAST(CASE WHEN w.product_id IN (SELECT kit_id FROM kit_components) THEN cap.available ELSE coalesce(item.available, 0) END AS DECIMAL(18,4)) AS available
FROM w LEFT JOIN products p USING (product_id) LEFT JOIN cap ON cap.kit_id = w.product_id LEFT JOIN item USING (product_id)
WHERE NOT coalesce(p.allow_negative, false)
"""
