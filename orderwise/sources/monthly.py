"""Document tables stored by month and bucketed by document id.

Headers and lines lie in one folder per month of their document's date, and each month in
the same number of buckets by ``doc_id``. A report on a period reads only its months, a join
of headers and lines on ``doc_id`` needs no shuffle, and a change writes only the months it
touches: a snapshot lists the folder of every month, wherever an earlier one left it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTHLY = ("doc_headers", "doc_lines")
# Buckets per month. Two tables join without a shuffle only if they have equally many, so a data set keeps its
# number; large ones want so many that a bucket of one month holds some hundred megabytes.
BUCKETS = 8
UNDATED = "none"  # the month of lines whose document is unknown


def month_of(day: "str | Column") -> Column:
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit(UNDATED))


def write_months(rows: DataFrame, path: str, buckets: int = BUCKETS) -> dict[str, str]:
    """Write ``rows`` (with their ``month``) below the new folder ``path``; returns the folder of every month."""
    spark, table = rows.sparkSession, f"orderwise_{uuid.uuid4().hex}"
    # One task per bucket, so a month gets one file per bucket. Only a table can be written in buckets;
    # dropping it leaves its files, as they lie at a path of their own.
    rows.repartition(buckets, "doc_id").write.partitionBy("month").bucketBy(buckets, "doc_id").sortBy("doc_id").option("path", path).saveAsTable(table)
    months = [row[0].removeprefix("month=") for row in spark.sql(f"SHOW PARTITIONS {table}").toLocalIterator()]
    spark.sql(f"DROP TABLE {table}")
    return {month: f"{path}/month={month}" for month in months}


def read_months(spark: SparkSession, schema: T.StructType, months: dict[str, str], buckets: int) -> DataFrame:
    """The rows of all listed months with the column ``month``, as a table that knows its folders and buckets."""
    table = "orderwise_" + hashlib.md5(repr((schema.names, sorted(months.items()), buckets)).encode()).hexdigest()
    if not months:
        return spark.createDataFrame([], schema.add("month", "string"))
    quoted = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    root = next(iter(months.values())).rsplit("/", 1)[0]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}, month STRING) USING parquet PARTITIONED BY (month) "
        f"CLUSTERED BY (doc_id) SORTED BY (doc_id) INTO {buckets} BUCKETS LOCATION {quoted(root)}"
    )
    places = " ".join(f"PARTITION (month = {quoted(month)}) LOCATION {quoted(path)}" for month, path in months.items())
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {places}")
    return spark.table(table)
