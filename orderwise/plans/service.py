"""Support tickets and internal tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwise.functions.columns import code
from orderwise.operators.relational import drill_levels
from orderwise.sources.tables import tables


def ticket_stats(spark, source) -> DataFrame:
    """Support tickets in total and by day, category, sector, agent and requester.

    ``split`` names the division and ``value`` its member (NULL for the total and for tickets
    without one); labels are compared trimmed and upper-cased. All divisions take one scan.
    """
    rows = tables(spark, source).work_items.where(code("kind") == "TICKET")
    splits = {"TOTAL": F.lit(None), "DAY": F.to_date("opened_at")} | {c.upper(): code(c) for c in ("category", "sector", "agent", "requester")}
    member = F.explode(F.array(*[F.struct(F.lit(name).alias("split"), value.cast("string").alias("value")) for name, value in splits.items()]))
    rows = rows.select("opened_at", "closed_at", member.alias("member"))
    hours = F.timestamp_diff("MINUTE", F.col("opened_at"), F.col("closed_at")) / 60
    return rows.groupBy("member.split", "member.value").agg(
        F.count("*").alias("n_tickets"), F.count_if(F.col("closed_at").isNull()).alias("n_open"), F.round(F.avg(hours), 2).alias("mean_hours")
    )


def task_stats(spark, source) -> DataFrame:
    """Tasks created and delivered per day and owner, drilled down to client, project and type.

    A task counts as created on the day it was opened and as delivered on the day it was
    closed, whatever its status says; ``n_open`` counts those created that are not delivered
    yet. ``level`` tells how many of the leading columns a row is about, 0 for the total.
    """
    tasks = tables(spark, source).work_items.where(code("kind") == "TASK").select(
        "opened_at", "closed_at", code("agent").alias("owner"), code("requester").alias("client"), code("project").alias("project"), code("category").alias("type")
    )
    event = lambda at, created: F.struct(F.to_date(at).alias("day"), F.lit(created).alias("created"))
    events = tasks.withColumn("event", F.explode(F.array(event("opened_at", True), event("closed_at", False))))
    events = events.where("event.created or closed_at is not null").select("*", "event.day", "event.created")
    return drill_levels(
        events, ["day", "owner", "client", "project", "type"],
        F.count_if("created").alias("n_created"),
        F.count_if(~F.col("created")).alias("n_delivered"),
        F.count_if(F.col("created") & F.col("closed_at").isNull()).alias("n_open"),
    ).select("level", "day", "owner", "client", "project", "type", "n_created", "n_delivered", "n_open")
