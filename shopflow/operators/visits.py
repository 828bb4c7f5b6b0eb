"""Cutting each user's events into visits by inactivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.constants import PURCHASE, VIEW

INACTIVITY = "30 minutes"


def visitor_sessions(events: DataFrame, inactivity: str = INACTIVITY) -> DataFrame:
    """One row per visit: a user's events with no gap longer than ``inactivity``.

    Events of any type count; those without a user or a time are left out.

    Events in one time slot as long as ``inactivity`` always belong to the same
    visit, so the visits follow from the first and last event of each slot.  Only
    these are put in order: for the busiest user as many rows as the period has
    slots, however many events there are.
    """
    slotted = events.where("user_id is not null and event_time is not null").withColumn(
        "slot", F.window("event_time", inactivity)["start"])
    slots = slotted.groupBy("user_id", "slot").agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    before = F.lag("last_time").over(in_order)
    opens = before.isNull() | (F.col("first_time") > before + F.expr(f"interval {inactivity}"))
    visits = (slots.withColumn("opened", F.when(opens, F.col("first_time")))
              .select("user_id", "slot", F.max("opened").over(in_order).alias("session_start")))
    per_product = slotted.groupBy("user_id", "slot", "product_id").agg(
        F.max("event_time").alias("last_time"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == VIEW).alias("views"),
        F.count_if(F.col("event_type") == PURCHASE).alias("purchases"))
    return per_product.join(visits, ["user_id", "slot"]).groupBy("user_id", "session_start").agg(
        F.max("last_time").alias("session_end"), F.sum("events").alias("events"),
        F.sum("views").alias("views"), F.sum("purchases").alias("purchases"),
        F.countDistinct("product_id").alias("products"))
