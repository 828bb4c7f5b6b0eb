"""What visitors did with one product over time: carts left behind, views before a purchase.

A visitor's events with a product are put in order by moments, not one by one: all events of
the same time are first reduced to a single row.  So even a robot that requests one page
without end brings no more rows to a task than there are distinct times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.constants import CART, PURCHASE, REMOVE_FROM_CART, VIEW
from shopflow.operators.dedupe import first_deliveries

ABANDONED_AFTER = "60 minutes"
_PAIR = ["user_id", "product_id"]


def abandoned_carts(events: DataFrame, after: str = ABANDONED_AFTER) -> DataFrame:
    """Products put into the cart and not touched again for longer than ``after``.

    One row per such cart event, with the visitor's next cart event, removal or purchase
    of the product, if any.  Where there is none, the cart counts as abandoned once the
    events go on for longer than ``after``.  Events without user, product or time are left
    out, and repeated deliveries count once.
    """
    used = events.where(F.col("event_type").isin(CART, REMOVE_FROM_CART, PURCHASE) & F.col("event_time").isNotNull()
                        & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    end = used.agg(F.max("event_time")).first()[0]
    # of the events of one moment, only the last can be abandoned, and only the first can follow another moment
    event = F.struct("seq", "event_type", "price")
    moments = first_deliveries(used).groupBy(*_PAIR, "event_time").agg(
        F.min(event).alias("first"), F.max(event).alias("last"))
    in_order = Window.partitionBy(*_PAIR).orderBy("event_time")
    followed = moments.withColumn("next", F.lead(F.struct("first.event_type", "event_time")).over(in_order))
    until = F.coalesce("next.event_time", F.lit(end).cast("timestamp"))
    return followed.where((F.col("last.event_type") == CART)
                          & (until > F.col("event_time") + F.expr(f"interval {after}"))).select(
        "last.seq", *_PAIR, F.col("event_time").alias("carted_at"), "last.price",
        F.col("next.event_type").alias("next_type"), F.col("next.event_time").alias("next_at"))


def attributed_purchases(events: DataFrame) -> DataFrame:
    """Each purchase with the buyer's views of the product up to then: how many, the first and the last.

    Views in any session count, however old.  Purchases without user or product have no
    views; repeated deliveries count once.
    """
    once = first_deliveries(events.where(F.col("event_type").isin(VIEW, PURCHASE) & F.col("event_time").isNotNull()))
    is_view = F.col("event_type") == VIEW
    moments = once.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()).groupBy(
        *_PAIR, "event_time").agg(F.count_if(is_view).alias("views"), F.count_if(~is_view).alias("purchases"),
                                  F.max(F.when(is_view, F.col("seq"))).alias("view_seq"))
    so_far = Window.partitionBy(*_PAIR).orderBy("event_time").rowsBetween(Window.unboundedPreceding, 0)
    view_time = F.when(F.col("views") > 0, F.col("event_time"))
    seen = moments.select(
        *_PAIR, "event_time", "purchases", F.sum("views").over(so_far).alias("views_before"),
        F.min(view_time).over(so_far).alias("first_view_time"), F.max(view_time).over(so_far).alias("last_view_time"),
        F.last("view_seq", ignorenulls=True).over(so_far).alias("last_view_seq")).where("purchases > 0")
    return once.where(~is_view).join(seen, [*_PAIR, "event_time"], "left").select(
        "seq", *_PAIR, F.col("event_time").alias("purchase_time"),
        F.coalesce("views_before", F.lit(0)).alias("views_before"),
        "first_view_time", "last_view_time", "last_view_seq")
