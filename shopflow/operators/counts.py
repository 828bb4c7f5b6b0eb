"""Counting per product, per category and over time buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.constants import CART, PURCHASE, VIEW


def usable_events(events: DataFrame, require_time: bool = True) -> DataFrame:
    """Events that are counted: exactly ``view`` or ``purchase`` with a product (and a time)."""
    cond = F.col("event_type").isin(VIEW, PURCHASE) & F.col("product_id").isNotNull()
    if require_time:
        cond = cond & F.col("event_time").isNotNull()
    return events.where(cond)


def view_purchase_aggs():
    return [F.count_if(F.col("event_type") == VIEW).alias("views"),
            F.count_if(F.col("event_type") == PURCHASE).alias("purchases")]


def product_counts(ids: DataFrame, by=("topic", "product_id")) -> DataFrame:
    """Number of rows per key.

    One partial/final hash aggregate, so a hot product is pre-counted map-side.
    """
    return ids.groupBy(*by).agg(F.count(F.lit(1)).alias("count"))


def product_conversion(events: DataFrame) -> DataFrame:
    """Views, purchases and purchases / views per product (null ratio without views)."""
    counts = usable_events(events, require_time=False).groupBy("product_id").agg(*view_purchase_aggs())
    return counts.withColumn(
        "ratio", F.when(F.col("views") > 0, F.col("purchases").cast("double") / F.col("views")))


def category_window_counts(events: DataFrame, window: str = "1 hour") -> DataFrame:
    """Views and purchases per time window and the row's own category (null is its own group)."""
    w = F.window("event_time", window)
    return (usable_events(events)
            .groupBy(w.alias("window"), "category_code")
            .agg(*view_purchase_aggs())
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    "category_code", "views", "purchases"))


def session_funnel(events: DataFrame, window: str = "1 day") -> DataFrame:
    """Per time window: sessions that viewed, carted and purchased, and the step rates.

    A session reaches a step in a window when it has an event of exactly
    that type (``view``, ``cart``, ``purchase``) there; rows without a time
    or session are left out.  Rates are shares of the viewing sessions (null when no
    session viewed).  Per-session flags are one partial/final aggregate, so
    a very busy session is reduced map-side; the per-window sums are small.
    """
    steps = events.where(F.col("event_time").isNotNull() & F.col("user_session").isNotNull()
                         & F.col("event_type").isin(VIEW, CART, PURCHASE))
    per_session = (steps.groupBy(F.window("event_time", window).alias("window"), "user_session")
                   .agg(F.max((F.col("event_type") == VIEW).cast("int")).alias("v"),
                        F.max((F.col("event_type") == CART).cast("int")).alias("c"),
                        F.max((F.col("event_type") == PURCHASE).cast("int")).alias("p")))
    per_window = per_session.groupBy("window").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("v").cast("long").alias("viewed"),
        F.sum("c").cast("long").alias("carted"),
        F.sum("p").cast("long").alias("purchased"),
        F.sum(F.col("v") * F.col("c")).alias("viewed_carted"),
        F.sum(F.col("v") * F.col("p")).alias("viewed_purchased"))

    def rate(step):
        return F.when(F.col("viewed") > 0, F.col(step) / F.col("viewed"))

    return per_window.select(F.col("window.start").alias("window_start"),
                             F.col("window.end").alias("window_end"),
                             "sessions", "viewed", "carted", "purchased",
                             rate("viewed_carted").alias("cart_rate"),
                             rate("viewed_purchased").alias("purchase_rate"))


def brand_window_counts(events: DataFrame, window: str = "1 day") -> DataFrame:
    """Views, purchases and distinct products per time window and brand (exact text).

    Brands are compared exactly as written (case, spaces, non-ASCII), and
    rows without a brand are left out.  The distinct product count is
    Spark's two-phase distinct aggregation, which first reduces to
    (window, brand, product) so a busy brand is split across tasks.
    """
    usable = usable_events(events).where(F.col("brand").isNotNull())
    return (usable.groupBy(F.window("event_time", window).alias("window"), "brand")
            .agg(*view_purchase_aggs(), F.countDistinct("product_id").alias("products"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    "brand", "views", "purchases", "products"))
