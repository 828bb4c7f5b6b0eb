"""Correcting leaderboard lines that were published without their late messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators import leaderboard, ranking, windows


def _lines(events: DataFrame) -> DataFrame:
    return leaderboard.lines_by_topic(ranking.top_products_per_window(windows.window_counts(events)))


def leaderboard_corrections(events: DataFrame, late: DataFrame) -> DataFrame:
    """Lines that change when late messages count, as they were published and as they should be.

    ``events`` are all product events, ``late`` those of them (``seq``, ``window_start``) that
    the live leaderboard dropped.  Only windows with a late event are computed again, once
    with and once without the late ones.  Returns ``topic, window_start, window_end, published,
    corrected``; ``published`` is null for a window that had no event in time.
    """
    touched = late.groupBy("window_start").agg(F.lit(True).alias("touched"))
    start = F.window("event_time", "1 minute")["start"]
    again = events.withColumn("window_start", start).join(touched, "window_start", "left_semi").drop("window_start")
    in_time = again.join(late.select("seq"), "seq", "left_anti")
    published = _lines(in_time).select("topic", "window_start", F.col("value").alias("published"))
    both = _lines(again).withColumnRenamed("value", "corrected").join(published, ["topic", "window_start"], "left")
    return (both.where(~F.col("published").eqNullSafe(F.col("corrected")))
            .select("topic", "window_start", "window_end", "published", "corrected"))
