"""Flagging minutes of abnormal view or purchase traffic.

Traffic has a daily rhythm, so each minute is compared with the other
minutes of the same hour of day: the baseline is their median and the
spread their median absolute deviation (MAD), both exact (interpolated)
medians.  A baseline group holds one value per minute of that hour over
the days covered, so its size grows with the time span, not with the
number of events.
A minute's robust z-score is ``0.6745 * (count - median) / MAD`` (MAD
floored at 1 for sparse traffic); a score beyond ``threshold`` flags the
minute as a ``spike`` or a ``drop``.  Minutes without any event count as
zero, so outages are caught as well as floods.  The period runs from the
first to the last day of ordinary traffic, so an event with a wrong date
does not fill the baselines with zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.constants import PURCHASE, VIEW
from shopflow.session import checkpoint_root

THRESHOLD = 3.5
# A day with less than this share of an ordinary day's events does not extend the period.
ORDINARY_SHARE = 0.01


def minute_traffic(events: DataFrame) -> DataFrame:
    """Views and purchases for every minute of the period, zeros included.

    The per-minute counts (one row per minute of the time span, however
    many events there are) are checkpointed, so the events are scanned
    once although the span, the baselines and the scores all read them.
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    minute = F.floor(F.unix_seconds("event_time") / 60)
    per_minute = (events.groupBy(minute.alias("minute"))
                  .agg(F.count_if(F.col("event_type") == VIEW).alias("views"),
                       F.count_if(F.col("event_type") == PURCHASE).alias("purchases"))
                  .checkpoint(eager=True))
    days = per_minute.groupBy(F.floor(F.col("minute") / 1440).alias("day")).agg(
        F.min("minute").alias("lo"), F.max("minute").alias("hi"),
        F.sum(F.col("views") + F.col("purchases")).alias("events"))
    # the number of events on the day of the median event
    ordinary = days.agg(F.percentile("events", 0.5, F.col("events")).alias("ordinary"))
    span = days.join(F.broadcast(ordinary), F.col("events") >= ORDINARY_SHARE * F.col("ordinary")).agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    if span is None or span["lo"] is None:
        return per_minute.select(F.timestamp_seconds(F.col("minute") * 60).alias("window_start"),
                                 "views", "purchases").limit(0)
    grid = spark.range(int(span["lo"]), int(span["hi"]) + 1).withColumnRenamed("id", "minute")
    traffic = grid.join(per_minute, "minute", "left").na.fill(0, ["views", "purchases"])
    return traffic.select(F.timestamp_seconds(F.col("minute") * 60).alias("window_start"),
                          F.timestamp_seconds(F.col("minute") * 60 + 60).alias("window_end"),
                          "views", "purchases")


def minute_scores(events: DataFrame) -> DataFrame:
    """Every minute and metric with its count, baseline, spread and robust z-score."""
    traffic = minute_traffic(events)
    long = traffic.select(
        "window_start", "window_end",
        F.expr("stack(2, 'views', views, 'purchases', purchases) as (metric, count)"),
        F.floor((F.unix_seconds("window_start") % 86400) / 3600).alias("_h"))
    medians = long.groupBy("metric", "_h").agg(F.percentile("count", 0.5).alias("expected"))
    with_median = long.join(F.broadcast(medians), ["metric", "_h"])
    spreads = (with_median.withColumn("_dev", F.abs(F.col("count") - F.col("expected")))
               .groupBy("metric", "_h").agg(F.percentile("_dev", 0.5).alias("spread")))
    scored = with_median.join(F.broadcast(spreads), ["metric", "_h"])
    score = F.lit(0.6745) * (F.col("count") - F.col("expected")) / F.greatest(F.col("spread"), F.lit(1))
    return scored.select("window_start", "window_end", "metric", "count",
                         "expected", "spread", score.alias("score"))


def anomalous_minutes(events: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Minutes and metrics whose robust z-score exceeds ``threshold``, with the direction."""
    scores = minute_scores(events)
    return (scores.where(F.abs("score") > threshold)
            .withColumn("direction", F.when(F.col("score") > 0, F.lit("spike")).otherwise(F.lit("drop"))))
