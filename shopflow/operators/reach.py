"""How many different visitors products reach, from summaries that can be merged.

Distinct counts cannot be added up: a visitor of two minutes would count twice.  Stored
summaries therefore hold a HyperLogLog sketch of the visitors.  Sketches merge in any order and
any number of times without counting a visitor again, and never exceed a fixed size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.constants import PURCHASE, VIEW

# 2**13 registers: a standard error of 1.2 %, in at most 8 KB a sketch.
SKETCH_BITS = 13


def minute_reach(events: DataFrame, window: str = "1 minute") -> DataFrame:
    """Sketches of the viewers and buyers of each product per window.

    Returns ``window_start, product_id, viewers, buyers``, both binary.
    """
    def visitors(event_type: str) -> Column:
        return F.hll_sketch_agg(F.when(F.col("event_type") == event_type, F.col("user_id")), SKETCH_BITS)

    return (events.groupBy(F.window("event_time", window).alias("window"), "product_id")
            .agg(visitors(VIEW).alias("viewers"), visitors(PURCHASE).alias("buyers"))
            .select(F.col("window.start").alias("window_start"), "product_id", "viewers", "buyers"))


def daily_reach(summaries: DataFrame) -> DataFrame:
    """Estimated distinct viewers and buyers per UTC day and product, from stored summaries alone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("window_start") / 86400).cast("int"))
    return summaries.groupBy(day.alias("day"), "product_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("viewers"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"))
