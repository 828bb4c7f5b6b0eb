"""Keyed count messages: exporting counts, reading them back and auditing replays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.count_values import encode_count_value
from shopflow.operators.ordered import running_aggregate


def counts_to_messages(counts: DataFrame) -> DataFrame:
    """Add ``msg_key`` (the product id) and ``value`` ``{"productId": ..., "count": ...}``."""
    return (counts.withColumn("msg_key", F.col("product_id"))
            .withColumn("value", encode_count_value("product_id", "count")))


def latest_counts(updates: DataFrame) -> DataFrame:
    """Current count per topic and product: the largest count, and the last seq carrying it.

    Counts only grow, so a replayed (older, smaller) update never wins.
    One aggregate with a partial phase, so a hot product is reduced map-side.
    """
    best = F.max(F.struct(F.col("count").alias("c"), F.col("seq").alias("s")))
    return (updates.groupBy("topic", "product_id").agg(best.alias("_b"))
            .select("topic", "product_id", F.col("_b.c").alias("count"),
                    F.col("_b.s").alias("last_seq")))


def replayed_updates(updates: DataFrame, buckets: int | None = None,
                     bounds: tuple[int, int, int] | None = None) -> DataFrame:
    """Updates whose count does not exceed an earlier count of the same topic and product.

    Adds ``previous_max``, the largest earlier count.  The running maximum
    is a bucketed scan in ``seq`` order, so a hot product is split across
    tasks instead of being scanned in one.
    """
    scanned = running_aggregate(updates, "seq", "previous_max", how="max", value_col="count",
                                keys=["topic", "product_id"], inclusive=False, buckets=buckets,
                                bounds=bounds)
    return (scanned.where(F.col("count") <= F.col("previous_max"))
            .select("seq", "topic", "product_id", "count", "previous_max"))
