"""Per-window product counts, first-seen categories and merging of stored partials."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.constants import PURCHASE, VIEW, WINDOW

WINDOW_COUNT_COLUMNS = ["window_start", "window_end", "product_id", "views", "purchases",
                        "category_code", "first_event_time", "first_seq"]


def window_counts(events: DataFrame, window: str = WINDOW, time_col: str = "event_time",
                  order_col: str = "seq", first_seen: bool = True) -> DataFrame:
    """Views, purchases and the first-seen category per (window, product).

    ``events`` holds the rows to count; a type other than view or purchase
    still creates a row with zero counts.  The category is that of the
    product's row with the smallest ``(time, seq)`` in the window, kept
    even when it is null; a later non-null category does not replace it.
    One hash-partitioned aggregate with a map-side partial phase, so a hot
    product is pre-counted before the shuffle.  The first-seen columns
    need a struct-valued minimum, which Spark runs as a sort-based
    aggregate; with ``first_seen=False`` they are left out and the counts
    use a hash aggregate.
    """
    counts = [F.count_if(F.col("event_type") == VIEW).alias("views"),
              F.count_if(F.col("event_type") == PURCHASE).alias("purchases")]
    grouped = events.groupBy(F.window(time_col, window).alias("window"), "product_id")
    if not first_seen:
        return grouped.agg(*counts).select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            "product_id", "views", "purchases")
    first = F.min(F.struct(F.col(time_col).alias("t"), F.col(order_col).alias("s"),
                           F.col("category_code").alias("c")))
    return (events
            .groupBy(F.window(time_col, window).alias("window"), "product_id")
            .agg(*counts, first.alias("first"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    "product_id", "views", "purchases",
                    F.col("first.c").alias("category_code"),
                    F.col("first.t").alias("first_event_time"),
                    F.col("first.s").alias("first_seq")))


def merge_window_partials(partials: DataFrame, *more: DataFrame,
                          window: str | None = None) -> DataFrame:
    """Combine partial count rows (from shards, or finer windows) per window and product.

    Several partial tables may be given; they are merged as one.

    A table without ``shard_id``, such as one merged before, counts as a shard of its own.
    Identical rows of a shard count once.  Counts are summed; the category and first
    event come from the row with the smallest
    ``(first_event_time, first_seq, shard_id)``, kept even when the
    category is null.  With ``window`` the rows are first re-bucketed into
    that coarser window of ``window_start`` (minutes to days, say); the
    result equals aggregating the events directly.  Both the de-duplication
    and the merge aggregate partially before their shuffle, so neither a
    flood of copies nor a hot product lands whole in one task.
    """
    tables = [t if "shard_id" in t.columns else t.withColumn("shard_id", F.lit(-n).cast("long"))
              for n, t in enumerate((partials, *more), 1)]
    partials = reduce(DataFrame.unionByName, tables)
    deduped = partials.dropDuplicates()
    if window is not None:
        bucket = F.window("window_start", window)
        deduped = (deduped.withColumn("_w", bucket)
                   .withColumn("window_start", F.col("_w.start"))
                   .withColumn("window_end", F.col("_w.end"))
                   .drop("_w"))
    first = F.min(F.struct(F.col("first_event_time").alias("t"), F.col("first_seq").alias("s"),
                           F.col("shard_id").alias("h"), F.col("category_code").alias("c")))
    return (deduped.groupBy("window_start", "product_id")
            .agg(F.max("window_end").alias("window_end"),
                 F.sum("views").alias("views"),
                 F.sum("purchases").alias("purchases"),
                 first.alias("first"))
            .select("window_start", "window_end", "product_id", "views", "purchases",
                    F.col("first.c").alias("category_code"),
                    F.col("first.t").alias("first_event_time"),
                    F.col("first.s").alias("first_seq")))
