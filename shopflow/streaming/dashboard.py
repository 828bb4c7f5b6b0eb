"""The shop's live figures: every minute, what happened in the last five."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.constants import PURCHASE, VIEW, WATERMARK_DELAY
from shopflow.schemas import EVENT_FIELDS
from shopflow.streaming.common import start

SPAN, EVERY = "5 minutes", "1 minute"
SHARES = 16  # of the visitors of a window
SCHEMA = ("window_start timestamp, window_end timestamp, visitors long, views long, purchases long, "
          "revenue decimal(22,2)")


def _content() -> Column:
    """128 bits of the SHA-256 of an event's fields but its time; their lengths keep them apart."""
    fields = (F.col(c).cast("string") for c in EVENT_FIELDS if c != "event_time")
    text = F.concat(*(F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
                      for c in fields))
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def recent_activity(events: DataFrame, span: str = SPAN, every: str = EVERY) -> DataFrame:
    """Visitors, views, purchases and revenue per window of ``span``, one starting at each ``every``.

    Works on tables and on streams with a watermark.  Copies of an event become one, and
    its digest is remembered once, not for each of its windows, while any of them may be open.
    So late events count in every window still open, repeated or not.  A window's visitors are
    kept in ``SHARES`` lists, which take far less room than a row for each visitor.
    """
    # a stream forgets rows by the column that has the watermark's mark: first the end of the
    # last window that an event can be in, then the event's own time
    mark, length = events.schema["event_time"].metadata, F.expr(f"interval {span}")
    once = events.select((F.col("event_time") + length).alias("expires", metadata=mark),
                         _content().alias("content"), "event_type", "user_id", "price").dropDuplicates(
        ["expires", "content"])
    timed = once.select((F.col("expires") - length).alias("event_time", metadata=mark),
                        "event_type", "user_id", "price")
    kind = F.col("event_type")
    shares = timed.groupBy(F.window("event_time", span, every).alias("window"),
                           F.pmod(F.xxhash64("user_id"), F.lit(SHARES)).alias("share")).agg(
        F.collect_set("user_id").alias("visitors"),
        F.count_if(kind == VIEW).alias("views"), F.count_if(kind == PURCHASE).alias("purchases"),
        F.sum(F.when(kind == PURCHASE, F.col("price"))).alias("revenue"))
    return shares.groupBy("window").agg(
        F.sum(F.size("visitors")).alias("visitors"), F.sum("views").alias("views"),
        F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "visitors", "views", "purchases",
        F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"))


def dashboard_job(events: DataFrame, out_path: str, checkpoint: str, delay: str = WATERMARK_DELAY,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append each window's figures once, when the watermark passes its end.

    Open windows are kept in the checkpoint, so a restart neither loses nor repeats any.
    """
    timed = events.where("event_time is not null").withWatermark("event_time", delay)
    writer = recent_activity(timed).writeStream.format("parquet").outputMode("append").option("path", out_path)
    return start(writer, checkpoint, available_now, processing_time)
