"""The streaming leaderboard and streaming window counts.

Windowed counts are a stateful aggregate in ``append`` mode with an
event-time watermark: a window is emitted once, in the micro-batch after
the watermark passes its end, and events for an emitted window are
dropped; ``late_events`` counts them.
All rows of a window are emitted in the same micro-batch, so ranking and
formatting them is an ordinary batch step in ``foreachBatch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.constants import TOP_K, WATERMARK_DELAY, WINDOW
from shopflow.operators import counts, parsing, ranking, windows
from shopflow.operators import leaderboard as lb
from shopflow.sources.topics import KafkaTopics
from shopflow.streaming.common import start, write_batch

WINDOW_TOTAL_SCHEMA = "window_start timestamp, window_end timestamp, events long, window_length string"


def closed_window_counts(events: DataFrame, window: str = WINDOW, delay: str = WATERMARK_DELAY,
                         first_seen: bool = True) -> DataFrame:
    """Per (window, product) counts (and first-seen category), emitted when the window closes."""
    return windows.window_counts(events.withWatermark("event_time", delay), window,
                                 first_seen=first_seen)


def window_totals(window_rows: DataFrame) -> DataFrame:
    return window_rows.groupBy("window_start", "window_end").agg(
        F.sum(F.col("views") + F.col("purchases")).alias("events"))


def leaderboard_job(messages: DataFrame, out_root: str, checkpoint: str, window: str = WINDOW,
                    delay: str = WATERMARK_DELAY, k: int = TOP_K,
                    available_now: bool = True,
                    processing_time: str | None = None,
                    publish: KafkaTopics | None = None) -> StreamingQuery:
    """Rank and publish the top k viewed and purchased products of each closed window.

    Writes, per micro-batch, ranked rows to ``<out_root>/ranked`` and the
    text lines to ``<out_root>/lines`` partitioned by topic, so each list
    reaches its own topic only.  The events counted in each window go to
    ``<out_root>/windows``, from which ``late_events`` tells how many came
    too late.  With ``publish`` the lines also go to
    those Kafka topics (at least once).
    """
    events = parsing.product_events(messages)
    window_rows = closed_window_counts(events, window, delay)

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ranked = ranking.top_products_per_window(batch, k=k).persist()
        try:
            totals = window_totals(batch).withColumn("window_length", F.lit(window))
            write_batch(totals, f"{out_root}/windows", batch_id)
            write_batch(ranked, f"{out_root}/ranked", batch_id)
            lines = lb.lines_by_topic(ranked)
            write_batch(lines, f"{out_root}/lines", batch_id, ["topic"])
            if publish is not None:
                publish.write(lines.withColumn("msg_key", F.lit(None).cast("string")))
        finally:
            ranked.unpersist()
            batch.unpersist()

    writer = window_rows.writeStream.outputMode("append").foreachBatch(emit)
    return start(writer, checkpoint, available_now, processing_time)


def quarantine_job(messages: DataFrame, out_path: str, checkpoint: str,
                   available_now: bool = True,
                   processing_time: str | None = None) -> StreamingQuery:
    """Append the messages the product-event loader rejects to a quarantine folder."""
    writer = (parsing.rejected_product_messages(messages)
              .writeStream.format("parquet").outputMode("append").option("path", out_path))
    return start(writer, checkpoint, available_now, processing_time)


def late_events(messages: DataFrame, out_root: str) -> DataFrame:
    """Views and purchases that came too late for the leaderboard, per window.

    ``messages`` is the log that the job read, as a batch.  Whatever it holds for a
    window that has closed, beyond what the job counted there, came late.  Spark's own
    count of dropped rows is no use here: it counts products, not events.  Returns
    ``window_start``, ``window_end``, ``late`` (above zero); windows after the last one
    emitted are left out.
    """
    spark = messages.sparkSession
    counted = spark.read.schema(WINDOW_TOTAL_SCHEMA).parquet(f"{out_root}/windows")
    job = counted.agg(F.min("window_length").alias("length"), F.max("window_end").alias("end")).first()
    if job.end is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, late long")
    events = parsing.product_events(messages)
    received = window_totals(windows.window_counts(events, job.length, first_seen=False))
    return (received.where(F.col("window_end") <= F.lit(job.end))
            .join(counted.select("window_start", F.col("events").alias("in_time")), "window_start", "left")
            .select("window_start", "window_end",
                    (F.col("events") - F.coalesce("in_time", F.lit(0))).alias("late"))
            .where("late > 0"))


def leaderboard_lines(spark: SparkSession, out_root: str) -> DataFrame:
    schema = "window_start timestamp, window_end timestamp, value string, topic string"
    return spark.read.schema(schema).parquet(f"{out_root}/lines").select(
        "topic", "window_start", "window_end", "value")


def leaderboard_ranked(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/ranked").drop("batch_id")


def window_counts_job(events: DataFrame, out_path: str, checkpoint: str, window: str = WINDOW,
                      delay: str = WATERMARK_DELAY, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Append views and purchases per (window, product) once each window closes.

    Only counted events (exact view or purchase, with time and product)
    move the watermark: they are filtered before it is set.
    """
    usable = counts.usable_events(events)
    rows = closed_window_counts(usable, window, delay, first_seen=False)
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", out_path)
    return start(writer, checkpoint, available_now, processing_time)
