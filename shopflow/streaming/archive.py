"""Keeping the topics' history as a table of typed events by UTC day.

Each micro-batch adds its events to the folders of their days, in files of its own that a
replay of the batch overwrites.  Late events go to their own day like any others.  An event
may arrive again at any time later, so copies in different micro-batches are merged by
the reader; those of one micro-batch are merged before they are written.  No state is kept, so
the job's memory does not grow with the history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions import lines as L
from shopflow.functions.messages import consumer_fields
from shopflow.functions.text import blank_to_null, control_trim
from shopflow.operators.catalogue import utc_day
from shopflow.operators.dedupe import first_deliveries
from shopflow.operators.parsing import computed_once
from shopflow.schemas import EVENT_FIELDS, SHOP_EVENT_SCHEMA
from shopflow.streaming.common import start, write_batch


def parsed_messages(messages: DataFrame) -> DataFrame:
    """``seq``, ``value``, ``fields`` and ``status`` of each message.

    A value that is wholly one JSON string is decoded, then split on commas; fields are
    trimmed and blank ones null.  It loads if it has nine fields, a time and a fitting price.
    """
    split = computed_once(messages.select("seq", "value"), parts=consumer_fields("value"))
    fields = computed_once(split, fields=F.transform("parts", lambda f: blank_to_null(control_trim(f))))
    status = F.when(F.col("value").isNull(), F.lit(L.REJECTED)).otherwise(L.line_status(F.lit("message"), "fields"))
    return computed_once(fields, status=status).drop("parts")


def archive_job(messages: DataFrame, out_root: str, checkpoint: str, available_now: bool = True,
                processing_time: str | None = None) -> StreamingQuery:
    """Add the events of a message stream to ``<out_root>/events``, by day.

    Messages that do not load go to ``<out_root>/quarantine`` with ``seq`` and ``value``.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_messages(batch).persist()
        try:
            events = parsed.where(F.col("status") == L.PARSED).select("seq", *L.typed_fields("fields"))
            # rows of one day meet in few tasks, so that each task writes few files; AQE splits large days
            by_day = first_deliveries(events).withColumn("day", utc_day("event_time")).hint("rebalance", "day")
            write_batch(by_day, f"{out_root}/events", batch_id, ["day"])
            write_batch(parsed.where(F.col("status") != L.PARSED).select("seq", "value"),
                        f"{out_root}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    return start(messages.writeStream.foreachBatch(emit), checkpoint, available_now, processing_time)


def archived_events(spark: SparkSession, out_root: str, first_day: date | None = None,
                    last_day: date | None = None) -> DataFrame:
    """Each archived event once, with the smallest ``seq`` of its messages.

    With ``first_day`` or ``last_day`` only the folders of those days are read.
    """
    stored = spark.read.schema(f"{SHOP_EVENT_SCHEMA.toDDL()}, batch_id long, day date").parquet(f"{out_root}/events")
    if first_day:
        stored = stored.where(F.col("day") >= F.lit(first_day))
    if last_day:
        stored = stored.where(F.col("day") <= F.lit(last_day))
    return first_deliveries(stored.select("seq", "day", *EVENT_FIELDS))
