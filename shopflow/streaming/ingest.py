"""The ingest job as a stream over a folder where event files keep arriving."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.constants import EVENT_ROUTES
from shopflow.operators import parsing
from shopflow.operators.ingest import INGESTED_SCHEMA, MESSAGE_COLUMNS, numbered_messages
from shopflow.schemas import EVENT_LINE_SCHEMA
from shopflow.sources.event_files import number_lines, plain_lines
from shopflow.sources.published import publish_once
from shopflow.sources.topics import KafkaTopics
from shopflow.streaming.common import batch_folder, start, stream_source_path, write_batch


def event_line_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered event files (stored as lines) read as a stream; each file is read once."""
    reader = spark.readStream.schema(EVENT_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def ingest_stream_job(lines: DataFrame, out_root: str, checkpoint: str,
                      available_now: bool = True,
                      processing_time: str | None = None,
                      publish: KafkaTopics | None = None,
                      routes: dict[str, str] = EVENT_ROUTES,
                      prepare: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Publish routed messages per topic and quarantine rejected lines, per micro-batch.

    Messages go to ``<out_root>/messages/batch_id=<n>/topic=<name>`` and
    rejected lines to ``<out_root>/quarantine/batch_id=<n>``; the
    checkpoint records which files are done.  With ``publish`` the messages
    also go to their Kafka topics (at least once).  ``routes`` gives the topic of
    each event type that is published.  The messages folder is a log that
    ``topic_stream`` reads while this job runs: ``seq`` orders it, and each micro-batch
    appears there once and complete, whether or not it is replayed.  ``prepare`` turns a
    micro-batch into event lines where ``lines`` are none yet.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = (prepare(batch) if prepare else batch).persist()
        try:
            messages = numbered_messages(batch, batch_id, routes).withColumn(
                "msg_key", F.lit(None).cast("string"))
            publish_once(messages, batch_folder(f"{out_root}/messages", batch_id), ["topic"])
            write_batch(parsing.rejected_event_lines(batch), f"{out_root}/quarantine", batch_id)
            if publish is not None:
                publish.write(messages)
        finally:
            batch.unpersist()

    writer = lines.writeStream.outputMode("append").foreachBatch(emit)
    return start(writer, checkpoint, available_now, processing_time)


def ingested_messages(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(INGESTED_SCHEMA).parquet(f"{out_root}/messages").select(*MESSAGE_COLUMNS)


def csv_ingest_stream_job(spark: SparkSession, csv_dir: str, out_root: str, checkpoint: str,
                          available_now: bool = True, processing_time: str | None = None,
                          publish: KafkaTopics | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """``ingest_stream_job`` over a folder where plain event files keep arriving."""
    lines = plain_lines(spark, csv_dir, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return ingest_stream_job(lines, out_root, checkpoint, available_now, processing_time, publish,
                             prepare=number_lines)
