"""Reading the event topics as a stream: from the start, or after a committed position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.constants import PURCHASES_TOPIC, VIEWS_TOPIC
from shopflow.schemas import MESSAGE_SCHEMA
from shopflow.streaming.common import start, stream_source_path

EVENT_TOPICS = [VIEWS_TOPIC, PURCHASES_TOPIC]


def topic_stream(spark: SparkSession, log_path: str, topics: list[str] | None = EVENT_TOPICS,
                 after_seq: float | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored message log read as a stream with the declared message schema.

    ``topics`` keeps only those topics; ``after_seq`` skips history up to
    a committed position.  Both filters reach the Parquet scan.  Progress
    through the log's files is kept in the query's checkpoint.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_source_path(spark, log_path))
    if topics:
        stream = stream.where(F.col("topic").isin(topics))
    if after_seq is not None:
        stream = stream.where(F.col("seq") > F.lit(after_seq))
    return stream


def copy_topics(stream: DataFrame, out_path: str, checkpoint: str,
                available_now: bool = True,
                processing_time: str | None = None) -> StreamingQuery:
    """Append every record, as stored, to a Parquet folder (exactly once, via the file sink)."""
    writer = (stream.select("seq", "topic", "msg_key", "value", "published_at")
              .writeStream.format("parquet").outputMode("append").option("path", out_path))
    return start(writer, checkpoint, available_now, processing_time)
