"""Merging keyed count messages into a table of current counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators import parsing
from shopflow.streaming.common import start


def upsert_counts_job(records: DataFrame, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Merge each micro-batch of count messages into the table that ``current_table`` reads.

    Keyed by (topic, product id), an update below the stored count is a
    replay and does not lower it, so merging is the maximum and replaying
    a batch leaves the table unchanged.  The table is the state that Spark keeps under
    ``checkpoint``: a micro-batch writes only the keys it changes.
    """
    largest = parsing.parse_count_messages(records).groupBy("topic", "product_id").agg(F.max("count"))
    return start(largest.writeStream.outputMode("update").format("noop"), checkpoint,
                 available_now, processing_time)


def current_table(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Current count per topic and product, as of the last complete micro-batch."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.topic", "key.product_id", F.col("value.max").alias("count"))
