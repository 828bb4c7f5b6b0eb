"""The live counting path: running counts per product and their per-message changelog."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from shopflow.constants import OUTPUT_TOPICS
from shopflow.operators import count_messages, parsing
from shopflow.operators.routing import topic_for
from shopflow.sources.published import publish_once
from shopflow.sources.topics import KafkaTopics
from shopflow.streaming.common import batch_folder, start, start_with_rocksdb, write_batch

# Fixed for the life of a checkpoint, as the state of a product stays in its shard.
COUNT_SHARDS = 256


def valid_updates(messages: DataFrame, output_topics: dict[str, str] = OUTPUT_TOPICS) -> DataFrame:
    """Valid messages of the live counter, tagged with their output topic."""
    ids = parsing.product_ids(messages.where(F.col("topic").isin(list(output_topics))))
    return ids.select("seq", topic_for(F.col("topic"), output_topics).alias("topic"), "product_id")


def running_counts(messages: DataFrame) -> DataFrame:
    """All-time count per output topic and product (a streaming or batch aggregate)."""
    return valid_updates(messages).groupBy("topic", "product_id").agg(
        F.count(F.lit(1)).alias("count"))


def running_counts_job(messages: DataFrame, out_root: str, checkpoint: str,
                       available_now: bool = True,
                       processing_time: str | None = None,
                       publish: KafkaTopics | None = None) -> StreamingQuery:
    """Keep counts per product with no expiry and publish each micro-batch's changed counts.

    Output: keyed count messages ``topic, msg_key, product_id, count,
    value`` under ``<out_root>/batch_id=<n>``.  Counts live in the state
    store of the checkpoint, so a restart continues from the saved
    offsets and counts.  With ``publish`` the batch's messages also go to
    Kafka (at least once).
    """
    counts = running_counts(messages)

    def emit(batch: DataFrame, batch_id: int) -> None:
        if publish is None:
            write_batch(count_messages.counts_to_messages(batch), out_root, batch_id)
            return
        out = count_messages.counts_to_messages(batch).persist()
        try:
            write_batch(out, out_root, batch_id)
            publish.write(out)
        finally:
            out.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(emit)
    return start(writer, checkpoint, available_now, processing_time)


def published_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Current counts from the published updates: the largest count per topic and product.

    This reads every batch folder, so its cost grows with the number of
    micro-batches; a long-running deployment serves readers from the keyed
    table that ``shopflow.streaming.upsert.upsert_counts_job`` maintains.
    """
    updates = spark.read.parquet(out_root)
    latest = updates.groupBy("topic", "product_id").agg(F.max("count").alias("count"))
    return count_messages.counts_to_messages(latest).select("topic", "product_id", "count", "value")


class _Numbering(StatefulProcessor):
    """Continues the counts of the products of one shard through a micro-batch."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._counts = handle.getMapState("counts", "topic string, product_id string", "count long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values("seq")
        products = batch.groupby(["topic", "product_id"], sort=False)
        before = {}
        for product, added in products.size().items():
            so_far = self._counts.getValue(product)
            before[product] = so_far[0] if so_far else 0
            self._counts.updateValue(product, (before[product] + int(added),))
        batch["count"] = products.cumcount() + 1 + [before[p] for p in zip(batch.topic, batch.product_id)]
        yield batch[["seq", "topic", "product_id", "count"]]

    def close(self) -> None:
        pass


def count_changelog(messages: DataFrame, output_topics: dict[str, str] = OUTPUT_TOPICS) -> DataFrame:
    """One count update per valid message of a stream: 1, 2, 3, ... per topic and product.

    The counts so far are kept in Spark's state store, so a restart goes on counting where
    the last complete micro-batch ended.  Products are dealt into ``COUNT_SHARDS`` shards, each
    numbered in one task; a micro-batch's messages of one product must fit it, which the limit
    on what a micro-batch reads ensures.
    """
    shard = F.pmod(F.xxhash64("topic", "product_id"), F.lit(COUNT_SHARDS))
    return (valid_updates(messages, output_topics).withColumn("shard", shard).groupBy("shard")
            .transformWithStateInPandas(_Numbering(), "seq long, topic string, product_id string, count long",
                                        "Append", "None"))


def count_changelog_job(messages: DataFrame, out_root: str, checkpoint: str,
                        available_now: bool = True,
                        processing_time: str | None = None,
                        publish: KafkaTopics | None = None,
                        output_topics: dict[str, str] = OUTPUT_TOPICS) -> StreamingQuery:
    """Publish one keyed count per valid message, numbered in ``seq`` order.

    Updates ``seq, topic, product_id, count, msg_key, value`` go to
    ``<out_root>/changelog/batch_id=<n>``, each micro-batch once and all of it together.  ``messages``
    must arrive in ``seq`` order from one micro-batch to the next; within one, any order
    will do.  With ``publish`` the updates also go to Kafka (at least once).
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        updates = count_messages.counts_to_messages(batch)
        if publish is not None:
            updates = updates.persist()
        try:
            if not publish_once(updates, batch_folder(f"{out_root}/changelog", batch_id)):
                # published before a stop, but the counts of this micro-batch are not kept yet
                updates.write.format("noop").mode("overwrite").save()
            if publish is not None:
                publish.write(updates)
        finally:
            updates.unpersist()

    writer = count_changelog(messages, output_topics).writeStream.outputMode("append").foreachBatch(emit)
    return start_with_rocksdb(messages.sparkSession, writer, checkpoint, available_now, processing_time)


def changelog_rows(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/changelog").select("seq", "topic", "product_id", "count")
