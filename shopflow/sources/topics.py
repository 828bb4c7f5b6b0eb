"""Topic transports with one message schema.

``FileTopics`` keeps each topic as a folder of Parquet files under one
root (``<root>/topic=<name>/``), written with ``partitionBy("topic")`` so a
reader of one topic prunes the others at the scan.  ``KafkaTopics`` reads
and writes the same messages through Kafka; it needs the Kafka connector
on the classpath and is not exercised by the tests.

Messages published by the ingest jobs carry their file and line number.
The streaming job over event lines also numbers them in order of arrival
(``seq``), as Kafka does by its offsets.  The running counts need no such
number; jobs that order by arrival (changelog, first-seen categories,
lateness) do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.published import publish_once


@dataclass(frozen=True)
class FileTopics:
    root: str

    def path(self) -> str:
        return self.root.rstrip("/")

    def write(self, messages: DataFrame, mode: str = "append") -> None:
        """Publish messages; each row goes to the folder of its ``topic`` column."""
        messages.write.mode(mode).partitionBy("topic").parquet(self.path())

    def publish_part(self, messages: DataFrame, topic: str, part: str) -> bool:
        """Publish those of ``messages`` that belong to ``topic`` as ``part``, unless it is there already.

        Readers see all of the part or none.  Returns whether it was published now.
        """
        own = messages.where(F.col("topic") == topic).drop("topic")
        return publish_once(own, f"{self.path()}/topic={topic}/part={part}")

    def read(self, spark: SparkSession, topics: list[str] | None = None,
             schema: str | None = None) -> DataFrame:
        """All messages or those of some topics; without a ``schema`` there must be at least one."""
        reader = spark.read.schema(schema) if schema else spark.read
        df = reader.parquet(self.path())
        return df.where(F.col("topic").isin(topics)) if topics else df


@dataclass(frozen=True)
class KafkaTopics:
    bootstrap_servers: str

    def read_stream(self, spark: SparkSession, topics: list[str], start: str = "earliest",
                    max_records_per_trigger: int | None = None) -> DataFrame:
        """Topics as a stream of ``seq, topic, msg_key, value, published_at`` strings.

        ``seq`` is the partition offset, so it orders one partition only.
        """
        limit = {"maxOffsetsPerTrigger": max_records_per_trigger} if max_records_per_trigger else {}
        raw = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", self.bootstrap_servers)
               .option("subscribe", ",".join(topics))
               .option("startingOffsets", start)
               .options(**limit)
               .load())
        return raw.select(F.col("offset").alias("seq"), "topic",
                          F.col("key").cast("string").alias("msg_key"),
                          F.col("value").cast("string").alias("value"),
                          F.col("timestamp").alias("published_at"))

    def write(self, messages: DataFrame) -> None:
        """Publish ``topic, msg_key, value`` rows, each to its ``topic`` (at least once)."""
        (messages.select("topic", F.col("msg_key").cast("string").alias("key"),
                         F.col("value").cast("string").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers).save())
