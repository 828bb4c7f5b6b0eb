"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.session import run_folder

DOCUMENTS = "documents"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, tables_dir: str, name: str = DOCUMENTS) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, but computes the rows once, keeps them
    compressed and leaves later reads able to prune columns.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that a job keeps only until it writes the next one of the same name, or drops them.

    Shuffle files go as soon as a table is written, so the disk holds what is still needed.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        before = self._spark.conf.get(SHUFFLE_CLEANUP)
        self._spark.conf.set(SHUFFLE_CLEANUP, "true")
        path = run_folder(self._spark, name)
        try:
            df.write.parquet(path)
        finally:
            self._spark.conf.set(SHUFFLE_CLEANUP, before)
        self.drop(name)
        self._folders[name] = path
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self._folders:
                path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop(name))
                path.getFileSystem(self._spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a join side for broadcasting if it has at most ``max_rows`` rows.

    A larger side is returned unmarked and joins through a shuffle.  ``df``
    should be cheap to read twice.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Smaller batches, for work that needs many times the memory of its rows."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def shard_count(spark: SparkSession) -> int:
    """Shards for work that is dealt out by hand, as many as shuffles have partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
