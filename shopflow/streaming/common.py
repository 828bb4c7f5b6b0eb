"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopflow.sources.paths import is_file

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path for a file stream source that reads exactly ``path``, a file or a folder.

    The file stream source treats a plain path as its base folder, so a
    single stored file is given as a glob that matches only itself.  A
    folder (whose partition folders the source discovers) and a path that
    is already a glob are kept.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{") or not is_file(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_with_rocksdb(spark: SparkSession, writer: DataStreamWriter, checkpoint: str,
                       available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """``start`` for a query whose state only the RocksDB store can hold, whatever the session uses."""
    own = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return start(writer, checkpoint, available_now, processing_time)
    finally:
        if own is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, own)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; a failure raises."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Overwrite the output of one micro-batch; replaying the batch rewrites the same folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_folder(root, batch_id))
