"""Adding to stored data that others may be reading, all at once and only once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from shopflow.sources.paths import hadoop_path, path_exists


def publish_once(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> bool:
    """Store ``df`` as ``folder``, unless that is there already; returns whether it was stored.

    The rows are written aside, into a folder that Spark's readers pass over, and moved when
    they are complete.  A reader thus sees all of them or none, and a job that was stopped and
    runs again neither repeats nor replaces what it had published: a stream that follows
    the parent folder reads every row once.  The move takes one step on a file system; an
    object store without one needs a committer of its own.
    """
    spark = df.sparkSession
    if path_exists(spark, folder):
        return False
    parent, _, name = folder.rstrip("/").rpartition("/")
    aside = f"{parent}/_unfinished/{name}-{uuid.uuid4().hex}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(aside)
    fs, source = hadoop_path(spark, aside)
    if not fs.rename(source, hadoop_path(spark, folder)[1]):
        raise OSError(f"could not move {aside} to {folder}")
    return True
