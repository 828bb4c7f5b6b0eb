"""Session helpers: a tuned local session and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "shopflow") -> SparkSession:
    """A session with the settings the jobs are written for.

    UTC session time, adaptive execution with skew handling, Arrow for
    pandas exchange and the RocksDB state store for streaming state that
    grows with the product catalogue.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, per-batch outputs and lineage cuts all live
    under it, so they survive the loss of any executor.  When the setting
    is absent on a local master a fresh folder is created and registered;
    on a cluster the setting is required, since a machine-local folder
    would not be visible to the other executors.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    registered = spark.sparkContext.getCheckpointDir()
    if root and not registered:
        # named in the session but not yet known to the context: register it,
        # so that Dataset.checkpoint() writes there too
        spark.sparkContext.setCheckpointDir(root)
    root = root or registered
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="shopflow-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
