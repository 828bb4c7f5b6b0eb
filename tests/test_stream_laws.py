"""Streaming results do not depend on micro-batch boundaries or on stops and restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from shopflow.plans import event_files, streams
from shopflow.streaming import counts as stream_counts
from shopflow.streaming import ingest, leaderboard, topics, upsert
from shopflow.streaming.common import run_to_end
from tests.conftest import tables_dir
from tests.oracle import assert_same


def _split(spark, path, landing, parts, order_col):
    df = spark.read.parquet(path)
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    width = (hi - lo) // parts + 1
    for p in range(parts):
        chunk = df.where((F.col(order_col) >= lo + p * width) & (F.col(order_col) < lo + (p + 1) * width))
        chunk.coalesce(1).write.parquet(os.path.join(landing, f"delivery-{p}"))


def test_running_counts_and_changelog_over_many_batches(spark):
    d = tables_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="shopflow-laws-")
    landing = os.path.join(root, "landing")
    _split(spark, f"{d}/topic_records.parquet", landing, 4, "seq")
    stream = topics.topic_stream(spark, f"{landing}/delivery-*", max_files_per_trigger=1)
    q = run_to_end(stream_counts.running_counts_job(stream, f"{root}/counts", f"{root}/cp1"))
    assert q.lastProgress["batchId"] >= 3
    assert_same(stream_counts.published_counts(spark, f"{root}/counts"), streams.RUNNING_COUNTS_JOB_SQL, d)
    run_to_end(stream_counts.count_changelog_job(stream, f"{root}/log", f"{root}/cp2"))
    log = stream_counts.changelog_rows(spark, f"{root}/log")
    assert_same(log, streams.COUNT_CHANGELOG_JOB_SQL, d)
    largest = log.groupBy("topic", "product_id").agg(F.max("count").alias("count"))
    counted = log.groupBy("topic", "product_id").agg(F.count(F.lit(1)).alias("count"))
    assert largest.exceptAll(counted).count() == 0


def test_ingest_stream_with_restart(spark):
    d = tables_dir("odd")
    root = tempfile.mkdtemp(prefix="shopflow-ingest-")
    landing = os.path.join(root, "landing")
    lines = spark.read.parquet(f"{d}/event_file_lines.parquet")
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    first, second = files[: len(files) // 2], files[len(files) // 2:]
    lines.where(F.col("file_name").isin(first)).write.parquet(f"{landing}/delivery-0")
    stream = ingest.event_line_stream(spark, f"{landing}/delivery-*", max_files_per_trigger=1)
    run_to_end(ingest.ingest_stream_job(stream, f"{root}/out", f"{root}/cp"))
    lines.where(F.col("file_name").isin(second)).write.parquet(f"{landing}/delivery-1")
    stream = ingest.event_line_stream(spark, f"{landing}/delivery-*", max_files_per_trigger=1)
    run_to_end(ingest.ingest_stream_job(stream, f"{root}/out", f"{root}/cp"))
    assert_same(ingest.ingested_messages(spark, f"{root}/out"), event_files.INGEST_EVENT_FILES_SQL, d)


def test_upsert_over_batches_with_restart(spark):
    d = tables_dir("odd")
    root = tempfile.mkdtemp(prefix="shopflow-upsert-")
    landing = os.path.join(root, "landing")
    _split(spark, f"{d}/count_records.parquet", landing, 3, "seq")
    for _ in range(2):
        stream = topics.topic_stream(spark, f"{landing}/delivery-*", topics=None, max_files_per_trigger=1)
        run_to_end(upsert.upsert_counts_job(stream, f"{root}/cp"))
    assert_same(upsert.current_table(spark, f"{root}/cp"), streams.UPSERT_COUNT_TABLE_SQL, d)


def test_ingest_feeds_the_running_counts_through_the_file_transport(spark):
    root = tempfile.mkdtemp(prefix="shopflow-chain-")
    d = tables_dir("sf0.01")
    lines = ingest.event_line_stream(spark, f"{d}/event_file_lines.parquet")
    run_to_end(ingest.ingest_stream_job(lines, f"{root}/ingest", f"{root}/cp1"))
    published = topics.topic_stream(spark, f"{root}/ingest/messages")
    run_to_end(stream_counts.running_counts_job(published, f"{root}/counts", f"{root}/cp2"))
    streamed = stream_counts.published_counts(spark, f"{root}/counts").select("topic", "product_id", "count")
    batch = stream_counts.running_counts(
        spark.read.parquet(f"{root}/ingest/messages").withColumn("seq", F.lit(None).cast("long")))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select("topic", "product_id", "count")).count() == 0


def _forget_last_commit(checkpoint):
    """Make the next start re-run the last batch, as after a crash before its commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return last


def test_replayed_batches_leave_outputs_unchanged(spark):
    d = tables_dir("odd")
    root = tempfile.mkdtemp(prefix="shopflow-replay-")
    landing = os.path.join(root, "landing")
    _split(spark, f"{d}/topic_records.parquet", landing, 2, "seq")
    _split(spark, f"{d}/count_records.parquet", os.path.join(root, "counts-landing"), 2, "seq")

    def run_changelog():
        stream = topics.topic_stream(spark, f"{landing}/delivery-*", max_files_per_trigger=1)
        return run_to_end(stream_counts.count_changelog_job(stream, f"{root}/log", f"{root}/cp1"))

    def run_upsert():
        stream = topics.topic_stream(spark, f"{root}/counts-landing/delivery-*", topics=None,
                                     max_files_per_trigger=1)
        return run_to_end(upsert.upsert_counts_job(stream, f"{root}/cp2"))

    run_changelog()
    run_upsert()
    replayed = _forget_last_commit(f"{root}/cp1")
    assert replayed >= 1
    q = run_changelog()
    assert q.lastProgress["batchId"] == replayed
    assert_same(stream_counts.changelog_rows(spark, f"{root}/log"), streams.COUNT_CHANGELOG_JOB_SQL, d)
    _forget_last_commit(f"{root}/cp2")
    run_upsert()
    assert_same(upsert.current_table(spark, f"{root}/cp2"), streams.UPSERT_COUNT_TABLE_SQL, d)


def test_replayed_window_closing_batch_emits_the_same_lines(spark):
    d = tables_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="shopflow-replay-board-")

    def run():
        stream = topics.topic_stream(spark, f"{d}/topic_records.parquet", topics=None)
        return run_to_end(leaderboard.leaderboard_job(stream, f"{root}/out", f"{root}/cp"))

    run()
    replayed = _forget_last_commit(f"{root}/cp")
    assert run().lastProgress["batchId"] == replayed
    assert_same(leaderboard.leaderboard_lines(spark, f"{root}/out"), streams.LEADERBOARD_JOB_SQL, d)


def test_live_path_with_stops_and_replays_in_either_stage(spark):
    d = tables_dir("odd")
    root = tempfile.mkdtemp(prefix="shopflow-live-")
    lines = spark.read.parquet(f"{d}/event_file_lines.parquet")
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())

    def ingest_step():
        stream = ingest.event_line_stream(spark, f"{root}/landing/delivery-*", max_files_per_trigger=1)
        return run_to_end(ingest.ingest_stream_job(stream, root, f"{root}/cp1"))

    def count_step():
        stream = topics.topic_stream(spark, f"{root}/messages")
        return run_to_end(stream_counts.count_changelog_job(stream, root, f"{root}/cp2"))

    # files are delivered in the order of their names, so messages are numbered in it
    for part, names in enumerate((files[:len(files) // 2], files[len(files) // 2:])):
        lines.where(F.col("file_name").isin(names)).coalesce(1).write.parquet(f"{root}/landing/delivery-{part}")
        ingest_step()
        count_step()
        _forget_last_commit(f"{root}/cp1")
        ingest_step()  # publishes nothing new for the second stage to count
        _forget_last_commit(f"{root}/cp2")
        count_step()
    assert_same(streams.published_updates(spark, root), streams.LIVE_PATH_FROM_FILES_SQL, d)
