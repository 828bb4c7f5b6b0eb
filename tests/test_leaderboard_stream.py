"""Windows, ranking, late data and restarts of the streaming leaderboard and counters.

Each batch of events is delivered as its own file, and the job runs with
``availableNow`` on the same checkpoint after every delivery, so every
step is also a restart.
"""

import os
import tempfile

from pyspark.sql import functions as F

from shopflow.operators import ranking, windows
from shopflow.operators import leaderboard as lb
from shopflow.operators.parsing import product_events
from shopflow.schemas import MESSAGE_SCHEMA
from shopflow.streaming import counts as stream_counts
from shopflow.streaming import leaderboard, topics
from shopflow.streaming.common import run_to_end

# batch, seq, time, event type, product, category ("" for none); carts are not published.
EVENTS = [
    (1, 1, "00:00:00", "view", "10", ""), (1, 2, "00:00:05", "view", "10", "toys"),
    (1, 3, "00:00:10", "view", "10", "toys"), (1, 4, "00:00:15", "view", "9", "books"),
    (1, 5, "00:00:20", "view", "9", "books"), (1, 6, "00:00:25", "view", "20", "tools"),
    (1, 7, "00:00:30", "view", "20", "tools"), (1, 8, "00:00:35", "view", "30", "garden"),
    (1, 9, "00:00:40", "view", "40", "audio"), (1, 10, "00:00:45", "view", "50", "video"),
    (1, 11, "00:00:50", "cart", "70", "toys"), (1, 12, "00:00:55", "purchase", "60", "bikes"),
    (1, 13, "00:00:59", "purchase", "9", "books"), (2, 14, "00:01:00", "view", "10", "toys"),
    (2, 15, "00:01:45", "purchase", "10", "toys"), (3, 16, "00:00:30", "view", "50", "video"),
    (4, 17, "00:05:00", "cart", "99", ""), (5, 18, "00:05:00", "view", "99", ""),
]

REPORT_0000 = ("views:10 (null), 20 (tools), 9 (books), 30 (garden), 40 (audio),  | "
               "purchases:60 (bikes), 9 (books), 10 (null), 20 (tools), 30 (garden), ")
REPORT_0001 = "views:10 (toys),  | purchases:10 (toys), "


def _message(seq, time, event_type, product, category):
    line = f"2024-01-01 {time} UTC,{event_type},{product},900,{category},acme,1.00,7,s1"
    topic = "views" if event_type == "view" else "purchases"
    return (seq, topic, None, f'"{line}"', None)


def _deliver(spark, landing, batch, repeats=1):
    rows = [_message(seq, t, e, p, c) for b, seq, t, e, p, c in EVENTS
            if b == batch and e in ("view", "purchase")] * repeats
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(
        os.path.join(landing, f"delivery-{batch}"))


def _reports(spark, out):
    lines = leaderboard.leaderboard_lines(spark, out)
    views = lines.where(F.col("topic") == "top-views").select("window_start", F.col("value").alias("v"))
    buys = lines.where(F.col("topic") == "top-purchases").select("window_start", F.col("value").alias("p"))
    joined = views.join(buys, "window_start").select(
        F.date_format("window_start", "HH:mm").alias("w"),
        F.concat("v", F.lit(" | "), "p").alias("report"))
    return {r["w"]: r["report"] for r in joined.collect()}


def test_leaderboard_restarts_late_data_and_watermark(spark):
    root = tempfile.mkdtemp(prefix="shopflow-board-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    checkpoint = os.path.join(root, "checkpoint")
    emitted_after = {}
    late_after = {}
    for batch in range(1, 6):
        _deliver(spark, landing, batch, repeats=10 if batch == 3 else 1)  # ten late views of one product
        stream = topics.topic_stream(spark, f"{landing}/delivery-*", topics=None)
        run_to_end(leaderboard.leaderboard_job(stream, out, checkpoint))
        log = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{landing}/delivery-*")
        late_after[batch] = [r.late for r in leaderboard.late_events(log, out).collect()]
        emitted_after[batch] = set(_reports(spark, out))
    assert emitted_after[1] == set()
    assert emitted_after[2] == {"00:00"}
    assert emitted_after[3] == {"00:00"}
    assert late_after == {1: [], 2: [], 3: [10], 4: [10], 5: [10]}
    assert emitted_after[4] == {"00:00"}
    assert emitted_after[5] == {"00:00", "00:01"}
    reports = _reports(spark, out)
    assert reports == {"00:00": REPORT_0000, "00:01": REPORT_0001}


def test_batch_report_equals_stream(spark):
    rows = [_message(seq, t, e, p, c) for b, seq, t, e, p, c in EVENTS
            if b in (1, 2) and e in ("view", "purchase")]
    events = product_events(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    ranked = ranking.top_products_per_window(windows.window_counts(events))
    got = {r["window_start"].strftime("%H:%M"): r["report"]
           for r in lb.format_reports(ranked).collect()}
    assert got == {"00:00": REPORT_0000, "00:01": REPORT_0001}


def test_running_counts_and_changelog_per_restart(spark):
    root = tempfile.mkdtemp(prefix="shopflow-counts-")
    landing = os.path.join(root, "landing")
    counts_out, log_out = os.path.join(root, "counts"), os.path.join(root, "log")
    expected_updates = {1: {"10": 3, "9": 2, "20": 2, "30": 1, "40": 1, "50": 1},
                        2: {"10": 4}, 3: {"50": 2}}
    expected_log = {1: [("10", 1), ("10", 2), ("10", 3), ("9", 1), ("9", 2), ("20", 1), ("20", 2),
                        ("30", 1), ("40", 1), ("50", 1)],
                    2: [("10", 4)], 3: [("50", 2)]}
    for batch in (1, 2, 3):
        _deliver(spark, landing, batch)
        stream = topics.topic_stream(spark, f"{landing}/delivery-*")
        q1 = run_to_end(stream_counts.running_counts_job(stream, counts_out, os.path.join(root, "cp1")))
        q2 = run_to_end(stream_counts.count_changelog_job(stream, log_out, os.path.join(root, "cp2")))
        last = q1.lastProgress["batchId"]
        updates = spark.read.parquet(counts_out).where(
            (F.col("batch_id") == last) & (F.col("topic") == "top-views")).collect()
        assert {r["product_id"]: r["count"] for r in updates} == expected_updates[batch]
        last_log = q2.lastProgress["batchId"]
        log = spark.read.parquet(os.path.join(log_out, "changelog")).where(
            (F.col("batch_id") == last_log) & (F.col("topic") == "top-views")).orderBy("seq").collect()
        assert [(r["product_id"], r["count"]) for r in log] == expected_log[batch]
