"""The command line lists and runs jobs."""

import os
import tempfile

from shopflow.__main__ import main
from shopflow.plans.catalog import jobs
from tests.conftest import tables_dir


def test_catalog_has_the_jobs():
    names = set(jobs())
    assert {"hourly_leaderboard", "running_counts_job", "ingest_event_files", "session_funnel"} <= names
    assert "median_seq" not in names


def test_run_writes_the_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="shopflow-cli-"), "report")
    assert main(["run", "leaderboard_split", "--tables", tables_dir("sf0.01"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["report_id", "metric", "line"]


def test_stream_once(spark):
    root = tempfile.mkdtemp(prefix="shopflow-cli-")
    source = os.path.join(tables_dir("sf0.01"), "topic_records.parquet")
    assert main(["stream", "counts", "--source", source, "--out", f"{root}/out",
                 "--checkpoint", f"{root}/cp", "--once"]) == 0
    assert spark.read.parquet(f"{root}/out").count() > 0


def test_ingest_csv_batch(spark):
    root = tempfile.mkdtemp(prefix="shopflow-cli-csv-")
    raw = os.path.join(root, "raw")
    os.makedirs(raw)
    # a made-up delivery: one view, one purchase, one cart, one broken line
    with open(os.path.join(raw, "day.csv"), "w") as out:
        out.write("2024-03-04 00:00:01 UTC,view,1,9,toys,acme,1.00,7,s\n"
                  "2024-03-04 00:00:02 UTC,purchase,1,9,toys,acme,1.00,7,s\n"
                  "2024-03-04 00:00:03 UTC,cart,1,9,toys,acme,1.00,7,s\n"
                  "2024-03-04 00:00:04 UTC,view,1\n")
    assert main(["ingest-csv", "--source", raw, "--out", f"{root}/out"]) == 0
    topics = sorted(r["topic"] for r in spark.read.parquet(f"{root}/out/topics").collect())
    assert topics == ["purchases", "views"]
    assert spark.read.parquet(f"{root}/out/quarantine").count() == 1


def test_ingested_messages_feed_the_counting_jobs(spark):
    root = tempfile.mkdtemp(prefix="shopflow-cli-chain-")
    lines = os.path.join(root, "lines")
    for delivery in (1, 2):
        # made-up deliveries: a product viewed three times in each, and a line that does not load
        rows = [(f"day{delivery}.csv", n, f"2024-03-0{delivery} 00:00:0{n} UTC,view,1,9,toys,acme,1.00,7,s")
                for n in (3, 1, 2)] + [(f"day{delivery}.csv", 4, "broken")]
        spark.createDataFrame(rows, "file_name string, line_no long, line string").write.mode(
            "append").parquet(lines)
        steps = [("ingest", lines), ("counts", f"{root}/ingest/messages"),
                 ("changelog", f"{root}/ingest/messages")]
        for job, source in steps:
            assert main(["stream", job, "--source", source, "--out", f"{root}/{job}",
                         "--checkpoint", f"{root}/cp-{job}", "--once"]) == 0
    changes = spark.read.parquet(f"{root}/changelog/changelog").orderBy("seq").collect()
    assert [r["count"] for r in changes] == [1, 2, 3, 4, 5, 6]
    assert len({r["seq"] for r in changes}) == 6
    assert spark.read.parquet(f"{root}/counts").agg({"count": "max"}).first()[0] == 6
    board = ["stream", "leaderboard", "--source", f"{root}/ingest/messages", "--out", f"{root}/board",
             "--checkpoint", f"{root}/cp-board", "--once", "--batch-limit", "1"]
    assert main(board) == 0
    assert main(["late-events", "--source", f"{root}/ingest/messages", "--board", f"{root}/board",
                 "--out", f"{root}/late"]) == 0
    assert spark.read.parquet(f"{root}/late").columns == ["window_start", "window_end", "late"]
    assert spark.read.parquet(f"{root}/board/lines").select("window_start").distinct().count() == 1
