"""Event file readers, the topic transport and the union of topic frames."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopflow.operators import parsing
from shopflow.operators.routing import union_events
from shopflow.operators.ingest import file_messages
from shopflow.plans.event_files import INGEST_EVENT_FILES_SQL, ingest_csv_files
from shopflow.sources.event_files import number_lines, plain_lines, read_event_csv
from shopflow.sources.topics import FileTopics
from shopflow.streaming.common import run_to_end
from shopflow.streaming.ingest import csv_ingest_stream_job
from shopflow.streaming.workers import ingest_worker
from tests.conftest import tables_dir
from tests.oracle import assert_same


def test_csv_reader_matches_line_parser_on_clean_lines(spark):
    lines = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "event_file_lines.parquet"))
    classified = parsing.classify_event_lines(lines)
    # lines without quotes or carriage returns read the same either way
    clean = classified.where((F.col("status") == "parsed") & ~F.col("line").contains('"')
                             & ~F.col("line").contains("\r"))
    folder = tempfile.mkdtemp(prefix="shopflow-csv-")
    clean.select("line").coalesce(2).write.text(os.path.join(folder, "events"))
    read = read_event_csv(spark, os.path.join(folder, "events")).drop("file_name", "_corrupt_record")
    expected = parsing.load_event_lines(clean.select("file_name", "line_no", "line"),
                                        keep=()).select(*read.columns)
    assert read.count() == expected.count()
    assert read.exceptAll(expected).count() == 0


def test_file_topics_round_trip_and_union(spark):
    root = tempfile.mkdtemp(prefix="shopflow-topics-")
    msgs = spark.createDataFrame(
        [(1, "views", None, "a", None), (2, "purchases", None, "b", None), (3, "views", None, "a", None)],
        "seq long, topic string, msg_key string, value string, published_at timestamp")
    topics = FileTopics(os.path.join(root, "t"))
    topics.write(msgs)
    views = topics.read(spark, ["views"])
    assert sorted(r["seq"] for r in views.collect()) == [1, 3]
    both = union_events(topics.read(spark, ["views"]), topics.read(spark, ["purchases"]))
    assert both.count() == 3


def test_csv_reader_reads_times_as_utc_in_any_session_zone(spark):
    folder = tempfile.mkdtemp(prefix="shopflow-csv-tz-")
    # a made-up event line
    line = "2024-03-04 00:04:30 UTC,view,1,2,,b,1.00,3,s"
    spark.createDataFrame([(line,)], "value string").write.text(os.path.join(folder, "f"))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = read_event_csv(spark, os.path.join(folder, "f")).select(
            F.unix_seconds("event_time").alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["s"] == 1709510670


def _write_event_files(spark, folder):
    """The stored event lines written back as raw CSV files, one per delivery."""
    lines = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "event_file_lines.parquet"))
    by_file = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r["file_name"], []).append(r["line"])
    for name, texts in by_file.items():
        with open(os.path.join(folder, name), "w", newline="") as out:
            out.write("\n".join(texts) + "\n")


def test_csv_ingest_publishes_the_same_messages_as_the_line_parser(spark):
    root = tempfile.mkdtemp(prefix="shopflow-csv-ingest-")
    raw = os.path.join(root, "raw")
    os.makedirs(raw)
    _write_event_files(spark, raw)
    topics = FileTopics(os.path.join(root, "topics"))
    ingest_csv_files(spark, raw, topics, os.path.join(root, "quarantine"))
    got = topics.read(spark).select("topic", "value")
    lines = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "event_file_lines.parquet"))
    want = file_messages(lines).select("topic", "value")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    quarantined = spark.read.parquet(os.path.join(root, "quarantine")).count()
    assert quarantined == parsing.rejected_event_lines(lines).count()


def test_csv_ingest_stream(spark):
    root = tempfile.mkdtemp(prefix="shopflow-csv-stream-")
    raw = os.path.join(root, "raw")
    os.makedirs(raw)
    _write_event_files(spark, raw)
    run_to_end(csv_ingest_stream_job(spark, raw, os.path.join(root, "out"), os.path.join(root, "cp"),
                                     max_files_per_trigger=5))
    got = spark.read.parquet(os.path.join(root, "out", "messages")).select("topic", "value")
    lines = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "event_file_lines.parquet"))
    assert got.exceptAll(file_messages(lines).select("topic", "value")).count() == 0
    assert got.count() == file_messages(lines).count()


def test_lines_are_numbered_across_the_pieces_of_a_file(spark):
    folder = tempfile.mkdtemp(prefix="shopflow-pieces-")
    texts = {"a b%20é+.csv": [f"line {n} " + "x" * (n % 90) for n in range(3000)], "b.csv": ["", "one\r", ""]}
    for name, lines in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as out:
            out.write("".join(f"{line}\n" for line in lines))
    sizes = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in sizes}
    for name, value in sizes.items():
        spark.conf.set(name, value)
    try:
        raw = plain_lines(spark, folder)
        assert raw.select("piece").distinct().count() > 3
        found = number_lines(raw).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {(r.file_name, r.line_no): r.line for r in found} == {
        (name, n): line for name, lines in texts.items() for n, line in enumerate(lines, 1)}


class _Unreachable(FileTopics):
    """Topics of which one cannot be reached (made up for the test)."""

    def publish_part(self, messages, topic, part):
        if topic == "purchases":
            raise ConnectionError(topic)
        return super().publish_part(messages, topic, part)


def test_a_worker_that_stopped_completes_its_share_and_leaves_others_alone(spark):
    d = tables_dir("odd")
    lines = spark.read.parquet(f"{d}/event_file_lines.parquet")
    topics = FileTopics(os.path.join(tempfile.mkdtemp(prefix="shopflow-workers-"), "topics"))
    ingest_worker(lines, topics, 2, 3)
    with pytest.raises(ConnectionError):
        ingest_worker(lines, _Unreachable(topics.root), 1, 3)
    assert {r.shard for r in topics.read(spark, ["purchases"]).select("shard").distinct().collect()} == {2}
    for worker in (1, 0, 2):
        ingest_worker(lines, topics, worker, 3)
    assert_same(topics.read(spark).select("file_name", "line_no", "topic", "value"), INGEST_EVENT_FILES_SQL, d)
    with pytest.raises(ValueError):
        ingest_worker(lines, topics, 3, 3)
