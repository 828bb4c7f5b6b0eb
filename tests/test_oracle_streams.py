"""Streaming jobs: their final output equals the DuckDB statement of the batch result."""

import tempfile

import pytest

from shopflow.plans import event_files, streams
from shopflow.plans.event_files import REJECTED_EVENT_LINES_SQL, run_ingest
from shopflow.plans.topic_messages import REJECTED_PRODUCT_MESSAGES_SQL
from shopflow.sources.topics import FileTopics
from shopflow.streaming import leaderboard, topics
from shopflow.streaming.common import run_to_end
from tests.conftest import tables_dir
from tests.oracle import assert_same

CASES = [
    ("replay_topics", streams.REPLAY_TOPICS_SQL),
    ("tail_topics", streams.TAIL_TOPICS_SQL),
    ("running_counts_job", streams.RUNNING_COUNTS_JOB_SQL),
    ("count_changelog_job", streams.COUNT_CHANGELOG_JOB_SQL),
    ("upsert_count_table", streams.UPSERT_COUNT_TABLE_SQL),
    ("leaderboard_job", streams.LEADERBOARD_JOB_SQL),
    ("stream_window_counts", streams.STREAM_WINDOW_COUNTS_SQL),
    ("live_path_from_files", streams.LIVE_PATH_FROM_FILES_SQL),
    ("event_archive", streams.EVENT_ARCHIVE_SQL),
    ("live_dashboard", streams.LIVE_DASHBOARD_SQL),
    ("ingest_event_stream", event_files.INGEST_EVENT_FILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_same(getattr(streams, job)(spark, d), sql, d)


def test_leaderboard_quarantine_holds_the_rejected_messages(spark):
    d = tables_dir("odd")
    root = tempfile.mkdtemp(prefix="shopflow-quarantine-")
    stream = topics.topic_stream(spark, f"{d}/topic_records.parquet", topics=None)
    run_to_end(leaderboard.quarantine_job(stream, f"{root}/q", f"{root}/cp"))
    assert_same(spark.read.parquet(f"{root}/q"), REJECTED_PRODUCT_MESSAGES_SQL, d)


def test_batch_ingest_quarantines_the_rejected_lines(spark):
    d = tables_dir("odd")
    root = tempfile.mkdtemp(prefix="shopflow-ingest-q-")
    run_ingest(spark.read.parquet(f"{d}/event_file_lines.parquet"), FileTopics(f"{root}/t"), f"{root}/q")
    assert_same(spark.read.parquet(f"{root}/q"), REJECTED_EVENT_LINES_SQL, d)
