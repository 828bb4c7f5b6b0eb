"""The streaming jobs run over stored tables.

Each function reads a stored table as a stream of files, runs the job
with an ``availableNow`` trigger (all data, then the windows the watermark
closes), and returns the job's published output read back.  Output and
checkpoints go to a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow import tables
from shopflow.operators.ordered import nth_smallest
from shopflow.plans import event_files, shop_events, topic_messages
from shopflow.schemas import MESSAGE_SCHEMA, SHOP_EVENT_SCHEMA
from shopflow.session import run_folder
from shopflow.streaming import counts as stream_counts
from shopflow.streaming import archive, dashboard, ingest, leaderboard, topics, upsert
from shopflow.streaming.common import run_to_end, stream_source_path


def _log(tables_dir: str) -> str:
    return tables.table_path(tables_dir, tables.TOPIC_RECORDS)


def median_seq(spark: SparkSession, path: str) -> int:
    """The arrival number up to which a stored message log has half its messages (0 if it is empty)."""
    log = spark.read.schema(MESSAGE_SCHEMA).parquet(path).select("seq")
    return nth_smallest(log, "seq", max(0, log.count() - 1) // 2) or 0


def replay_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both event topics read from the earliest record, as stored."""
    out = run_folder(spark, "replay-topics")
    stream = topics.topic_stream(spark, _log(tables_dir))
    run_to_end(topics.copy_topics(stream, f"{out}/records", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/records")


def tail_topics(spark: SparkSession, tables_dir: str, start_seq: float | None = None) -> DataFrame:
    """Both event topics read after a committed position (by default the median seq)."""
    log = _log(tables_dir)
    if start_seq is None:
        start_seq = median_seq(spark, log)
    out = run_folder(spark, "tail-topics")
    stream = topics.topic_stream(spark, log, after_seq=start_seq)
    run_to_end(topics.copy_topics(stream, f"{out}/records", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/records")


def running_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live path: all-time counts per product published as keyed JSON, read back."""
    out = run_folder(spark, "running-counts")
    stream = topics.topic_stream(spark, _log(tables_dir))
    run_to_end(stream_counts.running_counts_job(stream, f"{out}/counts", f"{out}/checkpoint"))
    return stream_counts.published_counts(spark, f"{out}/counts")


def count_changelog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One running-count update per valid message, as the live counter emits."""
    out = run_folder(spark, "count-changelog")
    stream = topics.topic_stream(spark, _log(tables_dir))
    run_to_end(stream_counts.count_changelog_job(stream, out, f"{out}/checkpoint"))
    return stream_counts.changelog_rows(spark, out)


def leaderboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming leaderboard: lines of every window the watermark has closed."""
    out = run_folder(spark, "leaderboard")
    stream = topics.topic_stream(spark, _log(tables_dir), topics=None)
    board = leaderboard.leaderboard_job(stream, out, f"{out}/checkpoint")
    rejects = leaderboard.quarantine_job(stream, f"{out}/quarantine", f"{out}/checkpoint-quarantine")
    run_to_end(board)
    run_to_end(rejects)
    leaderboard.late_events(spark.read.schema(MESSAGE_SCHEMA).parquet(_log(tables_dir)), out).write.parquet(
        f"{out}/late_events")
    return leaderboard.leaderboard_lines(spark, out)


def stream_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute product counts of the event table read as a stream, for closed windows."""
    out = run_folder(spark, "stream-window-counts")
    events = (spark.readStream.schema(SHOP_EVENT_SCHEMA)
              .parquet(stream_source_path(spark, tables.table_path(tables_dir, tables.SHOP_EVENTS))))
    run_to_end(leaderboard.window_counts_job(events, f"{out}/windows", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/windows")


def ingest_event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest job over delivered event files read as a stream."""
    out = run_folder(spark, "ingest-stream")
    path = tables.table_path(tables_dir, tables.EVENT_FILE_LINES)
    lines = ingest.event_line_stream(spark, path)
    run_to_end(ingest.ingest_stream_job(lines, out, f"{out}/checkpoint"))
    return ingest.ingested_messages(spark, out)


def upsert_count_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-count table after merging every keyed count message."""
    out = run_folder(spark, "upsert-counts")
    records = topics.topic_stream(spark, tables.table_path(tables_dir, tables.COUNT_RECORDS),
                                  topics=None)
    run_to_end(upsert.upsert_counts_job(records, f"{out}/checkpoint"))
    return upsert.current_table(spark, f"{out}/checkpoint")


def live_path_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole live path: event files to topics, and from there one keyed JSON count per message.

    Two checkpointed jobs, of which the second reads what the first has published.
    """
    out = run_folder(spark, "live-path")
    lines = ingest.event_line_stream(spark, tables.table_path(tables_dir, tables.EVENT_FILE_LINES))
    run_to_end(ingest.ingest_stream_job(lines, out, f"{out}/checkpoint-ingest"))
    messages = topics.topic_stream(spark, f"{out}/messages")
    run_to_end(stream_counts.count_changelog_job(messages, out, f"{out}/checkpoint-counts"))
    return published_updates(spark, out)


def published_updates(spark: SparkSession, out: str) -> DataFrame:
    """Published count updates with the file and line of the message that each counts."""
    places = spark.read.parquet(f"{out}/messages").select("seq", "file_name", "line_no")
    updates = spark.read.parquet(f"{out}/changelog").select("seq", "topic", "product_id", "count", "value")
    return updates.join(places, "seq").select("file_name", "line_no", "topic", "product_id", "count", "value")


def event_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topics' whole history as a table of typed events by UTC day, each event once."""
    out = run_folder(spark, "event-archive")
    stream = topics.topic_stream(spark, _log(tables_dir), topics=None)
    run_to_end(archive.archive_job(stream, out, f"{out}/checkpoint"))
    return archive.archived_events(spark, out)


def live_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors, views, purchases and revenue of the last five minutes, for every minute."""
    out = run_folder(spark, "live-dashboard")
    events = (spark.readStream.schema(SHOP_EVENT_SCHEMA)
              .parquet(stream_source_path(spark, tables.table_path(tables_dir, tables.SHOP_EVENTS))))
    run_to_end(dashboard.dashboard_job(events, f"{out}/windows", f"{out}/checkpoint"))
    return spark.read.schema(dashboard.SCHEMA).parquet(f"{out}/windows")


# DuckDB statements of the final results.

REPLAY_TOPICS_SQL = """
SELECT seq, topic, msg_key, value, published_at FROM topic_records
WHERE topic IN ('views', 'purchases')
"""

TAIL_TOPICS_SQL = """
SELECT seq, topic, msg_key, value, published_at FROM topic_records
WHERE topic IN ('views', 'purchases') AND seq > (SELECT median(seq) FROM topic_records)
"""

_VALID_UPDATES = """
WITH c AS (
  SELECT seq, topic, value,
         string_split(regexp_replace(replace(value, '"', ''), ',+$', ''), ',') AS f
  FROM topic_records WHERE topic IN ('views', 'purchases')),
v AS (
  SELECT seq, CASE topic WHEN 'views' THEN 'top-views' ELSE 'top-purchases' END AS topic,
         f[3] AS product_id
  FROM c WHERE value IS NOT NULL AND len(f) >= 9)"""

RUNNING_COUNTS_JOB_SQL = f"""{_VALID_UPDATES}
SELECT topic, product_id, count(*) AS count,
       json_object('productId', product_id, 'count', count(*))::VARCHAR AS value
FROM v GROUP BY topic, product_id
"""

COUNT_CHANGELOG_JOB_SQL = f"""{_VALID_UPDATES}
SELECT seq, topic, product_id,
       count(*) OVER (PARTITION BY topic, product_id ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM v
"""

# Messages in (file, line) order; copies of a line are adjacent and cannot be told apart.
LIVE_PATH_FROM_FILES_SQL = f"""
WITH m AS ({event_files.INGEST_EVENT_FILES_SQL}),
c AS (
  SELECT file_name, line_no, topic,
         string_split(regexp_replace(replace(value ->> '$', '"', ''), ',+$', ''), ',') AS f
  FROM m),
v AS (
  SELECT file_name, line_no, CASE topic WHEN 'views' THEN 'top-views' ELSE 'top-purchases' END AS topic,
         f[3] AS product_id
  FROM c WHERE len(f) >= 9),
n AS (
  SELECT *, row_number() OVER (PARTITION BY topic, product_id ORDER BY file_name, line_no) AS count
  FROM v)
SELECT *, json_object('productId', product_id, 'count', count)::VARCHAR AS value FROM n
"""

UPSERT_COUNT_TABLE_SQL = """
SELECT topic, value ->> '$.productId' AS product_id, max(CAST(value ->> '$.count' AS BIGINT)) AS count
FROM count_records
WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
  AND json_type(value::JSON, '$.productId') = 'VARCHAR'
  AND json_type(value::JSON, '$.count') IN ('UBIGINT', 'BIGINT')
GROUP BY ALL
"""


def _closed(sql: str, time_sql: str) -> str:
    return f"""SELECT * FROM ({sql}) WHERE window_end <= ({time_sql}) - INTERVAL 30 SECOND"""


LEADERBOARD_JOB_SQL = _closed(
    topic_messages.LEADERBOARD_BATCH_SQL,
    f"SELECT max(event_time) FROM ({topic_messages.PRODUCT_EVENTS_SQL})")

STREAM_WINDOW_COUNTS_SQL = _closed(
    shop_events.WINDOW_COUNTS_SQL,
    """SELECT max(event_time) FROM shop_events WHERE event_time IS NOT NULL
       AND product_id IS NOT NULL AND event_type IN ('view', 'purchase')""")

EVENT_ARCHIVE_SQL = r"""
WITH d AS (
  SELECT seq, string_split(CASE WHEN regexp_full_match(value,
                  '"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"')
              THEN coalesce(json_extract_string(value::JSON, '$'), value) ELSE value END, ',') AS f
  FROM topic_records WHERE value IS NOT NULL),
g AS (
  SELECT seq, list_transform(f, lambda x: nullif(
                regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')) AS g
  FROM d WHERE len(f) = 9),
t AS (
  SELECT seq, g, timezone('UTC', try_strptime(g[1], '%Y-%m-%d %H:%M:%S UTC')) AS event_time
  FROM g WHERE regexp_full_match(g[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC')
    AND (g[7] IS NULL OR regexp_full_match(g[7], '[+-]?[0-9]{1,10}(\.[0-9]{1,2})?')))
SELECT min(seq) AS seq, CAST(timezone('UTC', event_time) AS DATE) AS day, event_time,
       g[2] AS event_type, g[3] AS product_id, g[4] AS category_id, g[5] AS category_code,
       g[6] AS brand, CAST(g[7] AS DECIMAL(12, 2)) AS price, g[8] AS user_id, g[9] AS user_session
FROM t WHERE event_time IS NOT NULL GROUP BY ALL
"""

LIVE_DASHBOARD_SQL = """
WITH e AS (SELECT DISTINCT * EXCLUDE (seq) FROM shop_events WHERE event_time IS NOT NULL),
w AS (
  SELECT *, to_timestamp(floor(epoch(event_time) / 60) * 60 - 60 * unnest(range(5))) AS window_start FROM e)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(DISTINCT user_id) AS visitors,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(22, 2)) AS revenue
FROM w GROUP BY window_start
HAVING window_end <= (SELECT max(event_time) FROM e) - INTERVAL 30 SECOND
"""
