"""Jobs over stored leaderboard reports (``leaderboard_reports``).

A report splits at every `` | ``; exactly two parts give a views line and a
purchases line, unchanged.  Null reports and reports with no or a second
separator give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow import tables
from shopflow.operators import leaderboard as lb
from shopflow.session import run_folder
from shopflow.sources.topics import FileTopics


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.LEADERBOARD_REPORTS)


def leaderboard_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored reports split into a views line and a purchases line."""
    return lb.split_reports(_reports(spark, tables_dir))


def leaderboard_routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split report lines published to their own output topic only; returns the topics read back."""
    topics = FileTopics(f"{run_folder(spark, 'leaderboard-routed')}/topics")
    topics.write(lb.route_split_lines(lb.split_reports(_reports(spark, tables_dir))))
    return topics.read(spark, schema="report_id long, topic string, value string").select(
        "report_id", "topic", "value")


_SPLIT = """
WITH s AS (SELECT report_id, string_split(report, ' | ') AS parts FROM leaderboard_reports
           WHERE report IS NOT NULL)"""

LEADERBOARD_SPLIT_SQL = f"""{_SPLIT}
SELECT report_id, 'views' AS metric, parts[1] AS line FROM s WHERE len(parts) = 2
UNION ALL
SELECT report_id, 'purchases', parts[2] FROM s WHERE len(parts) = 2
"""

LEADERBOARD_ROUTED_SQL = f"""{_SPLIT}
SELECT report_id, 'top-views' AS topic, parts[1] AS value FROM s WHERE len(parts) = 2
UNION ALL
SELECT report_id, 'top-purchases', parts[2] FROM s WHERE len(parts) = 2
"""
