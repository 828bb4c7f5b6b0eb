"""Locating the shop's stored tables.

Every table is one Parquet dataset named ``<table>.parquet`` inside a
tables folder that callers pass in.  Tables are read with their declared
schema.  A table that lacks a declared column is refused, as Spark would
read nulls for it; the column pruning and filter push-down of the
Parquet scan apply to every job built on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.schemas import (EVENT_LINE_SCHEMA, LEADERBOARD_REPORT_SCHEMA, MESSAGE_SCHEMA,
                              PRODUCT_CATALOGUE_SCHEMA, SHOP_EVENT_SCHEMA, WINDOW_PARTIAL_SCHEMA)

SHOP_EVENTS = "shop_events"
EVENT_FILE_LINES = "event_file_lines"
TOPIC_RECORDS = "topic_records"
COUNT_RECORDS = "count_records"
WINDOW_PARTIALS = "window_partials"
LEADERBOARD_REPORTS = "leaderboard_reports"
PRODUCT_CATALOGUE = "product_catalogue"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


SCHEMAS = {
    SHOP_EVENTS: SHOP_EVENT_SCHEMA,
    EVENT_FILE_LINES: EVENT_LINE_SCHEMA,
    TOPIC_RECORDS: MESSAGE_SCHEMA,
    COUNT_RECORDS: MESSAGE_SCHEMA,
    WINDOW_PARTIALS: WINDOW_PARTIAL_SCHEMA,
    LEADERBOARD_REPORTS: LEADERBOARD_REPORT_SCHEMA,
    PRODUCT_CATALOGUE: PRODUCT_CATALOGUE_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name``; raises ``ValueError`` if a declared column is not stored."""
    path = table_path(tables_dir, name)
    stored = spark.read.parquet(path)
    if name not in SCHEMAS:
        return stored
    missing = [c for c in SCHEMAS[name].names if c not in stored.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)
