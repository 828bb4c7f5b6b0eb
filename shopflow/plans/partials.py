"""Jobs over stored per-shard partial window counts (``window_partials``).

Identical rows count once.  Per window and product the counts are summed
over shards, and the category and first event come from the row with the
smallest ``(first_event_time, first_seq, shard_id)``, kept even when the
category is null.  Merging is associative, so shards may be combined in
any grouping, and minute rows may be rolled up to days directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow import tables
from shopflow.operators import ranking, windows


def _partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.WINDOW_PARTIALS)


def merge_window_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One count row per window and product from the per-shard partial rows."""
    return windows.merge_window_partials(_partials(spark, tables_dir))


def rollup_partials_to_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute-level partial counts rolled up to UTC days per product."""
    return windows.merge_window_partials(_partials(spark, tables_dir), window="1 day")


def leaderboard_from_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five viewed and purchased products per window after merging shards."""
    merged = windows.merge_window_partials(_partials(spark, tables_dir))
    return ranking.top_products_per_window(merged).select(
        "window_start", "window_end", "metric", "rank", "product_id", "category_code", "count")


def _merge_sql(bucket_seconds: int | None) -> str:
    if bucket_seconds is None:
        start, end = "window_start", "window_end"
    else:
        start = f"to_timestamp(floor(epoch(window_start) / {bucket_seconds}) * {bucket_seconds})"
        end = f"to_timestamp(floor(epoch(window_start) / {bucket_seconds}) * {bucket_seconds} + {bucket_seconds})"
    return f"""
WITH d AS (SELECT DISTINCT * FROM window_partials)
SELECT {start} AS window_start, max({end}) AS window_end, product_id,
       sum(views)::BIGINT AS views, sum(purchases)::BIGINT AS purchases,
       first(category_code ORDER BY first_event_time, first_seq, shard_id) AS category_code,
       min(first_event_time) AS first_event_time,
       first(first_seq ORDER BY first_event_time, first_seq, shard_id) AS first_seq
FROM d GROUP BY 1, product_id"""


MERGE_WINDOW_PARTIALS_SQL = _merge_sql(None)
ROLLUP_PARTIALS_TO_DAYS_SQL = _merge_sql(86400)

LEADERBOARD_FROM_PARTIALS_SQL = f"""
WITH wc AS ({_merge_sql(None)}),
m AS (SELECT window_start, window_end, product_id, category_code, 'views' AS metric, views AS count FROM wc
      UNION ALL
      SELECT window_start, window_end, product_id, category_code, 'purchases', purchases FROM wc)
SELECT window_start, window_end, metric,
       CAST(row_number() OVER (PARTITION BY window_start, metric ORDER BY count DESC, product_id) AS INTEGER) AS rank,
       product_id, category_code, count
FROM m QUALIFY rank <= 5
"""
