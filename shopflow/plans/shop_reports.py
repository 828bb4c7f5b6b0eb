"""Reports for the shop's staff: sales by category, leaderboards with catalogue data, visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import tables
from shopflow.constants import PURCHASE, VIEW
from shopflow.operators import catalogue, counts, journeys, ranking, reach, related, visits, windows
from shopflow.session import run_folder


def daily_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and buyers per UTC day and catalogue category, each purchase counted once."""
    return catalogue.daily_category_sales(tables.read_table(spark, tables_dir, tables.SHOP_EVENTS),
                                          tables.read_table(spark, tables_dir, tables.PRODUCT_CATALOGUE))


def _entry_sql(column: str, day: str) -> str:
    """The catalogue's ``column`` for the product of ``r`` on ``day``."""
    return f"""(SELECT c.{column} FROM product_catalogue c
    WHERE c.product_id = r.product_id AND c.valid_from <= {day}
    ORDER BY c.valid_from DESC, c.entry_id DESC LIMIT 1)"""


DAILY_CATEGORY_SALES_SQL = f"""
WITH r AS (
  SELECT DISTINCT * EXCLUDE (seq), CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM shop_events
  WHERE event_type = 'purchase' AND event_time IS NOT NULL AND product_id IS NOT NULL),
s AS (SELECT day, {_entry_sql("category_code", "r.day")} AS category, price, user_id FROM r)
SELECT day, category AS category_code, count(*) AS sales, sum(price) AS revenue,
       count(DISTINCT user_id) AS buyers
FROM s GROUP BY day, category
"""


def catalogue_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five viewed and purchased products per minute, with the catalogue's category and brand."""
    events = counts.usable_events(tables.read_table(spark, tables_dir, tables.SHOP_EVENTS))
    rows = ranking.metric_rows(windows.window_counts(events, "1 minute", first_seen=False))
    ranked = ranking.top_k(rows, ["window_start", "metric"],
                           [F.col("count").desc(), F.col("product_id").asc()])
    entries = tables.read_table(spark, tables_dir, tables.PRODUCT_CATALOGUE)
    dated = ranked.withColumn("day", catalogue.utc_day("window_start"))
    return catalogue.with_catalogue(dated, entries).select(
        "window_start", "window_end", "metric", F.col("rank").cast("int").alias("rank"),
        "product_id", "category_code", "brand", "count")


CATALOGUE_LEADERBOARD_SQL = f"""
WITH w AS (
  SELECT to_timestamp(floor(epoch(event_time) / 60) * 60) AS window_start, product_id,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM shop_events
  WHERE event_time IS NOT NULL AND product_id IS NOT NULL AND event_type IN ('view', 'purchase')
  GROUP BY ALL),
m AS (UNPIVOT w ON views, purchases INTO NAME metric VALUE n),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start, metric
                                   ORDER BY n DESC, product_id) AS place,
             CAST(timezone('UTC', window_start) AS DATE) AS day
      FROM m QUALIFY place <= 5)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, metric,
       CAST(place AS INTEGER) AS rank, product_id,
       {_entry_sql("category_code", "r.day")} AS category_code,
       {_entry_sql("brand", "r.day")} AS brand, n AS count
FROM r
"""


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits, cut after 30 minutes of inactivity, with what happened in them."""
    return visits.visitor_sessions(tables.read_table(spark, tables_dir, tables.SHOP_EVENTS)).select(
        "user_id", "session_start", "session_end", "events", "views", "purchases", "products")


VISITOR_SESSIONS_SQL = """
WITH e AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                     <= INTERVAL 30 MINUTE, false) AS goes_on
  FROM shop_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
v AS (SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (
               PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS visit
      FROM e)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT product_id) AS products
FROM v GROUP BY user_id, visit
"""


def related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product the five others most often viewed in the same session."""
    events = tables.read_table(spark, tables_dir, tables.SHOP_EVENTS)
    return related.related_products(events.where(
        (F.col("event_type") == VIEW) & F.col("product_id").isNotNull() & F.col("user_session").isNotNull()))


RELATED_PRODUCTS_SQL = """
WITH v AS (
  SELECT DISTINCT user_session, product_id FROM shop_events
  WHERE event_type = 'view' AND product_id IS NOT NULL AND user_session IS NOT NULL),
p AS (
  SELECT a.product_id, b.product_id AS related_product_id, count(*) AS sessions
  FROM v a JOIN v b USING (user_session) WHERE a.product_id <> b.product_id GROUP BY ALL)
SELECT product_id,
       CAST(row_number() OVER (PARTITION BY product_id
                               ORDER BY sessions DESC, related_product_id) AS INTEGER) AS rank,
       related_product_id, sessions
FROM p QUALIFY rank <= 5
"""


def daily_product_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated different viewers and buyers per product and UTC day, rolled up from minute summaries.

    The summaries are stored first; the days are computed from them alone.
    """
    events = tables.read_table(spark, tables_dir, tables.SHOP_EVENTS).where(
        F.col("event_type").isin(VIEW, PURCHASE) & F.col("event_time").isNotNull()
        & F.col("product_id").isNotNull() & F.col("user_id").isNotNull())
    summaries = f"{run_folder(spark, 'product-reach')}/minutes"
    reach.minute_reach(events).write.parquet(summaries)
    return reach.daily_reach(spark.read.parquet(summaries))


# The exact numbers, which the estimates come close to.
DAILY_PRODUCT_REACH_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, product_id,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers
FROM shop_events
WHERE event_type IN ('view', 'purchase') AND event_time IS NOT NULL AND product_id IS NOT NULL
  AND user_id IS NOT NULL
GROUP BY ALL
"""


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products left in a cart for over an hour, for reminders, and what became of them later."""
    return journeys.abandoned_carts(tables.read_table(spark, tables_dir, tables.SHOP_EVENTS))


ABANDONED_CARTS_SQL = """
WITH e AS (
  SELECT min(seq) AS seq, * EXCLUDE (seq) FROM shop_events
  WHERE event_type IN ('cart', 'remove_from_cart', 'purchase')
    AND event_time IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY ALL),
n AS (
  SELECT *, lead(event_type) OVER w AS next_type, lead(event_time) OVER w AS next_at
  FROM e WINDOW w AS (PARTITION BY user_id, product_id ORDER BY event_time, seq))
SELECT seq, user_id, product_id, event_time AS carted_at, price, next_type, next_at
FROM n WHERE event_type = 'cart'
  AND coalesce(next_at, (SELECT max(event_time) FROM e)) > event_time + INTERVAL 60 MINUTE
"""


def purchase_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase traced back to the buyer's views of the product."""
    return journeys.attributed_purchases(tables.read_table(spark, tables_dir, tables.SHOP_EVENTS))


PURCHASE_ATTRIBUTION_SQL = """
WITH e AS (
  SELECT min(seq) AS seq, * EXCLUDE (seq) FROM shop_events
  WHERE event_type IN ('view', 'purchase') AND event_time IS NOT NULL GROUP BY ALL)
SELECT p.seq, p.user_id, p.product_id, p.event_time AS purchase_time, count(v.seq) AS views_before,
       min(v.event_time) AS first_view_time, max(v.event_time) AS last_view_time,
       arg_max(v.seq, (v.event_time, v.seq)) AS last_view_seq
FROM e p LEFT JOIN e v ON v.event_type = 'view' AND v.user_id = p.user_id
  AND v.product_id = p.product_id AND v.event_time <= p.event_time
WHERE p.event_type = 'purchase' GROUP BY ALL
"""
