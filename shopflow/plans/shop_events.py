"""Jobs over the typed event table ``shop_events``.

Counting rules shared by the window jobs: a row counts when its event time
and product are present and its type is exactly ``view`` or ``purchase``
(case-sensitive, untrimmed); repeated deliveries count each time.  Windows
are epoch-aligned ``[start, end)`` intervals of event time in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import tables
from shopflow.operators import anomaly, counts, dedupe, ordered, ranking, routing, windows
from shopflow.operators import leaderboard as lb

SHARDS = 4


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.SHOP_EVENTS)


def route_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which topic each view and purchase goes to; other types are dropped."""
    return routing.route_events(_events(spark, tables_dir)).select("seq", "topic")


ROUTE_EVENTS_SQL = """
SELECT seq, CASE event_type WHEN 'view' THEN 'views' ELSE 'purchases' END AS topic
FROM shop_events WHERE event_type IN ('view', 'purchase')
"""


def event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed events as the messages the ingest job publishes."""
    routed = routing.route_events(_events(spark, tables_dir))
    return routing.to_messages(routed).select("seq", "topic", "value")


EVENT_MESSAGES_SQL = """
SELECT seq, CASE event_type WHEN 'view' THEN 'views' ELSE 'purchases' END AS topic,
       to_json(concat_ws(',',
           coalesce(strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S') || ' UTC', ''),
           coalesce(event_type, ''), coalesce(product_id, ''), coalesce(category_id, ''),
           coalesce(category_code, ''), coalesce(brand, ''), coalesce(CAST(price AS VARCHAR), ''),
           coalesce(user_id, ''), coalesce(user_session, '')))::VARCHAR AS value
FROM shop_events WHERE event_type IN ('view', 'purchase')
"""


def _window_counts(spark, tables_dir, window="1 minute"):
    return windows.window_counts(counts.usable_events(_events(spark, tables_dir)), window)


def window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and purchases per product in every 1-minute window."""
    events = counts.usable_events(_events(spark, tables_dir))
    return windows.window_counts(events, "1 minute", first_seen=False)


_USABLE = """event_time IS NOT NULL AND product_id IS NOT NULL
             AND event_type IN ('view', 'purchase')"""

WINDOW_COUNTS_SQL = f"""
SELECT to_timestamp(floor(epoch(event_time) / 60) * 60) AS window_start,
       to_timestamp(floor(epoch(event_time) / 60) * 60 + 60) AS window_end,
       product_id,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM shop_events WHERE {_USABLE}
GROUP BY ALL
"""


def window_first_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category each product carries in each minute, fixed by its first event there."""
    return _window_counts(spark, tables_dir).select(
        "window_start", "product_id", "category_code", "first_event_time", "first_seq")


WINDOW_FIRST_CATEGORY_SQL = f"""
SELECT to_timestamp(floor(epoch(event_time) / 60) * 60) AS window_start, product_id,
       first(category_code ORDER BY event_time, seq) AS category_code,
       min(event_time) AS first_event_time,
       first(seq ORDER BY event_time, seq) AS first_seq
FROM shop_events WHERE {_USABLE}
GROUP BY ALL
"""


def _ranked(spark, tables_dir, window):
    return ranking.top_products_per_window(_window_counts(spark, tables_dir, window))


def _top_metric(spark, tables_dir, metric):
    ranked = _ranked(spark, tables_dir, "1 minute").where(F.col("metric") == metric)
    return ranked.select("window_start", "window_end", "rank", "product_id", "category_code",
                         F.col("count").alias(metric))


def top_viewed_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most viewed products of each minute, with their first-seen category."""
    return _top_metric(spark, tables_dir, "views")


def top_purchased_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most purchased products of each minute, with their first-seen category."""
    return _top_metric(spark, tables_dir, "purchases")


def _window_product_sql(seconds: int) -> str:
    return f"""
SELECT to_timestamp(floor(epoch(event_time) / {seconds}) * {seconds}) AS window_start,
       to_timestamp(floor(epoch(event_time) / {seconds}) * {seconds} + {seconds}) AS window_end,
       product_id,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       first(category_code ORDER BY event_time, seq) AS category_code
FROM shop_events WHERE {_USABLE}
GROUP BY ALL"""


def _ranked_sql(seconds: int) -> str:
    return f"""
WITH wc AS ({_window_product_sql(seconds)}),
m AS (SELECT window_start, window_end, product_id, category_code, 'views' AS metric, views AS count FROM wc
      UNION ALL
      SELECT window_start, window_end, product_id, category_code, 'purchases', purchases FROM wc)
SELECT window_start, window_end, metric,
       CAST(row_number() OVER (PARTITION BY window_start, metric
                               ORDER BY count DESC, product_id) AS INTEGER) AS rank,
       product_id, category_code, count
FROM m QUALIFY rank <= 5"""


TOP_VIEWED_PER_WINDOW_SQL = f"""
SELECT window_start, window_end, rank, product_id, category_code, count AS views
FROM ({_ranked_sql(60)}) WHERE metric = 'views'
"""

TOP_PURCHASED_PER_WINDOW_SQL = f"""
SELECT window_start, window_end, rank, product_id, category_code, count AS purchases
FROM ({_ranked_sql(60)}) WHERE metric = 'purchases'
"""


def leaderboard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One leaderboard line per minute: top viewed, then top purchased products."""
    return lb.format_reports(_ranked(spark, tables_dir, "1 minute"))


LEADERBOARD_REPORT_SQL = f"""
WITH r AS ({_ranked_sql(60)}),
i AS (SELECT *, product_id || ' (' || coalesce(category_code, 'null') || '), ' AS item FROM r)
SELECT window_start, window_end,
       'views:'
       || coalesce(string_agg(CASE WHEN metric = 'views' THEN item END, '' ORDER BY rank), '')
       || ' | purchases:'
       || coalesce(string_agg(CASE WHEN metric = 'purchases' THEN item END, '' ORDER BY rank), '')
       AS report
FROM i GROUP BY window_start, window_end
"""


def _leaderboard(spark, tables_dir, window):
    return _ranked(spark, tables_dir, window).select(
        "window_start", "window_end", "metric", "rank", "product_id", "category_code", "count")


def hourly_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five viewed and purchased products per hour."""
    return _leaderboard(spark, tables_dir, "1 hour")


def daily_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five viewed and purchased products per UTC day."""
    return _leaderboard(spark, tables_dir, "1 day")


HOURLY_LEADERBOARD_SQL = _ranked_sql(3600)
DAILY_LEADERBOARD_SQL = _ranked_sql(86400)


def category_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and purchases per category per hour; uncategorised events form their own group."""
    return counts.category_window_counts(_events(spark, tables_dir), "1 hour")


CATEGORY_HOURLY_COUNTS_SQL = f"""
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(event_time) / 3600) * 3600 + 3600) AS window_end,
       category_code,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM shop_events WHERE {_USABLE}
GROUP BY ALL
"""


def product_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, purchases and purchase-to-view ratio per product."""
    return counts.product_conversion(_events(spark, tables_dir))


PRODUCT_CONVERSION_SQL = """
SELECT product_id,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CASE WHEN count(*) FILTER (WHERE event_type = 'view') > 0
            THEN count(*) FILTER (WHERE event_type = 'purchase')::DOUBLE
                 / count(*) FILTER (WHERE event_type = 'view') END AS ratio
FROM shop_events WHERE product_id IS NOT NULL AND event_type IN ('view', 'purchase')
GROUP BY product_id
"""


def dedupe_event_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event table with repeated deliveries removed (the first arrival is kept)."""
    return dedupe.first_deliveries(_events(spark, tables_dir))


DEDUPE_EVENT_DELIVERIES_SQL = """
SELECT min(seq) AS seq, event_time, event_type, product_id, category_id, category_code,
       brand, price, user_id, user_session
FROM shop_events
GROUP BY event_time, event_type, product_id, category_id, category_code, brand, price,
         user_id, user_session
"""


def assign_shards(spark: SparkSession, tables_dir: str, num_shards: int = SHARDS) -> DataFrame:
    """Contiguous shards of the event table in arrival order, as ingest workers split it.

    A row's position is the number of rows with a smaller ``seq``, taken by
    a bucketed scan; the row count comes from the same range statistics.
    """
    seqs = _events(spark, tables_dir).select("seq")
    return ordered.assign_shards(seqs, "seq", num_shards).select("seq", "shard")


ASSIGN_SHARDS_SQL = f"""
WITH t AS (SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS i, count(*) OVER () AS n
           FROM shop_events)
SELECT seq, CAST(CASE WHEN n // {SHARDS} = 0 THEN {SHARDS - 1}
                      ELSE least(i // (n // {SHARDS}), {SHARDS - 1}) END AS INTEGER) AS shard
FROM t
"""


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most viewed products within each category over the whole period."""
    ev = _events(spark, tables_dir).where(
        (F.col("event_type") == "view") & F.col("product_id").isNotNull()
        & F.col("category_code").isNotNull())
    per = ev.groupBy("category_code", "product_id").agg(F.count(F.lit(1)).alias("views"))
    return ranking.top_products(per, ["category_code"], "views").select(
        "category_code", "rank", "product_id", "views")


TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category_code,
       CAST(row_number() OVER (PARTITION BY category_code ORDER BY views DESC, product_id) AS INTEGER) AS rank,
       product_id, views
FROM (SELECT category_code, product_id, count(*) AS views FROM shop_events
      WHERE event_type = 'view' AND product_id IS NOT NULL AND category_code IS NOT NULL
      GROUP BY ALL)
QUALIFY rank <= 5
"""


def traffic_anomaly_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes whose view or purchase traffic departs from the usual level for that hour of day."""
    return anomaly.anomalous_minutes(counts.usable_events(_events(spark, tables_dir)))


TRAFFIC_ANOMALY_MINUTES_SQL = f"""
WITH pm AS (
  SELECT floor(epoch(event_time) / 60)::BIGINT AS minute,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM shop_events WHERE {_USABLE} GROUP BY 1),
dc AS (SELECT minute // 1440 AS day, min(minute) AS lo, max(minute) AS hi,
              sum(views + purchases) AS events FROM pm GROUP BY 1),
od AS (SELECT dc.* FROM dc WHERE events >= 0.01 * (
         SELECT quantile_cont(n, 0.5)
         FROM (SELECT count(*) OVER (PARTITION BY floor(epoch(event_time) / 86400)) AS n
               FROM shop_events WHERE {_USABLE}))),
grid AS (SELECT unnest(range((SELECT min(lo) FROM od), (SELECT max(hi) FROM od) + 1)) AS minute),
t AS (SELECT g.minute, coalesce(views, 0) AS views, coalesce(purchases, 0) AS purchases
      FROM grid g LEFT JOIN pm USING (minute)),
l AS (SELECT minute, 'views' AS metric, views AS count FROM t
      UNION ALL SELECT minute, 'purchases', purchases FROM t),
h AS (SELECT *, floor((minute * 60 % 86400) / 3600) AS hr FROM l),
m AS (SELECT metric, hr, quantile_cont(count, 0.5) AS expected FROM h GROUP BY ALL),
d AS (SELECT h.*, m.expected, abs(h.count - m.expected) AS dev FROM h JOIN m USING (metric, hr)),
s AS (SELECT metric, hr, quantile_cont(dev, 0.5) AS spread FROM d GROUP BY ALL),
z AS (SELECT d.*, s.spread, 0.6745 * (d.count - d.expected) / greatest(s.spread, 1) AS score
      FROM d JOIN s USING (metric, hr))
SELECT to_timestamp(minute * 60) AS window_start, to_timestamp(minute * 60 + 60) AS window_end,
       metric, count, expected, spread, score,
       CASE WHEN score > 0 THEN 'spike' ELSE 'drop' END AS direction
FROM z WHERE abs(score) > 3.5
"""


def session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: sessions that viewed, carted and purchased, with cart and purchase rates."""
    return counts.session_funnel(_events(spark, tables_dir), "1 day")


SESSION_FUNNEL_SQL = """
WITH s AS (
  SELECT to_timestamp(floor(epoch(event_time) / 86400) * 86400) AS window_start, user_session,
         max(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS v,
         max(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) AS c,
         max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS p
  FROM shop_events
  WHERE event_time IS NOT NULL AND user_session IS NOT NULL
    AND event_type IN ('view', 'cart', 'purchase')
  GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end,
       count(*) AS sessions, sum(v)::BIGINT AS viewed, sum(c)::BIGINT AS carted,
       sum(p)::BIGINT AS purchased,
       CASE WHEN sum(v) > 0 THEN sum(c * v) / sum(v) END AS cart_rate,
       CASE WHEN sum(v) > 0 THEN sum(p * v) / sum(v) END AS purchase_rate
FROM s GROUP BY window_start
"""


def brand_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and brand (exact text): views, purchases and distinct products."""
    return counts.brand_window_counts(_events(spark, tables_dir), "1 day")


BRAND_DAILY_COUNTS_SQL = f"""
SELECT to_timestamp(floor(epoch(event_time) / 86400) * 86400) AS window_start,
       to_timestamp(floor(epoch(event_time) / 86400) * 86400 + 86400) AS window_end,
       brand,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT product_id) AS products
FROM shop_events WHERE {_USABLE} AND brand IS NOT NULL
GROUP BY ALL
"""


def top_products_per_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most viewed products for each UTC hour of the day, over all days."""
    views = _events(spark, tables_dir).where(
        (F.col("event_type") == "view") & F.col("product_id").isNotNull()
        & F.col("event_time").isNotNull())
    hour = F.floor((F.unix_seconds("event_time") % 86400) / 3600).cast("int")
    per = views.groupBy(hour.alias("hour"), "product_id").agg(F.count(F.lit(1)).alias("views"))
    return ranking.top_products(per, ["hour"], "views").select("hour", "rank", "product_id", "views")


TOP_PRODUCTS_PER_HOUR_OF_DAY_SQL = """
SELECT hour,
       CAST(row_number() OVER (PARTITION BY hour ORDER BY views DESC, product_id) AS INTEGER) AS rank,
       product_id, views
FROM (SELECT CAST(floor((epoch(event_time) % 86400) / 3600) AS INTEGER) AS hour, product_id,
             count(*) AS views
      FROM shop_events
      WHERE event_type = 'view' AND product_id IS NOT NULL AND event_time IS NOT NULL
      GROUP BY ALL)
QUALIFY rank <= 5
"""
