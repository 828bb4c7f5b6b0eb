"""Jobs over the message log of the ``views`` and ``purchases`` topics.

Two readings of a message exist (see ``shopflow.functions.messages``): the
live counter's validation, which defines the running counts, and the
leaderboard consumer's parse, which defines the windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import tables
from shopflow.constants import PURCHASES_TOPIC, VIEWS_TOPIC
from shopflow.operators import corrections, counts, lateness, parsing, ranking, sketches, windows
from shopflow.operators.ordered import order_range
from shopflow.session import checkpoint_root, run_folder
from shopflow.operators import leaderboard as lb


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.TOPIC_RECORDS)


def extract_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages of the live counter with the product id each carries."""
    return parsing.product_ids(_messages(spark, tables_dir))


def dropped_count_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the live counter's validation drops, for inspection."""
    return parsing.dropped_messages(_messages(spark, tables_dir))


def _topic_counts(spark, tables_dir, topic):
    ids = parsing.product_ids(_messages(spark, tables_dir).where(F.col("topic") == topic))
    return counts.product_counts(ids, by=["product_id"])


def view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time views per product from valid messages on the views topic."""
    return _topic_counts(spark, tables_dir, VIEWS_TOPIC)


def purchase_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time purchases per product from valid messages on the purchases topic."""
    return _topic_counts(spark, tables_dir, PURCHASES_TOPIC)


def top_products_all_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most viewed and five most purchased products of all time."""
    ids = parsing.product_ids(_messages(spark, tables_dir).where(
        F.col("topic").isin(VIEWS_TOPIC, PURCHASES_TOPIC)))
    per = counts.product_counts(ids, by=["topic", "product_id"])
    return (ranking.top_products(per, ["topic"]).select("topic", "rank", "product_id", "count")
            .orderBy("topic", "rank"))


def approx_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate views per product from a fixed-size count-min sketch."""
    ids = parsing.product_ids(_messages(spark, tables_dir).where(F.col("topic") == VIEWS_TOPIC))
    return sketches.count_min_estimates(ids, "product_id")


def approx_top_viewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate all-time top five viewed products from bounded heavy-hitter summaries."""
    ids = parsing.product_ids(_messages(spark, tables_dir).where(F.col("topic") == VIEWS_TOPIC))
    hitters = sketches.heavy_hitters(ids, "product_id")
    return ranking.top_products(hitters, []).select("rank", "product_id", "count").orderBy("rank")


def product_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages loaded as typed product events, as the leaderboard consumer reads them."""
    return parsing.product_events(_messages(spark, tables_dir))


def rejected_product_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the product-event loader rejects."""
    return parsing.rejected_product_messages(_messages(spark, tables_dir))


def late_message_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages an event-at-a-time leaderboard drops under a 30-second watermark."""
    messages = _messages(spark, tables_dir)
    events = parsing.product_events(messages).select("seq", "event_time")
    # the arrival-number range of the raw log bounds the scan buckets without parsing
    late = lateness.late_messages(events, bounds=order_range(messages, "seq"))
    # in arrival order; a distributed range sort of the (few) late messages
    return late.orderBy("seq")


def _message_window_counts(spark, tables_dir):
    return windows.window_counts(parsing.product_events(_messages(spark, tables_dir)))


def message_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute product counts from the messages, written in the partial-count layout.

    The written table is what shards store for later merging; it is returned read back.
    """
    out = f"{run_folder(spark, 'message-window-counts')}/partials"
    _message_window_counts(spark, tables_dir).select(*windows.WINDOW_COUNT_COLUMNS) \
        .write.parquet(out)
    return spark.read.parquet(out).select(*windows.WINDOW_COUNT_COLUMNS)


def leaderboard_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five viewed and purchased products of every minute as topic lines."""
    ranked = ranking.top_products_per_window(_message_window_counts(spark, tables_dir))
    return lb.lines_by_topic(ranked)


def leaderboard_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard lines that are wrong because late messages were dropped, with the right ones."""
    messages = _messages(spark, tables_dir)
    events = parsing.product_events(messages)
    late = lateness.late_messages(events.select("seq", "event_time"), bounds=order_range(messages, "seq"))
    checkpoint_root(spark)  # the few late messages are read several times
    return corrections.leaderboard_corrections(events, late.checkpoint())


# DuckDB statements of the exact results.

_COUNTER = """
WITH c AS (
  SELECT seq, topic, value,
         string_split(regexp_replace(replace(value, '"', ''), ',+$', ''), ',') AS f
  FROM topic_records)"""

_VALID = "value IS NOT NULL AND len(f) >= 9"

EXTRACT_PRODUCT_IDS_SQL = f"""{_COUNTER}
SELECT seq, topic, f[3] AS product_id FROM c WHERE {_VALID}
"""

DROPPED_COUNT_MESSAGES_SQL = f"""{_COUNTER}
SELECT seq, topic, value FROM c WHERE NOT coalesce({_VALID}, false)
"""

VIEW_COUNTS_SQL = f"""{_COUNTER}
SELECT f[3] AS product_id, count(*) AS count FROM c
WHERE topic = 'views' AND {_VALID} GROUP BY 1
"""

PURCHASE_COUNTS_SQL = f"""{_COUNTER}
SELECT f[3] AS product_id, count(*) AS count FROM c
WHERE topic = 'purchases' AND {_VALID} GROUP BY 1
"""

TOP_PRODUCTS_ALL_TIME_SQL = f"""{_COUNTER},
p AS (SELECT topic, f[3] AS product_id, count(*) AS count FROM c
      WHERE topic IN ('views', 'purchases') AND {_VALID} GROUP BY ALL)
SELECT topic,
       CAST(row_number() OVER (PARTITION BY topic ORDER BY count DESC, product_id) AS INTEGER) AS rank,
       product_id, count
FROM p QUALIFY rank <= 5
"""

# The leaderboard consumer: decode a wholly-JSON-string value, split keeping
# trailing empties, trim characters up to U+0020, parse the UTC time.
_CONSUMER = r"""
WITH d AS (
  SELECT seq, topic, value,
         string_split(CASE WHEN regexp_full_match(value,
                  '"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"')
              THEN coalesce(json_extract_string(value::JSON, '$'), value) ELSE value END, ',') AS f
  FROM topic_records),
t AS (
  SELECT seq, topic, value, f,
         list_transform(f, lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS g
  FROM d),
p AS (
  SELECT seq, topic, value,
         CASE WHEN len(g) >= 6 AND regexp_full_match(g[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC')
              THEN timezone('UTC', try_strptime(g[1], '%Y-%m-%d %H:%M:%S UTC')) END AS event_time,
         g[2] AS event_type, g[3] AS product_id, nullif(g[5], '') AS category_code,
         nullif(g[6], '') AS brand
  FROM t),
acc AS (SELECT * FROM p WHERE value IS NOT NULL AND event_time IS NOT NULL)"""

PRODUCT_EVENTS_SQL = f"""{_CONSUMER}
SELECT seq, product_id, category_code, brand, event_type, event_time FROM acc
"""

REJECTED_PRODUCT_MESSAGES_SQL = f"""{_CONSUMER}
SELECT seq, topic, value FROM p WHERE value IS NULL OR event_time IS NULL
"""

LATE_MESSAGE_DROPS_SQL = f"""{_CONSUMER},
w AS (SELECT seq, event_time,
             to_timestamp(floor(epoch(event_time) / 60) * 60) AS window_start,
             max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 30 SECOND AS watermark
      FROM acc)
SELECT seq, event_time, window_start, watermark FROM w
WHERE window_start + INTERVAL 60 SECOND <= watermark
"""


def _window_counts_sql(name: str, events: str) -> str:
    return f"""{name} AS (
  SELECT to_timestamp(floor(epoch(event_time) / 60) * 60) AS window_start,
         to_timestamp(floor(epoch(event_time) / 60) * 60 + 60) AS window_end,
         product_id,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         first(category_code ORDER BY event_time, seq) AS category_code,
         min(event_time) AS first_event_time,
         first(seq ORDER BY event_time, seq) AS first_seq
  FROM {events} GROUP BY ALL)"""


def _lines_sql(window_counts: str) -> str:
    return f"""
SELECT CASE metric WHEN 'views' THEN 'top-views' ELSE 'top-purchases' END AS topic,
       window_start, window_end,
       metric || ':' || string_agg(product_id || ' (' || coalesce(category_code, 'null') || '), ', '' ORDER BY rank) AS value
FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, metric ORDER BY count DESC, product_id) AS rank
  FROM (SELECT window_start, window_end, product_id, category_code, 'views' AS metric, views AS count
        FROM {window_counts}
        UNION ALL
        SELECT window_start, window_end, product_id, category_code, 'purchases', purchases
        FROM {window_counts})
  QUALIFY rank <= 5)
GROUP BY metric, window_start, window_end"""


_MESSAGE_WINDOWS = f"{_CONSUMER}, {_window_counts_sql('wc', 'acc')}"

MESSAGE_WINDOW_COUNTS_SQL = f"""{_MESSAGE_WINDOWS}
SELECT * FROM wc
"""

LEADERBOARD_BATCH_SQL = _MESSAGE_WINDOWS + _lines_sql("wc")

LEADERBOARD_CORRECTIONS_SQL = f"""{_MESSAGE_WINDOWS},
late AS ({LATE_MESSAGE_DROPS_SQL}),
in_time AS (SELECT * FROM acc WHERE seq NOT IN (SELECT seq FROM late)),
{_window_counts_sql("tc", "in_time")},
published AS ({_lines_sql("tc")}),
corrected AS ({_lines_sql("wc")})
SELECT c.topic, c.window_start, c.window_end, p.value AS published, c.value AS corrected
FROM corrected c LEFT JOIN published p USING (topic, window_start)
WHERE p.value IS DISTINCT FROM c.value
"""
