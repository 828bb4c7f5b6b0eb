"""Jobs over the keyed count messages on ``top-views`` and ``top-purchases``.

A record parses if its value is a JSON object with a string ``productId``
and an integer ``count`` (field order free, extra fields ignored); the
message key is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow import tables
from shopflow.operators import count_messages, parsing
from shopflow.operators.ordered import order_range


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = tables.read_table(spark, tables_dir, tables.COUNT_RECORDS)
    return parsing.parse_count_messages(records)


def counts_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count messages loaded back into (topic, product, count) updates."""
    return _updates(spark, tables_dir)


def latest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current count per topic and product, as a downstream reader sees it."""
    return count_messages.latest_counts(_updates(spark, tables_dir))


def count_replay_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count updates that repeat or go backwards: the trace of a counter restart."""
    raw = tables.read_table(spark, tables_dir, tables.COUNT_RECORDS)
    return count_messages.replayed_updates(_updates(spark, tables_dir),
                                           bounds=order_range(raw, "seq"))


_PARSED = """
WITH p AS (
  SELECT seq, topic, value ->> '$.productId' AS product_id,
         CAST(value ->> '$.count' AS BIGINT) AS count
  FROM count_records
  WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
    AND json_type(value::JSON, '$.productId') = 'VARCHAR'
    AND json_type(value::JSON, '$.count') IN ('UBIGINT', 'BIGINT'))"""

COUNTS_FROM_MESSAGES_SQL = f"""{_PARSED}
SELECT seq, topic, product_id, count FROM p
"""

LATEST_COUNTS_SQL = f"""{_PARSED},
m AS (SELECT topic, product_id, max(count) AS count FROM p GROUP BY ALL)
SELECT m.topic, m.product_id, m.count, max(p.seq) AS last_seq
FROM m JOIN p ON p.topic = m.topic AND p.product_id = m.product_id AND p.count = m.count
GROUP BY ALL
"""

COUNT_REPLAY_AUDIT_SQL = f"""{_PARSED},
r AS (SELECT *, max(count) OVER (PARTITION BY topic, product_id ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max
      FROM p)
SELECT seq, topic, product_id, count, previous_max FROM r WHERE count <= previous_max
"""
