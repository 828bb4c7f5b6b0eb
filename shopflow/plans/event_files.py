"""Jobs over the delivered CSV event files, stored as lines ``(file_name, line_no, line)``.

Line rules (``shopflow.functions.lines``): strip one trailing carriage
return and skip empty lines; split on commas, a wholly double-quoted field
may hold commas and loses its quotes; no trimming; an empty field is null;
a line loads only with nine fields, a ``yyyy-MM-dd HH:mm:ss UTC`` time and
a blank or ``decimal(12,2)`` price.  Views and purchases (exact types) are
published as JSON-string messages of the re-joined fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shopflow import tables
from shopflow.constants import PURCHASE, VIEW
from shopflow.functions import lines as L
from shopflow.operators import ordered, parsing, routing
from shopflow.operators.ingest import INGESTED_SCHEMA, MESSAGE_COLUMNS, file_messages, numbered_messages
from shopflow.schemas import EVENT_SCHEMA
from shopflow.session import run_folder
from shopflow.sources.event_files import number_lines, plain_lines
from shopflow.sources.topics import FileTopics

SHARDS = 4
TYPED_LINE_SCHEMA = StructType([StructField("file_name", StringType()),
                                StructField("line_no", LongType())] + EVENT_SCHEMA.fields)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.EVENT_FILE_LINES)


def run_ingest(lines: DataFrame, topics: FileTopics, quarantine_path: str) -> None:
    """The ingest job: publish routed messages per topic and quarantine rejected lines.

    Write failures raise; nothing is swallowed.
    """
    topics.write(file_messages(lines).withColumn("msg_key", F.lit(None).cast("string")))
    parsing.rejected_event_lines(lines).write.mode("append").parquet(quarantine_path)


def write_event_table(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the typed event table and the quarantine of rejected lines."""
    parsing.load_event_lines(lines).write.mode("append").parquet(table_path)
    parsing.rejected_event_lines(lines).write.mode("append").parquet(quarantine_path)


def ingest_csv_files(spark: SparkSession, csv_path: str, topics: FileTopics,
                     quarantine_path: str) -> None:
    """Ingest event files as delivered: publish routed messages, quarantine lines that do not load.

    Messages are numbered 1, 2, 3, ... (``seq``) by file name and line.  A line with another
    field count, an unreadable time or price, or a header lands in the quarantine with its
    file and line number.
    """
    lines = number_lines(plain_lines(spark, csv_path))
    numbered = numbered_messages(lines, delivery=0)
    topics.write(numbered.withColumn("seq", F.col("seq") + 1).withColumn("msg_key", F.lit(None).cast("string")))
    parsing.rejected_event_lines(lines).write.mode("append").parquet(quarantine_path)


def load_event_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the event lines into a typed event table (and quarantine); returns the table."""
    out = run_folder(spark, "load-event-files")
    write_event_table(_lines(spark, tables_dir), f"{out}/events", f"{out}/quarantine")
    return spark.read.schema(TYPED_LINE_SCHEMA).parquet(f"{out}/events")


def rejected_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: non-empty lines that do not load, unchanged."""
    return parsing.rejected_event_lines(_lines(spark, tables_dir))


def ingest_event_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch ingest of the event files; returns the published messages read back."""
    out = run_folder(spark, "ingest")
    topics = FileTopics(f"{out}/topics")
    run_ingest(_lines(spark, tables_dir), topics, f"{out}/quarantine")
    return topics.read(spark, schema=INGESTED_SCHEMA).select(*MESSAGE_COLUMNS)


def ingest_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines loaded, rejected, empty and routed to each topic."""
    classified = parsing.classify_event_lines(_lines(spark, tables_dir))
    loaded = F.col("status") == L.PARSED
    event_type = F.get("fields", 1)
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(loaded).alias("parsed"),
        F.count_if(F.col("status") == L.REJECTED).alias("rejected"),
        F.count_if(F.col("status") == L.EMPTY).alias("empty"),
        F.count_if(loaded & (event_type == VIEW)).alias("views"),
        F.count_if(loaded & (event_type == PURCHASE)).alias("purchases"))


def ingest_worker_shard(spark: SparkSession, tables_dir: str, num_shards: int = SHARDS) -> DataFrame:
    """The ingest split into contiguous shards of loaded lines in (file, line) order."""
    typed = parsing.load_event_lines(_lines(spark, tables_dir))
    indexed = ordered.ordered_index(typed, ["file_name", "line_no"], index_col="_i",
                                    total_col="_n")
    sharded = indexed.withColumn(
        "shard", ordered.contiguous_shard(F.col("_i"), F.col("_n"), num_shards))
    messages = routing.to_messages(routing.route_events(sharded))
    return messages.select("shard", *MESSAGE_COLUMNS)


# DuckDB statements.  Commas inside quotes are masked by counting the quotes
# that follow them (an odd count means inside), mirroring the Spark split.
_PARSED_LINES = r"""
WITH l AS (
  SELECT file_name, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS clean
  FROM event_file_lines),
m AS (
  SELECT *, CASE WHEN contains(clean, '"') THEN reverse(array_to_string(list_transform(
              string_split(reverse(clean), '"'),
              lambda x, i: CASE WHEN i % 2 = 0 THEN replace(x, ',', chr(1)) ELSE x END), '"'))
            ELSE clean END AS masked
  FROM l),
f AS (
  SELECT *, list_transform(string_split(masked, ','), lambda x: nullif(
              CASE WHEN regexp_full_match(replace(x, chr(1), ','), '".*"')
                   THEN substr(replace(x, chr(1), ','), 2, length(x) - 2)
                   ELSE replace(x, chr(1), ',') END, '')) AS fields
  FROM m),
s AS (
  SELECT *, CASE WHEN clean = '' THEN 'empty'
                 WHEN len(fields) = 9
                      AND regexp_full_match(coalesce(fields[1], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC')
                      AND try_strptime(fields[1], '%Y-%m-%d %H:%M:%S UTC') IS NOT NULL
                      AND (fields[7] IS NULL OR regexp_full_match(fields[7], '[+-]?[0-9]{1,10}(\.[0-9]{1,2})?'))
                 THEN 'parsed' ELSE 'rejected' END AS status
  FROM f),
p AS (
  SELECT file_name, line_no,
         timezone('UTC', strptime(fields[1], '%Y-%m-%d %H:%M:%S UTC')) AS event_time,
         fields[2] AS event_type, fields[3] AS product_id, fields[4] AS category_id,
         fields[5] AS category_code, fields[6] AS brand,
         CAST(fields[7] AS DECIMAL(12, 2)) AS price, fields[8] AS user_id, fields[9] AS user_session
  FROM s WHERE status = 'parsed')"""

_MESSAGE_VALUE = """to_json(concat_ws(',',
           strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S') || ' UTC',
           coalesce(event_type, ''), coalesce(product_id, ''), coalesce(category_id, ''),
           coalesce(category_code, ''), coalesce(brand, ''), coalesce(CAST(price AS VARCHAR), ''),
           coalesce(user_id, ''), coalesce(user_session, '')))::VARCHAR"""

LOAD_EVENT_FILES_SQL = f"""{_PARSED_LINES}
SELECT * FROM p
"""

REJECTED_EVENT_LINES_SQL = f"""{_PARSED_LINES}
SELECT file_name, line_no, line FROM s WHERE status = 'rejected'
"""

INGEST_EVENT_FILES_SQL = f"""{_PARSED_LINES}
SELECT file_name, line_no,
       CASE event_type WHEN 'view' THEN 'views' ELSE 'purchases' END AS topic,
       {_MESSAGE_VALUE} AS value
FROM p WHERE event_type IN ('view', 'purchase')
"""

INGEST_FILE_REPORT_SQL = f"""{_PARSED_LINES}
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE status = 'parsed') AS parsed,
       count(*) FILTER (WHERE status = 'rejected') AS rejected,
       count(*) FILTER (WHERE status = 'empty') AS empty,
       count(*) FILTER (WHERE status = 'parsed' AND fields[2] = 'view') AS views,
       count(*) FILTER (WHERE status = 'parsed' AND fields[2] = 'purchase') AS purchases
FROM s GROUP BY file_name
"""

INGEST_WORKER_SHARD_SQL = f"""{_PARSED_LINES},
i AS (SELECT *, row_number() OVER (ORDER BY file_name, line_no) - 1 AS i, count(*) OVER () AS n FROM p)
SELECT CAST(CASE WHEN n // {SHARDS} = 0 THEN {SHARDS - 1}
                 ELSE least(i // (n // {SHARDS}), {SHARDS - 1}) END AS INTEGER) AS shard,
       file_name, line_no,
       CASE event_type WHEN 'view' THEN 'views' ELSE 'purchases' END AS topic,
       {_MESSAGE_VALUE} AS value
FROM i WHERE event_type IN ('view', 'purchase')
"""
