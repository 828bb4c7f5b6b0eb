"""Whole-table parsers: event file lines, topic messages and count messages.

Each parse is computed once per row with ``computed_once``: a filter on a
parsed value would otherwise be pushed below the projection that computes
it, with the whole split-and-trim expression copied into every place the
filter reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import lines as L
from shopflow.functions.count_values import count_value_parses, parsed_count_value
from shopflow.functions.messages import consumer_columns, consumer_fields, counter_fields


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a one-row-per-row generator, so each is evaluated once.

    Filters on the new columns stay above the generator instead of being
    rewritten in terms of the expressions that compute them.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def classify_event_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status`` (empty / parsed / rejected) and ``fields`` to raw event lines."""
    cleaned = L.clean_line(line_col)
    staged = computed_once(lines, _clean=cleaned, fields=L.line_fields(cleaned))
    return (computed_once(staged, status=L.line_status("_clean", "fields"))
            .drop("_clean"))


def load_event_lines(lines: DataFrame, keep=("file_name", "line_no")) -> DataFrame:
    """Typed events of the lines that load, with the given columns of the line kept."""
    classified = classify_event_lines(lines)
    return (classified.where(F.col("status") == L.PARSED)
            .select(*keep, *L.typed_fields("fields")))


def rejected_event_lines(lines: DataFrame, keep=("file_name", "line_no", "line")) -> DataFrame:
    """The non-empty lines that do not load, unchanged: the quarantine."""
    classified = classify_event_lines(lines)
    return classified.where(F.col("status") == L.REJECTED).select(*keep)


def counter_messages(messages: DataFrame) -> DataFrame:
    """Add ``valid`` and ``product_id`` as the live counter validates messages."""
    staged = computed_once(messages, _f=counter_fields("value"))
    valid = F.col("value").isNotNull() & (F.size("_f") >= 9)
    return (computed_once(staged, valid=F.coalesce(valid, F.lit(False)))
            .withColumn("product_id", F.when(F.col("valid"), F.get("_f", 2)))
            .drop("_f"))


def product_ids(messages: DataFrame) -> DataFrame:
    """Valid messages with their product id: ``seq, topic, product_id``."""
    return (counter_messages(messages).where("valid")
            .select("seq", "topic", "product_id"))


def dropped_messages(messages: DataFrame) -> DataFrame:
    """Messages the live counter drops, as stored: ``seq, topic, value``."""
    return counter_messages(messages).where(~F.col("valid")).select("seq", "topic", "value")


def consumer_messages(messages: DataFrame) -> DataFrame:
    """Add the leaderboard consumer's typed columns and its ``accepted`` flag."""
    staged = computed_once(messages, _parts=consumer_fields("value"))
    cols = consumer_columns("value", parts=F.col("_parts"))
    return computed_once(staged, **cols).drop("_parts")


def product_events(messages: DataFrame) -> DataFrame:
    """Accepted messages as typed product events."""
    return (consumer_messages(messages).where("accepted")
            .select("seq", "product_id", "category_code", "brand", "event_type", "event_time"))


def rejected_product_messages(messages: DataFrame) -> DataFrame:
    """Messages the product-event loader rejects, as stored."""
    return (consumer_messages(messages).where(~F.col("accepted"))
            .select("seq", "topic", "value"))


def parse_count_messages(records: DataFrame) -> DataFrame:
    """Keyed count messages that parse: ``seq, topic, product_id, count``."""
    staged = computed_once(records, _p=parsed_count_value("value"))
    ok = count_value_parses("value", parsed=F.col("_p"))
    return (computed_once(staged, _ok=ok).where("_ok")
            .select("seq", "topic",
                    F.col("_p.productId").alias("product_id"),
                    F.col("_p.count").alias("count")))
