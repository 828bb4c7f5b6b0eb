"""Turning delivered event files into topic messages and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.constants import EVENT_ROUTES
from shopflow.operators import parsing, routing
from shopflow.operators.ordered import ordered_index

MESSAGE_COLUMNS = ["file_name", "line_no", "topic", "value"]
INGESTED_SCHEMA = "file_name string, line_no long, topic string, value string"


def file_messages(lines: DataFrame, routes: dict[str, str] = EVENT_ROUTES) -> DataFrame:
    """Routed messages of the lines that load: ``file_name, line_no, topic, value``."""
    typed = parsing.load_event_lines(lines)
    return routing.to_messages(routing.route_events(typed, routes)).select(*MESSAGE_COLUMNS)


def numbered_messages(lines: DataFrame, delivery: int,
                      routes: dict[str, str] = EVENT_ROUTES) -> DataFrame:
    """``file_messages`` with ``seq``, an arrival number that no other message has.

    Messages are numbered by delivery, then by file name and line, so numbering a
    delivery again gives the same numbers.  A delivery has room for 2**40 messages.
    """
    numbered = ordered_index(file_messages(lines, routes), ["file_name", "line_no"], index_col="seq")
    return numbered.withColumn("seq", F.col("seq") + F.lit(delivery << 40).cast("long"))
