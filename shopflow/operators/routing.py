"""Routing typed events to topics and exporting them as messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.constants import EVENT_ROUTES
from shopflow.functions.text import to_json_string, utc_text
from shopflow.schemas import EVENT_FIELDS


def topic_for(value: Column, routes: dict[str, str] = EVENT_ROUTES) -> Column:
    """The topic ``routes`` gives a value (an event type, say): exact match; null if unrouted."""
    expr = None
    for routed_value, topic in routes.items():
        cond = value == F.lit(routed_value)
        expr = F.when(cond, F.lit(topic)) if expr is None else expr.when(cond, F.lit(topic))
    return expr


def route_events(events: DataFrame, routes: dict[str, str] = EVENT_ROUTES) -> DataFrame:
    """Add ``topic``; events of other (or null) types are dropped.

    The filter is on the event type itself, so it reaches the Parquet scan
    as a pushed ``In`` predicate.
    """
    return (events.where(F.col("event_type").isin(list(routes)))
            .withColumn("topic", topic_for(F.col("event_type"), routes)))


def union_events(*frames: DataFrame) -> DataFrame:
    """Merge event or message frames by column name, keeping duplicates and promising no order."""
    if not frames:
        raise ValueError("union_events needs at least one frame")
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame)
    return merged


def event_line(prefix: str = "") -> Column:
    """The nine fields joined by commas, unquoted, null as empty, time in UTC text."""
    def c(name):
        return F.col(prefix + name)
    parts = []
    for name in EVENT_FIELDS:
        if name == "event_time":
            parts.append(utc_text(c(name)))
        else:
            parts.append(c(name).cast("string"))
    return F.array_join(F.array(*parts), ",", "")


def to_messages(routed: DataFrame) -> DataFrame:
    """Routed events as messages: the CSV line wrapped as a JSON string in ``value``.

    Adds ``msg_key`` (producers send no key, so it is null) next to the
    event's ``topic``; with the event's ``seq`` the row has the message shape.
    """
    return (routed.withColumn("msg_key", F.lit(None).cast("string"))
            .withColumn("value", to_json_string(event_line())))
