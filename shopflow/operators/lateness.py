"""Which messages an event-at-a-time windowed consumer drops as late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.ordered import running_aggregate


def late_messages(events: DataFrame, window_seconds: int = 60, delay_seconds: int = 30,
                  order_col: str = "seq", time_col: str = "event_time",
                  bounds: tuple[int, int, int] | None = None) -> DataFrame:
    """Messages whose window had already closed when they arrived.

    The watermark seen by a message is the largest event time among the
    messages before it in arrival order, minus the delay; a message is late
    when the end of its epoch-aligned window is at or before that
    watermark.  The running maximum is a skew-safe bucketed scan, not a
    window over the whole table.  ``bounds`` is the ``(min, max, count)``
    of ``order_col`` if already known.
    """
    with_max = running_aggregate(events, order_col, "_prev_max", how="max", value_col=time_col,
                                 inclusive=False, bounds=bounds)
    window_start = F.timestamp_seconds(
        F.floor(F.unix_seconds(time_col) / window_seconds) * window_seconds)
    watermark = F.col("_prev_max") - F.expr(f"INTERVAL {delay_seconds} SECONDS")
    return (with_max
            .withColumn("window_start", window_start)
            .withColumn("watermark", watermark)
            .where(F.col("window_start") + F.expr(f"INTERVAL {window_seconds} SECONDS")
                   <= F.col("watermark"))
            .select(order_col, time_col, "window_start", "watermark"))
