"""Removing repeated deliveries of the same event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_deliveries(events: DataFrame, order_col: str = "seq") -> DataFrame:
    """Keep one row per event: the one with the smallest ``order_col``.

    Two rows are the same event when every other column is equal, nulls
    included; strings compare exactly (bytes).  This is one aggregate whose
    partial phase runs before the shuffle, so even a flood of copies of one
    event is reduced map-side instead of meeting in one task.
    """
    content = [c for c in events.columns if c != order_col]
    return (events.groupBy(*content).agg(F.min(order_col).alias(order_col))
            .select(*events.columns))
