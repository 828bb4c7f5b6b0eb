"""Joining with tables that may or may not be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_up_to(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``max_rows`` rows; else it joins by a shuffle."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
