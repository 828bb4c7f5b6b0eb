"""Top-k per group.

Ranking uses ``row_number() <= k`` over a window.  Spark plans this as a
``WindowGroupLimit`` on both sides of the shuffle, so each map task sends
at most k rows per group and a large group is never shuffled whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.constants import METRICS, TOP_K


def top_k(df: DataFrame, partition_by: list[str], order_by: list[Column], k: int = TOP_K,
          rank_col: str = "rank") -> DataFrame:
    """The first k rows per group in ``order_by`` order, numbered from 1 in ``rank_col``.

    Without groups this is ``orderBy().limit(k)`` (each partition keeps its
    first k, then they are merged), and only those k rows are numbered.
    """
    if not partition_by:
        first = df.orderBy(*order_by).limit(k)
        return first.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def metric_rows(window_counts: DataFrame, metrics=METRICS) -> DataFrame:
    """One row per (window, product, metric) with that metric's ``count``."""
    stack = ", ".join(f"'{m}', `{m}`" for m in metrics)
    return window_counts.select(
        "*", F.expr(f"stack({len(metrics)}, {stack}) as (metric, count)"))


def top_products_per_window(window_counts: DataFrame, metrics=METRICS, k: int = TOP_K,
                            include_zero: bool = True) -> DataFrame:
    """Up to k products per window and metric: count descending, then product id as a string.

    Products with a zero count are ranked too unless ``include_zero`` is off.
    """
    rows = metric_rows(window_counts, metrics)
    if not include_zero:
        rows = rows.where(F.col("count") > 0)
    ranked = top_k(rows, ["window_start", "metric"],
                   [F.col("count").desc(), F.col("product_id").asc()], k)
    return ranked.select("window_start", "window_end", "metric",
                         F.col("rank").cast("int").alias("rank"),
                         "product_id", "category_code", "count")


def top_products(counts: DataFrame, group_by: list[str], count_col: str = "count",
                 k: int = TOP_K) -> DataFrame:
    """Up to k keys per group by count descending, then product id ascending."""
    ranked = top_k(counts, group_by, [F.col(count_col).desc(), F.col("product_id").asc()], k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))
