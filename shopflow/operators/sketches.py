"""Approximate counting in memory that does not grow with the number of products.

* ``count_min_estimates``: a count-min sketch (Cormode and Muthukrishnan,
  2005) of ``depth`` rows by ``width`` cells.  Every row adds one to one
  cell per sketch row; the estimate of a key is the smallest of its cells.
  Estimates never fall below the true count and exceed it by at most
  ``eps * N`` with probability ``1 - delta``.  Cells are counted by a
  partial/final aggregate, so the shuffle carries at most
  ``depth * width`` rows per task, and the finished sketch (that many
  rows) is the only table broadcast.
* ``heavy_hitters``: Misra-Gries summaries (mergeable summaries, Agarwal et
  al., 2012).  Each partition keeps at most ``capacity`` counters in a
  vectorised pandas loop over its Arrow batches; partition summaries are
  summed by key in Spark.  An estimate is below the true count by at most
  ``N / (capacity + 1)``, and every key more frequent than that is kept.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def count_min_shape(eps: float, delta: float) -> tuple[int, int]:
    """(width, depth) for additive error ``eps * N`` with probability ``1 - delta``."""
    return math.ceil(math.e / eps), math.ceil(math.log(1.0 / delta))


def _cells(df: DataFrame, key_col: str, width: int, depth: int, seed: int) -> DataFrame:
    cells = F.array(*[
        F.struct(F.lit(i).alias("row"),
                 F.pmod(F.xxhash64(F.lit(seed + i), F.col(key_col)), F.lit(width)).alias("cell"))
        for i in range(depth)])
    return df.select(key_col, F.inline(cells))


def count_min_sketch(keys: DataFrame, key_col: str, width: int, depth: int,
                     seed: int = 17) -> DataFrame:
    """The sketch as a table ``row, cell, count`` with at most ``depth * width`` rows."""
    return (_cells(keys.select(key_col), key_col, width, depth, seed)
            .groupBy("row", "cell").agg(F.count(F.lit(1)).alias("count")))


def count_min_estimates(keys: DataFrame, key_col: str = "product_id", eps: float = 0.001,
                        delta: float = 0.001, seed: int = 17,
                        estimate_col: str = "estimate") -> DataFrame:
    """One row per distinct key with its count-min estimate."""
    width, depth = count_min_shape(eps, delta)
    sketch = count_min_sketch(keys, key_col, width, depth, seed)
    distinct = keys.select(key_col).distinct()
    # The sketch has at most depth * width rows whatever the data size.
    looked_up = _cells(distinct, key_col, width, depth, seed).join(
        F.broadcast(sketch), ["row", "cell"])
    return looked_up.groupBy(key_col).agg(F.min("count").alias(estimate_col))


def _misra_gries(capacity: int, key_col: str):
    def summarise(batches):
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            summary = summary.add(pdf[key_col].value_counts(), fill_value=0)
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        yield pd.DataFrame({key_col: summary.index.astype(object),
                            "count": summary.to_numpy(dtype="int64")})
    return summarise


def heavy_hitters(keys: DataFrame, key_col: str = "product_id",
                  capacity: int = 2000) -> DataFrame:
    """Keys with their Misra-Gries estimate (an undercount by at most N / (capacity + 1)).

    Partition summaries are summed without a final decrement: each
    partition undercounts by at most its own ``N_p / (capacity + 1)``, so
    the sum undercounts by at most ``N / (capacity + 1)``.
    """
    schema = StructType([StructField(key_col, StringType()), StructField("count", LongType())])
    partial = keys.select(key_col).mapInPandas(_misra_gries(capacity, key_col), schema)
    return partial.groupBy(key_col).agg(F.sum("count").alias("count"))
