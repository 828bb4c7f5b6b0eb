"""Order-dependent operators that stay distributed and skew-safe.

A window ordered over a whole table, or over one hot key, moves every row
of it into one task.  These operators avoid that:

* ``ordered_index`` numbers rows 0..N-1 in any sort order: the rows are
  range-partitioned, sorted and numbered within their partition, then
  checkpointed to the shared checkpoint folder, so the per-partition row
  counts and the rows come from one materialisation (range bounds are
  sampled and would differ between two evaluations).  A table of
  per-partition offsets, one row per partition, is broadcast back.
* ``running_aggregate`` computes a running count or maximum in the order
  of a numeric column, per key or overall.  Rows are cut into buckets of
  consecutive order values; a per-(key, bucket) summary gives each bucket
  the aggregate of all earlier buckets, and the scan inside a bucket runs
  in its own task.  A key holding a third of all rows is thus spread over
  many tasks.  Buckets are ranges of order values, so when those values
  are unique (arrival numbers) a bucket never holds more rows than its
  width, however the keys are skewed.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import checkpoint_root

DEFAULT_ROWS_PER_BUCKET = 1_000_000


def ordered_index(df: DataFrame, order_by: list[str | Column], index_col: str = "index",
                  total_col: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based row number in ``order_by`` order (ties in any order).

    Optionally add ``total_col``, the number of rows.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pid = F.spark_partition_id().cast("long")
    ranged = (df.repartitionByRange(parts, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_pid", pid)
              .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(pid, 33))
              .checkpoint(eager=True))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_n").over(Window.partitionBy()).alias("_total"))
    out = (ranged.join(F.broadcast(offsets), "_pid")
           .withColumn(index_col, F.col("_offset") + F.col("_local")))
    if total_col:
        out = out.withColumnRenamed("_total", total_col)
    return out.drop("_pid", "_local", "_offset", "_total")


def contiguous_shard(index: Column, total: Column, num_shards: int) -> Column:
    """Shard of row ``index`` of ``total``: runs of ``total div n`` rows, the last takes the rest."""
    q = F.floor(total / F.lit(num_shards))
    return F.when(q == 0, F.lit(num_shards - 1)) \
        .otherwise(F.least(F.floor(index / q), F.lit(num_shards - 1))).cast("int")


def order_range(df: DataFrame, order_col: str) -> tuple[int, int, int] | None:
    """``(min, max, count)`` of an integer column, or None when it is empty."""
    stats = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
                   F.count(order_col).alias("n")).first()
    if stats is None or stats["lo"] is None:
        return None
    return int(stats["lo"]), int(stats["hi"]), int(stats["n"])


def nth_smallest(df: DataFrame, col: str, n: int, ranges: int = 10_000) -> int | None:
    """The ``n``-th smallest value (from 0) of an integer column, or None if it has no more than ``n``.

    Each pass counts the rows of at most ``ranges`` ranges of values and goes on within one
    of them, so no task and no result holds the values themselves.
    """
    bounds = order_range(df, col)
    if bounds is None or n >= bounds[2]:
        return None
    lo, hi, _ = bounds
    while lo < hi:
        width = -(-(hi - lo + 1) // ranges)
        inside = df.where(F.col(col).between(lo, hi)).groupBy(
            F.expr(f"({col} - {lo}) div {width}").alias("part")).count().orderBy("part").collect()
        for part, rows in inside:
            if n < rows:
                break
            n -= rows
        lo, hi = lo + part * width, min(hi, lo + (part + 1) * width - 1)
    return lo


def _bucket_plan(df: DataFrame, order_col: str, buckets: int | None, rows_per_bucket: int,
                 bounds: tuple[int, int, int] | None) -> tuple[int, int, int] | None:
    if bounds is None:
        bounds = order_range(df, order_col)
    if bounds is None:
        return None
    lo, hi, _ = bounds
    # width <= rows_per_bucket values, so with unique order values no bucket
    # holds more rows than that
    count = buckets or max(1, math.ceil((hi - lo + 1) / rows_per_bucket))
    width = max(1, math.ceil((hi - lo + 1) / count))
    return lo, width, count


def running_aggregate(df: DataFrame, order_col: str, out_col: str, how: str = "count",
                      value_col: str | None = None, keys: list[str] = (),
                      inclusive: bool = True, buckets: int | None = None,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                      bounds: tuple[int, int, int] | None = None) -> DataFrame:
    """Running ``count`` of rows or ``max`` of ``value_col`` per key in ``order_col`` order.

    ``inclusive`` counts the row itself; otherwise only rows with a smaller
    order value (the exclusive form gives null where there is none; for a
    count, 0).  ``order_col`` must be an integer column without nulls, and
    ordering among equal values is by that value only.  Unless given, the
    number of buckets makes each bucket span at most ``rows_per_bucket``
    order values; only buckets with rows cost anything.  ``bounds`` may supply ``(min, max, count)`` of the
    order column, for instance from a cheap scan of the unparsed source;
    any range that covers the rows will do.
    """
    keys = list(keys)
    if how not in ("count", "max"):
        raise ValueError("how must be 'count' or 'max'")
    plan = _bucket_plan(df, order_col, buckets, rows_per_bucket, bounds)
    if plan is None:
        if not df.isEmpty():
            raise ValueError(f"{order_col} is null in every row, so the rows have no order")
        return df.withColumn(out_col, F.lit(None).cast("long" if how == "count" else
                                                        df.schema[value_col].dataType))
    lo, width, _ = plan
    bucketed = df.withColumn("_b", F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)))

    if how == "count":
        bucket_agg = F.count(F.lit(1))
    else:
        bucket_agg = F.max(value_col)
    summary = bucketed.groupBy(*keys, "_b").agg(bucket_agg.alias("_agg"))
    earlier = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("_b") \
        .rowsBetween(Window.unboundedPreceding, -1)
    prior = F.sum("_agg").over(earlier) if how == "count" else F.max("_agg").over(earlier)
    parts = [*keys, "_b"]
    summary = summary.select(*(F.col(c).alias(f"_{c}_of") for c in parts), prior.alias("_prior"))
    # null keys are a key like any other
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}_of")) for c in parts))
    joined = bucketed.join(summary, same, "left").drop(*(f"_{c}_of" for c in parts))

    frame_end = 0 if inclusive else -1
    inside = Window.partitionBy(*keys, "_b").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, frame_end)
    if how == "count":
        within = F.count(F.lit(1)).over(inside) if inclusive else \
            F.coalesce(F.count(F.lit(1)).over(inside), F.lit(0))
        result = F.coalesce(F.col("_prior"), F.lit(0)) + within
    else:
        within = F.max(value_col).over(inside)
        result = F.greatest(F.col("_prior"), within)
    return joined.withColumn(out_col, result).drop("_b", "_prior")


def assign_shards(df: DataFrame, order_col: str, num_shards: int,
                  shard: int | None = None, shard_col: str = "shard") -> DataFrame:
    """Contiguous shards of ``df`` in ``order_col`` order (an integer column without nulls).

    With ``q = rows div num_shards``, shard ``s`` takes rows ``s*q`` to
    ``(s+1)*q - 1`` and the last shard also the remainder (everything when
    ``q = 0``).  ``shard`` keeps only that shard, as one ingest worker would.
    """
    bounds = order_range(df, order_col)
    total = bounds[2] if bounds else 0
    indexed = running_aggregate(df, order_col, "_i", how="count", inclusive=False, bounds=bounds)
    out = (indexed.withColumn(shard_col, contiguous_shard(F.col("_i"), F.lit(total), num_shards))
           .drop("_i"))
    return out.where(F.col(shard_col) == shard) if shard is not None else out
