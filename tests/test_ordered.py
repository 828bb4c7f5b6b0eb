"""Contiguous shards, global numbering and bucketed running scans against brute force."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopflow.operators.ordered import (assign_shards, contiguous_shard, ordered_index,
                                       running_aggregate)


@pytest.mark.parametrize("rows,shards,sizes", [
    (20, 4, [5, 5, 5, 5]),
    (19, 4, [4, 4, 4, 7]),
    (3, 4, [0, 0, 0, 3]),
    (0, 4, [0, 0, 0, 0]),
    (19, 1, [19]),
    (10000, 7, [1428] * 6 + [1432]),
])
def test_contiguous_shard_sizes(spark, rows, shards, sizes):
    df = spark.range(rows).select((F.col("id") * 3 + 11).alias("seq"))
    indexed = ordered_index(df, ["seq"], index_col="i", total_col="n", num_partitions=5)
    out = indexed.select("seq", "i", contiguous_shard(F.col("i"), F.col("n"), shards).alias("shard"))
    got = out.collect()
    counts = Counter(r["shard"] for r in got)
    assert [counts.get(s, 0) for s in range(shards)] == sizes
    by_seq = sorted(got, key=lambda r: r["seq"])
    assert [r["i"] for r in by_seq] == list(range(rows))
    assert [r["shard"] for r in by_seq] == sorted(r["shard"] for r in by_seq)


def test_ordered_index_composite_key_with_copies(spark):
    rng = random.Random(3)
    rows = [(f"f{rng.randint(0, 5)}", rng.randint(1, 40)) for _ in range(500)]
    rows += rows[:50]  # repeated deliveries share file and line
    df = spark.createDataFrame(rows, "file_name string, line_no long")
    got = ordered_index(df, ["file_name", "line_no"], index_col="i", num_partitions=7).collect()
    got = sorted(got, key=lambda r: r["i"])
    assert [r["i"] for r in got] == list(range(len(rows)))
    assert [(r["file_name"], r["line_no"]) for r in got] == sorted(rows)


def _brute(rows, how, inclusive):
    out = {}
    for seq, key, value in rows:
        earlier = [r for r in rows if r[1] == key and (r[0] <= seq if inclusive else r[0] < seq)]
        if how == "count":
            out[seq] = len(earlier)
        else:
            vals = [r[2] for r in earlier if r[2] is not None]
            out[seq] = max(vals) if vals else None
    return out


@pytest.mark.parametrize("how,inclusive", [("count", True), ("count", False), ("max", False), ("max", True)])
@pytest.mark.parametrize("buckets", [1, 7])
def test_running_aggregate_with_hot_key(spark, how, inclusive, buckets):
    rng = random.Random(11)
    rows = []
    for seq in rng.sample(range(1, 5000), 600):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randint(0, 20)}"
        value = None if rng.random() < 0.1 else rng.randint(0, 100)
        rows.append((seq, key, value))
    df = spark.createDataFrame(rows, "seq long, key string, value long")
    out = running_aggregate(df, "seq", "r", how=how, value_col="value", keys=["key"],
                            inclusive=inclusive, buckets=buckets)
    got = {r["seq"]: r["r"] for r in out.collect()}
    assert got == _brute(rows, how, inclusive)


def test_running_max_without_keys(spark):
    rows = [(s, "all", v) for s, v in [(5, 3), (1, 9), (7, None), (3, 1), (9, 12), (8, 2)]]
    df = spark.createDataFrame(rows, "seq long, key string, value long")
    out = running_aggregate(df, "seq", "r", how="max", value_col="value", inclusive=False, buckets=3)
    assert {r["seq"]: r["r"] for r in out.collect()} == _brute(rows, "max", False)


def test_running_aggregate_on_empty_input(spark):
    df = spark.createDataFrame([], "seq long, key string, value long")
    assert running_aggregate(df, "seq", "r", keys=["key"]).count() == 0


def test_assign_shards_keeps_one_shard(spark):
    df = spark.range(19).select((F.col("id") * 2).alias("seq"))
    everything = {r["seq"]: r["shard"] for r in assign_shards(df, "seq", 4).collect()}
    last = [r["seq"] for r in assign_shards(df, "seq", 4, shard=3).collect()]
    assert sorted(last) == sorted(s for s, sh in everything.items() if sh == 3)
    assert len(last) == 7
