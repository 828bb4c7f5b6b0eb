"""Approximate counts and heavy hitters against exact counts."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopflow.operators import parsing, sketches
from shopflow.plans import topic_messages
from tests.conftest import tables_dir


def _exact_views(spark, d):
    msgs = spark.read.parquet(f"{d}/topic_records.parquet").where(F.col("topic") == "views")
    rows = parsing.product_ids(msgs).groupBy("product_id").count().collect()
    return {r["product_id"]: r["count"] for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_count_min_bounds(spark, folder):
    d = tables_dir(folder)
    exact = _exact_views(spark, d)
    n = sum(exact.values())
    est = {r["product_id"]: r["estimate"] for r in topic_messages.approx_view_counts(spark, d).collect()}
    assert set(est) == set(exact)
    assert all(est[p] >= c for p, c in exact.items())
    within = sum(1 for p, c in exact.items() if est[p] - c <= 0.001 * n)
    assert within >= 0.99 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_viewed_bounds(spark, folder):
    d = tables_dir(folder)
    exact = _exact_views(spark, d)
    n = sum(exact.values())
    top = topic_messages.approx_top_viewed(spark, d).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, min(5, len(exact)) + 1))
    for r in top:
        assert abs(r["count"] - exact[r["product_id"]]) <= 0.001 * n
    fifth = sorted(exact.values(), reverse=True)[min(5, len(exact)) - 1]
    must = {p for p, c in exact.items() if c > fifth + 0.002 * n}
    assert must <= {r["product_id"] for r in top}
    keys = [(-r["count"], r["product_id"]) for r in top]
    assert keys == sorted(keys)


def test_heavy_hitters_error_bound_with_decrements(spark):
    rng = random.Random(5)
    keys = ["hot"] * 3000 + ["warm"] * 800 + [f"p{rng.randint(0, 4000)}" for _ in range(6000)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "product_id string").repartition(4)
    capacity = 50
    got = {r["product_id"]: r["count"] for r in sketches.heavy_hitters(df, capacity=capacity).collect()}
    exact = Counter(keys)
    bound = len(keys) / (capacity + 1)
    assert {"hot", "warm"} <= set(got)
    for k, c in got.items():
        assert c <= exact[k] and exact[k] - c <= bound
    for k, c in exact.items():
        if c > bound:
            assert k in got
