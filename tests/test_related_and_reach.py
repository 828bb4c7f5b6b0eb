"""Related products and reach on made-up views, against counting every pair and every visitor."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopflow.operators.reach import daily_reach, minute_reach
from shopflow.operators.related import related_products


def _best(sessions, k):
    shared = Counter((a, b) for products in sessions.values() for a in products for b in products if a != b)
    ranked = defaultdict(list)
    for (a, b), n in shared.items():
        ranked[a].append((-n, b))
    return {(a, i + 1, b, -n) for a, others in ranked.items() for i, (n, b) in enumerate(sorted(others)[:k])}


@pytest.mark.parametrize("small_session", [200, 4, 1])
def test_related_products_are_those_of_all_pairs(spark, small_session):
    pick = random.Random(small_session)
    sessions = {f"s{n}": set(pick.sample([f"p{i}" for i in range(40)], pick.choice([1, 2, 3, 5, 12])))
                for n in range(60)}
    sessions["all"] = {f"p{i}" for i in range(60)}
    sessions["alone"] = {"q"}
    rows = [(s, p) for s, products in sessions.items() for p in products for _ in range(pick.choice([1, 2]))]
    found = related_products(spark.createDataFrame(rows, "user_session string, product_id string"),
                             3, small_session)
    assert {tuple(r) for r in found.collect()} == _best(sessions, 3)


def test_a_session_of_fifty_thousand_products_loses_no_pair(spark):
    crawler = spark.range(50_000).select(F.lit("crawler").alias("user_session"),
                                         F.format_string("p%05d", "id").alias("product_id"))
    # made-up visitors, who each view two products next to each other
    visitors = spark.range(0, 50_000, 5).select(
        F.format_string("v%d", "id").alias("user_session"),
        F.explode(F.array(F.format_string("p%05d", "id"), F.format_string("p%05d", F.col("id") + 1))).alias("product_id"))
    found = related_products(crawler.unionByName(visitors)).where(
        "product_id in ('p00001', 'p30000', 'p49999')").orderBy("product_id", "rank").collect()
    first = [f"p0000{n}" for n in range(5)]
    assert [(r.product_id, r.related_product_id, r.sessions) for r in found] == [
        ("p00001", "p00000", 2), *(("p00001", f"p0000{n}", 1) for n in (2, 3, 4, 5)),
        ("p30000", "p30001", 2), *(("p30000", p, 1) for p in first[:4]),
        *(("p49999", p, 1) for p in first)]


def test_reach_counts_visitors_of_several_minutes_once(spark):
    start = dt.datetime(2024, 3, 4, 23, 58, tzinfo=dt.timezone.utc)
    events = spark.range(60_000).select(
        (F.lit(start) + F.make_dt_interval(mins=(F.col("id") % 4).cast("int"))).alias("event_time"),
        F.lit("p").alias("product_id"), (F.col("id") % 20_000).cast("string").alias("user_id"),
        F.when(F.col("id") % 20_000 < 3, "purchase").otherwise("view").alias("event_type"))
    summaries = minute_reach(events)
    assert summaries.agg(F.max(F.length("viewers"))).first()[0] <= 8192 + 64
    found = {str(r.day): r for r in daily_reach(summaries.unionByName(summaries)).collect()}
    exact = {str(r.day): r for r in events.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count_distinct(F.when(F.col("event_type") == "view", F.col("user_id"))).alias("viewers"),
        F.count_distinct(F.when(F.col("event_type") == "purchase", F.col("user_id"))).alias("buyers")).collect()}
    assert set(found) == set(exact) == {"2024-03-04", "2024-03-05"}
    for day, r in exact.items():
        assert found[day].viewers == pytest.approx(r.viewers, rel=0.05)
        assert found[day].buyers == r.buyers
