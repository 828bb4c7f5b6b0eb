"""The event archive and the live dashboard over stops, replays, late and repeated events."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
import pytest

from shopflow import tables
from shopflow.operators import journeys, ordered
from shopflow.plans import streams
from shopflow.schemas import SHOP_EVENT_SCHEMA
from shopflow.streaming import archive, dashboard, topics
from shopflow.streaming.common import run_to_end
from tests.conftest import tables_dir
from tests.oracle import assert_same


def _event(seq, clock, kind="view", product="p", user="u", price=None):
    time = dt.datetime.fromisoformat(f"2024-03-04T{clock}+00:00")
    return (seq, time, kind, product, None, None, None, price, user, None)


def test_archive_keeps_each_event_once_over_batches_and_a_replay(spark):
    d = tables_dir("odd")
    root = tempfile.mkdtemp(prefix="shopflow-archive-")
    log = spark.read.parquet(f"{d}/topic_records.parquet")

    def run():
        stream = topics.topic_stream(spark, f"{root}/landing/part-*", topics=None, max_files_per_trigger=1)
        return run_to_end(archive.archive_job(stream, f"{root}/out", f"{root}/checkpoint"))

    # by hash, so that copies and days are spread over the deliveries
    for part in range(3):
        log.where(F.pmod(F.xxhash64("seq"), F.lit(3)) == part).coalesce(1).write.parquet(f"{root}/landing/part-{part}")
        run()
    assert_same(archive.archived_events(spark, f"{root}/out"), streams.EVENT_ARCHIVE_SQL, d)
    last = max((f for f in os.listdir(f"{root}/checkpoint/commits") if f.isdigit()), key=int)
    # as if stopped after writing and before noting it; both files were made by this test
    os.remove(f"{root}/checkpoint/commits/{last}")
    crc = f"{root}/checkpoint/commits/.{last}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    run()
    events = archive.archived_events(spark, f"{root}/out")
    assert_same(events, streams.EVENT_ARCHIVE_SQL, d)
    quarantined = spark.read.parquet(f"{root}/out/quarantine")
    assert quarantined.count() + archive.parsed_messages(log).where("status = 'parsed'").count() == log.count()
    day = events.agg(F.min("day")).first()[0]
    assert {r.day for r in archive.archived_events(spark, f"{root}/out", day, day).select("day").collect()} == {day}


def test_dashboard_counts_late_and_repeated_events_in_open_windows_over_a_restart(spark):
    root = tempfile.mkdtemp(prefix="shopflow-dashboard-")
    # made-up events: the second delivery repeats one and brings one that is two minutes late
    first = [_event(1, "10:00:10"), _event(2, "10:03:00", "purchase", price=Decimal(5))]
    second = [_event(3, "10:03:00", "purchase", price=Decimal(5)), _event(4, "10:01:00", user="v"), _event(5, "10:20:00")]
    for n, rows in enumerate([first, second]):
        spark.createDataFrame(rows, SHOP_EVENT_SCHEMA).coalesce(1).write.parquet(f"{root}/in/part-{n}")
        stream = spark.readStream.schema(SHOP_EVENT_SCHEMA).parquet(f"{root}/in/part-*")
        run_to_end(dashboard.dashboard_job(stream, f"{root}/out", f"{root}/checkpoint"))
    rows = {r.window_start.strftime("%H:%M"): (r.visitors, r.views, r.purchases, int(r.revenue))
            for r in spark.read.schema(dashboard.SCHEMA).parquet(f"{root}/out").select(
                F.expr("to_timestamp_ntz(date_format(window_start, 'yyyy-MM-dd HH:mm:ss'))").alias("window_start"),
                "visitors", "views", "purchases", "revenue").collect()}
    assert rows["10:00"] == (2, 2, 1, 5)
    assert rows["10:02"] == (1, 0, 1, 5)
    assert rows["09:56"] == (1, 1, 0, 0)
    assert len(rows) == 8


def test_dashboard_remembers_an_event_once_for_all_its_windows(spark):
    root = tempfile.mkdtemp(prefix="shopflow-dashboard-")
    rows = [_event(n, "10:00:10", user=f"u{n}") for n in range(200)]
    spark.createDataFrame(rows, SHOP_EVENT_SCHEMA).coalesce(1).write.parquet(f"{root}/in")
    query = run_to_end(dashboard.dashboard_job(
        spark.readStream.schema(SHOP_EVENT_SCHEMA).parquet(f"{root}/in"), f"{root}/out", f"{root}/checkpoint"))
    kept = [sum(s["numRowsTotal"] for s in p["stateOperators"]) for p in query.recentProgress]
    assert 200 <= max(kept) < 400


def test_dashboard_tells_nulls_empty_texts_and_neighbouring_fields_apart(spark):
    fields = [(None, None), ("", None), (None, ""), ("ab", "c"), ("a", "bc"), ("a", "bc"), ("-", None)]
    rows = [(n, *_event(n, "10:00:10")[1:4], *pair, None, None, "u", None) for n, pair in enumerate(fields)]
    found = dashboard.recent_activity(spark.createDataFrame(rows, SHOP_EVENT_SCHEMA)).collect()
    assert [(r.visitors, r.views) for r in found] == [(1, 6)] * 5


def test_carts_and_views_at_the_same_moment(spark):
    events = spark.createDataFrame([
        _event(1, "10:00:00", "cart"), _event(2, "10:00:00", "remove_from_cart"),  # removed at once
        _event(4, "11:00:00", "cart", price=Decimal(1)), _event(3, "11:00:00", "cart"),  # the later of two stays
        _event(5, "12:00:01", "purchase"), _event(6, "12:00:01"), _event(7, "12:00:02"),
        _event(8, "12:00:03", "purchase", user=None)], SHOP_EVENT_SCHEMA)
    assert [(r.seq, r.next_type) for r in journeys.abandoned_carts(events).collect()] == [(4, "purchase")]
    found = {r.seq: (r.views_before, r.last_view_seq) for r in journeys.attributed_purchases(events).collect()}
    assert found == {5: (1, 6), 8: (0, None)}
    assert journeys.abandoned_carts(events.limit(0)).count() == 0
    assert journeys.attributed_purchases(events.limit(0)).count() == 0


def test_nth_smallest_over_several_passes(spark):
    values = [-7, 3, 3, 12, 900, 901, 10**12]
    df = spark.createDataFrame([(v,) for v in values], "seq long")
    assert [ordered.nth_smallest(df, "seq", n, ranges=5) for n in range(8)] == [*values, None]


def test_a_table_without_a_declared_column_is_refused(spark):
    root = tempfile.mkdtemp(prefix="shopflow-drift-")
    spark.read.parquet(f"{tables_dir('odd')}/shop_events.parquet").withColumnRenamed(
        "product_id", "product").write.parquet(f"{root}/shop_events.parquet")
    with pytest.raises(ValueError, match="product_id"):
        tables.read_table(spark, root, tables.SHOP_EVENTS)
