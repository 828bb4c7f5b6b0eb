"""Count messages, report splitting, de-duplication laws, partial merges and anomalies."""

import datetime as dt

from pyspark.sql import functions as F

from shopflow.operators import anomaly, count_messages, dedupe, leaderboard as lb, parsing, windows
from shopflow.plans import partials, shop_events
from shopflow.schemas import LEADERBOARD_REPORT_SCHEMA, MESSAGE_SCHEMA
from tests.conftest import tables_dir

# Made-up count messages for the test; some are truncated or mistyped on purpose.
COUNT_VALUES = [
    (1, '{"productId":"7","count":2}', ("7", 2)),
    (2, '{"count":3,"productId":"8","extra":true}', ("8", 3)),
    (3, '{"productId":"9","cou', None),
    (4, None, None),
    (5, '{"productId":5,"count":2}', None),
    (6, '{"productId":"10","count":"4"}', None),
    (7, '"just text"', None),
    (8, '{"productId":"","count":0}', ("", 0)),
    (9, '{"productId":"11","count":1.5}', None),
]


def test_count_value_parsing(spark):
    df = spark.createDataFrame([(s, "top-views", None, v, None) for s, v, _ in COUNT_VALUES],
                               MESSAGE_SCHEMA)
    got = {r["seq"]: (r["product_id"], r["count"]) for r in parsing.parse_count_messages(df).collect()}
    assert got == {s: e for s, _, e in COUNT_VALUES if e is not None}


def test_count_messages_round_trip(spark):
    counts = spark.createDataFrame([("top-views", "7", 2), ("top-purchases", "café \"x\"", 9)],
                                   "topic string, product_id string, count long")
    msgs = count_messages.counts_to_messages(counts).withColumn("seq", F.monotonically_increasing_id())
    back = parsing.parse_count_messages(msgs.select("seq", "topic", "msg_key", "value"))
    assert sorted((r["topic"], r["product_id"], r["count"]) for r in back.collect()) == \
        sorted(tuple(r) for r in counts.collect())


def test_latest_counts_ignore_replays(spark):
    updates = spark.createDataFrame(
        [(1, "t", "p", 1), (2, "t", "p", 2), (3, "t", "p", 1), (4, "t", "p", 2), (5, "t", "q", 1)],
        "seq long, topic string, product_id string, count long")
    got = {(r["product_id"]): (r["count"], r["last_seq"])
           for r in count_messages.latest_counts(updates).collect()}
    assert got == {"p": (2, 4), "q": (1, 5)}
    audit = count_messages.replayed_updates(updates, buckets=2).collect()
    assert sorted((r["seq"], r["previous_max"]) for r in audit) == [(3, 2), (4, 2)]


def test_split_reports(spark):
    # made-up reports, some without or with a second separator on purpose
    reports = spark.createDataFrame([
        (1, None, None, "views:1 (a),  | purchases:2 (null), "),
        (2, None, None, None),
        (3, None, None, "views:1 (a), purchases:"),
        (4, None, None, "views: | purchases: | x"),
        (5, None, None, "views: | purchases:"),
    ], LEADERBOARD_REPORT_SCHEMA)
    split = lb.split_reports(reports)
    got = sorted((r["report_id"], r["metric"], r["line"]) for r in split.collect())
    assert got == [(1, "purchases", "purchases:2 (null), "), (1, "views", "views:1 (a), "),
                   (5, "purchases", "purchases:"), (5, "views", "views:")]
    routed = sorted((r["report_id"], r["topic"]) for r in lb.route_split_lines(split).collect())
    assert routed == [(1, "top-purchases"), (1, "top-views"), (5, "top-purchases"), (5, "top-views")]


def test_dedupe_laws(spark):
    d = tables_dir("odd")
    events = spark.read.parquet(f"{d}/shop_events.parquet")
    kept = dedupe.first_deliveries(events)
    content = [c for c in events.columns if c != "seq"]
    assert kept.groupBy(*content).count().where("count > 1").count() == 0
    # every input row has exactly one kept twin; nulls match nulls
    cond = [events[c].eqNullSafe(kept[c]) for c in content]
    twins = events.join(kept, cond, "left").groupBy(events["seq"]).count()
    assert twins.where("count != 1").count() == 0


def test_merge_in_any_grouping(spark):
    d = tables_dir("sf0.01")
    parts = spark.read.parquet(f"{d}/window_partials.parquet")
    direct = windows.merge_window_partials(parts)
    low = windows.merge_window_partials(parts.where("shard_id <= 1"))
    high = windows.merge_window_partials(parts.where("shard_id > 1"))
    stepwise = windows.merge_window_partials(high, low)  # ties go to the second table
    cols = ["window_start", "product_id", "views", "purchases", "first_event_time", "first_seq"]
    assert sorted(map(tuple, direct.select(cols).collect())) == \
        sorted(map(tuple, stepwise.select(cols).collect()))


def test_days_rollup_equals_merging_minutes_first(spark):
    d = tables_dir("sf0.01")
    direct = partials.rollup_partials_to_days(spark, d)
    minutes = windows.merge_window_partials(spark.read.parquet(f"{d}/window_partials.parquet"))
    staged = windows.merge_window_partials(
        minutes.withColumn("shard_id", F.lit(0).cast("long")), window="1 day")
    cols = ["window_start", "product_id", "views", "purchases", "category_code", "first_seq"]
    assert sorted(map(tuple, direct.select(cols).collect()), key=str) == \
        sorted(map(tuple, staged.select(cols).collect()), key=str)


def test_anomaly_flags_a_spike_and_an_outage(spark):
    base = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    rows, seq = [], 0
    for day in range(4):
        for minute in range(0, 120):
            views = 20
            if day == 2 and minute == 30:
                views = 200
            if day == 3 and minute == 90:
                views = 0
            for _ in range(views):
                seq += 1
                rows.append((seq, base + dt.timedelta(days=day, minutes=minute), "view", "p1"))
    events = spark.createDataFrame(rows, "seq long, event_time timestamp, event_type string, product_id string")
    flagged = anomaly.anomalous_minutes(events).where(F.col("metric") == "views").collect()
    got = {(r["window_start"].astimezone(dt.timezone.utc).replace(tzinfo=None), r["direction"]) for r in flagged}
    assert (dt.datetime(2024, 3, 6, 0, 30), "spike") in got
    assert (dt.datetime(2024, 3, 7, 1, 30), "drop") in got


def test_anomaly_job_runs_on_the_tables(spark):
    out = shop_events.traffic_anomaly_minutes(spark, tables_dir("sf0.01"))
    assert out.columns == ["window_start", "window_end", "metric", "count", "expected", "spread",
                           "score", "direction"]
    assert out.where(F.abs("score") <= anomaly.THRESHOLD).count() == 0


def test_a_stray_date_leaves_the_flagged_minutes_alone(spark):
    events = shop_events._events(spark, tables_dir("sf0.01")).where("event_time is not null")
    stray = events.where("event_type = 'view' and product_id is not null").limit(1).withColumn(
        "event_time", F.to_timestamp(F.lit("1971-05-01 12:00:00")))

    def flagged(rows):
        usable = rows.where("event_type in ('view', 'purchase') and product_id is not null")
        return {tuple(r) for r in anomaly.anomalous_minutes(usable).collect()}

    before = flagged(events)
    assert before and flagged(events.unionByName(stray)) == before
