"""Message edge cases for the live counter's validation and the product-event loader."""

from pyspark.sql import functions as F

from shopflow.operators import parsing
from shopflow.schemas import MESSAGE_SCHEMA

T = "2024-01-01 00:00:00 UTC"

# Made-up messages for the test, several malformed on purpose.
# (seq, topic, value, product id the counter extracts or None if dropped,
#  (product_id, category_code, brand, event_type) the loader reads or None if rejected)
CASES = [
    (1, "views", f'"{T},view,10,900,toys,acme,1.5,7,s1"', "10", ("10", "toys", "acme", "view")),
    (2, "views", f'"{T},view,11,900,,,1.5,7,s1"', "11", ("11", None, None, "view")),
    (3, "views", f'"{T},view,12,900,toys,acme,1.5,7,"', None, ("12", "toys", "acme", "view")),
    (4, "views", f'"{T},view,13,900,toys,acme"', None, ("13", "toys", "acme", "view")),
    (5, "views", f'"{T},view,14"', None, None),
    (6, "views", f'"{T}, view , 15 ,900, ,acme,1.5,7,s1"', " 15 ", ("15", None, "acme", "view")),
    (7, "views", f'"{T},view,16,900,toys,games,acme,1.5,7,s1"', "16", ("16", "toys", "games", "view")),
    (8, "views", f'"{T},view,,900,toys,acme,1.5,7,s1"', "", ("", "toys", "acme", "view")),
    (9, "views", f'"{T},view,18,900,toys,caf\\u00e9,1.5,7,s1"', "18", ("18", "toys", "café", "view")),
    (10, "views", f"{T},view,19,900,toys,acme,1.5,7,s1", "19", ("19", "toys", "acme", "view")),
    (11, "views", f'"{T},purchase,20,900,toys,acme,1.5,7,s1"', "20", ("20", "toys", "acme", "purchase")),
    (12, "views", None, None, None),
    (13, "views", '"not a time,view,21,900,toys,acme,1.5,7,s1"', "21", None),
    (14, "purchases", f'"{T},purchase,22,900,toys,acme,1.5,7,s1,,,"', "22", ("22", "toys", "acme", "purchase")),
    (15, "views", f"\t{T}\t,view,23,900,toys,acme", None, ("23", "toys", "acme", "view")),
]


def _messages(spark):
    rows = [(seq, topic, None, value, None) for seq, topic, value, _, _ in CASES]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_counter_validation(spark):
    got = {r["seq"]: r["product_id"] for r in parsing.product_ids(_messages(spark)).collect()}
    expected = {seq: pid for seq, _, _, pid, _ in CASES if pid is not None}
    assert got == expected


def test_dropped_and_valid_partition_all_messages(spark):
    messages = _messages(spark)
    valid = {r["seq"] for r in parsing.product_ids(messages).collect()}
    dropped = {r["seq"] for r in parsing.dropped_messages(messages).collect()}
    assert valid.isdisjoint(dropped)
    assert valid | dropped == {c[0] for c in CASES}


def test_product_event_loader(spark):
    events = parsing.product_events(_messages(spark)).collect()
    got = {r["seq"]: (r["product_id"], r["category_code"], r["brand"], r["event_type"]) for r in events}
    expected = {seq: ev for seq, _, _, _, ev in CASES if ev is not None}
    assert got == expected
    assert all(r["event_time"] is not None for r in events)
    rejected = {r["seq"] for r in parsing.rejected_product_messages(_messages(spark)).collect()}
    assert rejected == {seq for seq, _, _, _, ev in CASES if ev is None}


def test_loader_time_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = parsing.product_events(_messages(spark)).where(F.col("seq") == 1) \
            .select(F.unix_seconds("event_time").alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["s"] == 1704067200
