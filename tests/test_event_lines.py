"""Event-file line rules: cleaning, quoting, field counts, times and prices."""

from decimal import Decimal

from shopflow.operators import parsing, routing
from shopflow.operators.parsing import classify_event_lines
from shopflow.schemas import EVENT_LINE_SCHEMA

GOOD = "2024-03-04 00:04:30 UTC,view,5462754,2017714400185833808,,stovrebri,229.50,500000340,s-1"

# Made-up event lines for the test, several malformed on purpose.
# (line_no, line, expected status, expected brand when parsed)
CASES = [
    (1, GOOD, "parsed", "stovrebri"),
    (2, GOOD + "\r", "parsed", "stovrebri"),
    (3, "", "empty", None),
    (4, "\r", "empty", None),
    (5, "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session",
     "rejected", None),
    (6, GOOD.replace("stovrebri", '"north, south"'), "parsed", "north, south"),
    (7, GOOD.replace("stovrebri", "north, south"), "rejected", None),
    (8, GOOD.replace("stovrebri", '"viozen"'), "parsed", "viozen"),
    (9, " " + GOOD, "rejected", None),
    (10, GOOD.replace("2024-03-04", "2024-13-04"), "rejected", None),
    (11, GOOD.replace("229.50", "abc"), "rejected", None),
    (12, GOOD.replace("229.50", ""), "parsed", "stovrebri"),
    (13, GOOD.replace("229.50", "1.234"), "rejected", None),
    (14, "2024-03-04 00:04:30 UTC,view,43455166", "rejected", None),
    (15, GOOD.replace("stovrebri", '""'), "parsed", None),
    (16, GOOD + "\r\r", "parsed", "stovrebri"),
    (17, "  ", "rejected", None),
]


def _lines(spark):
    return spark.createDataFrame([("f.csv", n, line) for n, line, _, _ in CASES], EVENT_LINE_SCHEMA)


def test_line_status(spark):
    got = {r["line_no"]: r["status"] for r in classify_event_lines(_lines(spark)).collect()}
    assert got == {n: status for n, _, status, _ in CASES}


def test_typed_fields(spark):
    rows = {r["line_no"]: r for r in parsing.load_event_lines(_lines(spark)).collect()}
    assert set(rows) == {n for n, _, status, _ in CASES if status == "parsed"}
    for n, _, status, brand in CASES:
        if status == "parsed":
            assert rows[n]["brand"] == brand
    assert rows[1]["price"] == Decimal("229.50")
    assert rows[12]["price"] is None
    assert rows[1]["category_code"] is None
    assert rows[1]["product_id"] == "5462754"
    assert rows[16]["user_session"] == "s-1\r"


def test_quarantine_keeps_original_text(spark):
    rejected = {r["line_no"]: r["line"] for r in parsing.rejected_event_lines(_lines(spark)).collect()}
    assert rejected == {n: line for n, line, status, _ in CASES if status == "rejected"}


def test_message_round_trip(spark):
    typed = parsing.load_event_lines(_lines(spark))
    messages = routing.to_messages(routing.route_events(typed)).collect()
    import json
    by_line = {r["line_no"]: json.loads(r["value"]) for r in messages}
    assert by_line[1] == GOOD
    assert by_line[2] == GOOD
    assert by_line[6] == GOOD.replace("stovrebri", "north, south")
    assert by_line[12] == GOOD.replace("229.50", "")
