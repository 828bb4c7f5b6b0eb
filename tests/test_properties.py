"""Property tests: line splitting and message readings against plain Python, and shard laws."""

import datetime as dt
import json
import re
import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopflow.functions import lines as L
from shopflow.operators import parsing
from shopflow.operators.ordered import contiguous_shard
from shopflow.schemas import MESSAGE_SCHEMA


def python_split(line: str) -> list:
    """Fields between commas; one that starts and ends with a quote may hold commas."""
    cuts, rest = [], line + ","
    while rest:
        end = rest.find('"', 1) + 1 if rest[0] == '"' else 0
        if end == 0 or rest[end] != ",":
            end = rest.index(",")
        cuts.append(rest[:end])
        rest = rest[end + 1:]
    out = []
    for field in cuts:
        if len(field) >= 2 and field.startswith('"') and field.endswith('"'):
            field = field[1:-1]
        out.append(field if field != "" else None)
    return out


FIELD = st.one_of(
    st.text(alphabet=string.ascii_letters + string.digits + " .-é", max_size=6),
    st.builds(lambda s: f'"{s}"', st.text(alphabet="ab, c", max_size=5)),
    st.just(""),
)
LINES = st.lists(FIELD, min_size=1, max_size=11).map(",".join)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(LINES, min_size=40, max_size=80))
def test_split_matches_python_splitter(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i long, line string")
    got = {r["i"]: list(r["f"]) for r in df.select("i", L.line_fields("line").alias("f")).collect()}
    assert got == {i: python_split(line) for i, line in enumerate(lines)}


@given(st.integers(min_value=0, max_value=5000), st.integers(min_value=1, max_value=9))
def test_shard_sizes_law(rows, shards):
    q = rows // shards
    sizes = [0] * shards
    for i in range(rows):
        sizes[shards - 1 if q == 0 else min(i // q, shards - 1)] += 1
    assert sum(sizes) == rows
    assert all(s == q for s in sizes[:-1]) or q == 0


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.integers(min_value=0, max_value=300), st.integers(min_value=1, max_value=6))
def test_contiguous_shard_expression_matches_rule(spark, rows, shards):
    df = spark.range(rows).select(F.col("id").alias("i"))
    got = [r["s"] for r in df.select(contiguous_shard(F.col("i"), F.lit(rows), shards).alias("s"))
           .orderBy("i").collect()]
    q = rows // shards
    assert got == [shards - 1 if q == 0 else min(i // q, shards - 1) for i in range(rows)]


def python_counter(value):
    """The live counter's reading: product id of a valid message, else None."""
    if value is None:
        return None
    stripped = value.replace('"', "")
    while stripped.endswith(","):
        stripped = stripped[:-1]
    parts = stripped.split(",")
    return parts[2] if len(parts) >= 9 else None


def python_consumer(value):
    """The leaderboard consumer's reading: (event_type, product_id, category) or None."""
    if value is None:
        return None
    text = value
    literal = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
    if re.fullmatch(literal, value):
        text = json.loads(value)
    parts = [p.strip("".join(chr(c) for c in range(0x21))) for p in text.split(",")]
    if len(parts) < 6 or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC", parts[0]):
        return None
    try:
        dt.datetime.strptime(parts[0], "%Y-%m-%d %H:%M:%S UTC")
    except ValueError:
        return None
    return parts[1], parts[2], parts[4] or None


MESSAGE_PART = st.one_of(
    st.sampled_from(["2024-03-04 00:04:30 UTC", " 2024-03-04 00:04:30 UTC\t", "2024-13-04 00:04:30 UTC",
                     "view", " view ", "purchase", "", "caf\\u00e9", "a\\\"b", "\\x", "toys"]),
    st.text(alphabet=' ,"abc19\t', max_size=4),
)
# made-up messages: fields joined by commas, sometimes wrapped as a JSON string
MESSAGES = st.one_of(
    st.none(),
    st.lists(MESSAGE_PART, min_size=0, max_size=11).map(",".join),
    st.lists(MESSAGE_PART, min_size=0, max_size=11).map(lambda p: '"' + ",".join(p) + '"'),
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(MESSAGES, min_size=40, max_size=80))
def test_message_readings_match_python(spark, values):
    rows = [(i, "views", None, v, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    counted = {r["seq"]: r["product_id"] for r in parsing.product_ids(df).collect()}
    assert counted == {i: python_counter(v) for i, v in enumerate(values) if python_counter(v) is not None}
    loaded = {r["seq"]: (r["event_type"], r["product_id"], r["category_code"])
              for r in parsing.product_events(df).collect()}
    want = {i: python_consumer(v) for i, v in enumerate(values)}
    assert loaded == {i: w for i, w in want.items() if w is not None}


def python_line(line):
    """Status of an event line and, when it loads, its (event_type, brand, price text)."""
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return "empty", None
    fields = python_split(line)
    if len(fields) != 9 or fields[0] is None:
        return "rejected", None
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC", fields[0]):
        return "rejected", None
    try:
        dt.datetime.strptime(fields[0], "%Y-%m-%d %H:%M:%S UTC")
    except ValueError:
        return "rejected", None
    price = fields[6]
    if price is not None and not re.fullmatch(r"[+-]?[0-9]{1,10}(\.[0-9]{1,2})?", price):
        return "rejected", None
    return "parsed", (fields[1], fields[5], price)


LINE_FIELD = st.one_of(
    st.sampled_from(["2024-03-04 00:04:30 UTC", "2024-02-30 00:04:30 UTC", "view", "purchase",
                     "12.50", "7", "1.234", "abc", "", '"north, south"', '""', '"x"', "\r"]),
    st.text(alphabet='ab ,"1.', max_size=4),
)
TEMPLATE = ["2024-03-04 00:04:30 UTC", "view", "1", "2", "", "b", "1.00", "3", "s"]


def _perturb(change):
    index, value = change
    fields = list(TEMPLATE)
    fields[index] = value
    return ",".join(fields)


# made-up event lines: a valid line with one field replaced, often malformed on purpose
LINES_WITH_TIME = st.tuples(st.integers(min_value=0, max_value=8), LINE_FIELD).map(_perturb)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(LINES_WITH_TIME, st.lists(LINE_FIELD, max_size=10).map(",".join)),
                min_size=40, max_size=80))
def test_line_status_matches_python(spark, lines):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)],
                               "file_name string, line_no long, line string")
    status = {r["line_no"]: r["status"] for r in parsing.classify_event_lines(df).collect()}
    assert status == {i: python_line(line)[0] for i, line in enumerate(lines)}
    loaded = {r["line_no"]: (r["event_type"], r["brand"], None if r["price"] is None else r["price"])
              for r in parsing.load_event_lines(df).collect()}
    for i, line in enumerate(lines):
        state, fields = python_line(line)
        if state == "parsed":
            event_type, brand, price = fields
            got = loaded[i]
            assert got[0] == event_type and got[1] == brand
            assert (got[2] is None) == (price is None)
