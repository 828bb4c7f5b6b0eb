"""Hand-written results for quoted fields, strict count values, merges and running counts."""

import pytest
from pyspark.sql import functions as F

from shopflow.functions.count_values import count_value_parses
from shopflow.functions.lines import line_fields
from shopflow.operators.counts import session_funnel
from shopflow.operators.ordered import running_aggregate
from shopflow.operators.windows import merge_window_partials


def test_only_wholly_quoted_fields_hold_commas(spark):
    lines = {'a,15" tv,b': ["a", '15" tv', "b"], '"north, south",b': ["north, south", "b"],
             ',"",x,': [None, None, "x", None], '"a"b,c': ['"a"b', "c"], '5",6",7': ['5"', '6"', "7"]}
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r[0]: r[1] for r in rows.select("line", line_fields("line")).collect()} == lines


def test_count_values_are_single_objects_with_a_string_id(spark):
    values = {'{"productId":"7","count":2}': True, '\n {"count":2,"productId":"7","x":[1]} ': True,
              '{"productId":"7","count":2} junk': False, '{"productId":7,"count":2}': False,
              '{"productId":7,"count":2,"x":{"productId":"7"}}': False, "[]": False, "{": False,
              '{"productId":"7","count":2},{"productId":"8","count":1}': False}
    rows = spark.createDataFrame([(v,) for v in values], "value string")
    assert {r[0]: r[1] for r in rows.select("value", count_value_parses("value")).collect()} == values


def test_merged_tables_merge_again_and_equal_rows_of_two_tables_both_count(spark):
    table = spark.createDataFrame([("p", 2, 1)], "product_id string, views long, purchases long").selectExpr(
        "timestamp'2024-03-04 00:00:00' window_start", "timestamp'2024-03-04 00:01:00' window_end", "*",
        "'c' category_code", "timestamp'2024-03-04 00:00:09' first_event_time", "5L first_seq")
    merged = merge_window_partials(table, table)
    assert merged.select("views", "purchases").collect() == [(4, 2)]
    assert merge_window_partials(merged).collect() == merged.collect()


def test_running_count_of_a_null_key_goes_on_across_buckets(spark):
    rows = spark.createDataFrame([(n, None) for n in range(6)], "seq long, k string")
    counted = running_aggregate(rows, "seq", "n", keys=["k"], rows_per_bucket=2)
    assert [r.n for r in counted.orderBy("seq").collect()] == [1, 2, 3, 4, 5, 6]
    with pytest.raises(ValueError):
        running_aggregate(rows.withColumn("seq", F.lit(None).cast("long")), "seq", "n")


def test_funnel_rates_leave_out_sessions_that_never_viewed(spark):
    events = spark.createDataFrame(
        [("view", "a"), ("cart", "a"), ("view", "b"), ("cart", "c"), ("purchase", "c")],
        "event_type string, user_session string").selectExpr("*", "timestamp'2024-03-04 10:00:00' event_time")
    day = session_funnel(events).first()
    assert (day.viewed, day.carted, day.cart_rate, day.purchase_rate) == (2, 2, 0.5, 0.0)
