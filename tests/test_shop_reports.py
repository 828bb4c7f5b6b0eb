"""Visits and catalogue look-ups on small hand-made events with worked-out results."""

import datetime as dt
from decimal import Decimal

import pytest

from shopflow.operators.catalogue import daily_category_sales
from shopflow.operators.visits import visitor_sessions
from shopflow.schemas import PRODUCT_CATALOGUE_SCHEMA, SHOP_EVENT_SCHEMA

DAY = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def _events(spark, rows):
    """Events from ``(minutes after midnight or None, type, product, price, user)``."""
    return spark.createDataFrame(
        [(seq, None if at is None else DAY + dt.timedelta(minutes=at), kind, product, None, "ignored", None,
          None if price is None else Decimal(price), user, None)
         for seq, (at, kind, product, price, user) in enumerate(rows)], SHOP_EVENT_SCHEMA)


def test_a_visit_ends_after_more_than_thirty_minutes(spark):
    events = _events(spark, [
        (1441, "view", "b", None, "u"), (1411, "view", "a", None, "u"),  # exactly 30 minutes, over midnight
        (1380, "purchase", "a", None, "u"), (1380, None, None, None, "u"),  # 31 minutes before
        (5, " view", "a", None, "v"), (5, "view", "a", None, None), (None, "view", "a", None, "v")])
    got = {(r.user_id, (r.session_start.astimezone(dt.timezone.utc) - DAY).total_seconds() / 60,
            (r.session_end.astimezone(dt.timezone.utc) - DAY).total_seconds() / 60,
            r.events, r.views, r.purchases, r.products) for r in visitor_sessions(events).collect()}
    assert got == {("u", 1380, 1380, 2, 0, 1, 1), ("u", 1411, 1441, 2, 2, 0, 2), ("v", 5, 5, 1, 0, 0, 1)}


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_sales_follow_the_entry_of_their_day(spark, zone):
    events = _events(spark, [
        (10, "purchase", "a", "1.50", "u"), (10, "purchase", "a", "1.50", "u"),  # delivered twice
        (20, "purchase", "a", "2.00", "u"), (1450, "purchase", "a", None, "v"),
        (30, "purchase", "b", "4.00", None), (30, "view", "a", "9.00", "u"), (None, "purchase", "a", "9.00", "u")])
    entries = spark.createDataFrame([
        (3, "a", DAY.date(), "toys", None), (1, "a", DAY.date(), "old", None),
        (2, "a", DAY.date() + dt.timedelta(days=1), None, None),
        (4, "b", DAY.date() + dt.timedelta(days=1), "later", None)], PRODUCT_CATALOGUE_SCHEMA)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {tuple(r) for r in daily_category_sales(events, entries).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {(DAY.date(), "toys", 2, Decimal("3.50"), 1), (DAY.date(), None, 1, Decimal("4.00"), 0),
                   (DAY.date() + dt.timedelta(days=1), None, 1, None, 1)}
