"""What the product catalogue says about a product on a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators import counts, dedupe


def utc_day(time: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def entry_periods(catalogue: DataFrame) -> DataFrame:
    """The days on which each entry applies: from ``valid_from`` up to, not including, ``valid_until``.

    Of several entries for one product and day the last recorded counts.  The
    periods of a product do not overlap; its last one has no end.
    """
    last = catalogue.groupBy("product_id", "valid_from").agg(
        F.max_by(F.struct("category_code", "brand"), "entry_id").alias("entry"))
    in_order = Window.partitionBy("product_id").orderBy("valid_from")
    return last.select("product_id", "valid_from", F.lead("valid_from").over(in_order).alias("valid_until"),
                       "entry.category_code", "entry.brand")


def with_catalogue(rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``rows`` with the ``category_code`` and ``brand`` of their ``product_id`` on their ``day``.

    Both are null where no entry applies.  Entries are looked up once per product
    and day, so a hot product costs as many lookups as there are days.
    """
    asked = rows.select("product_id", "day").distinct()
    found = asked.join(entry_periods(catalogue), "product_id").where(
        (F.col("day") >= F.col("valid_from"))
        & (F.col("valid_until").isNull() | (F.col("day") < F.col("valid_until"))))
    return rows.join(found.select("product_id", "day", "category_code", "brand"),
                     ["product_id", "day"], "left")


def daily_category_sales(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Sales, revenue and distinct buyers per UTC day and catalogue category.

    A sale is a purchase with a time and a product; repeated deliveries are one
    sale.  Sales without a category form their own group.
    """
    purchases = counts.usable_events(events).where(F.col("event_type") == "purchase")
    sales = dedupe.first_deliveries(purchases).select(
        utc_day("event_time").alias("day"), "product_id", "price", "user_id")
    return with_catalogue(sales, catalogue).groupBy("day", "category_code").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price").alias("revenue"),
        F.countDistinct("user_id").alias("buyers"))
