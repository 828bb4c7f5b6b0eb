"""Leaderboard text: formatting ranked products, splitting reports and routing lines.

An item is ``ID (CATEGORY), `` with ``null`` for a missing category; a
list is ``views:`` or ``purchases:`` followed by its items; a report joins
the two lists with `` | ``.  Example of a report with one product:
``views:10 (toys),  | purchases:10 (toys), ``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.constants import OUTPUT_TOPICS, PURCHASES_TOPIC, VIEWS_TOPIC

REPORT_SEPARATOR = " | "
_SEPARATOR_REGEX = r" \| "
# Topic of each list of a report.
METRIC_TOPICS = {"views": OUTPUT_TOPICS[VIEWS_TOPIC], "purchases": OUTPUT_TOPICS[PURCHASES_TOPIC]}


def _item():
    return F.concat(F.col("product_id"), F.lit(" ("),
                    F.coalesce(F.col("category_code"), F.lit("null")), F.lit("), "))


def _list_text(metric: str):
    items = F.array_sort(F.collect_list(
        F.when(F.col("metric") == metric, F.struct(F.col("rank"), _item().alias("item")))))
    return F.concat(F.lit(f"{metric}:"),
                    F.array_join(F.transform(items, lambda x: x["item"]), ""))


def leaderboard_lists(ranked: DataFrame) -> DataFrame:
    """Per window: ``views_line`` and ``purchases_line`` from ranked rows.

    Each window holds at most k rows per metric, so the collected lists are bounded.
    """
    return (ranked.groupBy("window_start", "window_end")
            .agg(_list_text("views").alias("views_line"),
                 _list_text("purchases").alias("purchases_line")))


def format_reports(ranked: DataFrame) -> DataFrame:
    """One report line per window: ``window_start, window_end, report``."""
    return (leaderboard_lists(ranked)
            .select("window_start", "window_end",
                    F.concat("views_line", F.lit(REPORT_SEPARATOR), "purchases_line").alias("report")))


def lines_by_topic(ranked: DataFrame) -> DataFrame:
    """Each list to its own output topic: ``topic, window_start, window_end, value``."""
    lists = leaderboard_lists(ranked)
    return lists.select(
        "window_start", "window_end",
        F.inline(F.array(
            F.struct(F.lit(METRIC_TOPICS["views"]).alias("topic"), F.col("views_line").alias("value")),
            F.struct(F.lit(METRIC_TOPICS["purchases"]).alias("topic"),
                     F.col("purchases_line").alias("value"))))
    ).select("topic", "window_start", "window_end", "value")


def split_reports(reports: DataFrame) -> DataFrame:
    """Reports with exactly two parts become a views row and a purchases row: ``report_id, metric, line``."""
    parts = F.split(F.col("report"), _SEPARATOR_REGEX, -1)
    return (reports.where(F.col("report").isNotNull())
            .withColumn("_parts", parts)
            .where(F.size("_parts") == 2)
            .select("report_id", F.inline(F.array(
                F.struct(F.lit("views").alias("metric"), F.get("_parts", 0).alias("line")),
                F.struct(F.lit("purchases").alias("metric"), F.get("_parts", 1).alias("line"))))))


def route_split_lines(split: DataFrame) -> DataFrame:
    """Each list to its own topic only: ``report_id, topic, value``."""
    topic = F.when(F.col("metric") == "views", F.lit(METRIC_TOPICS["views"])) \
        .when(F.col("metric") == "purchases", F.lit(METRIC_TOPICS["purchases"]))
    return split.select("report_id", topic.alias("topic"), F.col("line").alias("value"))
