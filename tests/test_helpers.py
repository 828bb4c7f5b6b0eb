"""Small helpers: global top-k, spreading small inputs, stream source paths."""

import os
import tempfile

from pyspark.sql import functions as F

from shopflow.operators.ranking import top_k, top_products
from shopflow.sources.published import publish_once
from shopflow.streaming.common import stream_source_path
from tests.conftest import tables_dir


def test_global_top_k_breaks_ties_by_product_and_keeps_fewer_rows(spark):
    counts = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)],
                                   "product_id string, count long")
    top = top_products(counts, [], k=3).orderBy("rank").collect()
    assert [(r["rank"], r["product_id"]) for r in top] == [(1, "c"), (2, "a"), (3, "b")]
    few = top_k(counts.where("count > 4"), [], [F.col("count").desc(), F.col("product_id")], k=5)
    assert few.count() == 3


def test_grouped_top_k_per_group(spark):
    counts = spark.createDataFrame([("x", "p1", 3), ("x", "p2", 3), ("y", "p3", 1)],
                                   "g string, product_id string, count long")
    got = sorted((r["g"], r["rank"], r["product_id"]) for r in top_products(counts, ["g"], k=1).collect())
    assert got == [("x", 1, "p1"), ("y", 1, "p3")]


def test_stream_source_path_globs_only_single_files(spark):
    folder = tempfile.mkdtemp(prefix="shopflow-paths-")
    spark.range(3).write.parquet(os.path.join(folder, "table"))
    file_path = os.path.join(tables_dir("sf0.01"), "topic_records.parquet")
    assert stream_source_path(spark, file_path) == file_path[:-1] + "[t]"
    assert stream_source_path(spark, os.path.join(folder, "table")) == os.path.join(folder, "table")
    assert stream_source_path(spark, f"{folder}/delivery-*") == f"{folder}/delivery-*"


def test_publishing_again_changes_nothing_and_readers_pass_over_unfinished_rows(spark):
    root = tempfile.mkdtemp(prefix="shopflow-publish-")
    assert publish_once(spark.range(3), f"{root}/log/batch_id=0")
    assert not publish_once(spark.range(9), f"{root}/log/batch_id=0")
    spark.range(5).write.parquet(f"{root}/log/_unfinished/batch_id=1-stopped")
    assert spark.read.parquet(f"{root}/log").count() == 3
