"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two columns of one orderable type, ``a`` and ``b``; links
    with a null end and links from a node to itself are ignored.  Returns
    ``node`` and ``root`` for each node that has a link, the root itself
    excluded.  Alternates between hanging each node's larger neighbours on its
    smallest neighbour and doing the same for the smaller ones, until the links
    form stars.  The link table never grows, and each round is one shared-folder
    write, so a lost executor costs at most one round.
    """
    edges = saved(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    state = _state(edges)
    while state[0]:
        edges = saved(_smaller_star(_larger_star(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges


def _larger_star(edges: DataFrame) -> DataFrame:
    both = edges.select("node", F.col("root").alias("other")).unionByName(
        edges.select(F.col("root").alias("node"), F.col("node").alias("other")))
    lowest = both.groupBy("node").agg(F.min("other").alias("low")).select(
        "node", F.least("node", "low").alias("low"))
    return (both.join(lowest, "node").where("other > node")
            .select(F.col("other").alias("node"), F.col("low").alias("root")).distinct())


def _smaller_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("node").agg(F.min("root").alias("low"))
    moved = (edges.join(lowest, "node").where("root <> low")
             .select(F.col("root").alias("node"), F.col("low").alias("root")))
    return moved.unionByName(lowest.withColumnRenamed("low", "root")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    digest = F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())
