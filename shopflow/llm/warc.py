"""Fixity audit of web archives: find damaged records by comparing hash trees.

Every record is hashed.  Hashes are gathered by the range of offsets that a record
starts in, 16 ranges make one range of the next level, and so on up to one root per
archive.  Two replicas are compared from the roots down, following only the branches
that differ.  Ranges are ranges of bytes, not of record numbers, so a lost record
does not shift those behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.common import saved

PAGES_PER_ARCHIVE = 1000
# Offsets in the smallest range are equal but for this many bits; each level adds some.
RANGE_BITS, LEVEL_BITS = 16, 4


def warc_records(pages: DataFrame, per_archive: int = PAGES_PER_ARCHIVE) -> DataFrame:
    """Pages as WARC records: ``archive``, ``offset``, ``page_id`` and ``record``.

    ``per_archive`` consecutive page ids share an archive, in order of id, url and html.
    Null urls and pages are empty; pages without an id go to archive -1.
    """
    html, url = F.coalesce("html", F.lit("")), F.coalesce("url", F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), url,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(html).cast("string"),
        F.lit("\r\n\r\n"), html, F.lit("\r\n\r\n"))
    records = pages.select(
        F.coalesce(F.floor(F.col("page_id") / per_archive), F.lit(-1)).alias("archive"),
        "page_id", record.alias("record"))
    earlier = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(
        Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record")).over(earlier), F.lit(0))
    return records.select("archive", offset.alias("offset"), "page_id", "record")


def _leaves(records: DataFrame) -> DataFrame:
    """One hash per offset, whatever the number of records said to start there."""
    hashed = records.select("archive", F.col("offset").alias("node"), F.sha2("record", 256).alias("hash"))
    return hashed.groupBy("archive", "node").agg(
        F.array_join(F.sort_array(F.collect_list("hash")), "").alias("hash"))


def _above(nodes: DataFrame, bits: int) -> DataFrame:
    """The level above: each node hashes its children, in order."""
    return nodes.groupBy("archive", F.shiftright("node", bits).alias("parent")).agg(
        F.sort_array(F.collect_list(F.struct("node", "hash"))).alias("children")).select(
        "archive", F.col("parent").alias("node"), F.sha2(F.array_join(F.transform(
            "children", lambda c: F.concat_ws(":", c["node"].cast("string"), c["hash"])), ","), 256).alias("hash"))


def hash_tree(records: DataFrame, levels: int) -> list[DataFrame]:
    """Levels of the tree, leaves first.  A node has ``archive``, ``node`` and ``hash``."""
    tree = [saved(_leaves(records), "leaf-hashes")]
    for level in range(levels):
        tree.append(saved(_above(tree[-1], LEVEL_BITS if level else RANGE_BITS), "range-hashes"))
    return tree


def damaged_records(left: DataFrame, right: DataFrame) -> DataFrame:
    """Places where two replicas of the same archives differ.

    Both have ``archive``, ``offset`` and ``record``.  Returns ``archive``, ``offset`` and
    ``status``: ``altered``, or ``missing`` or ``added`` if only the left or only the right
    replica has a record there.  A null record counts as missing content, not as a
    missing record.  Equal replicas give no rows.
    """
    left, right = (r.select("archive", "offset", F.coalesce("record", F.lit("")).alias("record"))
                   for r in (left, right))
    end = max(r.agg(F.max("offset")).first()[0] or 0 for r in (left, right))
    levels = 1 + -(-max(0, end.bit_length() - RANGE_BITS) // LEVEL_BITS)
    differing = None
    for level, (a, b) in reversed(list(enumerate(zip(hash_tree(left, levels), hash_tree(right, levels))))):
        if differing is not None:
            bits = LEVEL_BITS if level else RANGE_BITS
            a, b = (x.withColumn("parent", F.shiftright("node", bits)).join(
                differing.select("archive", F.col("node").alias("parent")), ["archive", "parent"],
                "left_semi").drop("parent") for x in (a, b))
        differing = a.withColumnRenamed("hash", "old").join(
            b.withColumnRenamed("hash", "new"), ["archive", "node"], "full").where("not (old <=> new)")
    return differing.select("archive", F.col("node").alias("offset"), F.expr(
        "case when new is null then 'missing' when old is null then 'added' else 'altered' end").alias("status"))
