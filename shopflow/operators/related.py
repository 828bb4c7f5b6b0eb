"""Products often viewed in the same session.

Counting every pair of products of every session is fine for visitors, but not for a
crawler that opens the whole catalogue in one session.  Pairs are therefore listed for small sessions
only.  In large ones, products that occur in the same large sessions are alike: they share
equally many with any other product.  Such products form a class, pairs are counted between
classes, and of each class only the first few ids can be among the best.  The result
is exact, however the sessions are divided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.constants import TOP_K
from shopflow.operators.ranking import top_k

# Sessions with more products than this count as large.
SMALL_SESSION = 200
# Parts into which the classes of a large session are dealt, so that several tasks share it.
SESSION_PARTS = 16


def related_products(views: DataFrame, k: int = TOP_K, small_session: int = SMALL_SESSION) -> DataFrame:
    """For each product the ``k`` others that share most sessions with it, ties by product id.

    ``views`` has ``user_session`` and ``product_id``, both without nulls; repeated views in a session
    count once.  Returns ``product_id, rank, related_product_id, sessions``.  Products that
    share no session with another are left out.
    """
    seen = views.select("user_session", "product_id").distinct()
    large = seen.groupBy("user_session").count().where(F.col("count") > small_session).select("user_session")
    members, shared = _classes(seen.join(large, "user_session", "left_semi"), k)

    small = seen.join(large, "user_session", "left_anti").join(
        members.select("product_id", "class"), "product_id", "left")
    pairs = _pairs(small).join(shared, ["class", "other_class"], "left").select(
        "product_id", "related_product_id", (F.col("small") + F.coalesce("large", F.lit(0))).alias("sessions"))

    # the first of each class, and one more as a product is not related to itself
    first = members.where(F.col("place") <= k + 1).select(
        F.col("class").alias("other_class"), F.col("product_id").alias("related_product_id"))
    best = top_k(shared.join(first, "other_class"), ["class"],
                 [F.col("large").desc(), F.col("related_product_id")], k + 1)
    in_large = members.select("product_id", "class").join(best, "class").where(
        F.col("product_id") != F.col("related_product_id")).select(
        "product_id", "related_product_id", F.col("large").alias("sessions"))

    # a pair of both kinds is complete among the pairs, and too low among the classes
    counts = pairs.unionByName(in_large).groupBy("product_id", "related_product_id").agg(
        F.max("sessions").alias("sessions"))
    ranked = top_k(counts, ["product_id"], [F.col("sessions").desc(), F.col("related_product_id")], k)
    return ranked.select("product_id", F.col("rank").cast("int").alias("rank"), "related_product_id", "sessions")


def _pairs(seen: DataFrame) -> DataFrame:
    """Sessions that hold both of two products, with their classes, in either order."""
    def side(n: int) -> DataFrame:
        return seen.select("user_session", F.col("product_id").alias(f"p{n}"), F.col("class").alias(f"c{n}"))

    once = side(1).join(side(2), "user_session").where("p1 < p2").groupBy("p1", "p2").agg(
        F.count(F.lit(1)).alias("small"), F.first("c1").alias("c1"), F.first("c2").alias("c2"))
    turns = [F.struct(F.col(f"p{a}").alias("product_id"), F.col(f"p{b}").alias("related_product_id"),
                      F.col(f"c{a}").alias("class"), F.col(f"c{b}").alias("other_class"))
             for a, b in ((1, 2), (2, 1))]
    return once.select("small", F.inline(F.array(*turns)))


def _classes(seen: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Products by class with their place in it, and the sessions shared by any two classes.

    A class is named by 128 bits of hashes over its sessions and their number.
    """
    hashes = [F.bit_xor(F.xxhash64(F.lit(n), "user_session")) for n in (1, 2)]
    named = seen.groupBy("product_id").agg(
        F.concat_ws(":", F.count(F.lit(1)), *hashes).alias("class"))
    # only the first places matter, so a large class is not sorted in one task
    first = top_k(named, ["class"], [F.col("product_id")], k + 1, "place")
    members = named.join(first.select("product_id", "place"), "product_id", "left")

    heads = seen.join(first.where("place = 1"), "product_id").select("user_session", "class")
    part = F.pmod(F.xxhash64("class"), F.lit(SESSION_PARTS))
    others = heads.select("user_session", F.col("class").alias("other_class"),
                          F.explode(F.expr(f"sequence(0L, {SESSION_PARTS - 1}L)")).alias("part"))
    shared = heads.withColumn("part", part).join(others, ["user_session", "part"]).groupBy(
        "class", "other_class").agg(F.count(F.lit(1)).alias("large"))
    return members, shared
