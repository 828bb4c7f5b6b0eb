"""URL filter: given rules first, then association rules mined from what they decide.

URLs that a given rule decides are the labelled examples.  Tokens that occur in exactly the
same examples, such as the steps of a long shared path, say the same and are first merged into
one item, or else every choice of them would be a rule of its own.  FP-growth finds the
combinations of items that go with a verdict; those that hold often enough decide
the URLs that no given rule fits.  Both kinds of rules are found by an index: a URL only
meets the rules that share a host suffix or a token with it.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import broadcast_if_small, read_corpus, saved

ALLOW, BLOCK = "allow", "block"
GIVEN_RULES = [(ALLOW, "org/"), (BLOCK, "example.org/es/"), (BLOCK, "example.org/en/1"),
               (ALLOW, "com/fr/"), (BLOCK, "com/de/")]
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.8
BROADCAST_ROWS = 100_000
URL_PATTERN = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    found = F.regexp_extract(url, URL_PATTERN, 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PATTERN, 2), F.lit(""))


def url_tokens(host_: Column, path_: Column) -> Column:
    """Labels of the host and steps of the path, each marked as what it is."""
    def marked(text: Column, gap: str, mark: str) -> Column:
        return F.transform(F.array_remove(F.split(text, gap), ""), lambda t: F.concat(F.lit(mark), t))
    return F.array_distinct(F.concat(marked(host_, r"\.", "host:"), marked(path_, "[/.]", "path:")))


def given_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url``, ``rule`` and ``verdict`` for each URL that a rule fits.

    ``urls`` has distinct ``url`` with ``host`` and ``path``; ``rules`` has ``verdict`` and
    ``rule``, a host and the start of a path.  A rule fits its host and all subdomains.
    The longest rule wins, the last in alphabetical order among equals.
    """
    indexed = rules.select("verdict", "rule", F.substring_index("rule", "/", 1).alias("suffix"),
                           F.regexp_extract("rule", "/.*$", 0).alias("start"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    met = urls.select("url", "path", F.explode(suffixes).alias("suffix")).join(
        broadcast_if_small(indexed, BROADCAST_ROWS), "suffix").where(F.startswith("path", "start"))
    best = F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best")
    return met.groupBy("url").agg(best).select("url", "best.rule", "best.verdict")


def token_items(labelled: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """``token`` and its ``item`` for each token that enough of the labelled URLs have.

    Tokens of exactly the same URLs share an item, named after the first of them.  There are at
    most ``1 / min_support`` times as many rows as a URL has tokens on average.
    """
    needed = min_support * labelled.count()
    mark = [F.bit_xor(F.xxhash64("url", F.lit(n))).alias(f"urls{n}") for n in range(2)]
    seen = labelled.select("url", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("n"), *mark).where(F.col("n") >= needed)
    same = seen.groupBy("n", "urls0", "urls1").agg(F.min("token").alias("item"), F.collect_list("token").alias("tokens"))
    return same.select(F.explode("tokens").alias("token"), "item")


def with_items(urls: DataFrame, items: DataFrame) -> DataFrame:
    """``url`` and the set of its ``items``, for the URLs that have any."""
    return urls.select("url", F.explode("tokens").alias("token")).join(
        broadcast_if_small(items, BROADCAST_ROWS), "token").groupBy("url").agg(F.collect_set("item").alias("items"))


def mine_rules(labelled: DataFrame, items: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Item combinations that go with a verdict: ``items``, ``verdict``, ``confidence``, ``support``.

    ``labelled`` has distinct ``url`` with ``tokens`` and ``verdict``.  A combination is dropped if a
    part of it already predicts the same verdict as surely.
    """
    baskets = labelled.join(with_items(labelled, items), "url", "left").select(
        F.concat(F.coalesce("items", F.array().cast("array<string>")), F.array("verdict")).alias("basket"))
    model = FPGrowth(itemsCol="basket", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = saved(model.associationRules.where(F.col("consequent")[0].isin(ALLOW, BLOCK)).select(
        F.array_sort("antecedent").alias("items"), F.col("consequent")[0].alias("verdict"),
        "confidence", "support"), "url-rules")
    shorter = found.select(F.col("items").alias("part"), "verdict", F.col("confidence").alias("sure"))
    one_less = found.select("*", F.explode(F.transform(
        "items", lambda t: F.array_remove("items", t))).alias("part"))
    spare = one_less.join(shorter, ["verdict", "part"]).where("sure >= confidence").select(
        "items", "verdict").distinct()
    return found.join(spare, ["items", "verdict"], "left_anti")


def mined_verdicts(urls: DataFrame, rules: DataFrame, items: DataFrame) -> DataFrame:
    """``url`` and ``verdict`` of the surest mined rule whose items a URL has, if any.

    A URL has an item if it has any of the item's tokens.
    """
    indexed = rules.select(F.array_join("items", " ").alias("mined"), F.size("items").alias("needed"),
                           "verdict", "confidence", "support", F.explode("items").alias("item"))
    met = with_items(urls, items).select("url", F.explode("items").alias("item")).join(
        broadcast_if_small(saved(indexed, "url-rule-index"), BROADCAST_ROWS), "item")
    whole = met.groupBy("url", "mined", "needed", "verdict", "confidence", "support").count().where(
        "count = needed")
    best = F.max(F.struct("confidence", "support", "mined", "verdict")).alias("best")
    return whole.groupBy("url").agg(best).select("url", F.col("best.verdict").alias("mined_verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    Null URLs and those without ``://`` have an empty host and path.  URLs that neither a
    given nor a mined rule fits are allowed.
    """
    known = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    urls = known.select("url").distinct().select("url", host(F.col("url")).alias("host"),
                                                 path(F.col("url")).alias("path"))
    urls = saved(urls.withColumn("tokens", url_tokens(F.col("host"), F.col("path"))), "urls")
    given = saved(given_verdicts(urls, rules), "given-verdicts")
    labelled = urls.join(given, "url").select("url", "tokens", "verdict")
    items = saved(token_items(labelled), "url-items")
    mined = mined_verdicts(urls.join(given, "url", "left_anti"), mine_rules(labelled, items), items)
    judged = urls.join(given, "url", "left").join(mined, "url", "left").select(
        "url", "host", "path", "rule",
        F.coalesce("verdict", "mined_verdict", F.lit(ALLOW)).alias("verdict"))
    return known.join(judged, "url").select("page_id", "host", "path", "rule", "verdict")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict on the URL of every page."""
    rules = spark.createDataFrame(GIVEN_RULES, "verdict string, rule string")
    return judge_urls(read_corpus(spark, tables_dir, "pages"), rules)
