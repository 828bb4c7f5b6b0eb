"""Rules mined from URLs, against a search of all combinations."""

from itertools import combinations

from pyspark.sql import functions as F

from shopflow.llm import url_rules


def _judged(spark, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.GIVEN_RULES, "verdict string, rule string")
    return {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}


def test_a_long_shared_path_becomes_one_item_and_decides_other_hosts(spark):
    trap = "/".join(f"step{n}" for n in range(40))
    urls = [f"http://shop{n}.com/de/{trap}/{n}" for n in range(100)]
    urls += [f"http://site{n}.org/page/{n}" for n in range(300)]
    urls += [f"http://other.net/{trap}", "http://other.net/step7", "http://other.net/page", "http://else.net/"]
    got = _judged(spark, urls)
    assert [got[n] for n in range(400, 404)] == [(None, "block"), (None, "block"), (None, "allow"), (None, "allow")]


def test_mined_rules_equal_a_search_of_all_combinations(spark):
    rows = [(str(n), [t for t, step in zip("abcdef", (2, 3, 4, 5, 3, 7)) if n % step == 0],
             "block" if n % 6 == 0 or n % 5 == 1 else "allow") for n in range(120)]
    labelled = spark.createDataFrame(rows, "url string, tokens array<string>, verdict string")
    items = url_rules.token_items(labelled, 0.05)
    members = {}
    for token, item in items.collect():
        members.setdefault(item, set()).add(token)
    assert {"b", "e"} in members.values()  # both of every third URL
    found = {(frozenset(r["items"]), r.verdict): round(r.confidence, 9)
             for r in url_rules.mine_rules(labelled, items, 0.05, 0.6).collect()}
    rules = {}
    for size in range(1, 6):
        for some in combinations("abcdf", size):
            with_all = [v for _, tokens, v in rows if set(some) <= set(tokens)]
            for verdict in ("allow", "block"):
                n = with_all.count(verdict)
                if n >= 0.05 * len(rows) and n >= 0.6 * len(with_all):
                    rules[frozenset(some), verdict] = round(n / len(with_all), 9)
    expected = {(some, v): sure for (some, v), sure in rules.items()
                if not any(rules.get((some - {t}, v), 0) >= sure for t in some)}
    assert found == expected and found


def test_no_urls(spark):
    pages = spark.range(0).select(F.col("id").alias("page_id"), F.lit("").alias("url"))
    rules = spark.createDataFrame(url_rules.GIVEN_RULES, "verdict string, rule string")
    assert url_rules.judge_urls(pages, rules).isEmpty()
