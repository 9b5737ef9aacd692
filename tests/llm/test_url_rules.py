"""URL verdicts on made-up addresses, against plain-Python versions of the list and of the mined rules."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from pitchside.llm.queries import SITE_RULES
from pitchside.llm.url_rules import judge_urls, mine_rules, mined_verdict, url_host, url_parts, url_path


def split(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    if not found:
        return "", ""
    return re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]


def listed(host, path):
    fitting = [
        r for r in SITE_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)
    ]
    return max(fitting, key=lambda r: len(r.name), default=None)


def made_up_urls():
    rng = random.Random(6)
    pick = rng.choice
    urls = [
        f"http{pick(['', 's'])}://{pick(['www.', 'blog.', '', 'm.'])}{pick(['example', 'pills', 'Site'])}"
        f".{pick(['com', 'net', 'org'])}/{pick(['en', 'fr', 'es', 'de'])}/{rng.randrange(99)}{pick(['', '.html', '/', '?a=/b'])}"
        for _ in range(600)
    ]
    odd = [None, "", "no scheme/en/", "://", "http://", "http://COM", "http://com/", "x://É.com/ü#/", "a://b://c.net/es/"]
    return urls + odd + ["http://notexample.com/en/", "http://net/es/\n/x", "http://..net/fr/", "http://com?x/"]


def test_the_longest_listed_rule_decides(spark):
    urls = made_up_urls()
    pages = spark.createDataFrame([(i, u, "old", 1) for i, u in enumerate(urls)], "page_id int, url string, rule string, parts int")
    rows = judge_urls(pages, SITE_RULES).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path = split(urls[r.page_id])
        rule = listed(host, path)
        assert (r.host, r.path, r.parts) == (host, path, 1)
        assert r.rule == (rule.name if rule else None)
        assert r.verdict == rule.verdict if rule else r.verdict in ("allow", "block")
        if host == "":
            assert r.verdict == "allow"
    assert judge_urls(pages.limit(0), SITE_RULES).collect() == []


def test_mined_rules_equal_a_count_of_all_combinations(spark):
    urls = made_up_urls()
    split_urls = spark.createDataFrame([(u,) for u in urls], "url string").select(
        url_parts(url_host("url"), url_path("url")).alias("parts"), url_path("url").alias("path")
    )
    labelled = split_urls.withColumn("verdict", F.when(F.col("path").startswith("/en/"), "block").otherwise("allow"))
    rows = labelled.collect()
    assert max(len(r.parts) for r in rows) <= 6
    found = mine_rules(labelled, support=0.02, confidence=0.8)

    sets, hits = Counter(), Counter()
    for r in rows:
        for k in range(1, len(r.parts) + 1):
            for c in combinations(sorted(r.parts), k):
                sets[c] += 1
                hits[c, r.verdict] += 1
    want = {(c, v) for (c, v), n in hits.items() if n >= 0.02 * len(rows) and n >= 0.8 * sets[c]}
    assert {(tuple(r["parts"]), r["verdict"]) for r in found} == want

    def surest(parts):
        return next((r["verdict"] for r in found if set(r["parts"]) <= set(parts)), None)

    got = split_urls.select("parts", mined_verdict(found, F.col("parts")).alias("verdict")).collect()
    assert all(r.verdict == surest(r.parts) for r in got)
    assert {r.verdict for r in got} == {"allow", "block", None}
