"""Allows or blocks URLs by a list of rules kept by hand, and by association rules for those the list leaves open.

The URLs that the list decides serve as labels: frequent combinations of their parts (ending of the host, domain,
first directory and so on) that nearly always go with one verdict become rules of their own.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.text import fence

ALLOW, BLOCK = "allow", "block"
#: A mined rule holds for at least this share of the labelled URLs, and is right for at least this share of those.
SUPPORT = 0.005
CONFIDENCE = 0.9


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest of ``rules`` that fits, as (rule, verdict); null if none does."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fitting = F.when(fits, named).otherwise(fitting)
    return fitting


def url_parts(host: Column, path: Column) -> Column:
    """The parts of a URL that rules combine, each marked by its place.  Every URL has at most six, so that it has
    at most 64 combinations."""
    labels = F.split(host, r"\.")
    directories = F.split(path, "/")
    parts = F.array(
        F.concat(F.lit("*."), F.element_at(labels, -1)),
        F.when(F.size(labels) > 1, F.concat(F.lit("*."), F.array_join(F.slice(labels, -2, 2), "."))),
        F.when(F.size(labels) > 2, F.concat(F.element_at(labels, 1), F.lit(".*"))),
        F.when(F.size(directories) > 2, F.concat(F.lit("/"), F.get(directories, F.lit(1)), F.lit("/"))),
        F.when(F.size(directories) > 3, F.concat(F.lit("/*/"), F.get(directories, F.lit(2)), F.lit("/"))),
        F.nullif(F.regexp_extract(path, r"\.[A-Za-z0-9]+$", 0), F.lit("")),
    )
    return F.when(host != "", F.array_compact(parts)).otherwise(F.array().cast("array<string>"))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> list[dict]:
    """Rules from ``labelled`` URLs (parts, verdict), the surest first: the parts that a URL must have, and the verdict.

    Rules that hold for less than ``support`` of the URLs or are right for less than ``confidence`` are left out,
    so that there are at most 64 / ``support``.
    """
    # The marks of places keep a part from being equal to a verdict.
    items = labelled.select(F.array_append("parts", F.col("verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    found = model.associationRules.select(
        F.array_sort("antecedent").alias("parts"), F.get("consequent", F.lit(0)).alias("verdict"), "confidence", "support"
    )
    found = found.filter(F.col("verdict").isin(ALLOW, BLOCK))
    surest = [F.desc("confidence"), F.desc(F.size("parts")), F.desc("support"), F.asc("parts"), F.asc("verdict")]
    return [{"parts": r.parts, "verdict": r.verdict} for r in found.orderBy(*surest).collect()]


def mined_verdict(rules: Sequence[dict], parts: Column) -> Column:
    """The verdict of the surest of ``rules`` whose parts are all among ``parts``; null if there is none.

    An index lists the rules under one of their parts, so that a URL is compared only with those filed under its own.
    """
    if not rules:
        return F.lit(None).cast("string")
    uses: dict[str, int] = {}
    for rule in rules:
        for part in rule["parts"]:
            uses[part] = uses.get(part, 0) + 1
    index: dict[str, list[dict]] = {}
    for rank, rule in enumerate(rules):
        rarest = min(rule["parts"], key=lambda part: (uses[part], part))
        index.setdefault(rarest, []).append({"rank": rank, **rule})
    kind = "map<string,array<struct<rank:int,parts:array<string>,verdict:string>>>"
    listed = F.from_json(F.lit(json.dumps(index)), kind)
    filed = F.flatten(F.array_compact(F.transform(parts, lambda part: F.try_element_at(listed, part))))
    fitting = F.filter(filed, lambda rule: F.size(F.array_except(rule["parts"], parts)) == 0)
    return F.array_min(F.transform(fitting, lambda rule: F.struct(rule["rank"], rule["verdict"].alias("verdict"))))[
        "verdict"
    ]


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], url: str = "url", support: float = SUPPORT, confidence: float = CONFIDENCE
) -> DataFrame:
    """``pages`` with host, path, rule and verdict of each URL.

    The longest fitting rule of the list decides and is named in ``rule``.  Where none fits, ``rule`` is null and
    the surest mined rule decides; a URL that no mined rule fits either, or that is null or has no ``://``, is
    allowed.  Existing columns of these names are replaced.
    """
    split = fence(pages.withColumns({"host": url_host(url), "path": url_path(url)}), ["host", "path"])
    host, path = F.col("host"), F.col("path")
    listed = fence(split.withColumn("rule", listed_rule(rules, host, path)), ["rule"])
    parts = url_parts(host, path)
    labelled = listed.filter("rule is not null").select(parts.alias("parts"), F.col("rule.verdict").alias("verdict"))
    mined = mined_verdict(mine_rules(labelled, support, confidence), parts)
    verdict = F.coalesce(F.col("rule.verdict"), mined, F.lit(ALLOW))
    return listed.withColumns({"rule": F.col("rule.rule"), "verdict": verdict})
