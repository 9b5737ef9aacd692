"""A log of dashboard requests against pages worked out one by one, on made-up mentions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

from pitchside.operators.requests import answer_requests
from pitchside.sources.serving import MENTION_SCHEMA
from tests.compare import diff

TEAMS = [(0, "Azul", "azul", ["azul"]), (1, "São Verde", "verde", ["verde"]), (2, "Nobody", "none", ["x"])]
DAY = dt.date(2026, 3, 1)


def page(mentions, request, k):
    """The rows of one request, in plain Python."""
    i, start, end, name, limit = request
    tags = {n: t for _, n, t, _ in TEAMS}
    if name not in (None, "All", *tags):
        return [(i, "error", None, name, None)]
    if end <= start:
        return [(i, "count", None, None, 0)]
    every = name in (None, "All")
    rows = [m for m in mentions if m[5] and start <= m[5] < end and (every or m[4] == tags[name])]
    words, contexts = Counter(), Counter(c for m in rows for c in m[3])
    for m in rows:
        for word, n in m[2]:
            words[word] += n or 0
    out = [(i, "count", None, None, len(rows))]
    sections = {"words": (words, k), "contexts": (contexts, None)}
    if every:
        sections["teams"] = (Counter(m[4] for m in rows), None)
    for section, (counts, most) in sections.items():
        ranked = sorted(counts.items(), key=lambda e: (-e[1], e[0]))[:most]
        out += [(i, section, r, label, n) for r, (label, n) in enumerate(ranked, 1)]
    latest = sorted(rows, key=lambda m: m[4])
    latest.sort(key=lambda m: (m[0], m[1]), reverse=True)
    return out + [(i, "recent", r, str(m[1]), None) for r, m in enumerate(latest[:limit], 1)]


def test_every_request_gets_its_page(spark):
    rng = random.Random(11)
    mentions = []
    for _ in range(400):
        time = dt.datetime(2026, 3, 1) + dt.timedelta(days=rng.choice([0, 5, rng.randrange(80)]), seconds=rng.randrange(3))
        words = [(w, rng.choice([None, 1, 2])) for w in rng.sample("abcdefgh", rng.randrange(4))]
        row = (time, rng.randrange(50), words, rng.sample(["gol", "var"], rng.randrange(3)), rng.choice(["azul", "verde", "gone"]))
        mentions += [(*row, time.date())] * rng.choice([1, 2])
    mentions.append((None, 7, [("a", 1)], ["gol"], "azul", None))
    names = [None, "All", "Azul", "São Verde", "Nobody", "azul", "Azul "]
    requests = []
    for i in range(150):
        start = DAY + dt.timedelta(days=rng.randrange(-40, 90))
        span = rng.choice([-3, 0, 1, 2, 7, 30, 64, 500])
        requests.append((i, start, start + dt.timedelta(days=span), rng.choice(names), rng.choice([0, 1, 5, 20, None])))
    requests += [(1000 + r[0], *r[1:]) for r in requests[:20]] + [(2000, DAY, DAY + dt.timedelta(days=9999), None, None)]

    typed = [(t, Decimal(i), *rest) for t, i, *rest in mentions]
    m = spark.createDataFrame(typed, MENTION_SCHEMA)
    req = spark.createDataFrame(
        requests, "request_id long, start_date date, end_date date, team string, tweets_limit int"
    )
    teams = spark.createDataFrame(TEAMS, "ord int, name string, tag string, synonyms array<string>")
    got = Counter(tuple(r) for r in answer_requests(m, req, teams, k=5).collect())
    want = Counter(row for request in requests for row in page(mentions, request, 5))
    assert got == want, diff(got, want)

    nothing = answer_requests(m.limit(0), req.where("request_id < 5"), teams).collect()
    assert {r.n for r in nothing if r.section == "count"} <= {0}


def test_working_files_do_not_grow_with_the_answers(spark):
    """Many long pages over many mentions with a rare word each: what is written on the way are mentions, not answers."""
    times = [dt.datetime(2026, 3, 1 + i % 20) for i in range(2000)]
    mentions = [(t, Decimal(i), [(f"w{i}", 1), ("gol", 2)], ["gol"], "azul", t.date()) for i, t in enumerate(times)]
    m = spark.createDataFrame(mentions, MENTION_SCHEMA)
    teams = spark.createDataFrame(TEAMS, "ord int, name string, tag string, synonyms array<string>")

    def written(pages):
        ranges = [(DAY + dt.timedelta(days=a), DAY + dt.timedelta(days=b)) for a in range(6) for b in range(17, 21)]
        spans = [(*days, team, None) for team in (None, "Azul") for days in ranges]
        asked = [(i, *span) for i, span in enumerate(spans[:pages])]
        req = spark.createDataFrame(asked, "request_id long, start_date date, end_date date, team string, tweets_limit int")
        before = files()
        answers = answer_requests(m, req, teams)
        found = Counter(r.section for r in answers.select("section").collect())
        assert found["count"] == pages and found["words"] == 50 * pages and found["recent"] > 1000 * pages
        return files() - before

    def files():
        folder = spark.sparkContext.getCheckpointDir()
        return sum(f.stat().st_size for f in Path(urlparse(folder).path).rglob("*") if f.is_file()) if folder else 0

    few, many = written(2), written(48)
    assert many < 2 * few
