"""Bursts of talk and talk about rivals, against plain-Python versions, on made-up mentions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from pitchside.operators.talk import account_words, rival_talk, talk_bursts
from pitchside.plans import reports

START = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)
MENTIONS = "created_at timestamp, author_id long, team string, words_count array<struct<word: string, count: int>>"


def counted(rng, words):
    return sorted(Counter(rng.choices(words, k=rng.randint(0, 6))).items())


def used(rows):
    total = Counter()
    for row in rows:
        for word, n in row[3]:
            total[word] += n
    return total


def apart(rows, rest, k):
    here, there = used(rows), used(rest)
    own, others = sum(here.values()), sum(there.values())
    scores = []
    for word, a in here.items():
        b = there[word]
        if a * others > b * own:
            share = (a + b) / (own + others)
            score = 2 * (a * math.log(a / (own * share)) + (b * math.log(b / (others * share)) if b else 0))
            scores.append((-round(score, 9), word.encode()))
    return [word.decode() for _, word in sorted(scores)[:k]]


def test_bursts_are_found_with_their_words(spark):
    rng = random.Random(4)
    rows = []
    for team, first in (("a", 0), ("b", 30)):
        for hour in range(first, 500):
            goal = hour % 97 in (5, 6, 8)
            words = ["goal", "var", "é"] if goal else ["the", "match", "goal", "Z"]
            for _ in range(rng.randint(4, 9) if goal else rng.choice([0, 0, 1, 2])):
                at = START + hour * HOUR + dt.timedelta(seconds=rng.randrange(3600))
                rows.append((at, None, team, counted(rng, words)))
    rows += [rows[-1], (None, None, "a", [("var", 3)]), (START, None, "c", [])]
    want = {}
    for team in "abc":
        mine = [r for r in rows if r[2] == team]
        by_hour = defaultdict(list)
        for r in mine:
            if r[0]:
                by_hour[(r[0] - START) // HOUR].append(r)
        since = min(by_hour)
        busy = [
            h for h in sorted(by_hour)
            if h >= since + 168 and len(by_hour[h]) >= 5
            and len(by_hour[h]) > 3 * sum(len(by_hour[x]) for x in range(h - 168, h) if x in by_hour) / 168
        ]
        for h in busy:
            if h - 1 not in busy:
                last = h
                while last + 1 in busy:
                    last += 1
                inside = [r for x in range(h, last + 1) for r in by_hour[x]]
                ids = set(map(id, inside))
                words = apart(inside, [r for r in mine if id(r) not in ids], 5)
                want[team, int((START + h * HOUR).timestamp()), int((START + (last + 1) * HOUR).timestamp())] = (len(inside), words)
    found = talk_bursts(spark.createDataFrame(rows, MENTIONS))
    columns = ["team", "cast(start_at as long) s", "cast(end_at as long) e", "n", "words"]
    got = {(r.team, r.s, r.e): (r.n, r.words) for r in found.selectExpr(*columns).collect()}
    assert got == want and len(want) > 4
    assert talk_bursts(spark.createDataFrame([], MENTIONS)).count() == 0


def test_supporters_differ_in_their_words(spark):
    rng = random.Random(5)
    rows = []
    for author in [None, *range(40)]:
        for _ in range(rng.randint(1, 8)):
            words = ["win", "the", "great"] if author and author % 2 else ["lose", "the", "bad"]
            rows.append((None, author, rng.choice("aabc"), counted(rng, words)))
    per_account = defaultdict(Counter)
    for _, author, team, _ in rows:
        if author is not None:
            per_account[author][team] += 1
    fans = {}
    for author, teams in per_account.items():
        best = [t for t in teams if teams[t] == max(teams.values())]
        if len(best) == 1:
            fans[author] = best[0]
    want = {}
    for mine in set(fans.values()):
        for team in "abc":
            part = [r for r in rows if r[2] == team and fans.get(r[1]) == mine]
            if part:
                rest = [r for r in rows if r[2] == team and fans.get(r[1]) != mine]
                want[mine, team] = (len({r[1] for r in part}), len(part), apart(part, rest, 10))
    got = rival_talk(spark.createDataFrame(rows, MENTIONS)).collect()
    assert {(r.supporters_of, r.team): (r.accounts, r.n, r.words) for r in got} == want and len(got) == len(want)
    assert rival_talk(spark.createDataFrame([], MENTIONS)).count() == 0


def test_a_busy_account_has_a_row_per_word(spark):
    rows = [(START, 1, "a", [("gol", 2), ("var", 1)])] * 50 + [(START, None, "a", None), (START, 1, "b", [])]
    got = account_words(spark.createDataFrame(rows, MENTIONS)).collect()
    counts = {(r.author_id, r.team, r.word): r.n for r in got}
    assert counts == {(1, "a", None): 50, (1, "a", "gol"): 100, (1, "a", "var"): 50, (None, "a", None): 1, (1, "b", None): 1}
    assert len(got) == len(counts)


def test_every_mention_of_a_supporter_is_in_one_pair(spark, odd):
    pairs = reports.rival_talk(spark, odd).collect()
    assert pairs and sum(r.n for r in pairs) <= reports.mentions_of_posts(spark, odd).count()
    assert all(b.n >= 5 for b in reports.talk_bursts(spark, odd).collect())
