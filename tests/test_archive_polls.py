"""Merged post archives, poll settings and the whole chain, against plain-Python versions, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from pitchside.operators.archive import merge_copies, post_copies
from pitchside.operators.polls import poll_outcomes
from pitchside.plans.common import table
from pitchside.plans.ingest_jobs import merge_archives, poll_settings
from pitchside.plans.whole_chain import collect_to_dashboard
from pitchside.session import new_run_dir
from tests import brute
from tests.compare import norm

START = dt.datetime(2026, 4, 1)


def test_the_latest_copy_wins(spark):
    rng = random.Random(9)
    times = [START + dt.timedelta(seconds=k) for k in range(3)]
    texts = [None, "", "a", "Z", "é", "\U0001f600", "￿"]
    rows = [
        (rng.choice([None, *range(12)]), rng.choice([None, *times]), rng.choice(texts), rng.choice(times))
        for _ in range(400)
    ]
    rows += [(99, None, None, times[2]), (99, times[0], "old", times[1])]
    df = spark.createDataFrame(rows, "id long, created_at timestamp, text string, seen timestamp")
    got = merge_copies(post_copies(df, "seen", "made up")).collect()

    def order(row):
        _, created, text, seen = row
        return seen, created is not None, created or START, text is not None, (text or "").encode()

    groups = defaultdict(list)
    for row in rows:
        if row[0] is not None:
            groups[row[0]].append(row)
    want = {}
    for i, copies in groups.items():
        _, created, text, last = max(copies, key=order)
        want[i] = (created, text, min(c[3] for c in copies), last, len(copies))
    assert {int(r.id): tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert merge_copies(post_copies(df.limit(0), "seen", "made up")).count() == 0


def test_all_copies_of_the_three_sources_are_kept_or_set_aside(spark, odd):
    path = new_run_dir(spark, "no-id")
    merged = merge_archives(spark, odd, no_id_path=path)
    raw, pages = table(spark, odd, "raw_messages"), table(spark, odd, "search_pages")
    answers = [json.loads(r.body) for r in pages.where("status = 200 and body is not null").collect()]
    n = table(spark, odd, "posts").count() + raw.count() + sum(len(a.get("data", [])) for a in answers)
    no_id = spark.read.parquet(path)
    assert merged.agg(F.sum("copies")).first()[0] + no_id.count() == n
    assert merged.where("id is null").count() == 0 and no_id.where("id is not null or source is null").count() == 0


def polled(times, sleep, most):
    """Polls one by one, each with the posts since the one before."""
    collected = lost = 0
    for poll in {int(t.timestamp()) // sleep + 1 for t in times}:
        seen = sum((poll - 1) * sleep <= t.timestamp() < poll * sleep for t in times)
        collected += min(seen, most)
        lost += max(seen - most, 0)
    return collected, lost


def test_poll_outcomes_equal_a_replay_of_the_polls(spark):
    rng = random.Random(10)
    utc = START.replace(tzinfo=dt.timezone.utc)
    times = [utc + dt.timedelta(milliseconds=rng.choice([0, 1, 15_000, rng.randrange(200_000)])) for _ in range(300)]
    times.append(dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc))
    df = spark.createDataFrame([(t,) for t in times] + [(None,)], "created_at timestamp")
    got = poll_outcomes(df, [6, 15, 60], [1, 20]).collect()
    want = {(s, m): polled(times, s, m) for s in (6, 15, 60) for m in (1, 20)}
    assert {(r.sleep_seconds, r.max_results): (r.collected, r.lost) for r in got} == want and len(got) == 6
    none = poll_outcomes(df.limit(0), [6, 15], [1]).collect()
    assert sorted(tuple(r) for r in none) == [(6, 1, 0, 0), (15, 1, 0, 0)]


def test_every_post_is_collected_or_lost(spark, odd):
    rows = poll_settings(spark, odd).collect()
    assert len(rows) == 15 and len({r.collected + r.lost for r in rows}) == 1 and rows[0].collected > 0


def test_the_whole_chain_reports_what_the_pages_hold(spark, tiny):
    pages = table(spark, tiny, "search_pages").where("status = 200 and body is not null").collect()
    posts = [p for r in pages for p in json.loads(r.body).get("data", [])]
    teams = [tuple(r) for r in table(spark, tiny, "teams").select("ord", "name", "tag", "synonyms").collect()]
    terms = [tuple(r) for r in table(spark, tiny, "context_terms").select("ord", "term").collect()]
    # A time of another form than 'YYYY-MM-DDTHH:MM:SS.mmmZ' is null, and so in no range.
    dated = [p for p in posts if (p.get("created_at") or "").endswith("Z") and "," not in p["created_at"]]
    rows = brute.mentions([(i, p.get("text")) for i, p in enumerate(dated)], teams, terms)
    want = {"count": {None: len(rows)}, "contexts": Counter(), "teams": Counter(), "words": Counter()}
    for _, tag, contexts, words in rows:
        want["teams"][tag] += 1
        want["contexts"].update(contexts)
        want["words"].update(dict(words))
    got = defaultdict(dict)
    for r in collect_to_dashboard(spark, tiny).collect():
        got[r.section][r.rank] = (r.label, r.n)
    assert len(rows) > 20 and got.keys() == {"recent", *want}
    for section, counts in want.items():
        ranked = sorted(counts.items(), key=lambda e: (-e[1], (e[0] or "").encode()))
        assert [got[section][k] for k in sorted(got[section])] == ranked[: 50 if section == "words" else None]
    latest = sorted(((dated[i]["created_at"], int(dated[i]["id"])) for i, *_ in rows), reverse=True)[:5]
    assert [norm(got["recent"][k]) for k in range(1, 6)] == [(str(i), None) for _, i in latest]
