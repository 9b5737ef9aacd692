"""Dashboard jobs against their reference SQL on the small and odd-rows tables."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from pitchside.plans import reference_sql as S
from pitchside.plans import reports as P
from tests.compare import diff, duckdb_rows, spark_rows

JOBS = [
    (P.filter_mentions, S.FILTER_MENTIONS),
    (P.mention_count, S.MENTION_COUNT),
    (P.word_totals, S.WORD_TOTALS),
    (P.top_words, S.TOP_WORDS),
    (P.top_contexts, S.TOP_CONTEXTS),
    (P.top_teams, S.TOP_TEAMS),
    (P.recent_mentions, S.RECENT_MENTIONS),
    (P.contexts_per_team, S.CONTEXTS_PER_TEAM),
    (P.context_trend, S.CONTEXT_TREND),
    (P.team_cooccurrence, S.TEAM_COOCCURRENCE),
    (P.top_words_per_team, S.TOP_WORDS_PER_TEAM),
    (P.recent_per_team, S.RECENT_PER_TEAM),
    (P.daily_mentions, S.DAILY_MENTIONS),
    (P.daily_team_mentions, S.DAILY_TEAM_MENTIONS),
    (P.hourly_team_mentions, S.HOURLY_TEAM_MENTIONS),
    (P.permalinks, S.PERMALINKS),
    (P.mentions_of_posts, S.MENTION_ROWS),
]


ODD_JOBS = [
    j
    for j in JOBS
    if j[0] in (P.mentions_of_posts, P.top_words, P.top_teams, P.recent_mentions, P.team_cooccurrence)
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_equals_reference_sql(spark, tiny, job, sql):
    got = spark_rows(job(spark, tiny))
    want = duckdb_rows(sql, tiny)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("job, sql", ODD_JOBS, ids=[j.__name__ for j, _ in ODD_JOBS])
def test_job_equals_reference_sql_on_odd_rows(spark, odd, job, sql):
    path = odd
    got = spark_rows(job(spark, path))
    want = duckdb_rows(sql, path)
    assert got == want, diff(got, want)


def test_team_counts_add_up(spark, small):
    everything = P.mention_count(spark, small).collect()[0][0]
    teams = P.top_teams(spark, small).collect()
    assert sum(r.n for r in teams) == everything
    top = teams[0]
    assert P.mention_count(spark, small, team=top.name).collect()[0][0] == top.n


def test_distinctive_words(spark, tiny):
    used = Counter()
    for r in P.mentions_of_posts(spark, tiny).select("team", "words_count").collect():
        for w in r.words_count:
            used[r.team, w["word"]] += w["count"]
    by_team, by_word, total = Counter(), Counter(), sum(used.values())
    for (team, word), n in used.items():
        by_team[team] += n
        by_word[word] += n
    want = {}
    for (team, word), a in used.items():
        b, own = by_word[word] - a, by_team[team]
        if a * (total - own) > b * own:
            score = a * math.log(a * total / (own * (a + b)))
            score += b * math.log(b * total / ((total - own) * (a + b))) if b else 0
            want.setdefault(team, {})[word] = (a, 2 * score)
    got = {}
    for r in P.distinctive_words(spark, tiny).orderBy("team", "rank").collect():
        assert (r.n, pytest.approx(r.score)) == want[r.team][r.word]
        got.setdefault(r.team, []).append(r.score)
    best = {t: sorted((s for _, s in words.values()), reverse=True)[:20] for t, words in want.items()}
    assert got.keys() == best.keys()
    assert all(got[t] == pytest.approx(best[t]) for t in best)
