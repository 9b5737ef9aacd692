"""Dashboard jobs over the mentions of the post archive.

Each job takes ``(spark, folder)`` plus keyword parameters and returns a lazy
DataFrame.  The date filter is applied to the mentions and reaches the posts
scan, so only the posts of the range are cleaned and tagged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators import reports as R
from pitchside.operators import talk
from pitchside.operators.rollups import approx_distinct_posts, approx_top_words as approx_top
from pitchside.session import snapshot
from pitchside.operators.enrich import mentions, post_teams
from pitchside.plans.common import DEFAULT_END, DEFAULT_START, lexicon, names, post_mentions, posts

Day = dt.date | str


def _filtered(spark, folder, start, end, team):
    lex = lexicon(spark, folder)
    tag = lex.tag_for_name(team)
    return R.filter_mentions(post_mentions(spark, folder, lex), start, end, tag), tag


def filter_mentions(
    spark: SparkSession, folder: str, start: Day = DEFAULT_START, end: Day = DEFAULT_END, team: str | None = None
) -> DataFrame:
    m, _ = _filtered(spark, folder, start, end, team)
    return m.select("tweet_id", "created_at", "team")


def mention_count(spark, folder, start: Day = DEFAULT_START, end: Day = DEFAULT_END, team: str | None = None):
    m, _ = _filtered(spark, folder, start, end, team)
    return R.mention_count(m)


def word_totals(spark, folder, start: Day = DEFAULT_START, end: Day = DEFAULT_END, team: str | None = None):
    m, _ = _filtered(spark, folder, start, end, team)
    return R.word_totals(m)


def top_words(spark, folder, start: Day = DEFAULT_START, end: Day = DEFAULT_END, team: str | None = None, k: int = 50):
    m, _ = _filtered(spark, folder, start, end, team)
    return R.top_words(m, k)


def top_contexts(spark, folder, start: Day = DEFAULT_START, end: Day = DEFAULT_END, team: str | None = None):
    m, _ = _filtered(spark, folder, start, end, team)
    return R.top_contexts(m)


def top_teams(spark, folder, start: Day = DEFAULT_START, end: Day = DEFAULT_END):
    m, _ = _filtered(spark, folder, start, end, None)
    return R.top_teams(m, names(spark, folder))


def recent_mentions(
    spark, folder, start: Day = DEFAULT_START, end: Day = DEFAULT_END, team: str | None = None,
    n: int | None = 5, template: str = R.DEFAULT_URL,
):
    m, _ = _filtered(spark, folder, start, end, team)
    return R.recent_mentions(m, n, template)


def team_report(spark, folder, start: Day = DEFAULT_START, end: Day = DEFAULT_END, team: str = "Real Aurora", k: int = 50):
    if team is None or team == "All":
        raise ValueError("team_report needs one team")
    m, _ = _filtered(spark, folder, start, end, team)
    return R.team_report(snapshot(m), k)


def report_set(
    spark, folder, start: Day = DEFAULT_START, end: Day = DEFAULT_END, team: str | None = None,
    limit: int | None = 5, k: int = 50,
):
    m, tag = _filtered(spark, folder, start, end, team)
    # One snapshot of the range, written to the reliable checkpoint folder, feeds
    # every section: the posts are tagged once, not once per section.
    snap = snapshot(m)
    return R.report_set(snap, names(spark, folder), tag is not None, limit, k)


def contexts_per_team(spark, folder, start: Day = DEFAULT_START, end: Day = DEFAULT_END):
    m, _ = _filtered(spark, folder, start, end, None)
    return R.contexts_per_team(m)


def top_words_per_team(spark, folder, start: Day = DEFAULT_START, end: Day = DEFAULT_END, k: int = 50):
    m, _ = _filtered(spark, folder, start, end, None)
    return R.top_words_per_team(m, k)


def distinctive_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The words that set each team's mentions apart, over the whole archive."""
    return R.distinctive_words(post_mentions(spark, folder), k)


def recent_per_team(spark, folder, start: Day = DEFAULT_START, end: Day = DEFAULT_END, n: int = 5):
    m, _ = _filtered(spark, folder, start, end, None)
    return R.recent_per_team(m, n)


def daily_mentions(spark, folder):
    return R.daily_mentions(post_mentions(spark, folder))


def daily_team_mentions(spark, folder):
    return R.daily_team_mentions(post_mentions(spark, folder))


def context_trend(spark, folder, start: Day = DEFAULT_START, end: Day = DEFAULT_END, team: str | None = None):
    m, _ = _filtered(spark, folder, start, end, team)
    return R.daily_context_mentions(m)


def team_cooccurrence(spark, folder, start: Day = DEFAULT_START, end: Day = DEFAULT_END):
    p = post_teams(posts(spark, folder), lexicon(spark, folder))
    return R.team_cooccurrence(p.where(R.range_condition(p, start, end)))


def hourly_team_mentions(spark, folder):
    return R.hourly_team_mentions(post_mentions(spark, folder))


def permalinks(spark, folder, template: str = R.DEFAULT_URL):
    return R.permalinks(post_mentions(spark, folder), template)


def approx_posts_per_team(spark, folder):
    return approx_distinct_posts(post_mentions(spark, folder))


def approx_top_words(spark, folder, start: Day = DEFAULT_START, end: Day = DEFAULT_END, team: str | None = None, k: int = 50):
    m, _ = _filtered(spark, folder, start, end, team)
    return approx_top(snapshot(m), k)


def report_all_teams(spark, folder, start: Day = DEFAULT_START, end: Day = DEFAULT_END, k: int = 50):
    from pitchside.operators.rollups import all_team_reports
    from pitchside.plans.common import table

    m, _ = _filtered(spark, folder, start, end, None)
    return all_team_reports(snapshot(m), table(spark, folder, "teams"), k)


def mentions_of_posts(spark, folder):
    """Mention rows of the whole archive; the flagship enrichment."""
    return post_mentions(spark, folder)


def talk_bursts(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """When talk about each team surged over the whole archive, with the words that set the surge apart."""
    return talk.talk_bursts(post_mentions(spark, folder), k)


def rival_talk(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """How the supporters of each team talk about every other team, with the words in which they differ."""
    return talk.rival_talk(mentions(posts(spark, folder), lexicon(spark, folder), ["author_id"]), k)
