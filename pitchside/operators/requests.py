"""Answer a whole log of dashboard requests in one job.

Each request asks for the dashboard page over its own dates and team.  Many ask for the same page, so each page is
made once and then joined to its requests.  Mentions are reduced to daily summaries once, and these to blocks of
1, 4, 16 ... days; any range of dates is a few such blocks, however long it is.  Words are too many for that: each part
of them names its most used ones for every page.  Only requests for all mentions of a range read rows by day, and
those are split over many keys.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators.ranking import number_rows, top_k_per_group
from pitchside.operators.reports import recent_order
from pitchside.operators.rollups import daily_summary
from pitchside.session import snapshot
from pitchside.sources.lexicon import resolve_team_names

OUT_COLUMNS = ["request_id", "section", "rank", "label", "n"]
# The view over all teams; a team's view is its tag behind a colon.
ALL = ""
# Each level of blocks has blocks of this many times as many days, a power of two.
WIDER = 4
_BITS = WIDER.bit_length() - 1
# Over how many keys the mentions of one day and view are spread when whole rows are joined.
SPREAD = 32
# Daily word counts for each part into which the words of the views are dealt; a task holds those of one view and part.
WORDS_PER_PART = 500_000


def _team_view(tag: Column) -> Column:
    return F.concat(F.lit(":"), tag)


def _blocks(first: Column, end: Column, levels: int) -> Column:
    """The days from ``first`` to before ``end`` as few blocks (level, block): at every level those at either side
    that do not fill a block of the next level."""
    found = []
    for level in range(levels):
        low = F.shiftright(first + (1 << _BITS * level) - 1, _BITS * level)
        high = F.shiftright(end, _BITS * level)
        if level + 1 == levels:
            sides = [(low, high)]
        else:
            left = F.least(F.shiftright(low + WIDER - 1, _BITS) * WIDER, high)
            sides = [(low, left), (F.greatest(F.shiftright(high, _BITS) * WIDER, left), high)]
        for a, b in sides:
            blocks = F.when((low < high) & (a < b), F.sequence(a, b - 1))
            found.append(F.struct(F.lit(level).alias("level"), blocks.alias("blocks")))
    taken = F.filter(F.array(*found), lambda side: side["blocks"].isNotNull())
    each = F.transform(
        taken, lambda side: F.transform(side["blocks"], lambda x: F.struct(side["level"].alias("level"), x.alias("block")))
    )
    return F.flatten(each)


def _in_blocks(days: DataFrame, levels: int) -> DataFrame:
    """Rows with a ``created_date`` once for every level of blocks."""
    day = F.unix_date("created_date")
    each = F.array(
        *[F.struct(F.lit(k).alias("level"), F.shiftright(day, _BITS * k).alias("block")) for k in range(levels)]
    )
    return days.select("*", F.inline(each)).drop("created_date")


def _views(m: DataFrame) -> DataFrame:
    """Each row under the view of all teams and, if it has a team, under its team's."""
    return m.select("*", F.explode(F.array_compact(F.array(F.lit(ALL), _team_view(F.col("team"))))).alias("view"))


def _digits(post_id: str) -> Column:
    return F.col(post_id).cast("decimal(38,0)").cast("string")


def _by_day(daily: DataFrame) -> DataFrame:
    """(created_date, view, section, label, n): daily summaries added up for each view."""
    return _views(daily).groupBy("created_date", "view", "section", "label").agg(F.sum("n").alias("n"))


def _page_totals(parts: DataFrame, daily: DataFrame, levels: int) -> DataFrame:
    """(page, section, label, n): the sums of all sections but the words over the blocks of each page."""
    daily = daily.where("section != 'words'")
    # The view over all teams also ranks them by their counts.
    teams = _by_day(daily.where("section = 'count'").withColumns({"section": F.lit("teams"), "label": F.col("team")}))
    by_day = _by_day(daily).unionByName(teams.where(F.col("view") == ALL))
    block = ["level", "block", "view"]
    blocks = _in_blocks(by_day, levels).groupBy(*block, "section", "label").agg(F.sum("n").alias("n"))
    return parts.join(blocks, block).groupBy("page", "section", "label").agg(F.sum("n").alias("n"))


def _most_used(pages: pd.DataFrame, used: pd.DataFrame, k: int) -> pd.DataFrame:
    """(page, label, n): the k most used words of each page, ties by word, from daily counts (day, label, n)."""
    used = used.sort_values("day")
    names, word = np.unique(used["label"].to_numpy(dtype=object), return_inverse=True)
    days, n = used["day"].to_numpy(), used["n"].to_numpy()
    found = [(np.empty(0, object), np.empty(0, object), np.empty(0, "int64"))]
    for page, first, end in zip(pages["page"], pages["first"], pages["end"], strict=True):
        low, high = np.searchsorted(days, [first, end])
        here = np.flatnonzero(np.bincount(word[low:high]))
        total = np.bincount(word[low:high], n[low:high])[here]
        if len(here) > k:
            enough = total >= np.partition(total, -k)[-k]
            here, total = here[enough], total[enough]
        best = np.argsort(-total, kind="stable")[:k]
        found.append((np.full(len(best), page, object), names[here[best]], total[best].astype("int64")))
    columns = dict(zip(["page", "label", "n"], map(np.concatenate, zip(*found, strict=True)), strict=True))
    return pd.DataFrame(columns).astype({"page": object, "label": object})


def _page_words(pages: DataFrame, daily: DataFrame, k: int) -> DataFrame:
    """(page, section, rank, label, n): the k most used words of each page.

    The words of a view are dealt into parts, and each part names its k best for every page.  So what moves is the daily
    counts once and k words per page and part, not all words of every page: most words are rare, and new
    ones keep coming with new posts.
    """
    words = snapshot(_by_day(daily.where("section = 'words'")).where("label is not null"))
    dealt = words.count() // WORDS_PER_PART + 1
    part = F.pmod(F.xxhash64("label"), F.lit(dealt)).cast("int").alias("part")
    used = words.select("view", part, F.unix_date("created_date").alias("day"), "label", "n")
    asked = pages.select("page", "view", "first", "end", F.explode(F.sequence(F.lit(0), F.lit(dealt - 1))).alias("part"))
    best = asked.groupBy("view", "part").cogroup(used.groupBy("view", "part")).applyInPandas(
        lambda pages, used: _most_used(pages, used, k), "page string, label string, n long"
    )
    ranked = top_k_per_group(best, ["page"], [F.col("n").desc(), F.col("label").asc()], k)
    return ranked.select("page", F.lit("words").alias("section"), "rank", "label", "n")


def _latest(pages: DataFrame, parts: DataFrame, rows: DataFrame, levels: int) -> DataFrame:
    """(page, rank, label): the latest mentions of each page, as many as any of its requests wants."""
    most = pages.agg(F.max("most")).first()[0] or 0
    # Each day keeps what any page can use, then each block does.
    newest = top_k_per_group(rows, ["created_date", "view"], recent_order(), most).drop("rank")
    block = ["level", "block", "view"]
    newest = top_k_per_group(_in_blocks(newest, levels), block, recent_order(), most).drop("rank")
    some = parts.where("most > 0").join(newest, block)
    return top_k_per_group(some, ["page"], recent_order(), most).select("page", "rank", _digits("tweet_id").alias("label"))


def _every(asked: DataFrame, pages: DataFrame, rows: DataFrame) -> DataFrame:
    """(request_id, rank, label): all mentions of the page that each request asks for.

    The mentions of a view are numbered once, newest first.  A page is a stretch of them, so a rank is the distance from
    the stretch's start, and the answers, which are many times the mentions, are neither sorted nor moved.
    """
    day = F.unix_date("created_date")
    order = [F.col("view").asc(), F.col("day").desc(), *recent_order()]
    numbered = number_rows(rows.select("view", day.alias("day"), "created_at", "tweet_id", "team"), order, "at")
    days = pages.where("unlimited").select("page", "view", F.explode(F.sequence("first", F.col("end") - 1)).alias("day"))
    starts = days.join(numbered.groupBy("view", "day").agg(F.min("at").alias("at")), ["view", "day"])
    starts = starts.select("page", "view", "day", F.min("at").over(Window.partitionBy("page")).alias("start"))
    wanted = asked.join(starts, "page").select(
        "request_id", "start", "view", "day", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    )
    spread = numbered.select(
        "view", "day", (F.col("at") % SPREAD).cast("int").alias("part"), "at", _digits("tweet_id").alias("label")
    )
    found = wanted.join(spread, ["view", "day", "part"])
    return found.select("request_id", (F.col("at") - F.col("start") + 1).alias("rank"), "label")


def answer_requests(m: DataFrame, requests: DataFrame, teams: DataFrame, k: int = 50) -> DataFrame:
    """(request_id, section, rank, label, n): the dashboard page of every request.

    ``requests`` has request_id, start_date, end_date, team (display name; null
    or 'All' for all teams) and tweets_limit (null for all recent rows).  An
    unknown team name gives one 'error' row labelled with the name; an empty
    range gives a count of 0 and nothing else.  ``m`` is read several times:
    pass a materialised DataFrame.
    """
    nothing = F.lit(None)
    start, end = F.unix_date("start_date"), F.unix_date("end_date")
    view = F.coalesce(_team_view(F.col("tag")), F.lit(ALL))
    req = resolve_team_names(requests, teams).select(
        "request_id", "team", "tweets_limit", "known", start.alias("start"), end.alias("end"), view.alias("view")
    )
    req = req.withColumn("page", F.concat_ws("|", "start", "end", "view"))
    known = req.where("known")
    live = known.where(F.col("end") > F.col("start"))

    m = m.where(F.col("created_date").isNotNull())
    # Ranges are cut to the days that hold data, so that years without any cost nothing.
    day = F.unix_date("created_date")
    span = m.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    first, last = (0, -1) if span.first is None else (span.first, span.last)
    pages = live.groupBy("page", "start", "end", "view").agg(
        F.max("tweets_limit").alias("most"), F.bool_or(F.col("tweets_limit").isNull()).alias("unlimited")
    )
    pages = pages.withColumns(
        {"first": F.greatest("start", F.lit(first)), "end": F.least("end", F.lit(last + 1))}
    )
    pages = snapshot(pages.where(F.col("first") < F.col("end")).drop("start"))
    levels = -(-max(last - first, 1).bit_length() // _BITS)
    parts = pages.select("page", "view", "most", F.inline(_blocks(F.col("first"), F.col("end"), levels)))

    daily = daily_summary(m)
    totals = snapshot(_page_totals(parts, daily, levels))
    best = [F.col("n").desc(), F.col("label").asc_nulls_last()]
    ranked = top_k_per_group(totals.where("section in ('contexts', 'teams')"), ["page", "section"], best, None)
    ranked = ranked.unionByName(_page_words(pages, daily, k).select(*ranked.columns))
    sections = live.select("request_id", "page").join(ranked, "page").select(*OUT_COLUMNS)
    # A page without any mention still has its count.
    counts = totals.where("section = 'count'").select("page", "n")
    counted = known.select("request_id", "page").join(counts, "page", "left")
    counted = counted.select(
        "request_id", F.lit("count"), nothing.cast("int"), nothing.cast("string"), F.coalesce("n", F.lit(0))
    ).toDF(*OUT_COLUMNS)

    rows = _views(m.select("created_date", "created_at", "tweet_id", "team"))
    latest = live.select("request_id", "page", "tweets_limit").join(_latest(pages, parts, rows, levels), "page")
    latest = latest.where(F.col("rank") <= F.col("tweets_limit")).select("request_id", "rank", "label")
    every = _every(live.where("tweets_limit is null").select("request_id", "page"), pages, rows)
    recent = latest.unionByName(every).select(
        "request_id", F.lit("recent"), F.col("rank").cast("int"), "label", nothing.cast("bigint")
    ).toDF(*OUT_COLUMNS)
    errors = req.where(~F.col("known")).select(
        "request_id", F.lit("error"), nothing.cast("int"), "team", nothing.cast("bigint")
    ).toDF(*OUT_COLUMNS)
    return errors.unionByName(counted).unionByName(sections).unionByName(recent)
