"""Dashboard reports over mention rows, for one date range and optionally one team.

Every report counts at the grain of a mention row: a post naming two teams
counts twice, and two synonyms of one team give two equal rows that both count.
The date range includes the start day and excludes the end day, in UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.times import day_start, permalink, utc_date, utc_hour
from pitchside.operators.ranking import rank_bounded, top_k, top_k_per_group
from pitchside.session import snapshot

DEFAULT_URL = "https://posts.example/status/{tweet_id}"

LONG_SCHEMA = "section string, rank int, label string, n bigint"


def _as_date(d: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def range_condition(df: DataFrame, start: dt.date | str, end: dt.date | str) -> Column:
    """created_at in [start 00:00 UTC, end 00:00 UTC); repeated on created_date,
    when the table has it, so that a date-partitioned table reads only those days."""
    s, e = _as_date(start), _as_date(end)
    cond = (F.col("created_at") >= F.lit(day_start(s))) & (F.col("created_at") < F.lit(day_start(e)))
    if "created_date" in df.columns:
        cond = cond & (F.col("created_date") >= F.lit(s)) & (F.col("created_date") < F.lit(e))
    return cond


def filter_mentions(
    mentions: DataFrame, start: dt.date | str, end: dt.date | str, tag: str | None = None
) -> DataFrame:
    """Mentions in the date range, and of one team tag when given."""
    out = mentions.where(range_condition(mentions, start, end))
    if tag is not None:
        out = out.where(F.col("team") == F.lit(tag))
    return out


def mention_count(m: DataFrame) -> DataFrame:
    """One row (n): every mention row counts; an empty input gives 0."""
    return m.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def word_totals(m: DataFrame) -> DataFrame:
    """(word, n): the sum of a word's counts over the mention rows.

    A null count adds nothing; a word whose counts are all null totals 0.
    """
    pairs = m.select(F.inline("words_count"))
    return pairs.groupBy("word").agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("n")
    )


def word_order() -> list[Column]:
    return [F.col("n").desc(), F.col("word").asc()]


def top_words(m: DataFrame, k: int | None = 50) -> DataFrame:
    """(rank, word, n): the k most used words, ties by word."""
    return top_k(word_totals(m), word_order(), k).select("rank", "word", "n")


def context_counts(m: DataFrame) -> DataFrame:
    """(context, n): mention rows whose contexts contain each context."""
    return (
        m.select(F.explode("contexts").alias("context"))
        .groupBy("context")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def top_contexts(m: DataFrame) -> DataFrame:
    """(rank, context, n): all contexts, most used first, ties by context."""
    counts = context_counts(m)
    return rank_bounded(counts, [F.col("n").desc(), F.col("context").asc()]).select(
        "rank", "context", "n"
    )


def team_counts(m: DataFrame) -> DataFrame:
    """(team, n): mention rows per tag; a null tag is its own group."""
    return m.groupBy("team").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def top_teams(m: DataFrame, names: DataFrame) -> DataFrame:
    """(rank, team, name, n): teams by mentions, with display names attached after
    grouping; an unknown tag keeps its row with a null name."""
    counts = team_counts(m)
    # ``names`` has one row per dictionary tag: a bounded broadcast.
    named = counts.join(F.broadcast(names), "team", "left")
    ranked = rank_bounded(named, [F.col("n").desc(), F.col("team").asc_nulls_last()])
    return ranked.select("rank", "team", "name", "n")


def recent_order() -> list[Column]:
    return [F.col("created_at").desc(), F.col("tweet_id").desc(), F.col("team").asc()]


def recent_mentions(m: DataFrame, n: int | None = 5, template: str = DEFAULT_URL) -> DataFrame:
    """(rank, tweet_id, created_at, team, url): the latest n mention rows.

    0 gives no rows and None gives all of them.
    """
    latest = top_k(m.select("tweet_id", "created_at", "team"), recent_order(), n)
    return latest.select(
        "rank", "tweet_id", "created_at", "team", permalink("tweet_id", template).alias("url")
    )


def permalinks(m: DataFrame, template: str = DEFAULT_URL) -> DataFrame:
    """(tweet_id, url) for every distinct mentioned post."""
    ids = m.select("tweet_id").where(F.col("tweet_id").isNotNull()).distinct()
    return ids.select("tweet_id", permalink("tweet_id", template).alias("url"))


def _long(df: DataFrame, section: str, rank: str | None, label: Column, n: Column) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        (F.col(rank) if rank else F.lit(None)).cast("int").alias("rank"),
        label.cast("string").alias("label"),
        n.cast("bigint").alias("n"),
    )


def team_report(m: DataFrame, k: int = 50) -> DataFrame:
    """Long-form count, top words and contexts of already filtered mentions."""
    count = _long(mention_count(m), "count", None, F.lit(None), F.col("n"))
    words = _long(top_words(m, k), "words", "rank", F.col("word"), F.col("n"))
    ctx = _long(top_contexts(m), "contexts", "rank", F.col("context"), F.col("n"))
    return count.unionByName(words).unionByName(ctx)


def report_set(
    m: DataFrame,
    names: DataFrame,
    team_chosen: bool,
    limit: int | None = 5,
    k: int = 50,
    template: str = DEFAULT_URL,
) -> DataFrame:
    """The dashboard page in long form: recent, count, words, contexts and, when no
    team is chosen, teams.  ``m`` is the filtered mentions; pass a materialised
    DataFrame so that all sections read one consistent set of rows."""
    recent = recent_mentions(m, limit, template)
    out = _long(
        recent, "recent", "rank", F.col("tweet_id").cast("decimal(38,0)").cast("string"), F.lit(None)
    ).unionByName(team_report(m, k))
    if not team_chosen:
        teams = top_teams(m, names)
        out = out.unionByName(_long(teams, "teams", "rank", F.col("team"), F.col("n")))
    return out


def contexts_per_team(m: DataFrame) -> DataFrame:
    """(team, context, n): mention rows of each team whose contexts contain it."""
    return (
        m.select("team", F.explode("contexts").alias("context"))
        .groupBy("team", "context")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def top_words_per_team(m: DataFrame, k: int | None = 50) -> DataFrame:
    """(team, rank, word, n): each team's k most used words."""
    totals = (
        m.select("team", F.inline("words_count"))
        .groupBy("team", "word")
        .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("n"))
    )
    ranked = top_k_per_group(totals, ["team"], word_order(), k)
    return ranked.select("team", "rank", "word", "n")


def with_distinctiveness(words: DataFrame) -> DataFrame:
    """The words that are more frequent here than elsewhere, with their log-likelihood ratio as ``score``.

    A word is here ``n`` times and ``elsewhere`` as often as that column says, among ``own`` and ``others`` words."""
    a, b, own, others = (F.col(c).cast("decimal(19,0)") for c in ("n", "elsewhere", "own", "others"))
    words = words.where(a * others > b * own)
    a, b, own, others = (F.col(c).cast("double") for c in ("n", "elsewhere", "own", "others"))
    share = (a + b) / (own + others)
    rest = F.when(b > 0, b * F.log(b / (others * share))).otherwise(0.0)
    return words.withColumn("score", 2 * (a * F.log(a / (own * share)) + rest))


def distinctive_words(m: DataFrame, k: int = 20) -> DataFrame:
    """(team, rank, word, n, score): the k words that each team's mentions use most beyond what the
    other teams' do, by log-likelihood ratio; ``n`` counts the word in the team's mentions."""
    counts = m.select("team", F.inline("words_count")).groupBy("team", "word").agg(F.sum("count").alias("n"))
    counts = snapshot(counts.where("n > 0"))  # read twice below
    # One row per team of the dictionary.
    sizes = counts.groupBy("team").agg(F.sum("n").alias("own"))
    sizes = sizes.withColumn("others", F.sum("own").over(Window.partitionBy()) - F.col("own"))
    elsewhere = F.sum("n").over(Window.partitionBy("word")) - F.col("n")
    words = counts.withColumn("elsewhere", elsewhere).join(F.broadcast(sizes), "team")
    words = with_distinctiveness(words)
    ranked = top_k_per_group(words, ["team"], [F.col("score").desc(), F.col("word").asc()], k)
    return ranked.select("team", "rank", "word", "n", "score")


def recent_per_team(m: DataFrame, n: int = 5) -> DataFrame:
    """(team, rank, tweet_id, created_at): each team's latest n mention rows."""
    if n <= 0:
        return m.select("team", F.lit(None).cast("int").alias("rank"), "tweet_id", "created_at").limit(0)
    order = [F.col("created_at").desc(), F.col("tweet_id").desc()]
    ranked = top_k_per_group(m.select("team", "tweet_id", "created_at"), ["team"], order, n)
    return ranked.select("team", "rank", "tweet_id", "created_at")


def daily_mentions(m: DataFrame) -> DataFrame:
    """(created_date, n, posts): mention rows and distinct posts per UTC day.

    Distinct posts are counted by grouping on (day, post) first, so no task
    holds a set of ids.
    """
    per_post = m.groupBy("created_date", "tweet_id").agg(F.count(F.lit(1)).alias("k"))
    return per_post.groupBy("created_date").agg(
        F.sum("k").cast("bigint").alias("n"),
        F.count("tweet_id").cast("bigint").alias("posts"),
    )


def daily_team_mentions(m: DataFrame) -> DataFrame:
    """(created_date, team, n): mention rows per UTC day and team."""
    return m.groupBy("created_date", "team").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def daily_context_mentions(m: DataFrame) -> DataFrame:
    """(created_date, context, n): mention rows per UTC day whose contexts contain it.

    The contexts section as a trend line; the counts aggregate partially
    before the one shuffle on (day, context).
    """
    return (
        m.select("created_date", F.explode("contexts").alias("context"))
        .groupBy("created_date", "context")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def team_cooccurrence(p: DataFrame) -> DataFrame:
    """(team_a, team_b, posts): posts naming both teams, with team_a < team_b.

    ``p`` holds one row per post with its sorted distinct ``teams``.  Each post
    lists its own pairs inside its row (a short post names few teams), and the
    counts aggregate partially before the shuffle on the pair, whose key space
    is bounded by the dictionary.
    """
    teams = F.col("teams")
    pairs = F.flatten(
        F.transform(
            teams,
            lambda a, i: F.transform(
                F.slice(teams, i + 2, F.size(teams)),
                lambda b: F.struct(a.alias("team_a"), b.alias("team_b")),
            ),
        )
    )
    return (
        p.select(F.inline(pairs))
        .groupBy("team_a", "team_b")
        .agg(F.count(F.lit(1)).cast("bigint").alias("posts"))
    )


def hourly_team_mentions(m: DataFrame) -> DataFrame:
    """(team, hour, n): mention rows per team and UTC hour."""
    return m.groupBy("team", utc_hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )


def with_created_date(df: DataFrame) -> DataFrame:
    return df.withColumn("created_date", utc_date("created_at"))
