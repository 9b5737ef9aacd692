"""Reports for large archives: sketches, candidate pruning and all teams at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators import reports as R
from pitchside.operators.ranking import rank_bounded, top_k, top_k_per_group

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error once a group
# leaves the sketch's exact list mode; small groups are counted exactly there.
HLL_LG_K = 14


def post_sketches(m: DataFrame, keys: list[str]) -> DataFrame:
    """One mergeable HLL sketch of distinct posts per group of ``keys``.

    Stored per day, sketches of a longer range merge with ``hll_union_agg``
    without reading the mentions again.
    """
    return m.groupBy(*keys).agg(
        F.hll_sketch_agg(F.col("tweet_id").cast("bigint"), HLL_LG_K).alias("sketch")
    )


def approx_distinct_posts(m: DataFrame) -> DataFrame:
    """(created_date, team, posts): estimated distinct posts per day and team."""
    sk = post_sketches(m, ["created_date", "team"])
    return sk.select(
        "created_date", "team", F.hll_sketch_estimate("sketch").cast("bigint").alias("posts")
    )


def approx_top_words(m: DataFrame, k: int = 50) -> DataFrame:
    """(rank, word, n): the k most used words.

    Sums per word are taken in each task before the shuffle, which costs less than a
    sketch of frequent words and misses none.
    """
    totals = m.select(F.inline("words_count")).groupBy("word").agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("n")
    )
    return top_k(totals, R.word_order(), k).select("rank", "word", "n")


def all_team_reports(m: DataFrame, teams: DataFrame, k: int = 50) -> DataFrame:
    """(team, section, rank, label, n): the one-team report for every team by
    name, and the combined report (team 'All', with a team ranking).

    Words and contexts are grouped once for both views with grouping sets; a
    team with no mentions still gets its count row with n 0.  ``m`` is read
    several times: pass a materialised DataFrame.
    """
    tn = teams.select(F.col("name").alias("view_name"), F.col("tag").alias("view_tag"))

    def per_view(df: DataFrame) -> DataFrame:
        # Attach every team name of a tag, and 'All' to the combined rows.
        per_team = df.where(~F.col("is_all")).join(
            F.broadcast(tn), F.col("team") == F.col("view_tag")
        ).withColumnRenamed("view_name", "view")
        combined = df.where(F.col("is_all")).withColumn("view", F.lit("All"))
        cols = ["view", "section", "rank", "label", "n"]
        return per_team.select(*cols).unionByName(combined.select(*cols))

    pairs = m.select("team", F.inline("words_count"))
    words = pairs.rollup("word", "team").agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("n"),
        F.grouping("team").alias("g_team"),
        F.grouping("word").alias("g_word"),
    ).where(F.col("g_word") == 0).withColumn("is_all", F.col("g_team") == 1)
    words = top_k_per_group(words, ["is_all", "team"], R.word_order(), k).select(
        "team", "is_all", F.lit("words").alias("section"), "rank",
        F.col("word").alias("label"), "n",
    )

    ctx = m.select("team", F.explode("contexts").alias("context"))
    ctx = ctx.rollup("context", "team").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.grouping("team").alias("g_team"),
        F.grouping("context").alias("g_ctx"),
    ).where(F.col("g_ctx") == 0).withColumn("is_all", F.col("g_team") == 1)
    ctx = top_k_per_group(
        ctx, ["is_all", "team"], [F.col("n").desc(), F.col("context").asc()], None
    ).select(
        "team", "is_all", F.lit("contexts").alias("section"), "rank",
        F.col("context").alias("label"), "n",
    )

    counts = R.team_counts(m)
    count_team = tn.join(F.broadcast(counts), F.col("view_tag") == F.col("team"), "left").select(
        F.col("view_name").alias("view"),
        F.lit("count").alias("section"),
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("label"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
    count_all = R.mention_count(m).select(
        F.lit("All").alias("view"),
        F.lit("count").alias("section"),
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("label"),
        "n",
    )
    ranking = rank_bounded(counts, [F.col("n").desc(), F.col("team").asc_nulls_last()]).select(
        F.lit("All").alias("view"),
        F.lit("teams").alias("section"),
        "rank",
        F.col("team").alias("label"),
        "n",
    )
    out = (
        count_team.unionByName(count_all)
        .unionByName(per_view(words))
        .unionByName(per_view(ctx))
        .unionByName(ranking)
    )
    return out.withColumnRenamed("view", "team")


def redelivered_copies(messages: DataFrame) -> DataFrame:
    """(created_date, team, rows, mentions, extra_copies) of the enriched topic's decoded
    messages with their ``partition`` and ``offset``: all rows, those of first deliveries and those
    that came again, per day and team.

    A post's mentions are published one after another, and two may be equal where it names two
    synonyms of a team.  So a delivery is a run of neighbouring offsets of one post, and
    the rows of all runs but the first are copies.  Rows without a post id are never copies.
    """
    post = Window.partitionBy("tweet_id").orderBy("partition", "offset")
    known = messages.where(F.col("tweet_id").isNotNull())
    follows = (F.lag("partition").over(post) == F.col("partition")) & (
        F.lag("offset").over(post) == F.col("offset") - 1
    )
    known = known.withColumn("starts", F.when(follows, 0).otherwise(1))
    known = known.withColumn("again", F.sum("starts").over(post) > 1)
    unknown = messages.where(F.col("tweet_id").isNull()).withColumn("again", F.lit(False))
    columns = ["created_date", "team", "again"]
    return known.select(*columns).unionByName(unknown.select(*columns)).groupBy("created_date", "team").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("again")).alias("mentions"),
        F.count_if("again").alias("extra_copies"),
    )


def daily_summary(m: DataFrame) -> DataFrame:
    """(created_date, team, section, label, n) of mention rows with a date, for sections count (rows), words (sums of
    their counts) and contexts (rows that list them).  Each section reads its own columns only."""
    day = ["created_date", "team"]
    dated = m.where(F.col("created_date").isNotNull())

    def section(name: str, rows: DataFrame, label: Column, n: Column) -> DataFrame:
        summed = rows.groupBy(*day, label.alias("label")).agg(n.cast("bigint").alias("n"))
        return summed.select(*day, F.lit(name).alias("section"), "label", "n")

    words = dated.select(*day, F.inline("words_count"))
    contexts = dated.select(*day, F.explode(F.array_distinct("contexts")).alias("context"))
    return (
        section("count", dated, F.lit(None).cast("string"), F.count(F.lit(1)))
        .unionByName(section("words", words, F.col("word"), F.coalesce(F.sum("count"), F.lit(0))))
        .unionByName(section("contexts", contexts, F.col("context"), F.count(F.lit(1))))
    )


def summary_totals(summaries: DataFrame, start: dt.date, end: dt.date, tag: str | None = None) -> DataFrame:
    """(section, label, n) over the days from ``start`` to before ``end``, for one team or all, from daily summaries."""
    days = summaries.where((F.col("created_date") >= F.lit(start)) & (F.col("created_date") < F.lit(end)))
    if tag is not None:
        days = days.where(F.col("team") == tag)
    return days.groupBy("section", "label").agg(F.sum("n").alias("n"))
