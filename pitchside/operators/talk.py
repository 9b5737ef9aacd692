"""What people talk about and when: surges of a team's mentions, and how each team's supporters speak of the others.

Both reports name the words that set a part of a team's mentions apart from the rest of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators.ranking import top_k_per_group
from pitchside.operators.reports import with_distinctiveness
from pitchside.session import snapshot

#: Hours that a team's busy hours are measured against.
USUAL_HOURS = 168


def words_apart(counts: DataFrame, part: str, k: int) -> DataFrame:
    """(team, part, words): up to k words that a part of a team's mentions uses most beyond the team's other mentions.

    ``counts`` has one row (team, part, word, n) per word of a part; the mentions of no part have a null one.
    """
    counts = snapshot(counts)  # read twice below
    sizes = counts.groupBy("team", part).agg(F.sum("n").alias("own"))
    sizes = sizes.withColumn("others", F.sum("own").over(Window.partitionBy("team")) - F.col("own"))
    elsewhere = F.sum("n").over(Window.partitionBy("team", "word")) - F.col("n")
    words = counts.withColumn("elsewhere", elsewhere).where(F.col(part).isNotNull()).join(sizes, ["team", part])
    best = top_k_per_group(with_distinctiveness(words), ["team", part], [F.col("score").desc(), F.col("word").asc()], k)
    ranked = F.sort_array(F.collect_list(F.struct("rank", "word")))
    return best.groupBy("team", part).agg(ranked["word"].alias("words"))


def busy_hours(hourly: DataFrame, least: int = 5, times: int = 3) -> DataFrame:
    """(team, hour, n, burst): the hours with at least ``least`` mentions of a team and more than ``times`` its mean
    over the week before.  ``burst`` is the first of the successive busy hours that an hour belongs to.

    ``hourly`` has a row (team, hour, n) for each hour with mentions, numbered from 1970.  A team's first week has
    no busy hours, as there is nothing to compare it with.
    """
    by_hour = Window.partitionBy("team").orderBy("hour")
    before = F.coalesce(F.sum("n").over(by_hour.rangeBetween(-USUAL_HOURS, -1)), F.lit(0))
    since = F.col("hour") - F.min("hour").over(by_hour)
    hours = hourly.withColumns({"before": before, "since": since})
    busy = hours.where((F.col("n") >= least) & (F.col("n") * USUAL_HOURS > F.col("before") * times) & (F.col("since") >= USUAL_HOURS))
    run = F.col("hour") - F.row_number().over(by_hour)
    together = busy.select("team", "hour", "n", run.alias("run"))
    return together.select("team", "hour", "n", F.min("hour").over(Window.partitionBy("team", "run")).alias("burst"))


def talk_bursts(m: DataFrame, k: int = 5) -> DataFrame:
    """(team, start_at, end_at, n, words): when talk about a team surged, and the words that tell what had happened.

    Mentions without a time belong to no burst; their words count as the team's other talk.
    """
    hour = F.floor(F.unix_seconds("created_at") / 3600).alias("hour")
    # The mention itself counts as a word without a name, so one pass counts both.
    one = F.array(F.struct(F.lit(None).cast("string").alias("word"), F.lit(1).alias("count")))
    used = m.select("team", hour, F.inline(F.concat("words_count", one)))
    counts = snapshot(used.groupBy("team", "hour", "word").agg(F.sum("count").alias("n")))  # read three times below
    hourly = counts.where("word is null and hour is not null").select("team", "hour", "n")
    busy = snapshot(busy_hours(hourly))
    bursts = busy.groupBy("team", "burst").agg(F.max("hour").alias("last"), F.sum("n").alias("n"))
    words = counts.where("word is not null and n > 0").join(busy.select("team", "hour", "burst"), ["team", "hour"], "left")
    words = words.groupBy("team", "burst", "word").agg(F.sum("n").alias("n"))
    return bursts.join(words_apart(words, "burst", k), ["team", "burst"], "left").select(
        "team",
        F.timestamp_seconds(F.col("burst") * 3600).alias("start_at"),
        F.timestamp_seconds((F.col("last") + 1) * 3600).alias("end_at"),
        "n",
        F.coalesce("words", F.array().cast("array<string>")).alias("words"),
    )


def supporters(per_account: DataFrame) -> DataFrame:
    """(author_id, supporters_of): the team that most mentions of an account name; accounts with a tie are left out.

    ``per_account`` has one row (author_id, team, n) per account and team, so an account has no more rows than there
    are teams.
    """
    teams = F.sort_array(F.collect_list(F.struct("n", "team")), asc=False)
    ranked = per_account.where("author_id is not null").groupBy("author_id").agg(teams.alias("teams"))
    first, second = F.get("teams", F.lit(0)), F.get("teams", F.lit(1))
    clear = second.isNull() | (first["n"] > second["n"])
    return ranked.where(clear).select("author_id", first["team"].alias("supporters_of"))


def account_words(m: DataFrame) -> DataFrame:
    """(author_id, team, word, n): how often each account uses a word in its mentions of a team; the row without a word
    has the number of those mentions.

    Sums are taken before rows move, so an account with a large part of all mentions has no more rows than words.
    """
    one = F.array(F.struct(F.lit(None).cast("string").alias("word"), F.lit(1).alias("count")))
    words = F.coalesce("words_count", F.array().cast(m.schema["words_count"].dataType))
    used = m.select("author_id", "team", F.inline(F.concat(words, one)))
    return used.groupBy("author_id", "team", "word").agg(F.sum("count").alias("n"))


def rival_talk(m: DataFrame, k: int = 10) -> DataFrame:
    """(supporters_of, team, accounts, n, words): how each team's supporters talk about every team, and the words in
    which they differ from everyone else who mentions it.

    ``m`` are mentions with their ``author_id``.  Mentions without one are nobody's, but count among everyone else's.
    """
    counts = snapshot(account_words(m))  # read three times below
    per_account = counts.where("word is null").select("author_id", "team", "n")
    fans = supporters(per_account)
    pairs = per_account.join(fans, "author_id").groupBy("supporters_of", "team")
    pairs = pairs.agg(F.count("*").alias("accounts"), F.sum("n").alias("n"))
    words = counts.where("word is not null and n > 0").join(fans, "author_id", "left")
    words = words.groupBy("supporters_of", "team", "word").agg(F.sum("n").alias("n"))
    apart = words_apart(words, "supporters_of", k)
    return pairs.join(apart, ["supporters_of", "team"], "left").select(
        "supporters_of", "team", "accounts", "n", F.coalesce("words", F.array().cast("array<string>")).alias("words")
    )
