"""Enrichment: clean posts, find teams and contexts, count words, one row per mention.

The same functions serve batch tables and streaming DataFrames.  Everything is
narrow (no shuffle): each post is handled on its own inside one task.

The grain of a mention is (post, distinct matched synonym): two synonyms of one
team give two equal rows, and a post naming two teams gives a row for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.text import clean_text, tokenize, with_word_counts
from pitchside.functions.times import utc_date
from pitchside.sources.lexicon import Lexicon

MENTION_COLUMNS = ["created_at", "tweet_id", "words_count", "contexts", "team", "created_date"]


def _distinct_matches(text: str, pattern: str):
    found = F.regexp_extract_all(F.col(text), F.lit(pattern), 0)
    return F.coalesce(F.array_distinct(found), F.array().cast("array<string>"))


def match_teams(df: DataFrame, lex: Lexicon, text: str = "text") -> DataFrame:
    """Add ``clean``, ``synonyms`` (distinct, in order of first match) and ``rest``
    (the clean text with every match deleted)."""
    return (
        df.withColumn("clean", clean_text(text))
        .withColumn("synonyms", _distinct_matches("clean", lex.team_pattern))
        .withColumn("rest", F.regexp_replace("clean", F.lit(lex.team_pattern), F.lit("")))
    )


def match_contexts(df: DataFrame, lex: Lexicon) -> DataFrame:
    """Add ``contexts``: distinct context terms found in ``rest``, in match order.
    They stay in the text and count as words too."""
    return df.withColumn("contexts", _distinct_matches("rest", lex.context_pattern))


def tag_posts(df: DataFrame, lex: Lexicon, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns plus synonyms, rest and contexts, computed once per post.

    The expensive columns come out of a one-row generator, so that a filter on
    them stays above it and the optimizer cannot copy the regular expressions
    into the filter.  Filters on the ``keep`` columns still reach the scan.
    """
    tagged = match_contexts(match_teams(df, lex, text), lex)
    return tagged.select(
        *keep,
        F.inline(F.array(F.struct("synonyms", "rest", "contexts"))),
    )


def tag_teams(df: DataFrame, lex: Lexicon, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns plus synonyms and rest, computed once per post as in ``tag_posts``."""
    return match_teams(df, lex, text).select(*keep, F.inline(F.array(F.struct("synonyms", "rest"))))


def relevant(tagged: DataFrame) -> DataFrame:
    """The relevance gate: at least one team synonym and one context term."""
    return tagged.where((F.size("synonyms") > 0) & (F.size("contexts") > 0))


def mentions_from(tagged: DataFrame, lex: Lexicon, extra: list[str] | None = None) -> DataFrame:
    """Mention rows from tagged posts with ``id`` and ``created_at``.

    Words are counted after the gate and before the fan-out, so each kept post
    is counted once however many synonyms it names.
    """
    extra = extra or []
    kept = relevant(tagged).withColumn("words", tokenize("rest"))
    counted = with_word_counts(kept, "words", "words_count")
    fanned = counted.select(
        "created_at",
        F.col("id").cast("decimal(19,0)").alias("tweet_id"),
        "words_count",
        "contexts",
        F.explode("synonyms").alias("synonym"),
        *extra,
    )
    return fanned.select(
        "created_at",
        "tweet_id",
        "words_count",
        "contexts",
        lex.tag_of(F.col("synonym")).alias("team"),
        utc_date("created_at").alias("created_date"),
        *extra,
    )


def mentions(posts: DataFrame, lex: Lexicon, extra: list[str] | None = None) -> DataFrame:
    """Posts (id, created_at, text, ...) to mention rows.

    Columns: created_at, tweet_id decimal(19,0), words_count
    array<struct<word, count int>> sorted by word, contexts, team, created_date,
    then any ``extra`` posts columns carried along.
    """
    extra = extra or []
    live = posts.where(F.col("text").isNotNull())
    tagged = tag_posts(live, lex, ["id", "created_at", *extra])
    return mentions_from(tagged, lex, extra)


def post_teams(posts: DataFrame, lex: Lexicon) -> DataFrame:
    """Relevant posts (created_at, tweet_id, teams, created_date), where teams
    is the sorted array of distinct tags the post names.

    One row per post straight from the tagging step, so work that needs all
    teams of a post needs no shuffle by post.
    """
    live = posts.where(F.col("text").isNotNull())
    kept = relevant(tag_posts(live, lex, ["id", "created_at"]))
    return kept.select(
        "created_at",
        F.col("id").cast("decimal(19,0)").alias("tweet_id"),
        F.array_sort(F.array_distinct(F.transform("synonyms", lex.tag_of))).alias("teams"),
        utc_date("created_at").alias("created_date"),
    )
