"""Jobs that expose each enrichment step over the whole post archive, for
inspection and dictionary tuning.  Each takes ``(spark, folder)`` and returns a
lazy DataFrame; one row per posts row unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions import text as TX
from pitchside.operators.enrich import relevant, tag_posts, tag_teams
from pitchside.plans.common import lexicon, posts, table, team_lexicon
from pitchside.sources.lexicon import context_list as _context_list
from pitchside.sources.lexicon import require_valid
from pitchside.sources.lexicon import team_synonyms as _team_synonyms


def strip_markup(spark: SparkSession, folder: str) -> DataFrame:
    """(id, text1): handles, hash signs and https links removed."""
    return posts(spark, folder).select("id", TX.strip_markup("text").alias("text1"))


def strip_non_latin1(spark: SparkSession, folder: str) -> DataFrame:
    """(id, text2): step 1, then every code point above U+00FF removed."""
    return posts(spark, folder).select("id", TX.strip_non_latin1(TX.strip_markup("text")).alias("text2"))


def strip_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    """(id, text3): step 2, then ASCII and Latin-1 punctuation removed."""
    t2 = TX.strip_non_latin1(TX.strip_markup("text"))
    return posts(spark, folder).select("id", TX.strip_punctuation(t2).alias("text3"))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """(id, clean): all cleaning steps and lower case."""
    return posts(spark, folder).select("id", TX.clean_text("text").alias("clean"))


def team_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    """(pos, synonym, tag): the flattened team dictionary; fails on empty terms."""
    teams = table(spark, folder, "teams")
    require_valid(teams, None)
    return _team_synonyms(teams)


def context_list(spark: SparkSession, folder: str) -> DataFrame:
    """(pos, term): the distinct context terms in order; fails on empty terms."""
    terms = table(spark, folder, "context_terms")
    require_valid(None, terms)
    return _context_list(terms)


def _tagged(spark: SparkSession, folder: str, keep: list[str]) -> DataFrame:
    return tag_posts(posts(spark, folder), lexicon(spark, folder), keep)


def _team_tagged(spark: SparkSession, folder: str) -> DataFrame:
    return tag_teams(posts(spark, folder), team_lexicon(spark, folder), ["id"])


def match_teams(spark: SparkSession, folder: str) -> DataFrame:
    """(id, synonyms, rest): synonyms in order of first match and the text left."""
    return _team_tagged(spark, folder)


def match_contexts(spark: SparkSession, folder: str) -> DataFrame:
    """(id, contexts): context terms found in the text left after team matches."""
    return _tagged(spark, folder, ["id"]).select("id", "contexts")


def relevant_posts(spark: SparkSession, folder: str) -> DataFrame:
    """(id, created_at): posts naming at least one team and one context."""
    return relevant(_tagged(spark, folder, ["id", "created_at"])).select("id", "created_at")


def tokenize_text(spark: SparkSession, folder: str) -> DataFrame:
    """(id, words): the text left after team matches, split on whitespace."""
    return _team_tagged(spark, folder).select("id", TX.tokenize("rest").alias("words"))


def post_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(id, word, n): one row per posts row and distinct word."""
    words = _team_tagged(spark, folder).select("id", TX.tokenize("rest").alias("words"))
    counted = TX.with_word_counts(words, "words")
    return counted.select("id", F.inline("words_count")).select(
        "id", "word", F.col("count").alias("n")
    )
