"""Shared inputs of the ready-made jobs: a folder holding the tables as Parquet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators.enrich import mentions
from pitchside.session import use_utc
from pitchside.sources.lexicon import Lexicon, load_lexicon, teams_names
from pitchside.sources.tables import read_table

# Defaults of the dashboard jobs: one week of April 2026.
DEFAULT_START = dt.date(2026, 4, 1)
DEFAULT_END = dt.date(2026, 4, 8)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Both dictionaries, validated once for the run."""
    return load_lexicon(table(spark, folder, "teams"), table(spark, folder, "context_terms"))


def team_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """The team dictionary alone, for jobs that use no context terms."""
    return load_lexicon(table(spark, folder, "teams"), None)


def names(spark: SparkSession, folder: str) -> DataFrame:
    """(team, name) for every tag of the team dictionary."""
    return teams_names(table(spark, folder, "teams"))


def posts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "posts")


def post_mentions(spark: SparkSession, folder: str, lex: Lexicon | None = None) -> DataFrame:
    """Mention rows of the whole post archive with the current dictionaries."""
    lex = lex or lexicon(spark, folder)
    return mentions(posts(spark, folder), lex)
