"""Dictionary jobs: validation, name resolution, hit counts, gate losses and
unreachable terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators import diagnostics as D
from pitchside.operators.enrich import mentions
from pitchside.plans.common import lexicon, posts, table, team_lexicon
from pitchside.sources.lexicon import (
    dictionary_problems,
    load_lexicon,
    read_contexts_json,
    read_teams_json,
    require_valid,
    resolve_team_names,
)


def dictionary_validation(spark: SparkSession, folder: str) -> DataFrame:
    """(source, kind, term): the warnings about both dictionaries.  An empty term or
    dictionary fails the job, as it fails tagging."""
    teams, terms = table(spark, folder, "teams"), table(spark, folder, "context_terms")
    require_valid(teams, terms)
    return dictionary_problems(teams, terms)


def team_name_to_tag(spark: SparkSession, folder: str) -> DataFrame:
    """(request_id, team, tag, known) for every logged dashboard request."""
    req = table(spark, folder, "report_requests").select("request_id", "team")
    return resolve_team_names(req, table(spark, folder, "teams")).select("request_id", "team", "tag", "known")


def term_hits(spark: SparkSession, folder: str) -> DataFrame:
    """(kind, term, posts): posts rows matching each synonym and context term."""
    return D.term_hits(posts(spark, folder), lexicon(spark, folder))


def gate_drops(spark: SparkSession, folder: str) -> DataFrame:
    """(reason, team, n): posts rows by relevance-gate outcome and team."""
    return D.gate_drops(posts(spark, folder), lexicon(spark, folder))


def unreachable_terms(spark: SparkSession, folder: str) -> DataFrame:
    """(kind, term, blocker): entries that can never be reported."""
    return D.unreachable_terms(spark, lexicon(spark, folder)).select("kind", "term", "blocker")


def mentions_with_files(spark: SparkSession, folder: str, teams_file: str, contexts_file: str) -> DataFrame:
    """The mentions of the post archive under two dictionaries given as JSON files.

    Both files are read and checked before any post is tagged."""
    lex = load_lexicon(read_teams_json(spark, teams_file), read_contexts_json(spark, contexts_file))
    return mentions(posts(spark, folder), lex)


def missed_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """(synonym, tag, n): synonyms that posts name with other accents only, so that they go untagged for the team."""
    return D.missed_spellings(posts(spark, folder), team_lexicon(spark, folder))
