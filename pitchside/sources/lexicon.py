"""The two dictionaries: teams with their synonyms, and context terms.

Order matters in both: at one text position the first listed term wins.  The
dictionaries are small dimension tables; they are the only data collected to
the Spark driver, where they become one literal pattern and one literal map.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions.patterns import ordered_alternation, whole_word_alternation

TEAM_ENTRY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("synonyms", T.ArrayType(T.StringType())),
    ]
)


class DictionaryError(ValueError):
    """A dictionary that no tagging run may use: an empty term or no entries."""


def _read_list(spark: SparkSession, path: str) -> list:
    """The JSON list in a UTF-8 file, or in the only file of a folder.  It is read as a whole: dictionaries are
    lists kept by hand."""
    texts = [r.value for r in spark.read.text(path, wholetext=True).collect()]
    if len(texts) != 1:
        raise DictionaryError(f"{path} holds {len(texts)} files instead of one dictionary")
    try:
        entries = json.loads(texts[0].removeprefix("\ufeff"))
    except ValueError as e:
        raise DictionaryError(f"{path} is not JSON: {e}") from e
    if not isinstance(entries, list):
        raise DictionaryError(f"{path} is no JSON list")
    return entries


def read_teams_json(spark: SparkSession, path: str) -> DataFrame:
    """A team dictionary file as (ord, name, tag, synonyms), ord being the position in the file.

    The file is a JSON list of objects with the strings name and tag and the list of strings synonyms; other
    fields are ignored.  A missing file or a file of another form fails here, before anything is tagged.
    """
    rows = []
    for ord_, entry in enumerate(_read_list(spark, path)):
        fields = entry if isinstance(entry, dict) else {}
        name, tag, synonyms = (fields.get(k) for k in ("name", "tag", "synonyms"))
        listed = isinstance(synonyms, list) and all(isinstance(s, str) for s in synonyms)
        if not (isinstance(name, str) and isinstance(tag, str) and listed):
            raise DictionaryError(f"entry {ord_} of {path} lacks a name, a tag or a list of synonyms")
        rows.append((ord_, name, tag, synonyms))
    return spark.createDataFrame(rows, T.StructType([T.StructField("ord", T.IntegerType()), *TEAM_ENTRY.fields]))


def read_contexts_json(spark: SparkSession, path: str) -> DataFrame:
    """A context dictionary file, a JSON list of strings, as (ord, term); see ``read_teams_json``."""
    terms = _read_list(spark, path)
    for ord_, term in enumerate(terms):
        if not isinstance(term, str):
            raise DictionaryError(f"entry {ord_} of {path} is no string")
    return spark.createDataFrame(list(enumerate(terms)), "ord int, term string")


def _flat_synonyms(teams: DataFrame) -> DataFrame:
    """Every listed synonym with double quotes removed, with its listing position."""
    return (
        teams.select("ord", "tag", F.posexplode("synonyms").alias("i", "raw"))
        .where(F.col("raw").isNotNull())
        .select("ord", "i", "tag", F.replace("raw", F.lit('"'), F.lit("")).alias("synonym"))
    )


def team_synonyms(teams: DataFrame) -> DataFrame:
    """(pos, synonym, tag): distinct synonyms in dictionary order.

    A synonym listed more than once keeps its first position and the tag of its
    last listing.  Text is kept as written.
    """
    flat = _flat_synonyms(teams)
    firsts = flat.groupBy("synonym").agg(
        F.min(F.struct("ord", "i")).alias("first"),
        F.max_by("tag", F.struct("ord", "i")).alias("tag"),
    )
    # The dictionary is a small dimension table, so one ordered window is fine.
    w = Window.orderBy("first")
    return firsts.select(
        (F.dense_rank().over(w) - 1).cast("int").alias("pos"), "synonym", "tag"
    )


def context_list(contexts: DataFrame) -> DataFrame:
    """(pos, term): distinct context terms by first position, kept as written."""
    firsts = contexts.where(F.col("term").isNotNull()).groupBy("term").agg(
        F.min("ord").alias("first")
    )
    w = Window.orderBy("first")
    return firsts.select((F.dense_rank().over(w) - 1).cast("int").alias("pos"), "term")


def _has_upper(c: Column) -> Column:
    return c != F.lower(c)


def dictionary_problems(teams: DataFrame | None, contexts: DataFrame | None) -> DataFrame:
    """(source, kind, term): every problem found in the dictionaries given.

    kinds: 'empty_term' and 'empty_dictionary' are fatal; 'duplicate_term' and
    'never_matches' (an upper-case letter, which cleaned text cannot contain)
    are warnings.
    """
    entries, sizes = [], []
    if teams is not None:
        term = F.col("synonym").alias("term")
        entries.append(_flat_synonyms(teams).select(F.lit("teams").alias("source"), term))
        sizes.append(teams.agg(F.count("*").alias("n")).select(F.lit("teams").alias("source"), "n"))
    if contexts is not None:
        terms = contexts.where(F.col("term").isNotNull())
        entries.append(terms.select(F.lit("contexts").alias("source"), "term"))
        sizes.append(terms.agg(F.count("*").alias("n")).select(F.lit("contexts").alias("source"), "n"))
    entries, sizes = reduce(DataFrame.unionByName, entries), reduce(DataFrame.unionByName, sizes)
    empty = entries.where(F.col("term") == "").select("source", F.lit("empty_term").alias("kind"), "term")
    dup = (
        entries.groupBy("source", "term")
        .count()
        .where(F.col("count") > 1)
        .select("source", F.lit("duplicate_term").alias("kind"), "term")
    )
    upper = entries.where(_has_upper(F.col("term"))).select(
        "source", F.lit("never_matches").alias("kind"), "term"
    )
    no_entries = sizes.where(F.col("n") == 0).select(
        "source", F.lit("empty_dictionary").alias("kind"), F.lit(None).cast("string").alias("term")
    )
    return empty.unionByName(dup).unionByName(upper).unionByName(no_entries).distinct()


FATAL_KINDS = ("empty_term", "empty_dictionary")


def require_valid(teams: DataFrame | None, contexts: DataFrame | None) -> list[tuple[str, str, str | None]]:
    """Fail the run on a fatal dictionary problem; return the warnings."""
    rows = [tuple(r) for r in dictionary_problems(teams, contexts).collect()]
    fatal = [r for r in rows if r[1] in FATAL_KINDS]
    if fatal:
        raise DictionaryError(f"dictionary problems: {sorted(fatal, key=str)}")
    return rows


@dataclass(frozen=True)
class Lexicon:
    """Both dictionaries, resolved to ordered literals."""

    synonyms: tuple[tuple[str, str], ...]  # (synonym, tag) in pos order
    terms: tuple[str, ...]  # distinct context terms in pos order
    teams: tuple[tuple[str, str], ...]  # (name, tag) in ord order

    @cached_property
    def team_pattern(self) -> str:
        return ordered_alternation([s for s, _ in self.synonyms])

    @cached_property
    def context_pattern(self) -> str:
        return ordered_alternation(list(self.terms))

    @cached_property
    def search_pattern(self) -> str:
        """Whole-word, case-insensitive search for any synonym."""
        return whole_word_alternation([s.lower() for s, _ in self.synonyms])

    def tag_of(self, synonym: Column) -> Column:
        """The tag a matched synonym maps to, from a literal map."""
        pairs = [x for s, t in self.synonyms for x in (F.lit(s), F.lit(t))]
        return F.element_at(F.create_map(*pairs), synonym)

    def tag_for_name(self, name: str | None) -> str | None:
        """Tag of a display name; None and 'All' mean no team filter.

        The name must equal a team name exactly; an unknown name raises KeyError.
        """
        if name is None or name == "All":
            return None
        for n, t in self.teams:
            if n == name:
                return t
        raise KeyError(f"unknown team name: {name!r}")


def load_lexicon(teams: DataFrame, contexts: DataFrame | None) -> Lexicon:
    """Validate and collect the dictionaries, which are lists kept by hand; jobs that only
    need teams pass no contexts."""
    require_valid(teams, contexts)
    syn = team_synonyms(teams).orderBy("pos").collect()
    ctx = [] if contexts is None else context_list(contexts).orderBy("pos").collect()
    names = teams.select("ord", "name", "tag").orderBy("ord").collect()
    return Lexicon(
        synonyms=tuple((r.synonym, r.tag) for r in syn),
        terms=tuple(r.term for r in ctx),
        teams=tuple((r.name, r.tag) for r in names),
    )


def resolve_team_names(requests: DataFrame, teams: DataFrame, name_col: str = "team") -> DataFrame:
    """Add ``tag`` and ``known`` for a column of display names.

    Null and 'All' mean no filter (tag null, known true).  Any other name must
    equal a team name exactly; otherwise tag is null and known is false.
    """
    names = teams.select(F.col("name").alias("__name"), F.col("tag").alias("tag"))
    is_all = F.col(name_col).isNull() | (F.col(name_col) == "All")
    # The team dictionary is a bounded dimension table: broadcast it.
    joined = requests.join(
        F.broadcast(names), (F.col(name_col) == F.col("__name")) & ~is_all, "left"
    )
    return joined.withColumn("known", is_all | F.col("__name").isNotNull()).drop("__name")


def teams_names(teams: DataFrame) -> DataFrame:
    """(team, name): tag to display name; the first listed team wins for a tag."""
    return teams.groupBy(F.col("tag").alias("team")).agg(
        F.min_by("name", "ord").alias("name")
    )
