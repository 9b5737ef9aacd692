"""Dictionary tuning: term hit counts, relevance-gate losses, unreachable terms
and the difference two dictionary versions make.

All of it runs over the whole post archive in one narrow pass per post,
followed by aggregations whose result size is bounded by the dictionaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.text import fence, unaccent
from pitchside.operators.enrich import match_teams, tag_posts
from pitchside.sources.lexicon import Lexicon


def _terms(spark, lex: Lexicon) -> DataFrame:
    rows = [("team", s, i) for i, (s, _) in enumerate(lex.synonyms)]
    rows += [("context", t, i) for i, t in enumerate(lex.terms)]
    return spark.createDataFrame(rows, "kind string, term string, pos int")


def term_hits(posts: DataFrame, lex: Lexicon) -> DataFrame:
    """(kind, term, posts): posts rows whose matched synonyms or contexts contain
    each dictionary entry, over all rows (no relevance gate); unmatched entries
    have 0.

    Per-post arrays are already distinct, so an explode and a count per term is
    exact; the grouped result has one row per dictionary entry.
    """
    tagged = tag_posts(posts.where(F.col("text").isNotNull()), lex, [])
    hits = tagged.select(
        F.explode(
            F.concat(
                F.transform("synonyms", lambda s: F.struct(F.lit("team").alias("kind"), s.alias("term"))),
                F.transform("contexts", lambda s: F.struct(F.lit("context").alias("kind"), s.alias("term"))),
            )
        ).alias("h")
    ).groupBy(F.col("h.kind").alias("kind"), F.col("h.term").alias("term")).agg(
        F.count(F.lit(1)).alias("posts")
    )
    terms = _terms(posts.sparkSession, lex)
    # Both sides are bounded by the dictionary size.
    out = F.broadcast(terms).join(hits, ["kind", "term"], "left")
    return out.select("kind", "term", F.coalesce(F.col("posts"), F.lit(0)).cast("bigint").alias("posts"))


def gate_drops(posts: DataFrame, lex: Lexicon) -> DataFrame:
    """(reason, team, n): posts rows by what the relevance gate decided, once under
    each distinct tag their synonyms name (null when none)."""
    tagged = tag_posts(posts, lex, ["text"])
    reason = (
        F.when(F.col("text").isNull(), "no_text")
        .when(F.size("synonyms") == 0, "no_team")
        .when(F.size("contexts") == 0, "no_context")
        .otherwise("kept")
    )
    tags = F.array_distinct(F.transform("synonyms", lambda s: lex.tag_of(s)))
    per_row = tagged.select(
        reason.alias("reason"),
        F.explode_outer(F.when(F.size(tags) > 0, tags)).alias("team"),
    )
    return per_row.groupBy("reason", "team").agg(F.count(F.lit(1)).alias("n"))


def _prefix_blockers(entries: DataFrame) -> DataFrame:
    """(term, blocker) for entries that start with an earlier listed entry; the
    blocker is the earliest such entry.

    Each entry lists its own proper prefixes, which then meet the entries by
    equality: an equi-join, never a comparison of all pairs.
    """
    prefixes = entries.select(
        "kind",
        "term",
        "pos",
        F.explode(
            F.transform(F.sequence(F.lit(1), F.greatest(F.length("term") - 1, F.lit(1))), lambda n: F.substring("term", 1, n))
        ).alias("prefix"),
    ).where(F.length("term") > 1)
    earlier = entries.select("kind", F.col("term").alias("prefix"), F.col("pos").alias("bpos"))
    hits = prefixes.join(earlier, ["kind", "prefix"]).where(F.col("bpos") < F.col("pos"))
    return hits.groupBy("kind", "term").agg(F.min_by("prefix", "bpos").alias("blocker"))


def unreachable_terms(spark, lex: Lexicon) -> DataFrame:
    """(kind, term, blocker): entries that can never be reported because an
    earlier entry is their prefix (it always matches first), or because they
    contain an upper-case letter, which cleaned text cannot contain."""
    entries = _terms(spark, lex)
    blocked = _prefix_blockers(entries)
    upper = entries.where(F.col("term") != F.lower("term")).select("kind", "term")
    cands = blocked.select("kind", "term").unionByName(upper).distinct()
    out = cands.join(blocked, ["kind", "term"], "left").join(entries, ["kind", "term"])
    return out.select("kind", "term", "blocker", "pos")


def _teams_of(synonyms: Column, lex: Lexicon) -> Column:
    return F.array_sort(F.array_distinct(F.transform(synonyms, lambda s: lex.tag_of(s))))


def retag_compare(posts: DataFrame, old: Lexicon, new: Lexicon) -> DataFrame:
    """(id, created_at, before, after, gained, lost) for every posts row whose
    mentioned teams differ between two dictionary versions.

    Both versions tag each post in the same pass over the archive, so no join
    of two mention tables is needed.  A post's teams count only when it passes
    the relevance gate under that version; arrays hold distinct tags, sorted.
    """
    live = posts.where(F.col("text").isNotNull()).select("id", "created_at", "text")
    a = tag_posts(live, old, ["id", "created_at", "text"])
    a = a.select(
        "id", "created_at", "text",
        F.when((F.size("synonyms") > 0) & (F.size("contexts") > 0), _teams_of(F.col("synonyms"), old))
        .otherwise(F.array().cast("array<string>"))
        .alias("before"),
    )
    b = tag_posts(a, new, ["id", "created_at", "before"])
    b = b.select(
        "id", "created_at", "before",
        F.when((F.size("synonyms") > 0) & (F.size("contexts") > 0), _teams_of(F.col("synonyms"), new))
        .otherwise(F.array().cast("array<string>"))
        .alias("after"),
    )
    changed = b.where(F.col("before") != F.col("after"))
    return changed.select(
        "id",
        "created_at",
        "before",
        "after",
        F.array_except("after", "before").alias("gained"),
        F.array_except("before", "after").alias("lost"),
    )


def missed_spellings(posts: DataFrame, lex: Lexicon) -> DataFrame:
    """(synonym, tag, n): posts rows that contain a synonym only with other accents than listed, or without, and
    name its team by no other synonym.  A row counts for every synonym that it misses."""
    matched = match_teams(posts.where(F.col("text").isNotNull()).select("text"), lex)
    staged = matched.select(
        "clean", unaccent("clean").alias("plain"), F.transform("synonyms", lex.tag_of).alias("tags")
    )
    staged = fence(staged, ["clean", "plain", "tags"])
    listed = F.array(
        *[
            F.struct(F.lit(s).alias("synonym"), unaccent(F.lit(s)).alias("plain"), F.lit(t).alias("tag"))
            for s, t in lex.synonyms
        ]
    )
    missed = F.filter(
        listed,
        lambda t: F.contains("plain", t["plain"])
        & ~F.contains("clean", t["synonym"])
        & ~F.array_contains("tags", t["tag"]),
    )
    found = staged.select(F.explode(missed).alias("t"))
    return found.groupBy("t.synonym", "t.tag").agg(F.count(F.lit(1)).alias("n"))
