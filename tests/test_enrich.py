"""Tagging and mention rows against the plain-Python scan, on a hand-built
dictionary with every kind of dirt and on the odd-rows tables."""

from __future__ import annotations

import pytest

from pitchside.operators.enrich import mentions, post_teams, tag_posts
from pitchside.operators.reports import team_cooccurrence
from pitchside.sources.lexicon import DictionaryError, load_lexicon
from pitchside.sources.tables import read_table
from tests import brute

# A made-up dictionary: a synonym under two teams, an upper-case synonym, a
# quoted phrase, a short phrase before a longer one it starts with.
TEAMS = [
    (0, "Real Aurora", "RAU", ['"real aurora"', "aurora", "RAURORA"]),
    (1, "Estrela do Norte", "EST", ['"estrela"', '"estrela do norte"', "aurora"]),
    (2, "Cruzada", "CRU", ["cruzada", "cruz"]),
    (3, "Ninguém", "NIN", ["zzznever"]),
]
CONTEXTS = [(0, "jogo"), (1, "gol"), (2, "golaço"), (3, "jogo"), (4, "VAR"), (5, "clássico")]

# Made-up posts.
POSTS = [
    (1, "Jogo da Real Aurora hoje! GOL"),
    (2, "aurora aurora e estrela do norte no clássico"),
    (3, "cruzadacruz jogo jogo jogo"),
    (4, "cruzada sem contexto"),
    (5, None),
    (6, ""),
    (7, "RAURORA jogo"),
    (8, "golaço da @cruzada e #cruzada no jogo https://cruzada.com"),
    (9, "Real-Aurora × Estrela: jogo\tjogo\njogo"),
    (10, "Jogo da Real Aurora hoje! GOL"),
]


@pytest.fixture(scope="module")
def lex(spark):
    teams = spark.createDataFrame(TEAMS, "ord int, name string, tag string, synonyms array<string>")
    ctx = spark.createDataFrame(CONTEXTS, "ord int, term string")
    return load_lexicon(teams, ctx)


def _norm(rows):
    return sorted(rows, key=repr)


def test_mentions_match_plain_scan(spark, lex):
    posts = spark.createDataFrame(
        [(i, t, None) for i, t in POSTS], "id long, text string, created_at timestamp"
    )
    got = [
        (int(r.tweet_id), r.team, tuple(r.contexts), tuple((w.word, w["count"]) for w in r.words_count))
        for r in mentions(posts, lex).collect()
    ]
    want = brute.mentions(POSTS, TEAMS, CONTEXTS)
    assert _norm(got) == _norm(want)
    # first listed wins: 'aurora' maps to the last listing's tag, 'cruzada' hides 'cruz'
    assert {t for i, t, _, _ in got if i == 2} == {"EST"}
    assert [t for i, t, _, _ in got if i == 3] == ["CRU", "CRU"]
    assert not [r for r in got if r[0] in (4, 5, 6)]
    # the upper-case synonym never matches, but 'aurora' inside 'raurora' does
    assert [t for i, t, _, _ in got if i == 7] == ["EST"]


def test_team_pairs_match_plain_scan(spark, lex):
    # made-up posts naming several teams, one of them twice
    rows = POSTS + [
        (11, "cruzada x real aurora no jogo"),
        (12, "jogo: cruzada, real aurora e estrela do norte, cruzada de novo"),
    ]
    posts = spark.createDataFrame(
        [(i, t, None) for i, t in rows], "id long, text string, created_at timestamp"
    )
    got = sorted((r.team_a, r.team_b, r.posts) for r in team_cooccurrence(post_teams(posts, lex)).collect())
    teams_of = {}
    for pid, team, _, _ in brute.mentions(rows, TEAMS, CONTEXTS):
        teams_of.setdefault(pid, set()).add(team)
    counts = {}
    for ts in teams_of.values():
        for a in ts:
            for b in ts:
                if a < b:
                    counts[(a, b)] = counts.get((a, b), 0) + 1
    assert got == sorted((a, b, n) for (a, b), n in counts.items())
    assert got


def test_tag_columns(spark, lex):
    posts = spark.createDataFrame(POSTS, "id long, text string")
    got = {r.id: r for r in tag_posts(posts, lex, ["id"]).collect()}
    syn = [s for s, _ in brute.ordered_synonyms(TEAMS)]
    terms = brute.ordered_terms(CONTEXTS)
    for i, text in POSTS:
        c = brute.clean(text)
        found, spans = brute.scan(c, syn)
        rest = None if c is None else brute.delete_spans(c, spans)
        assert got[i].synonyms == found
        assert got[i].rest == rest
        assert got[i].contexts == brute.scan(rest, terms)[0]


def test_empty_term_fails_the_run(spark):
    teams = spark.createDataFrame([(0, "A", "A", ["a", ""])], "ord int, name string, tag string, synonyms array<string>")
    ctx = spark.createDataFrame(CONTEXTS, "ord int, term string")
    with pytest.raises(DictionaryError):
        load_lexicon(teams, ctx)


def test_mentions_of_odd_tables(spark, odd):
    teams = read_table(spark, odd, "teams")
    ctx = read_table(spark, odd, "context_terms")
    posts = read_table(spark, odd, "posts")
    lex = load_lexicon(teams, ctx)
    got = [
        (int(r.tweet_id), r.team, tuple(r.contexts), tuple((w.word, w["count"]) for w in r.words_count))
        for r in mentions(posts, lex).collect()
    ]
    want = brute.mentions(
        [(r.id, r.text) for r in posts.select("id", "text").collect()],
        [(r.ord, r.name, r.tag, list(r.synonyms or [])) for r in teams.collect()],
        [(r.ord, r.term) for r in ctx.collect()],
    )
    assert _norm(got) == _norm(want)
