"""Dictionaries supplied as JSON files (made up for the tests), and synonyms missed for their accents."""

from __future__ import annotations

import json
import random
import unicodedata

import pytest
from pyspark.errors import AnalysisException

from pitchside.functions.text import unaccent
from pitchside.operators.diagnostics import missed_spellings
from pitchside.plans.dictionary_jobs import mentions_with_files
from pitchside.sources.lexicon import DictionaryError, load_lexicon, read_contexts_json, read_teams_json
from tests import brute

TEAMS = [
    {"synonyms": ["santo azul", '"São João"'], "name": "São João", "tag": "joao", "colour": "blue"},
    {"tag": "azul", "name": "Azul", "synonyms": ["azul", "grêmio azul"]},
]


@pytest.fixture
def write(tmp_path):
    def to_file(value, name="file.json"):
        path = tmp_path / name
        path.write_text(value if isinstance(value, str) else json.dumps(value, ensure_ascii=False, indent=1), "utf-8")
        return str(path)

    return to_file


def test_files_are_read_in_their_order(spark, write):
    teams = read_teams_json(spark, write(TEAMS)).orderBy("ord").collect()
    assert [tuple(r) for r in teams] == [(i, t["name"], t["tag"], t["synonyms"]) for i, t in enumerate(TEAMS)]
    terms = read_contexts_json(spark, write("﻿" + json.dumps(["gol", "gol", "Éxito"]))).orderBy("ord").collect()
    assert [tuple(r) for r in terms] == [(0, "gol"), (1, "gol"), (2, "Éxito")]


def test_swapped_entries_change_which_team_is_found(spark, write, tmp_path):
    posts = [(1, "2026-04-01 00:00:00", "Santo Azul gol")]
    df = spark.createDataFrame(posts, "id long, created_at string, text string").selectExpr(
        "id", "cast(created_at as timestamp) created_at", "text"
    )
    df.write.parquet(str(tmp_path / "posts.parquet"))
    contexts = write(["gol"], "contexts.json")
    for teams, tag in ((TEAMS, "joao"), (TEAMS[::-1], "joao"), ([{**TEAMS[1], "synonyms": ["santo", "azul"]}, TEAMS[0]], "azul")):
        rows = mentions_with_files(spark, str(tmp_path), write(teams), contexts).collect()
        assert {r.team for r in rows} == {tag}


@pytest.mark.parametrize(
    "teams",
    ["{}", "", "[", "[] trailing", '"x"', [], [1], [{"tag": "a", "name": "A"}], [{"tag": "a", "synonyms": ["a"]}],
     [{"name": "A", "synonyms": ["a"]}], [{"tag": "a", "name": "A", "synonyms": "a"}],
     [{"tag": "a", "name": "A", "synonyms": [None]}], [{"tag": "a", "name": "A", "synonyms": [""]}]],
)
def test_bad_team_files_fail_before_tagging(spark, write, teams):
    with pytest.raises(DictionaryError):
        mentions_with_files(spark, "/no/such/folder", write(teams, "teams.json"), write(["gol"]))


@pytest.mark.parametrize("contexts", ["{}", "", [], [1], ["gol", None], ["gol", ""]])
def test_bad_context_files_fail_before_tagging(spark, write, contexts):
    with pytest.raises(DictionaryError):
        mentions_with_files(spark, "/no/such/folder", write(TEAMS, "teams.json"), write(contexts))


def test_a_missing_file_fails_before_tagging(spark, write):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        mentions_with_files(spark, "/no/such/folder", write(TEAMS) + ".gone", write(["gol"]))


def test_unaccent_keeps_letters_without_a_base(spark):
    texts = ["áÁçñüÿÅŠőǿ", "ßøæþðı×÷", "plain 1\n", None, ""]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(unaccent("t")).collect()]
    assert got == ["aAcnuyASoø", "ßøæþðı×÷", "plain 1\n", None, ""]


def plain(text):
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))


def test_missed_spellings_equal_a_scan_of_every_term(spark):
    rng = random.Random(8)
    teams = [(0, "A", "a", ["são joão", "joao", "grêmio"]), (1, "B", "b", ["azul", "ázul fc", "MAIÚSCULO", "joão"])]
    pieces = ["São João", "sao joao", "joao", "joão", "gremio", "Grémio", "azul", "àzul fc", "azul fc", "maiúsculo", "x"]
    texts = [" ".join(rng.choice(pieces) for _ in range(rng.randint(1, 4))) for _ in range(150)] + [None, ""]
    lex = load_lexicon(spark.createDataFrame(teams, "ord int, name string, tag string, synonyms array<string>"), None)

    want = {}
    synonyms = brute.ordered_synonyms(teams)
    for text in texts:
        clean = brute.clean(text) or ""
        named = {dict(synonyms)[s] for s in brute.scan(clean, [s for s, _ in synonyms])[0]}
        for s, tag in synonyms:
            if plain(s) in plain(clean) and s not in clean and tag not in named:
                want[s, tag] = want.get((s, tag), 0) + 1
    got = missed_spellings(spark.createDataFrame([(t,) for t in texts], "text string"), lex).collect()
    assert {(r.synonym, r.tag): r.n for r in got} == want and len(got) == len(want) > 3
