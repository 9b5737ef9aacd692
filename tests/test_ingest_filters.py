"""The search filters against hand-made posts, and what reaches the Parquet scan."""

from __future__ import annotations

import datetime as dt

import pytest
from pitchside.plans import dictionary_jobs, ingest_jobs, text_jobs
from pitchside.sources.lexicon import DictionaryError, load_lexicon


@pytest.fixture(scope="module")
def made_up(spark):
    rows = [(1, "pt", False), (2, "pt", True), (3, "PT", None), (4, None, None), (5, "es", False)]
    return spark.createDataFrame(rows, "id long, lang string, is_repost boolean")


def _ids(df):
    return sorted(r.id for r in df.collect())


@pytest.mark.parametrize(("job", "pushed"), [("language_filter", "EqualTo(lang,pt)"), ("repost_filter", "is_repost")])
def test_filters_reach_the_scan(spark, tiny, job, pushed):
    plan = getattr(ingest_jobs, job)(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PushedFilters") :].split("ReadSchema")[0]
    assert pushed in filters


def _tables(spark, folder, synonym):
    teams = [(0, "Real", "REA", [synonym])]
    spark.createDataFrame(teams, "ord int, name string, tag string, synonyms array<string>").write.parquet(
        f"{folder}/teams.parquet"
    )
    spark.createDataFrame([(0, "")], "ord int, term string").write.parquet(f"{folder}/context_terms.parquet")


def test_team_jobs_do_not_need_valid_contexts(spark, tmp_path):
    _tables(spark, tmp_path, "real")
    assert [tuple(r) for r in text_jobs.team_synonyms(spark, str(tmp_path)).collect()] == [(0, "real", "REA")]
    with pytest.raises(DictionaryError):
        text_jobs.context_list(spark, str(tmp_path))
    with pytest.raises(DictionaryError):
        dictionary_jobs.dictionary_validation(spark, str(tmp_path))


def test_large_dictionaries_are_accepted(spark):
    teams = spark.range(25_000).selectExpr(
        "cast(id as int) ord", "concat('n', id) name", "concat('t', id) tag", "array(concat('team', id)) synonyms"
    )
    assert len(load_lexicon(teams, None).synonyms) == 25_000
