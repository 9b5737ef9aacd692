"""Keeping a serving table: daily summaries, erasure and repair, on made-up mentions with odd rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pitchside.operators.rollups import summary_totals
from pitchside.session import new_run_dir
from pitchside.sources import serving as S
from pitchside.sources.summaries import read_summaries, refresh_summaries
from tests.compare import spark_rows

DAY = dt.date(2026, 4, 1)


def made_up_mentions(spark, n=300, seed=1):
    """Rows with repeats, nulls in every column, empty lists, repeated contexts and counts that are null."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        time = rng.choice([None, *[dt.datetime(2026, 4, 1 + k, 12, 0, 0, rng.choice([0, 1, 1000])) for k in range(6)]])
        words = [(rng.choice(["gol", "var", None]), rng.choice([None, 1, 2])) for _ in range(rng.randrange(3))]
        contexts = rng.choice([None, [], ["gol"], ["gol", "gol"], ["gol", None]])
        row = (time, rng.choice([None, *range(20)]), rng.choice([None, words]), contexts, rng.choice([None, "a", "b"]))
        rows += [(*row, time and time.date())] * rng.choice([1, 1, 3])
    rows = [(t, None if i is None else Decimal(i), *rest) for t, i, *rest in rows]
    return spark.createDataFrame(rows, S.MENTION_SCHEMA)


def summed(rows):
    """A plain-Python version of the daily summaries."""
    n = Counter()
    for r in rows:
        if r.created_date:
            n[r.created_date, r.team, "count", None] += 1
            for word, count in r.words_count or []:
                n[r.created_date, r.team, "words", word] += count or 0
            for context in set(r.contexts or []):
                n[r.created_date, r.team, "contexts", context] += 1
    return n


def as_counts(summaries):
    rows = summaries.collect()
    found = {(r.created_date, r.team, r.section, r.label): r.n for r in rows}
    assert len(found) == len(rows)
    return found


def test_summaries_follow_the_table(spark):
    path, store = new_run_dir(spark, "t"), new_run_dir(spark, "s")
    assert refresh_summaries(spark, path, store) == [] and read_summaries(spark, store).count() == 0
    first, late = made_up_mentions(spark), made_up_mentions(spark, 5, seed=2)
    S.append_mentions(first, path)
    assert len(refresh_summaries(spark, path, store)) == 6
    assert as_counts(read_summaries(spark, store)) == summed(first.collect())

    S.append_mentions(late, path)
    before = S.files_by_date(spark, path)
    dates = {r.created_date for r in late.collect()} - {None}
    assert set(refresh_summaries(spark, path, store)) == dates and len(dates) < 6
    assert refresh_summaries(spark, path, store) == []
    assert as_counts(read_summaries(spark, store)) == summed(first.collect() + late.collect())
    assert S.files_by_date(spark, path) == before

    S.rewrite_dates(spark, path, [DAY], lambda rows: rows.limit(0))
    assert refresh_summaries(spark, path, store) == [DAY]
    left = [r for r in first.collect() + late.collect() if r.created_date != DAY]
    assert as_counts(read_summaries(spark, store)) == summed(left)

    two_days = [r for r in left if r.created_date in (dt.date(2026, 4, 2), dt.date(2026, 4, 3)) and r.team == "a"]
    totals = Counter()
    for (_, _, section, label), n in summed(two_days).items():
        totals[section, label] += n
    got = summary_totals(read_summaries(spark, store), dt.date(2026, 4, 2), dt.date(2026, 4, 4), "a").collect()
    assert {(r.section, r.label): r.n for r in got} == totals


def test_erasing_posts_rewrites_only_their_dates(spark):
    path, mentions = new_run_dir(spark, "t"), made_up_mentions(spark)
    S.append_mentions(mentions.where("tweet_id is null or tweet_id != 99"), path)
    one_day = mentions.where(F.col("created_date") == DAY).withColumn("tweet_id", F.lit(99).cast("decimal(19,0)"))
    S.append_mentions(one_day, path)
    before = S.files_by_date(spark, path)

    erased = S.erase_posts(spark, path, spark.createDataFrame([(99,), (99,), (None,), (12345,)], "id long"))
    after = S.files_by_date(spark, path)
    assert erased == [DAY] and after[DAY] != before[DAY]
    assert {d: f for d, f in after.items() if d != DAY} == {d: f for d, f in before.items() if d != DAY}
    assert spark_rows(S.read_mentions(spark, path)) == spark_rows(mentions)

    ids = spark.createDataFrame([(i,) for i in (3, 4)], "id long")
    assert None in S.erase_posts(spark, path, ids)
    kept = mentions.where("tweet_id is null or tweet_id not in (3, 4)")
    assert spark_rows(S.read_mentions(spark, path)) == spark_rows(kept)
    before = S.files_by_date(spark, path)
    assert S.erase_posts(spark, path, ids) == [] and S.files_by_date(spark, path) == before


@pytest.mark.parametrize("lost", ["nothing", "a date"])
def test_a_failed_rewrite_is_completed(spark, monkeypatch, lost):
    path, mentions = new_run_dir(spark, "t"), made_up_mentions(spark)
    S.append_mentions(mentions, path)

    def fail(spark_, path_, plan):
        if lost == "a date":  # as if the process died between deleting a date's files and replacing them
            S.read_mentions(spark, path).limit(0).drop("created_date").write.mode("overwrite").parquet(
                f"{path}/created_date={DAY}"
            )
        raise OSError("made up for the test")

    monkeypatch.setattr(S, "_put_in_place", fail)
    with pytest.raises(OSError):
        S.rewrite_dates(spark, path, [DAY, None], lambda rows: rows.where("team = 'a'"))
    monkeypatch.undo()
    S.append_mentions(mentions.limit(0), path)
    want = mentions.where((F.col("created_date") > F.lit(DAY)) | (F.col("team") == "a"))
    assert spark_rows(S.read_mentions(spark, path)) == spark_rows(want)


def test_rows_added_during_a_rewrite_stop_it(spark):
    path, mentions = new_run_dir(spark, "t"), made_up_mentions(spark, 30)
    S.append_mentions(mentions, path)

    def change(rows):
        S._by_date(mentions).write.mode("append").partitionBy("created_date").parquet(path)
        return rows.limit(0)

    with pytest.raises(RuntimeError):
        S.rewrite_dates(spark, path, [DAY], change)
    S.finish_rewrites(spark, path)
    assert spark_rows(S.read_mentions(spark, path)) == spark_rows(mentions.unionByName(mentions))


def test_missing_rows_are_appended_once(spark):
    path, topic = new_run_dir(spark, "t"), made_up_mentions(spark)
    rows, rng = topic.collect(), random.Random(7)
    held = [r for r in rows if rng.random() < 0.6]
    other = made_up_mentions(spark, 10, seed=9).collect()
    S.append_mentions(spark.createDataFrame(held + other, S.MENTION_SCHEMA), path)
    before = S.files_by_date(spark, path)

    added = S.append_missing(spark, topic, path)
    everything, stored = spark_rows(topic), spark_rows(spark.createDataFrame(held + other, S.MENTION_SCHEMA))
    assert spark_rows(added) == everything - stored
    assert spark_rows(S.read_mentions(spark, path)) == stored + (everything - stored)
    after = S.files_by_date(spark, path)
    assert all(set(files) <= set(after[day]) for day, files in before.items())
    assert S.append_missing(spark, topic, path).count() == 0
