"""Daily summaries kept beside a serving table, so that reports over any days read no mentions.

The store is a folder of its own with two parts:

* ``days/run=.../created_date=...``: the summaries that each run made, by date;
* ``state/version=...``: for each date, the run whose summaries count and a digest of the names of the mention
  files that they were made from.

A run sums up the dates whose files have changed since, then writes a new version of the state.  Readers follow the
latest version, so that they never see half a run, and a run that fails leaves the store as it was.  Runs must follow
one another.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.rollups import daily_summary
from pitchside.session import existing
from pitchside.sources.serving import files_by_date, read_mentions

SUMMARY_SCHEMA = "team string, section string, label string, n bigint, run string, created_date date"
STATE_SCHEMA = "created_date date, digest string, run string, version bigint"


def _state(spark: SparkSession, store: str) -> tuple[int, dict[dt.date, tuple[str, str]]]:
    """The latest version and its (digest, run) for each date."""
    if not existing(spark, f"{store}/state/version=*"):
        return 0, {}
    # One row per date and version.
    states = spark.read.schema(STATE_SCHEMA).parquet(f"{store}/state")
    latest = states.agg(F.max("version")).first()[0] or 0
    rows = states.where(F.col("version") == latest).collect()
    return latest, {r.created_date: (r.digest, r.run) for r in rows if r.created_date}


def refresh_summaries(spark: SparkSession, mentions_path: str, store: str) -> list[dt.date]:
    """Bring the summaries in ``store`` up to date with the serving table, which is only read.

    Returns the dates that were summed up: those with new, replaced or removed files, late rows included.  Rows
    without a date are left out.
    """
    version, known = _state(spark, store)
    files = files_by_date(spark, mentions_path)
    digests = {
        day: hashlib.sha256("\n".join(sorted(names)).encode()).hexdigest() for day, names in files.items() if day
    }
    changed = sorted(day for day, digest in digests.items() if known.get(day, ("", ""))[0] != digest)
    if not changed and digests.keys() == known.keys():
        return []
    run = uuid.uuid4().hex
    if changed:
        rows = read_mentions(spark, mentions_path).where(F.col("created_date").isin(changed))
        daily_summary(rows).write.partitionBy("created_date").parquet(f"{store}/days/run={run}")
    state = [(day, digest, run if day in changed else known[day][1]) for day, digest in digests.items()]
    # A store for a table that lost all its dates keeps one row without a date, so that the version exists.
    state = spark.createDataFrame(state or [(None, "", run)], "created_date date, digest string, run string")
    state.coalesce(1).write.mode("append").parquet(f"{store}/state/version={version + 1}")
    return sorted({*changed, *(known.keys() - digests.keys())})


def read_summaries(spark: SparkSession, store: str) -> DataFrame:
    """(created_date, team, section, label, n): the summaries that count."""
    _, known = _state(spark, store)
    columns = ["created_date", "team", "section", "label", "n"]
    if not known:
        return spark.createDataFrame([], SUMMARY_SCHEMA).select(*columns)
    valid = spark.createDataFrame([(day, run) for day, (_, run) in known.items()], "created_date date, run string")
    days = spark.read.schema(SUMMARY_SCHEMA).parquet(f"{store}/days")
    # One row per date: small enough to broadcast, and it prunes the folders that are read.
    return days.join(F.broadcast(valid), ["created_date", "run"]).select(*columns)
