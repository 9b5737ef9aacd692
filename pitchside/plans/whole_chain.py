"""The whole chain in one run, from archived search responses to the dashboard's answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import reports as R
from pitchside.plans.common import lexicon, names, table
from pitchside.plans.ingest_jobs import publish_run
from pitchside.session import new_run_dir, snapshot
from pitchside.sources import serving as S
from pitchside.sources import wire
from pitchside.streaming.enrich import enrich_messages


def collect_to_dashboard(
    spark: SparkSession,
    folder: str,
    start: dt.date | str = "2026-03-01",
    end: dt.date | str = "2026-06-01",
    topic_path: str | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """(section, rank, label, n): the dashboard page for all teams over what the archived search responses hold.

    Every returned post is published as a raw message, the messages are tagged, and the mentions are appended to the
    serving table at ``table_path`` (a new one when not given), from which alone the page is made.  The dictionaries
    are checked before anything is written.
    """
    lex = lexicon(spark, folder)
    found = wire.unnest_search_pages(table(spark, folder, "search_pages"))
    messages, _ = publish_run(spark, found.select(wire.encode_post("created_at", "id", "text").alias("value")), topic_path)
    path = table_path or new_run_dir(spark, "serving")
    S.append_mentions(enrich_messages(messages, lex), path)
    stored = snapshot(R.filter_mentions(S.read_mentions(spark, path), start, end, None))
    page = R.report_set(stored, names(spark, folder), team_chosen=False)
    return page.withColumn("rank", F.coalesce("rank", F.lit(1)))
