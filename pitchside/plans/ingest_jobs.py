"""Ingest jobs: the search filters over the post archive, poll caps and
summaries, the replay of archived polls, and publishing raw messages."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import ingest as I
from pitchside.operators.archive import merge_copies, post_copies
from pitchside.operators.polls import poll_outcomes
from pitchside.plans.common import posts, table, team_lexicon
from pitchside.session import existing, new_run_dir
from pitchside.sources import wire

# Defaults of the first poll: an instant near the end of the archive.
DEFAULT_AS_OF = "2026-05-31T00:00:00Z"


def keyword_search(spark: SparkSession, folder: str) -> DataFrame:
    """(id): posts naming any synonym as whole words, case-insensitively."""
    return posts(spark, folder).where(I.keyword_match(team_lexicon(spark, folder))).select("id")


def language_filter(spark: SparkSession, folder: str, lang: str | None = "pt") -> DataFrame:
    """(id, lang): posts in one language; an empty language keeps all."""
    return posts(spark, folder).where(I.language_condition(lang)).select("id", "lang")


def repost_filter(spark: SparkSession, folder: str, enabled: bool = True) -> DataFrame:
    """(id): posts that are not reposts (when enabled)."""
    return posts(spark, folder).where(I.repost_condition(enabled)).select("id")


def lookback_filter(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, lookback: dt.timedelta = dt.timedelta(seconds=10)
) -> DataFrame:
    """(id, created_at): posts created no earlier than as_of minus lookback."""
    return posts(spark, folder).where(I.lookback_condition(as_of, lookback)).select("id", "created_at")


def cursor_filter(spark: SparkSession, folder: str, since_id: int | None = None) -> DataFrame:
    """(id): posts above the cursor; by default the median distinct post id."""
    p = posts(spark, folder)
    if since_id is None:
        since_id = I.median_distinct_id(p)
        if since_id is None:
            return p.select("id").where(F.lit(False))
    return p.where(I.cursor_condition(since_id)).select("id")


def increment_cap(spark: SparkSession, folder: str, n: int | None = 100) -> DataFrame:
    """(rank, id, created_at): at most n posts, newest first."""
    return I.cap_increment(posts(spark, folder), n)


def increment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """(result_count, newest_id) over the posts."""
    return I.increment_meta(posts(spark, folder))


def ingest_selection(
    spark: SparkSession,
    folder: str,
    as_of: str = DEFAULT_AS_OF,
    lookback: dt.timedelta = dt.timedelta(days=1),
    since_id: int | None = None,
) -> DataFrame:
    """(id, created_at, text): the search as one filter over archived posts."""
    sel = I.select_for_ingest(posts(spark, folder), team_lexicon(spark, folder), as_of, lookback, since_id)
    return sel.select("id", "created_at", "text")


def search_start_time(spark: SparkSession, folder: str, lookback_seconds: int = 10) -> DataFrame:
    """(request_id, start_time, end_day) for every logged request instant."""
    return I.search_bounds(table(spark, folder, "report_requests"), lookback_seconds)


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """(poll, page_id, accepted, cursor_after): archived polls replayed in order."""
    return I.replay_polls(table(spark, folder, "search_pages"))


def publish_messages(messages: DataFrame, path: str, extra: list[str] | None = None) -> None:
    """Append raw messages (no key, UTF-8 JSON value) to a landed-topic folder;
    ``extra`` columns travel alongside as message metadata."""
    extra = extra or []
    messages.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary"), *extra).write.mode(
        "append"
    ).parquet(path)


def publish_run(
    spark: SparkSession, messages: DataFrame, topic_path: str | None, extra: list[str] | None = None
) -> tuple[DataFrame, str]:
    """Publish ``messages``, to ``topic_path`` too if given.  Returns just these as read back, and the topic's folder."""
    path = new_run_dir(spark, "raw-topic")
    publish_messages(messages, path, extra)
    written = spark.read.parquet(path)
    if topic_path:
        publish_messages(written, topic_path, extra)
    return written, topic_path or path


def publish_posts(spark: SparkSession, folder: str, topic_path: str | None = None, **selection) -> DataFrame:
    """Publish the ingest selection as raw messages and return them decoded back:
    (id, created_at, text)."""
    sel = ingest_selection(spark, folder, **selection)
    back, _ = publish_run(spark, sel.select(wire.encode_post("created_at", "id", "text").alias("value")), topic_path)
    return wire.decode_posts(back).select("id", "created_at", "text")


def ingest_search_pages(spark: SparkSession, folder: str, topic_path: str | None = None) -> DataFrame:
    """Publish every post of the archived non-empty pages as a raw message and
    return them decoded back with their page: (page_id, id, created_at, text).

    The cursor from which the next run polls is reported beside the messages, see ``ingest_with_cursor``."""
    return ingest_with_cursor(spark, folder, topic_path)[0]


def ingest_with_cursor(
    spark: SparkSession, folder: str, topic_path: str | None = None
) -> tuple[DataFrame, Decimal | None]:
    """The rows of ``ingest_search_pages`` and the cursor from which the next run polls.

    Each run also appends (cursor, published_at) to the folder named as the topic's with ``-cursor`` added, once its
    messages are published."""
    found = wire.unnest_search_pages(table(spark, folder, "search_pages"))
    messages = found.select("page_id", wire.encode_post("created_at", "id", "text").alias("value"))
    back, topic = publish_run(spark, messages, topic_path, ["page_id"])
    cursor = I.final_cursor(incremental_ingest(spark, folder))
    report = spark.range(1).select(
        F.lit(cursor).cast("decimal(19,0)").alias("cursor"), F.current_timestamp().alias("published_at")
    )
    report.write.mode("append").parquet(topic.rstrip("/") + "-cursor")
    return wire.decode_posts(back, keep=["page_id"]).select("page_id", "id", "created_at", "text"), cursor


def recover_lost_posts(spark: SparkSession, folder: str, topic_path: str | None = None) -> DataFrame:
    """(id, created_at, text): posts that the collector lost because more matched than one response holds.

    They are taken from the archive and published as raw messages, to ``topic_path`` if given.  What that topic
    has already counts as received, so a second run publishes nothing.
    """
    pages = table(spark, folder, "search_pages")
    received = wire.unnest_search_pages(pages).select("id")
    if topic_path and existing(spark, topic_path):
        received = received.unionByName(wire.decode_posts(spark.read.parquet(topic_path)).select("id"))
    found = posts(spark, folder).where(I.language_condition() & I.repost_condition())
    lost = I.lost_posts(found, I.poll_gaps(pages), received, I.keyword_match(team_lexicon(spark, folder)))
    back, _ = publish_run(spark, lost.select(wire.encode_post("created_at", "id", "text").alias("value")), topic_path)
    return wire.decode_posts(back).select("id", "created_at", "text")


def merge_archives(
    spark: SparkSession, folder: str, archive_path: str | None = None, no_id_path: str | None = None
) -> DataFrame:
    """(id, created_at, text, first_seen, last_seen, copies): the post archive, the raw topic and the archived search
    responses as one archive with a row per post, written to ``archive_path``.

    Copies without an id go to ``no_id_path`` with their source, nothing else being known to tell them apart.  Both
    are new folders when not given.
    """
    raw = wire.decode_posts(table(spark, folder, "raw_messages"), keep=["timestamp"])
    found = wire.unnest_search_pages(table(spark, folder, "search_pages"), keep=["requested_at"])
    copies = (
        post_copies(posts(spark, folder), "collected_at", "archive")
        .unionByName(post_copies(raw, "timestamp", "raw topic"))
        .unionByName(post_copies(found, "requested_at", "search"))
    )
    path = archive_path or new_run_dir(spark, "archive")
    copies.where("id is null").write.parquet(no_id_path or new_run_dir(spark, "copies-without-id"))
    merge_copies(copies).write.parquet(path)
    return spark.read.parquet(path)


def poll_settings(
    spark: SparkSession,
    folder: str,
    sleep_seconds: tuple[int, ...] = (5, 10, 60, 3600, 86400),
    max_results: tuple[int, ...] = (10, 50, 100),
) -> DataFrame:
    """(sleep_seconds, max_results, collected, lost): how many of the posts that the search finds each setting of the
    collector would have collected and lost for good.  A post counts once, at its earliest time."""
    wanted = posts(spark, folder).where(I.language_condition() & I.repost_condition())
    wanted = wanted.where(I.keyword_match(team_lexicon(spark, folder)))
    created = wanted.groupBy("id").agg(F.min("created_at").alias("created_at"))
    return poll_outcomes(created, sleep_seconds, max_results)
