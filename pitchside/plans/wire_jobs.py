"""Jobs over the message formats: decoding, validation, encoding and round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.plans.common import post_mentions, posts, table
from pitchside.session import new_run_dir, snapshot
from pitchside.sources import wire


def parse_raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """(partition, offset, created_at, id, text): every raw message decoded."""
    raw = table(spark, folder, "raw_messages")
    return wire.decode_posts(raw, keep=["partition", "offset"]).drop("parsed")


def raw_message_validation(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """(status, n, first_partition, first_offset) per class of raw message.

    Messages that cannot become posts are first written, with their position
    and raw value, to ``quarantine_path`` (a new folder under the shared
    folder when not given).  Every message is parsed once: counts and quarantine
    are taken from the same snapshot, which holds no values of good messages.
    """
    raw = table(spark, folder, "raw_messages")
    bad_value = F.when(F.col("status") != "ok", F.col("value"))
    classified = snapshot(wire.classify_raw(raw).withColumn("value", bad_value))
    wire.quarantine(classified, quarantine_path or new_run_dir(spark, "quarantine"))
    return wire.validation_counts(classified)


def raw_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """(id, created_at, text): posts encoded as raw messages and decoded back."""
    msgs = posts(spark, folder).select(wire.encode_post("created_at", "id", "text").alias("value"))
    return wire.decode_posts(msgs).select("id", "created_at", "text")


def mention_encode(spark: SparkSession, folder: str) -> DataFrame:
    """(tweet_id, value): every mention as one enriched-topic JSON message."""
    m = post_mentions(spark, folder)
    return m.select("tweet_id", wire.encode_mention(m).alias("value"))


def mention_decode(spark: SparkSession, folder: str) -> DataFrame:
    """(offset, created_at, tweet_id, words_count, contexts, team, created_date)."""
    return wire.decode_mentions(table(spark, folder, "mention_messages"), keep=["offset"])


def mention_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """(created_at, tweet_id, team, created_date): mentions encoded and decoded."""
    m = post_mentions(spark, folder)
    msgs = m.select(wire.encode_mention(m).alias("value"))
    return wire.decode_mentions(msgs).select("created_at", "tweet_id", "team", "created_date")


def search_page_unnest(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, id, created_at, text): one row per post of each non-empty page."""
    return wire.unnest_search_pages(table(spark, folder, "search_pages"))

