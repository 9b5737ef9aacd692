"""One archive of posts from all copies that were ever collected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPY_COLUMNS = ["id", "created_at", "text", "arrived"]


def post_copies(df: DataFrame, arrived: str, source: str) -> DataFrame:
    """(id, created_at, text, arrived, source) of one source's copies; ``arrived`` names its arrival time."""
    return df.select(
        F.col("id").cast("decimal(19,0)").alias("id"),
        "created_at",
        "text",
        F.col(arrived).alias("arrived"),
        F.lit(source).alias("source"),
    )


def merge_copies(copies: DataFrame) -> DataFrame:
    """(id, created_at, text, first_seen, last_seen, copies): one row per id.

    Time and text are those of the copy that arrived last, even if null there; among several, of the one with the
    greatest time and then text, null being the lowest.  Copies without an id are left out.  Everything comes from one
    aggregation that starts before the shuffle, so that a post with very many copies sends few rows.
    """
    latest = F.max(F.struct("arrived", "created_at", "text"))
    merged = copies.where(F.col("id").isNotNull()).groupBy("id").agg(
        latest.alias("latest"), F.min("arrived").alias("first_seen"), F.count(F.lit(1)).alias("copies")
    )
    return merged.select(
        "id", "latest.created_at", "latest.text", "first_seen", F.col("latest.arrived").alias("last_seen"), "copies"
    )
