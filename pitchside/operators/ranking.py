"""Ranked results: top-k, top-k per group and exact positions over a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.session import snapshot


def top_k(df: DataFrame, order: Sequence[Column], k: int | None, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    With a number, the sort and limit run as one top-k (each task keeps its own k
    best, one task merges them), and the rank is taken over those k rows only.
    ``None`` means all rows; see ``number_rows``.  Ties must be broken by
    ``order`` for the result to be deterministic.
    """
    if k is None:
        return number_rows(df, order, rank)
    if k <= 0:
        return df.limit(0).withColumn(rank, F.lit(None).cast("int"))
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_bounded(df: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Rank every row of a result whose size is bounded by a dictionary
    (contexts, teams), so a single ordered window is cheap."""
    return df.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int | None,
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group with a 1-based ``rank`` within the group.

    Spark plans ``row_number() <= k`` as a partial group limit before the shuffle,
    so a hot group sends at most k rows per task, never all of its rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank, F.row_number().over(w).cast("int"))
    if k is None:
        return ranked
    return ranked.where(F.col(rank) <= k)


def number_rows(df: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Exact 1-based positions of all rows in ``order``, without a single-task window.

    The rows are range-partitioned and sorted, tagged with their partition and a
    per-partition sequence, and written to the reliable checkpoint folder so that
    both uses below see the same partitioning.  A table with one row per
    partition gives each partition its offset.
    """
    tagged = (
        df.orderBy(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__seq", F.monotonically_increasing_id())
    )
    tagged = snapshot(tagged)
    sizes = tagged.groupBy("__part").agg(
        F.count("*").alias("__n"), F.min("__seq").alias("__first")
    )
    # One row per partition: a bounded table, ranked by a single window.
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(
                Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("__part", "__first", "__offset")
    out = tagged.join(F.broadcast(offsets), "__part")
    return out.withColumn(
        rank, (F.col("__offset") + F.col("__seq") - F.col("__first") + 1).cast("bigint")
    ).drop("__part", "__seq", "__first", "__offset")


def running_total(df: DataFrame, order: Sequence[Column], value: str, total: str) -> DataFrame:
    """Add ``total``, the sum of ``value`` over all rows up to each one in ``order``, without a single-task window.

    As in ``number_rows`` the sorted rows are written once, and one row per partition carries the sum onwards.
    """
    tagged = snapshot(df.orderBy(*order).withColumn("__part", F.spark_partition_id()))
    sums = tagged.groupBy("__part").agg(F.sum(value).alias("__sum"))
    earlier = F.sum("__sum").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    carried = sums.select("__part", F.coalesce(earlier, F.lit(0)).alias("__before"))
    within = Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = tagged.withColumn("__within", F.sum(value).over(within)).join(F.broadcast(carried), "__part")
    return out.withColumn(total, F.col("__before") + F.col("__within")).drop("__part", "__before", "__within")
