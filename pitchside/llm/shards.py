"""Weighted rendezvous hashing of record keys over output shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.common import saved, unused

#: Counting cells per shard; a cell is numbered on its own, so each holds a
#: few hundred thousand of 10^10 records in 16 shards.
CELLS = 4096


def _bid(keys: list[Column], shard: int, weight: float) -> Column:
    """What ``shard`` offers for a record: -weight / ln(u), u uniform in (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(*keys, F.lit(shard)), 11)
    return F.struct(
        (-F.lit(float(weight)) / F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53)))).alias("bid"),
        F.lit(shard).alias("shard"),
    )


def shard_of(keys: list[Column], weights: list[float]) -> Column:
    """The shard with the highest bid for a record.

    A record's keys and the weights alone decide.  A shard gets records in
    proportion to its weight.  Adding a shard moves records only into it, and
    removing one moves only its own.  Null keys hash as a value of their own.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive numbers, one per shard")
    bids = [_bid(keys, i, w) for i, w in enumerate(weights)]
    return F.greatest(*bids, bids[0])["shard"]


def place(
    df: DataFrame, keys: list[str], weights: list[float], spread: list[str], grown: float | None = None
) -> DataFrame:
    """``df`` with its ``shard``, its ``slot`` there and, if ``grown`` gives the
    weight of one more shard, its ``grown_shard`` with that shard added.

    Slots number the records of each shard from 0 without gaps.  They come
    from counts per cell of a shard, so no task sees a whole shard.  ``spread``
    names the columns that, with the keys, deal records to cells and order
    them there; a repeated key is thereby split if its rows differ.  Rows alike in
    all these columns get slots of their own in any order.  Columns of ``df`` with
    the new names are replaced.
    """
    key = [df[k] for k in keys]
    more = F.lit(None).cast("int") if grown is None else shard_of(key, [*weights, grown])
    cell = F.pmod(F.xxhash64(*key, *[df[c] for c in spread], F.lit("cell")), F.lit(CELLS)).cast("int")
    cells, start = unused(df, "cell", "start")
    placed = df.withColumns({"shard": shard_of(key, weights), "grown_shard": more, cells: cell})
    placed = saved(placed, "shards")
    before = Window.partitionBy("shard").orderBy(cells).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", cells)
        .count()
        .select("shard", cells, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(start))
    )
    inside = Window.partitionBy("shard", cells).orderBy(*keys, *spread)
    # The starts have at most CELLS rows per shard, whatever the input.
    return (
        placed.join(F.broadcast(starts), ["shard", cells])
        .withColumn("slot", F.col(start) + F.row_number().over(inside) - 1)
        .drop(cells, start)
    )
