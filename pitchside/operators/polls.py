"""What other settings of the collector would have collected."""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def poll_outcomes(created: DataFrame, sleep_seconds: Sequence[int], max_results: Sequence[int]) -> DataFrame:
    """(sleep_seconds, max_results, collected, lost) for each pair of settings.

    ``created`` has one row per post with ``created_at``.  Polls take place at the whole multiples of the sleep time
    since 1970; each sees the posts since the poll before and collects the newest ones up to the limit.  The
    others are lost, since the next poll starts after the newest.

    Posts are counted once, in steps of the greatest common divisor of the sleep times; all settings are worked out
    from these counts.
    """
    step = gcd(*sleep_seconds)
    steps = created.where(F.col("created_at").isNotNull()).groupBy(
        F.floor(F.unix_micros("created_at") / (step * 1_000_000)).alias("step")
    )
    counted = steps.agg(F.count(F.lit(1)).alias("n"))
    per_poll = counted.select(F.explode(F.array(*map(F.lit, sleep_seconds))).alias("sleep_seconds"), "step", "n")
    poll = F.floor(F.col("step") * step / F.col("sleep_seconds")).alias("poll")
    seen = per_poll.groupBy("sleep_seconds", poll).agg(F.sum("n").alias("n"))

    # Every pair has a row, even if there is no post at all.
    nothing = created.sparkSession.createDataFrame([(s, 0) for s in sleep_seconds], "sleep_seconds int, n bigint")
    limited = seen.select("sleep_seconds", "n").unionByName(nothing).select(
        "sleep_seconds", "n", F.explode(F.array(*map(F.lit, max_results))).alias("max_results")
    )
    collected = F.least("n", F.col("max_results").cast("bigint"))
    return limited.groupBy("sleep_seconds", "max_results").agg(
        F.sum(collected).alias("collected"), F.sum(F.col("n") - collected).alias("lost")
    )
