"""The serving table: mention rows stored as Parquet, partitioned by UTC date.

Appends never merge or replace rows (mentions have no business key), a scan
for a date range names the partition column so that only those days' folders
are listed and read, and the layout job rewrites a table clustered by team and
time inside each day, so that a team filter skips most row groups.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.session import existing, snapshot

MENTION_SCHEMA = T.StructType(
    [
        T.StructField("created_at", T.TimestampType()),
        T.StructField("tweet_id", T.DecimalType(19, 0)),
        T.StructField(
            "words_count",
            T.ArrayType(
                T.StructType(
                    [T.StructField("word", T.StringType()), T.StructField("count", T.IntegerType())]
                )
            ),
        ),
        T.StructField("contexts", T.ArrayType(T.StringType())),
        T.StructField("team", T.StringType()),
        T.StructField("created_date", T.DateType()),
    ]
)
MENTION_COLUMNS = [f.name for f in MENTION_SCHEMA.fields]


def _by_date(mentions: DataFrame) -> DataFrame:
    """Rows of one date brought together, so that each date gets few files; Spark splits large
    dates and joins small ones."""
    return mentions.select(*MENTION_COLUMNS).hint("rebalance", "created_date")


def append_mentions(mentions: DataFrame, path: str) -> None:
    """Append mention rows; rows with a null date go to the null partition."""
    finish_rewrites(mentions.sparkSession, path)
    _by_date(mentions).write.mode("append").partitionBy("created_date").parquet(path)


def overwrite_mentions(mentions: DataFrame, path: str) -> None:
    """Replace the whole table with these mention rows."""
    _by_date(mentions).write.mode("overwrite").partitionBy("created_date").parquet(path)


def read_mentions(spark: SparkSession, path: str) -> DataFrame:
    """The serving table with its declared schema (no inference pass)."""
    return spark.read.schema(MENTION_SCHEMA).parquet(path).select(*MENTION_COLUMNS)


def scan_range(spark: SparkSession, path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Mentions with created_at in [start, end) UTC, reading only the partitions
    of those days; the partition predicate is stated explicitly."""
    from pitchside.operators.reports import range_condition

    m = read_mentions(spark, path)
    return m.where(range_condition(m, start, end))


# Rows per output file of the layout job; a day is cut into files of about this many rows.
LAYOUT_ROWS_PER_FILE = 1_000_000


def rewrite_layout(mentions: DataFrame, path: str, rows_per_file: int = LAYOUT_ROWS_PER_FILE) -> None:
    """Write ``mentions`` to a new ``path``, partitioned by date and sorted by
    team then created_at inside each file.

    A range shuffle on (created_date, team, created_at) keeps each day's rows in
    neighbouring tasks and splits a hot day or team across several of them; it
    never sends one key to one task.
    """
    keys = ["created_date", "team", "created_at"]
    ordered = mentions.select(*MENTION_COLUMNS).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).partitionBy(
        "created_date"
    ).parquet(path)


# How Spark names the folder of rows without a date.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"
# Rewrites that were planned, with the rows to be put in place; readers of the table skip this folder.
REWRITES = "_rewrites"


def files_by_date(spark: SparkSession, path: str) -> dict[dt.date | None, list[str]]:
    """The names of the table's files for each date.  A file is never changed, so that equal names mean equal rows."""
    found = defaultdict(list)
    for file in read_mentions(spark, path).inputFiles() if existing(spark, path) else []:
        day, name = re.search(r"created_date=([^/]+)/([^/]+)$", file).groups()
        found[None if day == NO_DATE else dt.date.fromisoformat(day)].append(name)
    return dict(found)


def _on_dates(df: DataFrame, dates: Collection[dt.date | None]) -> DataFrame:
    """Rows of the given dates, by a filter on the partitions."""
    days = [d for d in dates if d is not None]
    chosen = F.col("created_date").isin(days) if days else F.lit(False)
    return df.where(chosen | F.col("created_date").isNull() if None in dates else chosen)


def rewrite_dates(
    spark: SparkSession, path: str, dates: Collection[dt.date | None], change: Callable[[DataFrame], DataFrame]
) -> None:
    """Replace the rows of some dates by what ``change`` makes of them; other dates keep their files.

    The new rows are first written beside the table as a plan.  If putting them in place fails part-way, the plan
    still holds them all, and ``finish_rewrites`` or the next append or rewrite completes it.  Rows that are added to
    these dates while the plan is made fail the rewrite, before the table is touched.
    """
    finish_rewrites(spark, path)
    if not dates:
        return
    before = files_by_date(spark, path)
    plan = f"{path.rstrip('/')}/{REWRITES}/{uuid.uuid4().hex}"
    _by_date(change(_on_dates(read_mentions(spark, path), dates))).write.partitionBy("created_date").parquet(f"{plan}/rows")
    after = files_by_date(spark, path)
    if any(before.get(d) != after.get(d) for d in dates):
        raise RuntimeError(f"{path} was changed while {plan} was made; nothing was replaced")
    # The list of dates makes the plan valid.
    days = spark.createDataFrame([(d,) for d in dates], "created_date date")
    days.coalesce(1).write.parquet(f"{plan}/dates")
    _put_in_place(spark, path, plan)


def finish_rewrites(spark: SparkSession, path: str) -> None:
    """Complete the rewrites of a table that were planned but not known to have ended."""
    plans = f"{path.rstrip('/')}/{REWRITES}/*"
    done = {p.rsplit("/", 2)[0] for p in existing(spark, f"{plans}/done/_SUCCESS")}
    for dates in existing(spark, f"{plans}/dates/_SUCCESS"):
        plan = dates.rsplit("/", 2)[0]
        if plan not in done:
            _put_in_place(spark, path, plan)


def _put_in_place(spark: SparkSession, path: str, plan: str) -> None:
    """Replace the planned dates.  Doing so again after a failure gives the same table."""
    days = spark.read.parquet(f"{plan}/dates")
    rows = read_mentions(spark, f"{plan}/rows")
    writer = _by_date(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("created_date").parquet(path)
    # A date without any row left is replaced by an empty file.
    left = {r.created_date for r in rows.select("created_date").distinct().collect()}
    for day in {r.created_date for r in days.collect()} - left:
        folder = f"{path.rstrip('/')}/created_date={NO_DATE if day is None else day.isoformat()}"
        rows.drop("created_date").limit(0).coalesce(1).write.mode("overwrite").parquet(folder)
    days.limit(0).write.parquet(f"{plan}/done")


def erase_posts(spark: SparkSession, path: str, ids: DataFrame) -> list[dt.date | None]:
    """Delete every stored mention of the posts in ``ids`` (id), whatever its team or date.

    Only the dates that hold such mentions are rewritten, see ``rewrite_dates``; they are returned.
    """
    finish_rewrites(spark, path)
    erased = snapshot(ids.select(F.col("id").cast("decimal(19,0)").alias("tweet_id")).distinct())
    stored = read_mentions(spark, path).select("created_date", "tweet_id")
    hit = stored.join(erased, "tweet_id", "left_semi").select("created_date").distinct()
    # One row per date that a post was written on.
    dates = [r.created_date for r in hit.collect()]
    rewrite_dates(spark, path, dates, lambda rows: rows.join(erased, "tweet_id", "left_anti"))
    return dates


def missing_rows(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """The mention rows that ``stored`` holds less often than ``expected``, as often as they are missing.

    Rows are equal if all columns are, null equal to null.  Digests stand for them, and are counted before they are
    shuffled; only missing rows are moved whole, once each.
    """
    # JSON keeps apart null and empty lists, but cuts times to milliseconds.
    whole = F.to_json(
        F.struct(F.unix_micros("created_at").alias("t"), *[c for c in MENTION_COLUMNS if c != "created_at"]),
        {"ignoreNullFields": "false"},
    )
    digest = F.sha2(whole, 256).alias("digest")
    wanted = expected.select(*MENTION_COLUMNS, digest)
    counts = wanted.select("digest", F.lit(1).alias("n")).unionByName(stored.select(digest, F.lit(-1).alias("n")))
    missing = counts.groupBy("digest").agg(F.sum("n").alias("n")).where(F.col("n") > 0)
    row = F.first(F.struct(*MENTION_COLUMNS)).alias("row")
    rows = wanted.join(missing, "digest").groupBy("digest").agg(row, F.first("n").alias("n"))
    return rows.select(F.explode(F.sequence(F.lit(1), "n")), "row").select("row.*")


def append_missing(spark: SparkSession, expected: DataFrame, path: str) -> DataFrame:
    """Append to the table the rows of ``expected`` that it lacks, and return them.

    The rows already there stay as they are.  Running it again appends nothing, also after a failed run."""
    missing = snapshot(missing_rows(expected, read_mentions(spark, path)))
    append_mentions(missing, path)
    return missing
