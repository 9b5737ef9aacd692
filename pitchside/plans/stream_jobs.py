"""Ready-made streaming jobs over message folders (or a broker).

Most jobs run until the input that has arrived is processed
(``availableNow``), so the same call serves a scheduled run and a test; run it
again on the same checkpoint and it picks up where it stopped.  Sinks are read
back through their commit log, so only committed output is ever seen.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitchside.operators import reports as R
from pitchside.sources.lexicon import Lexicon
from pitchside.sources.serving import MENTION_COLUMNS, MENTION_SCHEMA
from pitchside.sources.wire import decode_mentions, decode_posts
from pitchside.streaming import enrich as ST


def enrich_to_sink(
    spark: SparkSession,
    lex: Lexicon,
    source: str | None,
    sink: str,
    checkpoint: str,
    source_fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    files_per_batch: int | None = None,
    extra: list[str] | None = None,
    interval: str | None = None,
) -> None:
    """Run the streaming enrichment from ``source`` into a date-partitioned
    Parquet sink: until the arrived input is processed or, with an ``interval``
    such as "10 seconds" between batches, until it is stopped."""
    msgs = ST.read_messages(spark, source_fmt, source, options, files_per_batch)
    ST.run(ST.write_files(ST.enrich_messages(msgs, lex, extra), sink, checkpoint, interval=interval))


def read_sink(spark: SparkSession, sink: str, extra: list[str] | None = None) -> DataFrame:
    """The committed mention rows of a sink (the mention columns, then ``extra``)."""
    more = [ST.MESSAGE_SCHEMA[name] for name in extra or []]
    schema = T.StructType([*MENTION_SCHEMA.fields, *more])
    return spark.read.schema(schema).parquet(sink).select(*schema.names)


def load_topic_to_sink(
    spark: SparkSession,
    source: str | None,
    sink: str,
    checkpoint: str,
    source_fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> None:
    """Consume the enriched topic into the serving table (a checkpointed file
    sink partitioned by date); a restart adds no duplicates.  With an ``interval``
    between batches the job runs until it is stopped."""
    opts = dict(options or {})
    if source_fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
    msgs = ST.read_messages(spark, source_fmt, source, opts, files_per_batch)
    ST.run(ST.write_files(ST.load_mentions_stream(msgs), sink, checkpoint, interval=interval))


def increment_summary_stream(
    spark: SparkSession, source: str | None, out: str, checkpoint: str, source_fmt: str = "parquet",
    files_per_batch: int | None = None, options: Mapping[str, str] | None = None,
) -> DataFrame:
    """(result_count, newest_id) over every raw message of the stream so far."""
    msgs = ST.read_messages(spark, source_fmt, source, options, files_per_batch)
    ST.run(ST.increment_partials(decode_posts(msgs), out, checkpoint))
    return ST.read_increment_totals(spark, out)


def team_leaderboard_stream(
    spark: SparkSession, lex: Lexicon, names: DataFrame, source: str | None, out: str, checkpoint: str,
    source_fmt: str = "parquet", files_per_batch: int | None = None, options: Mapping[str, str] | None = None,
) -> DataFrame:
    """(team, name, n): running mention rows per team over the enrichment."""
    msgs = ST.read_messages(spark, source_fmt, source, options, files_per_batch)
    ST.run(ST.team_leaderboard(ST.enrich_messages(msgs, lex), out, checkpoint))
    board = ST.read_leaderboard(spark, out)
    return board.join(F.broadcast(names), "team", "left").select("team", "name", "n")


def start_delivery(
    spark: SparkSession, lex: Lexicon, source: str | None, topic: str | None, checkpoint: str,
    source_fmt: str = "parquet", sink_fmt: str = "parquet", options: Mapping[str, str] | None = None,
    files_per_batch: int | None = None, source_options: Mapping[str, str] | None = None,
    interval: str | None = "0 seconds",
) -> StreamingQuery:
    """Tag the raw stream as a lasting service that publishes each mention as one enriched-topic message.

    It takes up messages as they arrive, ``interval`` between batches, until the returned query's ``stop`` is called;
    ``awaitTermination`` keeps the calling process alive and raises the service's failure, if any.  Started again on
    the same checkpoint, it continues after the last processed message.  With ``sink_fmt='kafka'`` (topic and
    servers in ``options``) delivery is at least once; with a file format it is exactly once.  Without an interval it
    ends by itself once the messages that have arrived are processed.
    """
    msgs = ST.read_messages(spark, source_fmt, source, source_options, files_per_batch)
    return ST.write_topic(ST.enrich_messages(msgs, lex), checkpoint, sink_fmt, options, topic, interval)


def deliver_to_topic(
    spark: SparkSession, lex: Lexicon, source: str | None, topic: str | None, checkpoint: str, **settings
) -> None:
    """Publish the mentions of the messages that have arrived, then end; ``settings`` are those of ``start_delivery``."""
    ST.run(start_delivery(spark, lex, source, topic, checkpoint, **settings, interval=None))


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """Delivered enriched-topic messages decoded: the mention columns and value."""
    msgs = spark.read.schema("key binary, value binary").parquet(topic)
    return decode_mentions(msgs, keep=["value"]).select(*MENTION_COLUMNS, F.col("value").cast("string"))


def dashboard_snapshot(
    spark: SparkSession, sink: str, names: DataFrame, start, end, tag: str | None = None,
    limit: int | None = 5, k: int = 50,
) -> DataFrame:
    """The dashboard page over what the serving sink has committed so far."""
    m = R.filter_mentions(read_sink(spark, sink), start, end, tag)
    return R.report_set(m, names, tag is not None, limit, k)
