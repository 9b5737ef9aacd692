"""Structured Streaming jobs: the enrichment of the raw topic, the loading of the
enriched topic into the serving table, and running summaries.

The enrichment is stateless and append-only: each micro-batch is parsed,
cleaned, tagged and fanned out on its own, with no watermark, de-duplication or
late-data cut, so a late or redelivered message gives its rows like any other.
Each query owns one checkpoint folder; restarting on it resumes from the
committed source offsets, and the file sink's own log keeps a re-run batch from
being written twice.

Sources and sinks are named by format and options: ``kafka`` for a broker
(``subscribe``, ``kafka.bootstrap.servers``, ``startingOffsets``), or a file
format over a folder that new files keep arriving in.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitchside.operators.enrich import mentions
from pitchside.sources.lexicon import Lexicon
from pitchside.sources.serving import MENTION_COLUMNS
from pitchside.sources.wire import decode_mentions, decode_posts, encode_mention

# The columns a broker source gives for each message.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def read_messages(
    spark: SparkSession,
    fmt: str,
    path: str | None = None,
    options: Mapping[str, str] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """A stream of messages.

    ``kafka`` reads a topic (pass ``subscribe`` and the servers in ``options``);
    ``parquet`` reads landed message files with the broker's columns; ``text``
    reads JSON lines, one message value per line.  File sources remember the
    files they have read in the checkpoint, so a file is read once.
    """
    opts = dict(options or {})
    if files_per_batch is not None and fmt != "kafka":
        opts["maxFilesPerTrigger"] = str(files_per_batch)
    reader = spark.readStream.format(fmt).options(**opts)
    if fmt == "kafka":
        return reader.load()
    if fmt == "text":
        return reader.load(path)
    return reader.schema(MESSAGE_SCHEMA).load(path)


def enrich_messages(messages: DataFrame, lex: Lexicon, extra: list[str] | None = None) -> DataFrame:
    """Raw post messages to mention rows (batch or stream): parse with the fixed
    post schema, then the same rules as the batch enrichment.  ``extra`` message
    columns are carried onto every mention row."""
    extra = extra or []
    posts = decode_posts(messages, keep=extra)
    return mentions(posts, lex, extra)


def write_files(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: str | None = "created_date",
    interval: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append every micro-batch to a file sink; exactly once per batch given the
    checkpoint.  Without an ``interval`` between batches, it
    processes what has arrived and stops."""
    w = stream.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(partition_by)
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(processingTime=interval) if interval else w.trigger(availableNow=True)
    return w.start(sink)


def write_topic(
    mention_stream: DataFrame,
    checkpoint: str,
    fmt: str = "kafka",
    options: Mapping[str, str] | None = None,
    path: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish mention rows as enriched-topic messages, one JSON value each and
    no key.  A broker sink delivers at least once (a batch retried after a
    failure may be sent again); a file sink delivers exactly once."""
    msgs = mention_stream.select(
        F.lit(None).cast("binary").alias("key"),
        encode_mention(mention_stream).cast("binary").alias("value"),
    )
    w = msgs.writeStream.format(fmt).options(**dict(options or {})).option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=interval) if interval else w.trigger(availableNow=True)
    return w.start(path) if path else w.start()


def load_mentions_stream(messages: DataFrame) -> DataFrame:
    """Enriched-topic messages to typed serving rows, one per message."""
    return decode_mentions(messages).select(*MENTION_COLUMNS)


def run(query: StreamingQuery) -> None:
    """Wait for a query to finish and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def increment_partials(parsed_stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Per micro-batch (result_count, newest_id) of parsed posts with an id,
    written under the batch id, so a re-run batch overwrites its own partial.
    The totals over a stream's partials do not depend on how it was split."""

    def one(batch: DataFrame, batch_id: int) -> None:
        part = batch.where(F.col("id").isNotNull()).agg(
            F.count(F.lit(1)).alias("result_count"), F.max("id").alias("newest_id")
        )
        part.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return (
        parsed_stream.writeStream.foreachBatch(one)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_increment_totals(spark: SparkSession, path: str) -> DataFrame:
    """(result_count, newest_id) over all partials of a stream."""
    parts = spark.read.parquet(path)
    return parts.agg(
        F.coalesce(F.sum("result_count"), F.lit(0)).cast("bigint").alias("result_count"),
        F.max("newest_id").cast("decimal(19,0)").alias("newest_id"),
    )


def team_leaderboard(mention_stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Running mention rows per team, kept in the state store (one row per tag)
    and written out whole, as a new version, after each micro-batch."""
    counts = mention_stream.groupBy("team").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A single file appears at once; readers keep the version before until then.
        batch.coalesce(1).write.mode("overwrite").parquet(f"{path}/version={batch_id}")

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_leaderboard(spark: SparkSession, path: str) -> DataFrame:
    """(team, n): the latest version of the leaderboard."""
    board = spark.read.schema("team string, n bigint, version bigint").parquet(path)
    latest = board.agg(F.max("version").alias("version"))
    return board.join(F.broadcast(latest), "version").select("team", "n")
