"""The serving table (append, range scan, layout) and the streaming enrichment,
which must give the batch enrichment's rows, also across a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from pitchside.operators.rollups import redelivered_copies
from pitchside.plans import reports as P
from pitchside.plans.common import lexicon
from pitchside.plans.stream_jobs import enrich_to_sink, read_sink
from pitchside.sources import serving as S
from pitchside.sources.tables import read_table
from pitchside.streaming.enrich import enrich_messages
from tests.compare import spark_rows


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="pitchside-test-")


def test_append_twice_doubles_and_scan_prunes(spark, tiny):
    m = P.mentions_of_posts(spark, tiny)
    path = f"{_scratch()}/serving"
    S.append_mentions(m, path)
    S.append_mentions(m, path)
    stored = S.read_mentions(spark, path)
    once = spark_rows(m.select(*S.MENTION_COLUMNS))
    assert spark_rows(stored) == once + once

    start, end = dt.date(2026, 4, 1), dt.date(2026, 4, 8)
    scan = S.scan_range(spark, path, start, end)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "created_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    lo, hi = dt.datetime(2026, 4, 1), dt.datetime(2026, 4, 8)
    want = [r for r in stored.collect() if r.created_at is not None and lo <= r.created_at < hi]
    assert sorted(map(repr, scan.collect())) == sorted(map(repr, want))


def test_layout_keeps_rows(spark, tiny):
    m = P.mentions_of_posts(spark, tiny)
    path = f"{_scratch()}/layout"
    S.rewrite_layout(m, path, rows_per_file=50)
    assert spark_rows(S.read_mentions(spark, path)) == spark_rows(m.select(*S.MENTION_COLUMNS))


def _land(rows, folder: str, chunks: range, n_chunks: int) -> None:
    """Write chunks ``chunks`` of ``n_chunks`` of the messages as Parquet files."""
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pandas(rows, preserve_index=False)
    step = max(1, -(-len(rows) // n_chunks))
    for i in chunks:
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:04d}.parquet")


def test_stream_equals_batch_and_survives_restart(spark, tiny):
    lex = lexicon(spark, tiny)
    raw = read_table(spark, tiny, "raw_messages")
    batch = spark_rows(enrich_messages(raw, lex).select(*S.MENTION_COLUMNS))
    rows = raw.orderBy("partition", "offset").toPandas()
    root = _scratch()
    landing, sink, ckpt = f"{root}/in", f"{root}/sink", f"{root}/ckpt"
    _land(rows, landing, range(0, 2), 4)
    enrich_to_sink(spark, lex, landing, sink, ckpt)
    part = spark_rows(read_sink(spark, sink))
    assert 0 < sum(part.values()) < sum(batch.values())
    # the rest arrives; a second run on the same checkpoint takes only the new files
    _land(rows, landing, range(2, 4), 4)
    enrich_to_sink(spark, lex, landing, sink, ckpt)
    assert spark_rows(read_sink(spark, sink)) == batch


def test_only_later_deliveries_count_as_copies(spark):
    # Made-up messages: post 1 names two synonyms of ARS and CHE between them, and comes again as
    # a whole; post 2 comes once; messages without a post id are never copies.
    day = dt.date(2026, 4, 1)
    made_up = [
        (0, 10, 1, "ARS"), (0, 11, 1, "CHE"), (0, 12, 1, "ARS"), (0, 13, 2, "ARS"),
        (0, 20, 1, "ARS"), (0, 21, 1, "CHE"), (0, 22, 1, "ARS"), (0, 30, None, "CHE"), (0, 40, None, "CHE"),
    ]
    rows = [(p, o, None if i is None else Decimal(i), t, day) for p, o, i, t in made_up]
    df = spark.createDataFrame(
        rows, "partition int, offset long, tweet_id decimal(19,0), team string, created_date date"
    )
    got = {tuple(r) for r in redelivered_copies(df).collect()}
    assert got == {(day, "ARS", 5, 3, 2), (day, "CHE", 4, 3, 1)}


def test_stream_without_relevant_posts_gives_an_empty_sink(spark, tiny):
    root = _scratch()
    # A made-up message that names no team.
    value = b'{"created_at": "2026-04-01T10:00:00.000Z", "id": "1", "text": "nothing here"}'
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    row = ("raw", 0, 0, dt.datetime(2026, 4, 1), None, value)
    spark.createDataFrame([row], schema).write.parquet(f"{root}/in")
    enrich_to_sink(spark, lexicon(spark, tiny), f"{root}/in", f"{root}/sink", f"{root}/ckpt", extra=["offset"])
    found = read_sink(spark, f"{root}/sink", ["offset"])
    assert found.columns == [*S.MENTION_COLUMNS, "offset"] and found.count() == 0
