"""Message formats (exact round trips, dirty messages) and the poll filters
against pandas."""

from __future__ import annotations

import datetime as dt
import json
from pitchside.plans import reports as P
from pitchside.plans import wire_jobs as W
from pitchside.plans.ingest_jobs import cursor_filter, ingest_search_pages, ingest_with_cursor
from pitchside.sources import wire
from pitchside.sources.tables import read_table
from tests.compare import spark_rows


def test_raw_roundtrip_is_identity(spark, odd):
    posts = read_table(spark, odd, "posts")
    assert spark_rows(W.raw_roundtrip(spark, odd)) == spark_rows(posts.select("id", "created_at", "text"))


def test_mention_roundtrip_is_identity(spark, tiny):
    m = P.mentions_of_posts(spark, tiny).select("created_at", "tweet_id", "team", "created_date")
    assert spark_rows(W.mention_roundtrip(spark, tiny)) == spark_rows(m)


def test_mention_roundtrip_keeps_counts_and_contexts(spark, tiny):
    m = P.mentions_of_posts(spark, tiny)
    back = wire.decode_mentions(m.select(wire.encode_mention(m).alias("value")))
    cols = ["created_at", "tweet_id", "words_count", "contexts", "team", "created_date"]
    assert spark_rows(back.select(*cols)) == spark_rows(m.select(*cols))


def test_dirty_raw_messages(spark):
    # Made-up broker messages, each with one kind of dirt.
    values = [
        json.dumps({"created_at": "2026-04-01T10:00:00.123Z", "id": "100", "text": "ok ção é"}),
        json.dumps({"created_at": "2026-04-01T10:00:00.123Z", "id": 101, "text": "bare id"}),
        json.dumps({"created_at": "2026-04-01T10:00:00,123Z", "id": "102", "text": "comma"}),
        json.dumps({"id": "10x3", "text": None}),
        '{"created_at": "2026-04-01T10:00:00.000Z", "id": "104", "te',
        "[1, 2]",
    ]
    msgs = spark.createDataFrame([(i, v.encode()) for i, v in enumerate(values)], "offset long, value binary")
    got = {r.offset: r for r in wire.decode_posts(msgs, keep=["offset"]).collect()}
    t = dt.datetime(2026, 4, 1, 10, 0, 0, 123000)
    assert (got[0].id, got[0].created_at, got[0].text) == (100, t, "ok ção é")
    assert (got[1].id, got[1].text) == (101, "bare id")
    assert (got[2].id, got[2].created_at) == (102, None)
    assert (got[3].id, got[3].text) == (None, None)
    assert (got[4].id, got[4].created_at, got[4].text) == (None, None, None)
    assert (got[5].id, got[5].created_at, got[5].text) == (None, None, None)


def test_a_field_of_a_wrong_type_is_null_on_its_own(spark):
    # Made-up messages: valid JSON objects whose fields have unexpected types.
    posts = ['{"id": "1", "text": 12}', '{"id": "2", "text": {"a": 1}}', '{"id": {"a": 1}, "text": "12"}']
    msgs = spark.createDataFrame([(v,) for v in posts], "value string")
    assert [(r.id, r.text) for r in wire.decode_posts(msgs).collect()] == [(1, None), (2, None), (None, "12")]

    mentions = [
        '{"tweet_id": 1, "words_count": "x", "contexts": ["gol"], "team": "a"}',
        '{"tweet_id": 2, "words_count": [{"word": "w", "count": "3"}, 7], "contexts": "gol", "team": "a"}',
    ]
    rows = wire.decode_mentions(spark.createDataFrame([(v,) for v in mentions], "value string")).collect()
    assert [(r.tweet_id, r.words_count, r.contexts, r.team) for r in rows] == [
        (1, None, ["gol"], "a"),
        (2, [("w", 3), (None, None)], None, "a"),
    ]


def test_a_repeated_key_inside_a_field_spoils_no_other(spark):
    msgs = spark.createDataFrame([('{"id": "5", "text": {"a": 1, "a": 2}}',)], "value string")
    assert [tuple(r) for r in wire.decode_posts(msgs).collect()] == [(None, 5, None, True)]


def test_publishing_returns_only_the_posts_of_its_run(spark, tmp_path):
    # Made-up search responses.
    time = dt.datetime(2026, 4, 1)
    body = '{"data": [{"id": "5", "text": "a"}, {"id": "4", "text": "b"}], "meta": {"newest_id": "5", "result_count": 2}}'
    pages = spark.createDataFrame(
        [(1, time, "q", 200, body)], "page_id long, requested_at timestamp, query string, status int, body string"
    )
    pages.write.parquet(str(tmp_path / "search_pages.parquet"))
    topic = str(tmp_path / "topic")
    for run in (1, 2):
        rows, cursor = ingest_with_cursor(spark, str(tmp_path), topic)
        assert sorted((r.id, r.text) for r in rows.collect()) == [(4, "b"), (5, "a")]
        assert cursor == 5
        assert spark.read.parquet(topic).count() == 2 * run
    assert ingest_search_pages(spark, str(tmp_path), topic).count() == 2
    assert [r.cursor for r in spark.read.parquet(f"{topic}-cursor").collect()] == [5, 5, 5]


def test_cursor_filter(spark, odd):
    posts = read_table(spark, odd, "posts")
    ids = sorted({r.id for r in posts.select("id").collect() if r.id is not None})
    median = ids[(len(ids) - 1) // 2]
    got = sorted(r.id for r in cursor_filter(spark, odd).collect())
    want = sorted(r.id for r in posts.select("id").collect() if r.id is not None and r.id > median)
    assert got == want

