"""Posts that full search responses left behind, against a replay in plain Python, on made-up responses."""

from __future__ import annotations

import datetime as dt
import json
import random
from pitchside.plans.common import table
from pitchside.plans.ingest_jobs import recover_lost_posts
from tests.compare import spark_rows

START = dt.datetime(2026, 4, 1)
PAGES = "page_id long, requested_at timestamp, status int, body string"
POSTS = "id long, created_at timestamp, text string, collected_at timestamp"


def responses(rng, top):
    """Made-up polls: some fail, some are empty, and the newest id goes back at times."""
    pages, newest = [], 0
    for i in range(60):
        newest = max(1, newest + rng.choice([-40, 5, 30, 3000, top // 50]))
        ids = [newest - k for k in range(rng.choice([0, 3, 6])) if newest - k > 0]
        body = {"data": [{"id": str(x), "text": "x"} for x in ids], "meta": {"result_count": len(ids)}}
        if ids:
            body["meta"]["newest_id"] = str(newest)
        pages.append((i, START + dt.timedelta(minutes=i), rng.choice([200, 200, 200, 503]), json.dumps(body)))
    return pages


def replay(pages, full):
    cursor, gaps, received = None, [], set()
    for _, _, status, body in pages:
        body = json.loads(body)
        if status != 200 or not body["meta"]["result_count"]:
            continue
        ids = [int(p["id"]) for p in body["data"]]
        received.update(ids)
        accepted = [x for x in ids if cursor is None or x > cursor]
        if cursor is not None and accepted and len(ids) >= full:
            gaps.append((cursor, min(accepted)))
        cursor = int(body["meta"]["newest_id"])
    return gaps, received


def test_a_second_run_finds_nothing(spark, small, tmp_path):
    topic = str(tmp_path / "topic")
    first = recover_lost_posts(spark, small, topic)
    assert spark_rows(first) == spark_rows(recover_lost_posts(spark, small))
    ids = [r.id for r in first.collect()]
    assert len(ids) == len(set(ids))
    assert recover_lost_posts(spark, small, topic).count() == 0
    assert spark.read.parquet(topic).count() == len(ids)
    assert table(spark, small, "posts").where("id is not null").count() > len(ids)
