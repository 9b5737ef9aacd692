"""The lasting tagging service on made-up raw messages that arrive while it runs."""

from __future__ import annotations

import json

from pitchside.plans.stream_jobs import deliver_to_topic, read_topic, start_delivery
from pitchside.session import new_run_dir
from pitchside.sources.lexicon import Lexicon
from pitchside.sources.serving import MENTION_COLUMNS
from pitchside.streaming.enrich import MESSAGE_SCHEMA, enrich_messages
from tests.compare import spark_rows

LEX = Lexicon(synonyms=(("azul", "a"), ("blue", "a"), ("verde", "v")), terms=("gol",), teams=(("Azul", "a"),))


def messages(spark, texts):
    values = [json.dumps({"id": str(i), "created_at": "2026-04-01T10:00:00.123Z", "text": t}) for i, t in enumerate(texts)]
    rows = [("raw", 0, i, None, None, v.encode()) for i, v in enumerate([*values, "not json"])]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


PARTS = [
    ["nothing to tag", None],  # even the first part may give no mention
    ["gol do azul blue", "verde gol gol"],
    [],
    ["azul gol", "gol do azul blue"],  # the second one comes again
]


def test_parts_are_taken_up_until_the_service_is_stopped(spark):
    base = new_run_dir(spark, "service")
    source, topic = f"{base}/source", f"{base}/topic"
    parts = [messages(spark, texts) for texts in PARTS]
    parts[0].limit(0).write.parquet(source)

    def start():
        return start_delivery(spark, LEX, source, topic, f"{base}/checkpoint", interval="100 milliseconds")

    service = start()
    service.processAllAvailable()
    assert read_topic(spark, topic).count() == 0
    expected = enrich_messages(parts[0], LEX)
    for i, part in enumerate(parts):
        if i == 2:
            service.stop()
            service = start()
        part.write.mode("append").parquet(source)
        service.processAllAvailable()
        assert service.isActive
        expected = expected.unionByName(enrich_messages(part, LEX)) if i else expected
        assert spark_rows(read_topic(spark, topic).select(*MENTION_COLUMNS)) == spark_rows(expected)
    service.stop()
    assert read_topic(spark, topic).count() == 6

    # A run that ends by itself continues after the last processed message, too.
    parts[1].write.mode("append").parquet(source)
    deliver_to_topic(spark, LEX, source, topic, f"{base}/checkpoint")
    assert read_topic(spark, topic).count() == 9
