"""Republishing made-up records: refusals, and what is written to the topic."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from feedtrends.operators import topics
from feedtrends.operators.feed_reports import live_posts_from, post_and_delete_rows
from feedtrends.session import scratch_path
from feedtrends.sources.topic import ENVELOPE_SCHEMA
from feedtrends.streaming.ingest import start_republish


def _records(spark, values):
    fields = {"key": None, "topic": "feed.test", "partition": 0, "timestamp": datetime(2026, 3, 1), "timestampType": 0}
    rows = [tuple({**fields, "offset": i, "value": v}[f.name] for f in ENVELOPE_SCHEMA) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def _post(text: str) -> bytes:
    return json.dumps({"id": 1, "text": text, "user": {"id": 7}}, separators=(",", ":")).encode()


def test_records_over_the_size_limit_are_refused(spark):
    room = topics.MAX_RECORD_BYTES - topics.RECORD_OVERHEAD_BYTES - len(b"7") - len(_post(""))
    rows = topics.republish_rows(_records(spark, [_post("a" * room), _post("a" * (room + 1)), b"{", None]))
    assert {r["src_offset"]: r["reason"] for r in rows.select("src_offset", "reason").collect()} == {
        0: None, 1: "oversize", 2: "malformed", 3: "malformed"}


def test_published_rows_carry_their_target_partition(spark):
    path = scratch_path(spark, "publish-test")
    rows = topics.republish_rows(_records(spark, [_post("a"), _post("b")]))
    topics.publish(rows, "out", fmt="parquet", path=path, partition=F.col("src_offset") + 3)
    got = spark.read.parquet(path).select("topic", "partition", F.col("key").cast("string")).collect()
    assert sorted(map(tuple, got)) == [("out", 3, "7"), ("out", 4, "7")]


def test_objects_that_a_variant_cannot_hold_keep_their_text(spark):
    # Made-up posts: a repeated name, a number beyond 64-bit floats, and the word that such numbers turn into.
    values = [b'{"id": 1, "id": 1, "text": "a"}', b'{"text":"b","n":1e400}', b'{ "text" : "Infinity" }']
    rows = topics.republish_rows(_records(spark, values)).select("src_offset", F.col("value").cast("string")).collect()
    assert dict(map(tuple, rows)) == {0: values[0].decode(), 1: values[1].decode(), 2: '{"text":"Infinity"}'}


def test_stream_publishes_each_record_once_across_batches_and_restarts(spark):
    base = scratch_path(spark, "republish-restart")
    first, second = _records(spark, [_post("a"), _post("b"), b"{"]), _records(spark, [_post("a"), _post("b"), b"{", _post("c")])

    def run():
        source = spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(f"{base}/in")
        start_republish(source, "out", f"{base}/topic", f"{base}/rejects", f"{base}/checkpoint").awaitTermination()

    for part, rows in enumerate([first, second]):
        rows.coalesce(1).write.parquet(f"{base}/in/{part}")
        run()
    out = spark.read.parquet(f"{base}/topic")
    got = out.select("src_topic", "src_partition", "src_offset", F.col("key").cast("string"), "timestamp").collect()
    assert sorted(map(tuple, got)) == [("feed.test", 0, i, "7", datetime(2026, 3, 1)) for i in (0, 1, 3)]
    assert out.select("partition").distinct().count() == 1
    rejects = spark.read.parquet(f"{base}/rejects").select("src_offset", "reason").collect()
    assert list(map(tuple, rejects)) == [(2, "malformed")]


def test_a_post_can_carry_a_delete_notice(spark):
    values = [_post("kept"), b'{"id": 2, "text": "deletes 3", "user": {"id": 7}, "delete": {"status": {"id": 3}}}',
              b'{"id": 3, "text": "gone", "user": {"id": 7}}', b'{"id": 4, "text": "deletes itself", "delete": {"status": {"id": 4}}}']
    live = live_posts_from(post_and_delete_rows(_records(spark, values)))
    assert {r["post_id"]: r["text"] for r in live.collect()} == {1: "kept", 2: "deletes 3"}


def test_each_object_is_encoded_once(spark):
    plan = topics.republish_rows(_records(spark, [_post("a")]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("StructsToJsonEvaluator") == 1
