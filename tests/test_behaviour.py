"""Behaviour that has no single SQL statement: reruns, folds, samples and round trips."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from feedtrends.jobs import boards, posts, social, streams, topics
from feedtrends.operators import feed_reports as fr
from feedtrends.session import scratch_path
from feedtrends.sources.tables import read_table
from feedtrends.sources.topic import RECORD_ID


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda row: tuple((v is None, v if v is not None else b"")
                                                                  if isinstance(v, (bytes, bytearray)) or v is None
                                                                  else (False, v) for v in row))


def test_history_rerun_replaces_boards(spark, small_dir):
    path = scratch_path(spark, "history-test")
    first = _rows(boards.trend_snapshot_history(spark, small_dir, path))
    second = _rows(boards.trend_snapshot_history(spark, small_dir, path))
    assert first == second and len(first) > 0
    assert {r[0] for r in first} <= {"hashtags", "words", "participants", "keywords"}


def test_sample_is_repeatable_and_near_rate(spark, small_dir):
    a = _rows(topics.sample_records(spark, small_dir, rate=0.2, seed=7).select(*RECORD_ID))
    b = _rows(topics.sample_records(spark, small_dir, rate=0.2, seed=7).select(*RECORD_ID))
    n = read_table(spark, small_dir, "feed_records").select(*RECORD_ID).distinct().count()
    assert a == b
    assert abs(len(a) - 0.2 * n) <= 4 * (0.16 * n) ** 0.5


def test_republished_values_parse_to_the_same_object(spark, small_dir):
    out = topics.feed_republish(spark, small_dir, out_path=scratch_path(spark, "republish-test"))
    src = read_table(spark, small_dir, "feed_records").select(
        F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"), F.col("value").alias("orig")).distinct()
    pairs = out.join(src, ["src_topic", "src_partition", "src_offset"]).select("value", "orig", "msg_key").collect()
    assert pairs
    for row in pairs:
        new, orig = json.loads(bytes(row["value"])), json.loads(bytes(row["orig"]))
        assert new == orig
        uid = (orig.get("user") or {}).get("id") if isinstance(orig.get("user"), dict) else None
        assert (bytes(row["msg_key"]).decode() if row["msg_key"] is not None else None) == (
            str(uid) if uid is not None else None)


def test_live_posts_fold_equals_one_run(spark, small_dir):
    feed = read_table(spark, small_dir, "feed_records")
    halves = [feed.filter(F.col("offset") % 2 == 0), feed.filter(F.col("offset") % 2 == 1)]
    empty_live = spark.createDataFrame([], "post_id bigint, user_id bigint, screen_name string, text string, "
                                           "arrived timestamp, topic string, partition int, offset bigint")
    live, deleted = empty_live, spark.createDataFrame([], "post_id bigint")
    for half in halves:
        live, deleted = fr.merge_live_posts(live, deleted, half)
    got = live.select("post_id", "user_id", "screen_name", "text", "arrived")
    assert _rows(got) == _rows(posts.live_posts_after_deletes(spark, small_dir))


def test_live_post_table_folds(spark, small_dir):
    from feedtrends.plans import live_posts

    path = scratch_path(spark, "live-table")
    feed = read_table(spark, small_dir, "feed_records")
    first, second = feed.filter(F.col("timestamp") < "2026-03-08"), feed.filter(F.col("timestamp") >= "2026-03-08")
    live_posts.fold(spark, path, first)
    after = live_posts.fold(spark, path, second)
    again = live_posts.fold(spark, path, second)
    cols = ["post_id", "user_id", "screen_name", "text", "arrived"]
    want = _rows(posts.live_posts_after_deletes(spark, small_dir))
    assert _rows(after.select(*cols)) == want and _rows(again.select(*cols)) == want


def test_names_resolved_on_the_stream(spark, small_dir):
    got = streams.stream_resolve_screen_names(spark, small_dir)
    assert _rows(got) == _rows(social.resolve_screen_names(spark, small_dir))


def test_term_views_and_options(spark, small_dir):
    from feedtrends.operators import trends as tr
    from feedtrends.sources.topic import sample_records
    from feedtrends.streaming.ingest import register_term_views

    base = scratch_path(spark, "views-test")
    terms = streams.feed_ingest_terms(spark, small_dir, base)
    register_term_views(spark, f"{base}/terms")
    by_kind = {r["kind"]: r["n"] for r in terms.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert spark.sql("SELECT count(*) FROM term_words").first()[0] == by_kind["word"]
    assert spark.sql("SELECT count(*) FROM terms").first()[0] == sum(by_kind.values())

    feed = read_table(spark, small_dir, "feed_records")
    first_only = tr.hashtag_terms(feed).count()
    every = tr.hashtag_terms(feed, all_tags=True).count()
    assert every >= first_only

    capped = sample_records(feed, 0.5, seed=3, max_rows=10)
    assert capped.count() == 10 and _rows(capped.select(*RECORD_ID)) == _rows(
        sample_records(feed, 0.5, seed=3, max_rows=10).select(*RECORD_ID))

    hourly = tr.keyword_hourly(tr.keyword_terms(feed, tr.watch_list(read_table(spark, small_dir, "watch_terms"))))
    watch = sorted(r["term"] for r in tr.watch_list(read_table(spark, small_dir, "watch_terms")).collect())
    wide = tr.keyword_hourly_wide(hourly, watch)
    assert wide.columns == ["hour_start", *watch]
    total = wide.agg(F.sum(sum(F.col(t) for t in watch))).first()[0]
    assert total == hourly.agg(F.sum("cnt")).first()[0]


def test_ingest_keeps_late_records_and_counts_copies_once(spark, small_dir):
    from feedtrends.operators import trends as tr
    from feedtrends.sources.lexicon import trend_stop_words
    from feedtrends.sources.tables import read_table
    from feedtrends.sources.topic import ENVELOPE_SCHEMA
    from feedtrends.streaming import ingest

    base = scratch_path(spark, "late-test")
    stop = trend_stop_words(read_table(spark, small_dir, "stop_lexicon"))
    watch = tr.watch_list(read_table(spark, small_dir, "watch_terms"))

    def run() -> None:
        stream = (spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", True).parquet(f"{base}/in"))
        ingest.start_term_ingest(stream, stop, watch, f"{base}/terms", f"{base}/rejects", f"{base}/cp").awaitTermination()

    # Made-up posts: the fourth is seven hours older than the one before it, the fifth a copy of the first.
    for i, (offset, hour, word) in enumerate([(0, 10, "alpha"), (1, 11, "beta"), (2, 12, "gamma"), (3, 5, "delta"),
                                              (0, 10, "alpha")]):
        row = (None, bytearray(f'{{"id": {offset}, "text": "{word}"}}'.encode()), "feed.sample", 0, offset,
               datetime(2026, 3, 2, hour), 0)
        spark.createDataFrame([row], ENVELOPE_SCHEMA).write.mode("append").parquet(f"{base}/in")
        if i in (2, 4):
            run()
    words = ingest.read_terms(spark, f"{base}/terms").filter("kind = 'word'")
    assert sorted(r["key"] for r in words.collect()) == ["alpha", "beta", "delta", "gamma"]


def test_history_keeps_the_other_boards_of_a_day(spark):
    from feedtrends.plans import boards as plans

    path = scratch_path(spark, "history-days")
    schema = "kind string, window_end timestamp, key string, cnt bigint, rank int"
    for hour, count in ((10, 1), (11, 2), (11, 3)):
        row = ("words", datetime(2026, 3, 2, hour), "w", count, 1)
        plans.write_history(spark.createDataFrame([row], schema), path)
    got = plans.read_history(spark, path).select("window_end", "cnt").collect()
    assert sorted((r[0].hour, r[1]) for r in got) == [(10, 1), (11, 3)]
