"""Board history parsing and the stream boards against the batch boards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedtrends.jobs import streams, trends
from feedtrends.plans.boards import parse_board_line
from feedtrends.sources.tables import read_table


def test_parse_board_line_without_eval():
    line = ("[{'timestamp': datetime.datetime(2026, 3, 2, 3, 7), 'hashtag': 'caf\\xe9', 'count': 5}, "
            "{\"count\": 2, \"hashtag\": \"\\u2800\", \"timestamp\": datetime.datetime(2026, 3, 2, 3, 7, 50, 25)}]")
    ok, entries = parse_board_line(line)
    assert ok
    assert entries[0][1] == "caf\u00e9" and entries[0][3] == 5
    assert entries[1][1] == "\u2800"
    epoch = dt.datetime(1970, 1, 1)
    assert entries[0][2] == int((dt.datetime(2026, 3, 2, 3, 7) - epoch).total_seconds()) * 1_000_000
    assert parse_board_line("[]") == (True, [])
    assert parse_board_line("[{'timestamp': datetime.datetime(2026, 3, 2), 'text': 'a', 'count': 1}]")[0] is False
    assert parse_board_line("[{'timestamp': __import__('os').getcwd(), 'text': 'a', 'count': 1}]")[0] is False
    assert parse_board_line("[{'timestamp': datetime.datetime(2026, 3, 2, 1, 1), 'text': 'a', 'cou")[0] is False


def test_stream_boards_equal_batch_on_closed_windows(spark, small_dir):
    stream = streams.stream_trend_boards(spark, small_dir)
    feed = read_table(spark, small_dir, "feed_records")
    last = feed.agg(F.max("timestamp")).first()[0]
    cutoff = last - dt.timedelta(minutes=10)
    batch = (trends.trending_hashtags(spark, small_dir).select(F.lit("hashtags").alias("kind"), "window_end",
                                                                F.col("hashtag").alias("key"), "cnt", "rank")
             .unionByName(trends.trending_words(spark, small_dir).select(
                 F.lit("words").alias("kind"), "window_end", F.col("word").alias("key"), "cnt", "rank"))
             .unionByName(trends.top_participants(spark, small_dir).select(
                 F.lit("participants").alias("kind"), "window_end", F.col("screen_name").alias("key"), "cnt", "rank")))
    closed = batch.filter(F.col("window_end") <= F.lit(cutoff))
    assert sorted(map(tuple, stream.collect())) == sorted(map(tuple, closed.collect()))


def test_stream_keyword_hours_equal_batch(spark, small_dir):
    stream = streams.stream_keyword_hourly(spark, small_dir)
    last = read_table(spark, small_dir, "feed_records").agg(F.max("timestamp")).first()[0]
    closed = trends.keyword_hourly(spark, small_dir).filter(
        F.col("hour_start") + F.expr("INTERVAL 1 HOUR") <= F.lit(last - dt.timedelta(minutes=10)))
    assert sorted(map(tuple, stream.collect())) == sorted(map(tuple, closed.collect()))


def test_pane_boards_equal_batch_over_several_batches(spark, small_dir):
    from pyspark.sql import Window

    from feedtrends.session import scratch_path
    from feedtrends.sources.lexicon import trend_stop_words
    from feedtrends.sources.topic import ENVELOPE_SCHEMA
    from feedtrends.streaming import boards as sb

    feed = read_table(spark, small_dir, "feed_records")
    src = scratch_path(spark, "pane-src")
    ranked = feed.withColumn("_f", F.ntile(3).over(Window.orderBy("timestamp", "topic", "partition", "offset")))
    for i in range(3):
        ranked.filter(F.col("_f") == i + 1).drop("_f").coalesce(1).write.parquet(f"{src}/f{i}")
    stream = (spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(src))
    base = scratch_path(spark, "pane-boards")
    sb.start_pane_boards(stream, trend_stop_words(read_table(spark, small_dir, "stop_lexicon")), base
                         ).awaitTermination()
    got = spark.read.parquet(f"{base}/history").select(*sb.BOARD_COLUMNS)
    want = streams.stream_trend_boards(spark, small_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_late_records_never_reopen_an_emitted_hour(spark, small_dir):
    from feedtrends.session import scratch_path
    from feedtrends.sources.topic import ENVELOPE_SCHEMA
    from feedtrends.streaming import boards as sb
    from feedtrends.operators import trends as tr

    feed = read_table(spark, small_dir, "feed_records")
    watch = tr.watch_list(read_table(spark, small_dir, "watch_terms"))
    hits = tr.token_rows(feed).join(watch, F.col("token") == F.col("term"), "left_semi")
    ids = hits.select("topic", "partition", "offset").distinct().limit(3)
    # Made-up late copies of keyword posts: same text, new offsets, times one hour and two days back.
    late = feed.join(ids, ["topic", "partition", "offset"], "left_semi")
    late = (late.withColumn("offset", F.col("offset") + 10_000_000)
            .withColumn("timestamp", F.col("timestamp") - F.expr("INTERVAL 1 HOUR"))
            .unionByName(late.withColumn("offset", F.col("offset") + 20_000_000)
                         .withColumn("timestamp", F.col("timestamp") - F.expr("INTERVAL 2 DAYS"))))
    src = scratch_path(spark, "late-src")
    feed.coalesce(1).write.parquet(f"{src}/a")
    late.coalesce(1).write.parquet(f"{src}/b")
    late.coalesce(1).write.parquet(f"{src}/c")
    stream = (spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(src))
    out = scratch_path(spark, "late-out")
    sb.start_keyword_hourly(stream, watch, f"{out}/data", f"{out}/checkpoint").awaitTermination()
    rows = [tuple(r) for r in spark.read.parquet(f"{out}/data").collect()]
    assert len({r[:2] for r in rows}) == len(rows), "an hour was emitted twice"
    # Every emitted hour equals the batch count over the records with or without the late copies
    # (file c repeats file b whole, so it adds nothing).
    everything = feed.unionByName(late)
    with_late = {tuple(r) for r in tr.keyword_hourly(tr.keyword_terms(everything, watch)).collect()}
    on_time = {tuple(r) for r in tr.keyword_hourly(tr.keyword_terms(feed, watch)).collect()}
    partial = {}
    for r in rows:
        assert r in with_late or r in on_time or r[:2] not in {x[:2] for x in on_time}, r
        partial[r[:2]] = r[2]
    assert partial


def test_board_stream_restart_emits_each_board_once(spark, small_dir):
    import os

    from pyspark.sql import Window

    from feedtrends.session import scratch_path
    from feedtrends.sources.lexicon import trend_stop_words
    from feedtrends.sources.topic import ENVELOPE_SCHEMA
    from feedtrends.streaming import boards as sb

    feed = read_table(spark, small_dir, "feed_records")
    stage, src, base = (scratch_path(spark, n) for n in ("restart-stage", "restart-src", "restart-out"))
    ranked = feed.withColumn("_f", F.ntile(3).over(Window.orderBy("timestamp", "topic", "partition", "offset")))
    for i in range(3):
        ranked.filter(F.col("_f") == i + 1).drop("_f").coalesce(1).write.parquet(f"{stage}/f{i}")
    local = [p[len("file:"):] if p.startswith("file:") else p for p in (stage, src, base)]
    os.makedirs(local[1])
    stop = trend_stop_words(read_table(spark, small_dir, "stop_lexicon"))

    def run():
        stream = (spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", True).parquet(src))
        for q in sb.start_trend_boards(stream, stop, f"{base}/history", f"{base}/checkpoint"):
            q.awaitTermination()

    os.rename(f"{local[0]}/f0", f"{local[1]}/f0")
    os.rename(f"{local[0]}/f1", f"{local[1]}/f1")
    run()
    # Forget the last commit of the short-board query, as if it died after writing its boards.
    commits = f"{local[2]}/checkpoint/short/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run()
    os.rename(f"{local[0]}/f2", f"{local[1]}/f2")
    run()
    got = [tuple(r) for r in spark.read.parquet(f"{base}/history").select(*sb.BOARD_COLUMNS).collect()]
    assert len({r[:3] for r in got}) == len(got), "a board entry was written twice"
    want = streams.stream_trend_boards(spark, small_dir)
    assert sorted(got) == sorted(map(tuple, want.collect()))
