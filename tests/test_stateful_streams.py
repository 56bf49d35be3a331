"""Stateful streams fed in several micro-batches equal the batch jobs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedtrends.jobs import posts, streams, topics
from feedtrends.session import scratch_path
from feedtrends.sources.tables import read_table
from feedtrends.sources.topic import ENVELOPE_SCHEMA


def _split(df, order, files, path):
    ranked = df.withColumn("_f", F.ntile(files).over(Window.orderBy(*order)))
    for i in range(files):
        ranked.filter(F.col("_f") == i + 1).drop("_f").coalesce(1).write.parquet(f"{path}/f{i:03d}")


def _feed_stream(spark, small_dir, order):
    path = scratch_path(spark, "feed-split")
    _split(read_table(spark, small_dir, "feed_records"), order, 4, path)
    return (spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", True).parquet(path))


def _same(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_cursor_stream(spark, small_dir):
    stream = _feed_stream(spark, small_dir, ["offset", "topic", "partition"])
    _same(streams.stream_new_since_cursor(spark, small_dir, records=stream),
          posts.new_since_cursor(spark, small_dir))


def test_silence_stream(spark, small_dir):
    stream = _feed_stream(spark, small_dir, ["timestamp", "topic", "partition", "offset"])
    _same(streams.stream_idle_feeds(spark, small_dir, records=stream), topics.idle_feeds(spark, small_dir))
