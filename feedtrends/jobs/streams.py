"""Streaming jobs run to the end of the captured tables.

Each job starts its streaming query over the capture folder, lets it
process everything available (``availableNow``), and returns what the query
wrote. Checkpoints and outputs go below the session's checkpoint root.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrends.functions.time import parse_created_at
from feedtrends.operators import trends as tr
from feedtrends.operators.posts import post_columns
from feedtrends.operators.social import resolve_screen_names
from feedtrends.session import scratch_path
from feedtrends.sources.lexicon import trend_stop_words
from feedtrends.sources.tables import read_table
from feedtrends.sources.topic import ENVELOPE_SCHEMA
from feedtrends.streaming import boards as sb
from feedtrends.streaming import ingest as si
from feedtrends.streaming.expiry import expired_spells
from feedtrends.streaming.reactions import start_first_reactions
from feedtrends.streaming.sources import READING_SCHEMA, table_stream
from feedtrends.streaming.stateful import start_new_since_cursor, start_running_total, start_silences


SILENCE_SCHEMA = "topic string, partition int, silent_from timestamp, resumed_at timestamp, gap_seconds double"


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "feed_records", ENVELOPE_SCHEMA)


def _run(queries) -> None:
    for q in queries:
        q.awaitTermination()


def feed_ingest_terms(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Consume the feed as a stream into the term table; returns the table."""
    base = base or scratch_path(spark, "term-ingest")
    stop = trend_stop_words(read_table(spark, data_dir, "stop_lexicon"))
    watch = tr.watch_list(read_table(spark, data_dir, "watch_terms"))
    q = si.start_term_ingest(_feed_stream(spark, data_dir), stop, watch, f"{base}/terms",
                             f"{base}/rejects", f"{base}/checkpoint")
    _run([q])
    return si.read_terms(spark, f"{base}/terms")


def stream_feed_republish(spark: SparkSession, data_dir: str, target_topic: str = "feed.republished",
                          base: str | None = None) -> DataFrame:
    """Republish the feed continuously, keyed by author; returns the target topic's records with their sources."""
    base = base or scratch_path(spark, "republish-stream")
    _run([si.start_republish(_feed_stream(spark, data_dir), target_topic, f"{base}/topic", f"{base}/rejects",
                             f"{base}/checkpoint")])
    return spark.read.parquet(f"{base}/topic").select("src_topic", "src_partition", "src_offset", F.col("key").alias("msg_key"), "value",
                                                      "partition", "timestamp")


def stream_trend_boards(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Hashtag, word and participant boards emitted by the stream as their windows close."""
    base = base or scratch_path(spark, "trend-boards")
    stop = trend_stop_words(read_table(spark, data_dir, "stop_lexicon"))
    _run(sb.start_trend_boards(_feed_stream(spark, data_dir), stop, f"{base}/history",
                               f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/history").select(*sb.BOARD_COLUMNS)


def stream_keyword_hourly(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Hourly keyword counts emitted by the stream as each hour closes."""
    base = base or scratch_path(spark, "keyword-hourly")
    watch = tr.watch_list(read_table(spark, data_dir, "watch_terms"))
    _run([sb.start_keyword_hourly(_feed_stream(spark, data_dir), watch, f"{base}/out",
                                  f"{base}/checkpoint")])
    return spark.read.parquet(f"{base}/out")


def stream_window_stats(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Sliding sensor statistics emitted by the stream as each window closes."""
    base = base or scratch_path(spark, "window-stats")
    readings = table_stream(spark, data_dir, "sensor_readings", READING_SCHEMA)
    _run([sb.start_window_stats(readings, f"{base}/out", f"{base}/checkpoint")])
    return spark.read.parquet(f"{base}/out")


def _run_to_parquet(df: DataFrame, base: str) -> DataFrame:
    q = (df.writeStream.outputMode("append").format("parquet").option("path", f"{base}/out")
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return df.sparkSession.read.parquet(f"{base}/out")


def stream_new_since_cursor(spark: SparkSession, data_dir: str, cursor: str = "2026-03-01 00:00:00",
                            records: DataFrame | None = None, base: str | None = None) -> DataFrame:
    """The cursor filter over the feed stream, the cursor carried per partition from batch to batch."""
    base = base or scratch_path(spark, "cursor-stream")
    # A repeated record carries the same creation time, which is never
    # strictly later than itself, so repeats need no de-duplication state.
    source = records if records is not None else _feed_stream(spark, data_dir)
    posts = post_columns(source, {"post_id": F.col("msg.id"),
                                  "created": parse_created_at(F.col("msg.created_at"))}, distinct=False)
    posts = posts.filter(F.col("created").isNotNull())
    at = datetime.fromisoformat(cursor).replace(tzinfo=timezone.utc)
    _run([start_new_since_cursor(posts, F.lit(at), base)])
    return spark.read.parquet(f"{base}/out").drop("batch_id")


def stream_running_total(spark: SparkSession, data_dir: str, readings: DataFrame | None = None,
                         base: str | None = None) -> DataFrame:
    """Per-sensor running totals over the reading stream, each total carried from batch to batch."""
    base = base or scratch_path(spark, "total-stream")
    source = readings if readings is not None else table_stream(spark, data_dir, "sensor_readings", READING_SCHEMA)
    # The state keeps all reading ids, so no reading is too late to count.
    deduped = source.dropDuplicates(["reading_id"])
    _run([start_running_total(deduped, base)])
    return spark.read.parquet(f"{base}/out").drop("batch_id")


def stream_idle_feeds(spark: SparkSession, data_dir: str, timeout_s: int = 300,
                      records: DataFrame | None = None, base: str | None = None) -> DataFrame:
    """Silences of each topic partition reported by the stream once they end."""
    base = base or scratch_path(spark, "silence-stream")
    # A repeated record repeats its time: a gap of zero, never reported.
    source = records if records is not None else _feed_stream(spark, data_dir)
    _run([start_silences(source, timeout_s, base)])
    return spark.read.schema(SILENCE_SCHEMA).parquet(f"{base}/out").drop("batch_id")


def stream_sensor_expiry(spark: SparkSession, data_dir: str, readings: DataFrame | None = None,
                         base: str | None = None) -> DataFrame:
    """Sensors and sensor groups that have been silent for five minutes, whether or not they resume."""
    source = readings if readings is not None else table_stream(spark, data_dir, "sensor_readings", READING_SCHEMA)
    return _run_to_parquet(expired_spells(source), base or scratch_path(spark, "expiry-stream"))


def stream_first_day_reactions(spark: SparkSession, data_dir: str, records: DataFrame | None = None,
                               base: str | None = None) -> DataFrame:
    """Retweets and replies of each post's first 24 hours, reported by the stream when these are over."""
    base = base or scratch_path(spark, "reactions-stream")
    _run([start_first_reactions(records if records is not None else _feed_stream(spark, data_dir), base)])
    return spark.read.parquet(f"{base}/reactions").drop("batch_id")


def stream_resolve_screen_names(spark: SparkSession, data_dir: str, records: DataFrame | None = None,
                                base: str | None = None) -> DataFrame:
    """Author names filled from the static account directory as posts stream in (stream-static joins)."""
    base = base or scratch_path(spark, "names-stream")
    source = records if records is not None else _feed_stream(spark, data_dir)
    posts = post_columns(source, {
        "post_id": F.col("msg.id"), "user_id": F.col("msg.user.id"),
        "screen_name": F.col("msg.user.screen_name"),
        "rt_user_id": F.col("msg.retweeted_status.user.id"),
        "rt_screen_name": F.col("msg.retweeted_status.user.screen_name")}, distinct=False)
    resolved = resolve_screen_names(posts, read_table(spark, data_dir, "accounts")).select(
        "topic", "partition", "offset", "post_id", "user_id", "screen_name", "rt_user_id", "rt_screen_name")
    return _run_to_parquet(resolved, base).dropDuplicates(["topic", "partition", "offset"])
