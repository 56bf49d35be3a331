"""Continuous boards: sliding trend boards, hourly keyword counts and metric windows.

Trend boards are summed from panes. Each micro-batch adds its pane counts to a
table in storage, and a board is summed from its panes once, when it closes.
Terms are therefore counted once, not once for each window that holds them,
and neither the vocabulary nor the ids of records are kept in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtrends.functions.time import MICROS, ceil_to, utc_date
from feedtrends.operators import trends as tr
from feedtrends.sources.topic import RECORD_ID
from feedtrends.streaming.ingest import earlier_records
from feedtrends.streaming.sinks import write_batch

BOARD_COLUMNS = ["kind", "window_end", "key", "cnt", "rank"]


def start_trend_boards(records: DataFrame, stop: DataFrame, history_path: str, checkpoint: str,
                       lateness_s: int = 600, trigger: dict | None = None) -> list[StreamingQuery]:
    """Hashtag and word boards (60 min, every 10 min) and participant boards (12 h, every hour).

    One query feeds all of them. Its panes lie in ``<history_path>-store``,
    its progress in ``<checkpoint>/short``.
    """
    return [_start_boards(records, stop, history_path, f"{history_path}-store", f"{checkpoint}/short", lateness_s, 10, trigger)]


def start_keyword_hourly(records: DataFrame, watch: DataFrame, out_path: str, checkpoint: str,
                         lateness_s: int = 600, trigger: dict | None = None) -> StreamingQuery:
    """Hourly watch-keyword counts, each hour written once when it closes (exactly-once file sink)."""
    # Keyed on the event time too, so records behind the watermark are dropped here
    # (Spark filters late records with the previous batch's watermark).
    deduped = (records.withWatermark("timestamp", f"{lateness_s} seconds")
               .dropDuplicates([*RECORD_ID, "timestamp"]))
    hits = tr.keyword_terms(deduped, watch, distinct=False)
    # ``ts`` is the watermarked record time carried through the projection.
    counts = (hits.groupBy(F.window("ts", "1 hour"), F.col("key").alias("keyword"))
              .agg(F.count(F.lit(1)).alias("cnt"))
              .select(F.col("window.start").alias("hour_start"), "keyword", "cnt"))
    return (counts.writeStream.outputMode("append").format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_window_stats(readings: DataFrame, out_path: str, checkpoint: str, lateness_s: int = 900,
                       sample_s: int = 30, samples: int = 2, trigger: dict | None = None) -> StreamingQuery:
    """Per-sensor sliding window statistics, each window written once when it closes."""
    deduped = (readings.withWatermark("ts", f"{lateness_s} seconds")
               .dropDuplicates(["reading_id", "ts"]))
    rows = deduped.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    length = f"{sample_s * samples} seconds"
    stats = (rows.groupBy("sensor", F.window("ts", length, f"{sample_s} seconds"))
             .agg(F.count(F.lit(1)).alias("cnt"), F.sum("value").alias("total"),
                  F.min("value").alias("min_value"), F.max("value").alias("max_value"))
             .select("sensor", F.col("window.start").alias("window_start"),
                     F.col("window.end").alias("window_end"), "cnt", "total",
                     (F.col("total") / F.col("cnt")).alias("mean"), "min_value", "max_value"))
    return (stats.writeStream.outputMode("append").format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


# (kind, lookback, refresh) of the standing boards built from panes.
PANE_BOARDS = (("hashtags", 3600, 600), ("words", 3600, 600), ("participants", 43200, 3600))
PANE_SCHEMA = "pane_end timestamp, key string, cnt bigint, kind string, date date, batch_id bigint"
PROGRESS_SCHEMA = "max_us bigint, batch_id bigint"


# Kinds of ``all_terms`` that have boards.
_BOARD_KINDS = {"hashtag": "hashtags", "word": "words", "author": "participants"}


def _board_panes(records: DataFrame, stop: DataFrame) -> DataFrame:
    """``kind, pane_end, key, cnt`` of all boards, from one pass over the records."""
    terms = tr.all_terms(records, stop, stop.select(F.col("word").alias("term")).limit(0))
    kind = F.create_map(*[F.lit(x) for pair in _BOARD_KINDS.items() for x in pair])[F.col("kind")]
    pane_end = F.lit(None).cast("timestamp")
    for name, _, every_s in PANE_BOARDS:
        pane_end = F.when(F.col("kind") == name, ceil_to(F.col("ts"), every_s)).otherwise(pane_end)
    return (terms.select(kind.alias("kind"), "ts", "key").select("kind", pane_end.alias("pane_end"), "key")
            .groupBy("kind", "pane_end", "key").agg(F.count(F.lit(1)).alias("cnt")))


def _without_earlier(batch: DataFrame, store: str, batch_id: int) -> DataFrame:
    """The batch without records that an earlier batch had."""
    spark = batch.sparkSession
    earlier = earlier_records(batch, f"{store}/records", batch_id)
    repeats = batch.select(*RECORD_ID).join(earlier, RECORD_ID, "left_semi").distinct()
    # Repeats are few. Read back from files they have a known size, so that the messages are not shuffled to find them.
    write_batch(repeats, f"{store}/repeats", batch_id, [])
    schema = batch.select(*RECORD_ID).withColumn("batch_id", F.lit(0).cast("bigint")).schema
    known = spark.read.schema(schema).parquet(f"{store}/repeats").filter(F.col("batch_id") == batch_id)
    return batch.join(known.select(*RECORD_ID), RECORD_ID, "left_anti")


def start_pane_boards(records: DataFrame, stop: DataFrame, base: str, lateness_s: int = 600,
                      k: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """The boards of ``start_trend_boards``, ``k`` entries long, with all outputs under ``base``.

    These are ``panes/``, ``progress/``, ``records/`` and ``history/``.
    """
    return _start_boards(records, stop, f"{base}/history", base, f"{base}/checkpoint", lateness_s, k, trigger)


def _start_boards(records: DataFrame, stop: DataFrame, history_path: str, store: str, checkpoint: str,
                  lateness_s: int, k: int, trigger: dict | None) -> StreamingQuery:
    """Start the boards' query.

    Each micro-batch adds its pane counts (per kind, key and refresh pane)
    to a pane table, records the largest record time seen, and emits every
    board whose end passed ``largest time - lateness`` since the previous
    batch, summing its panes from the table. Records whose pane had already
    closed are left out; records that an earlier batch had count once. Every
    write replaces its batch's partition, so a retried batch changes nothing.
    """
    spark = records.sparkSession
    stop_words = stop.cache()
    lateness_us = lateness_s * MICROS
    # Create the progress table up front so that the first batch can read it.
    spark.createDataFrame([], PROGRESS_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(
        f"{store}/progress")

    def emit(batch: DataFrame, batch_id: int) -> None:
        prev_max = (spark.read.schema(PROGRESS_SCHEMA).parquet(f"{store}/progress")
                    .filter(F.col("batch_id") < batch_id).agg(F.max("max_us")).collect()[0][0])
        closed_until = None if prev_max is None else prev_max - lateness_us
        batch_max = batch.agg(F.max(F.unix_micros("timestamp"))).collect()[0][0]
        if batch_max is None:
            return
        new_max = batch_max if prev_max is None else max(prev_max, batch_max)
        write_batch(spark.createDataFrame([(new_max,)], "max_us bigint"), f"{store}/progress", batch_id, [])

        panes = _board_panes(_without_earlier(batch, store, batch_id), stop_words)
        if closed_until is not None:
            panes = panes.filter(F.unix_micros("pane_end") > closed_until)
        # Few files for each day, and none too large for one task.
        write_batch(panes.withColumn("date", utc_date(F.col("pane_end"))).hint("rebalance", "kind", "date"),
                    f"{store}/panes", batch_id, ["kind", "date"])

        open_to = new_max - lateness_us
        if closed_until is not None and open_to <= closed_until:
            return
        stored = spark.read.schema(PANE_SCHEMA).parquet(f"{store}/panes").filter(F.col("batch_id") <= batch_id)
        history = None
        for kind, lookback_s, every_s in PANE_BOARDS:
            rows = stored.filter(F.col("kind") == kind)
            if closed_until is not None:
                lo = closed_until - lookback_s * MICROS
                rows = rows.filter((F.col("date") >= utc_date(F.timestamp_micros(F.lit(lo))))
                                   & (F.unix_micros("pane_end") > lo))
            ends = F.unix_micros("window_end")
            counts = tr.sum_panes(rows.select("pane_end", "key", "cnt"), lookback_s, every_s)
            counts = counts.filter(ends <= open_to)
            if closed_until is not None:
                counts = counts.filter(ends > closed_until)
            board = tr.top_k(counts, ["window_end"], "key", k).withColumn("kind", F.lit(kind))
            history = board if history is None else history.unionByName(board)
        write_batch(history.select(*BOARD_COLUMNS), history_path, batch_id, ["kind"])

    return (records.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
