"""Ordered scans over a stream: cursors, running totals and silences.

Every micro-batch runs the same chunked scan as the batch job and starts each
key (a topic partition or a sensor) from one small row that the batch before
left. These rows form a table per batch, so a batch that runs again after a
failure starts from the same values. No task holds all rows of a key. Rows are
taken in arrival order: batch by batch, and in the key's order within a batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtrends.operators.feed_reports import newer_than_seen
from feedtrends.operators.metrics import running_total, usable_value
from feedtrends.operators.topics import silences
from feedtrends.streaming.sinks import write_batch

PARTITION = ["topic", "partition"]


def _start(rows: DataFrame, keys: list[str], carried: Column, merge: Callable[[str], Column],
           scan: Callable[[DataFrame, DataFrame], DataFrame], base: str) -> StreamingQuery:
    """Write ``scan(batch, values before it)`` of every batch to ``base/out``.

    ``carried`` is what a batch adds to a key's value, ``merge`` joins it with the value before.
    """
    kinds = rows.groupBy(*keys).agg(carried.alias("carried")).schema

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.checkpoint()
        # Batch numbers have no gaps: the values before this batch are those that the last one wrote.
        before = (spark.read.schema(kinds).parquet(f"{base}/carried/{batch_id - 1}") if batch_id
                  else spark.createDataFrame([], kinds))
        write_batch(scan(batch, before), f"{base}/out", batch_id, [])
        added = batch.groupBy(*keys).agg(carried.alias("carried"))
        (before.unionByName(added).groupBy(*keys).agg(merge("carried").alias("carried"))
         .write.mode("overwrite").parquet(f"{base}/carried/{batch_id}"))

    return (rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/checkpoint")
            .trigger(availableNow=True).start())


def start_new_since_cursor(posts: DataFrame, cursor: Column, base: str) -> StreamingQuery:
    """Posts (``topic, partition, offset, post_id, created``) newer than the cursor and every earlier post.

    Carried per topic partition: the largest creation time so far.
    """
    def scan(batch: DataFrame, before: DataFrame) -> DataFrame:
        bar = F.greatest(cursor, F.col("carried"))
        return newer_than_seen(batch.join(before, PARTITION, "left"), bar)

    rows = posts.select(*PARTITION, "offset", "post_id", "created")
    return _start(rows, PARTITION, F.max("created"), F.max, scan, base)


def start_running_total(readings: DataFrame, base: str, initial: float = 0.0) -> StreamingQuery:
    """Each reading with its sensor's running total of usable values (carried: the total)."""
    def scan(batch: DataFrame, before: DataFrame) -> DataFrame:
        total = F.col("running_total") + F.coalesce("carried", F.lit(0.0))
        return (running_total(batch, initial).join(before.withColumnRenamed("sensor", "_sensor"),
                                                   F.col("sensor").eqNullSafe(F.col("_sensor")), "left")
                .select("reading_id", "sensor", "ts", total.alias("running_total")))

    return _start(readings, ["sensor"], F.sum(usable_value()), F.sum, scan, base)


def start_silences(records: DataFrame, timeout_s: int, base: str) -> StreamingQuery:
    """Gaps longer than ``timeout_s`` between a partition's consecutive record times, once they end.

    Carried per topic partition: the latest record time. An older record closes no gap.
    """
    def scan(batch: DataFrame, before: DataFrame) -> DataFrame:
        newer = (batch.join(before, PARTITION, "left")
                 .filter(F.col("carried").isNull() | (F.col("timestamp") > F.col("carried"))).select(batch.columns))
        last = before.filter("carried is not null").select(*PARTITION, F.lit(-1).cast("long").alias("offset"), F.col("carried").alias("timestamp"))
        return silences(newer.unionByName(last), timeout_s)

    rows = records.select(*PARTITION, "offset", "timestamp")
    return _start(rows, PARTITION, F.max("timestamp"), F.max, scan, base)
