"""Topic bookkeeping: offsets, consumer lag, silences, throughput and republishing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtrends.functions.messages import value_text, with_messages
from feedtrends.functions.time import MICROS, floor_to
from feedtrends.sources.topic import (RECORD_ID, committed_positions, distinct_records,
                                      partition_bounds, record_size)

# Kafka's per-record overhead counted against the maximum request size.
RECORD_OVERHEAD_BYTES = 34
MAX_RECORD_BYTES = 1_048_576

# Blocks of partitions that the consumer groups are joined to side by side.
LAG_BLOCKS = 64

# Time bucket for splitting one partition's silence scan into bounded tasks.
SILENCE_CHUNK_S = 86_400


def offset_high_water(records: DataFrame) -> DataFrame:
    """Per partition: first offset, next offset to read and number of distinct offsets."""
    return partition_bounds(records.select("topic", "partition", "offset"))


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Lag of every consumer group on every partition, with the group's total and maximum.

    A group without a (non-reset) commit on a partition counts from 0.
    """
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    # The report has a row for every group and partition; each block of partitions meets all groups.
    groups = (commits.select("group_id").filter(F.col("group_id").isNotNull()).distinct()
              .withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(LAG_BLOCKS - 1)))))
    grid = (ends.withColumn("_block", F.pmod(F.hash("topic", "partition"), F.lit(LAG_BLOCKS)))
            .join(groups, "_block").drop("_block"))
    pos = committed_positions(commits)
    lag = (grid.join(pos, ["group_id", "topic", "partition"], "left")
           .withColumn("committed", F.coalesce(F.col("committed"), F.lit(0).cast("bigint")))
           .withColumn("lag", F.col("end_offset") - F.col("committed")))
    per_group = Window.partitionBy("group_id")
    return lag.select("group_id", "topic", "partition", "end_offset", "committed", "lag",
                      F.sum("lag").over(per_group).alias("total_lag"),
                      F.max("lag").over(per_group).alias("max_lag"))


def silences(records: DataFrame, timeout_s: int, chunk_s: int = SILENCE_CHUNK_S) -> DataFrame:
    """Gaps longer than ``timeout_s`` between consecutive record times of each partition.

    Consecutive pairs inside one time chunk come from a ``lag`` over that
    chunk; pairs across chunks come from the chunk summaries (first and last
    time of each chunk), so no task holds a whole partition's history.
    """
    recs = distinct_records(records.select(*RECORD_ID, "timestamp")).withColumn(
        "_chunk", floor_to(F.col("timestamp"), chunk_s))
    part = ["topic", "partition"]
    inner_w = Window.partitionBy(*part, "_chunk").orderBy("timestamp")
    inner = recs.select(*part, F.lag("timestamp").over(inner_w).alias("silent_from"),
                        F.col("timestamp").alias("resumed_at"))
    bounds = recs.groupBy(*part, "_chunk").agg(F.min("timestamp").alias("first_ts"),
                                               F.max("timestamp").alias("last_ts"))
    across_w = Window.partitionBy(*part).orderBy("_chunk")
    across = bounds.select(*part, F.lag("last_ts").over(across_w).alias("silent_from"),
                           F.col("first_ts").alias("resumed_at"))
    gaps = inner.unionByName(across).filter(F.col("silent_from").isNotNull())
    gap_s = (F.unix_micros("resumed_at") - F.unix_micros("silent_from")) / F.lit(float(MICROS))
    return (gaps.withColumn("gap_seconds", gap_s)
            .filter(F.col("gap_seconds") > timeout_s)
            .select(*part, "silent_from", "resumed_at", "gap_seconds"))


def topic_throughput(records: DataFrame) -> DataFrame:
    """Records and bytes per topic and clock minute, and their per-second rates."""
    recs = distinct_records(records.select(*RECORD_ID, "timestamp", record_size().alias("size")))
    per_min = recs.groupBy("topic", floor_to(F.col("timestamp"), 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("size").cast("bigint").alias("bytes"))
    return per_min.withColumn("records_per_sec", F.col("records") / 60.0).withColumn(
        "bytes_per_sec", F.col("bytes") / 60.0)


def republish_rows(records: DataFrame) -> DataFrame:
    """Candidate output records with a ``reason`` column: null to publish, else why refused.

    The value is re-encoded as compact JSON of the same object (through a
    variant, so unknown fields survive); the key is the author id as ASCII.
    Objects that a variant cannot hold, with a repeated name or a number
    beyond 64-bit floats, keep their text.
    """
    recs = distinct_records(records.select(*RECORD_ID, "timestamp", "value"))
    text = value_text(F.col("value"))
    # Out of a one-element generator, so that each object is encoded once, however often the result is looked at.
    again = F.when(F.col("msg").isNotNull(), F.to_json(F.try_parse_json(text)))
    dec = with_messages(recs).select("*", F.inline(F.array(F.struct(again.alias("_encoded")))))
    encoded = F.col("_encoded")
    too_large = encoded.contains('Infinity"') & ~text.contains('Infinity"')
    compact = F.when(F.col("msg").isNotNull(), F.when(too_large, text).otherwise(F.coalesce(encoded, text)))
    msg_key = F.col("msg.user.id").cast("string").cast("binary")
    staged = dec.select(F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
                        F.col("offset").alias("src_offset"), "timestamp", msg_key.alias("msg_key"),
                        F.col("value").alias("raw_value"), compact.cast("binary").alias("value"))
    size = record_size(F.col("msg_key"), F.col("value")) + RECORD_OVERHEAD_BYTES
    reason = (F.when(F.col("value").isNull(), "malformed")
              .when(size > MAX_RECORD_BYTES, "oversize"))
    return staged.withColumn("reason", reason)


def target_partition(partitions: int) -> Column:
    """The partition of a republished record: one for each key, spread by source position without a key."""
    spread = F.when(F.col("msg_key").isNotNull(), F.xxhash64("msg_key")).otherwise(
        F.xxhash64("src_topic", "src_partition", "src_offset"))
    return F.pmod(spread, F.lit(partitions)).cast("int")


def publish(rows: DataFrame, topic: str, fmt: str = "kafka", options: dict[str, str] | None = None,
            path: str | None = None, partition: Column | None = None) -> None:
    """Write ``msg_key``/``value`` rows to a topic (Kafka) or to a captured-topic dataset.

    ``partition`` names the target partition of each row; without it (or
    where it is null) the sink's own partitioner decides.
    """
    out = rows.select(F.col("msg_key").alias("key"), "value", F.lit(topic).alias("topic"),
                      *([] if partition is None else [partition.cast("int").alias("partition")]))
    writer = out.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").partitionBy("topic").save(path)


Codec = Callable[[Column], Column]


def deserialize(records: DataFrame, key_decoder: Codec | None = None,
                value_decoder: Codec | None = None) -> DataFrame:
    """Apply user decoders (``Column -> Column``, possibly pandas UDFs) to keys and values."""
    key = key_decoder(F.col("key")) if key_decoder else F.col("key")
    value = value_decoder(F.col("value")) if value_decoder else F.col("value")
    return records.withColumn("key", key).withColumn("value", value)


def serialize(rows: DataFrame, key_encoder: Codec | None = None,
              value_encoder: Codec | None = None, key_col: str = "key", value_col: str = "value") -> DataFrame:
    """Encode key and value columns to bytes with user encoders, ready for a topic sink."""
    key = key_encoder(F.col(key_col)) if key_encoder else F.col(key_col)
    value = value_encoder(F.col(value_col)) if value_encoder else F.col(value_col)
    return rows.withColumn("key", key.cast("binary")).withColumn("value", value.cast("binary"))
