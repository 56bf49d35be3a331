"""Jobs over the captured topic envelopes and consumer commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrends.functions.messages import value_text
from feedtrends.operators import topics as tp
from feedtrends.session import scratch_path
from feedtrends.sources import topic as src
from feedtrends.sources.tables import read_feed, read_table


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir)


def topic_subscribe(spark: SparkSession, data_dir: str, pattern: str = r"feed\.t.*") -> DataFrame:
    """Envelopes of the topics whose whole name matches ``pattern``."""
    return src.subscribe(_feed(spark, data_dir), pattern=pattern).select(*src.ENVELOPE_COLUMNS)


def topic_replay(spark: SparkSession, data_dir: str, whence: str = "committed",
                 group_id: str = "trend-consumer", delta: int = 0) -> DataFrame:
    """Records from each partition's committed position of ``group_id`` onwards."""
    commits = read_table(spark, data_dir, "offset_commits")
    replayed = src.replay(_feed(spark, data_dir), commits, whence, group_id, delta)
    return replayed.select("topic", "partition", "offset", "timestamp", "value")


def sample_records(spark: SparkSession, data_dir: str, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable 1% sample of distinct records."""
    return src.sample_records(_feed(spark, data_dir), rate, seed).select(*src.ENVELOPE_COLUMNS)


def offset_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.offset_high_water(_feed(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.consumer_lag(_feed(spark, data_dir), read_table(spark, data_dir, "offset_commits"))


def idle_feeds(spark: SparkSession, data_dir: str, timeout_s: int = 300) -> DataFrame:
    """Silences longer than five minutes per topic partition."""
    return tp.silences(_feed(spark, data_dir), timeout_s)


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.topic_throughput(_feed(spark, data_dir))


def feed_republish(spark: SparkSession, data_dir: str, target_topic: str = "feed.republished",
                   out_path: str | None = None) -> DataFrame:
    """Re-encode the feed keyed by author and publish it; refused records go to a reject table.

    Without a Kafka cluster the target topic is a captured-topic dataset
    under the checkpoint root.
    """
    base = out_path or scratch_path(spark, "republish")
    # Encoded once into files; topic, rejects and result all come from these.
    encoded = scratch_path(spark, "republish-encoded")
    refused = F.when(F.col("reason").isNotNull(), F.col("raw_value"))
    tp.republish_rows(_feed(spark, data_dir)).withColumn("raw_value", refused).write.parquet(encoded)
    rows = spark.read.parquet(encoded)
    ok = rows.filter(F.col("reason").isNull())
    tp.publish(ok, target_topic, fmt="parquet", path=f"{base}/topic")
    (rows.filter(F.col("reason").isNotNull())
     .select("src_topic", "src_partition", "src_offset", "reason", F.col("raw_value").alias("value"))
     .write.mode("overwrite").parquet(f"{base}/rejects"))
    return ok.select("src_topic", "src_partition", "src_offset", "msg_key", "value")


def custom_serde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode keys as decimal author ids and values as UTF-8 text with user-supplied decoders."""
    def key_decoder(key):
        return value_text(key).try_cast("bigint")

    decoded = tp.deserialize(_feed(spark, data_dir), key_decoder, value_text)
    return src.distinct_records(decoded.select(
        "topic", "partition", "offset", F.col("key").alias("author_id"), F.col("value").alias("text")))
