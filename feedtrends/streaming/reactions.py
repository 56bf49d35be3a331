"""Retweets and replies that each post gets in its first hours, reported once these are over.

Spark's state keeps the first delivery of every post id (one small row each,
in RocksDB), so a repeated delivery changes nothing however late it comes.
First deliveries also go to a table divided by day; a post that is due is
counted from the days of its span alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtrends.functions.messages import is_post
from feedtrends.functions.time import MICROS, utc_date
from feedtrends.operators.posts import decoded
from feedtrends.streaming.sinks import write_batch

FIRSTS_SCHEMA = ("post_id bigint, arrived timestamp, topic string, partition int, offset bigint, retweet_of bigint, reply_to bigint, "
                 "date date, batch_id bigint")
PROGRESS_SCHEMA = "max_us bigint, batch_id bigint"
REACTIONS_SCHEMA = "post_id bigint, arrived timestamp, retweets bigint, replies bigint, batch_id bigint"


def first_deliveries(records: DataFrame) -> DataFrame:
    """The first record of each post id, and the latest time at which the id came (null id: all other records)."""
    first = F.struct(F.col("timestamp").alias("arrived"), "topic", "partition", "offset", F.col("msg.retweeted_status.id").alias("retweet_of"),
                     F.col("msg.in_reply_to_status_id").alias("reply_to"))
    rows = decoded(records).select(F.when(is_post(), F.col("msg.id")).alias("post_id"), first.alias("first"))
    return rows.groupBy("post_id").agg(F.min("first").alias("first"), F.max("first.arrived").alias("latest"))


def count_reactions(firsts: DataFrame, due: DataFrame, span_s: int) -> DataFrame:
    """Retweets and replies among ``firsts`` that each post in ``due`` got within ``span_s`` seconds of its arrival."""
    def kind(post_id: str, name: str):
        return F.struct(F.col(post_id).alias("post_id"), F.lit(name).alias("kind"))

    reactions = firsts.select(F.col("arrived").alias("at"), F.inline(F.array(kind("retweet_of", "retweet"), kind("reply_to", "reply"))))
    age = F.unix_micros("at") - F.unix_micros("arrived")
    counts = (reactions.filter("post_id is not null").join(due.select("post_id", "arrived"), "post_id")
              .filter((age >= 0) & (age < span_s * MICROS)).groupBy("post_id")
              .agg(F.count_if(F.col("kind") == "retweet").alias("retweets"), F.count_if(F.col("kind") == "reply").alias("replies")))
    return due.select("post_id", "arrived").join(counts, "post_id", "left").fillna(0, ["retweets", "replies"])


def start_first_reactions(records: DataFrame, base: str, span_s: int = 86_400, lateness_s: int = 600,
                          trigger: dict | None = None) -> StreamingQuery:
    """Report every post to ``base``/reactions when ``span_s`` seconds and the lateness have passed since it arrived.

    A record further behind the latest one of earlier batches than the
    lateness is left out. Every write replaces its batch's partition, so a
    batch that runs again after a failure reports nothing twice.
    """
    spark = records.sparkSession
    for name, schema in (("progress", PROGRESS_SCHEMA), ("reactions", REACTIONS_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("append").partitionBy("batch_id").parquet(f"{base}/{name}")

    def report(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        before = (spark.read.schema(PROGRESS_SCHEMA).parquet(f"{base}/progress").filter(F.col("batch_id") < batch_id)
                  .agg(F.max("max_us")).first()[0])
        latest = batch.agg(F.max(F.unix_micros("latest"))).first()[0]
        times = [t for t in (before, latest) if t is not None]
        if times:
            write_batch(spark.createDataFrame([(max(times),)], "max_us bigint"), f"{base}/progress", batch_id, [])
            firsts = batch.filter("post_id is not null").select("post_id", "first.*")
            if before is not None:
                firsts = firsts.filter(F.unix_micros("arrived") >= before - lateness_s * MICROS)
            write_batch(firsts.withColumn("date", utc_date(F.col("arrived"))), f"{base}/firsts", batch_id, ["date"])
            write_batch(_due(max(times), before, batch_id), f"{base}/reactions", batch_id, [])
        batch.unpersist()

    def _due(latest: int, before: int | None, batch_id: int) -> DataFrame:
        wait = (span_s + lateness_s) * MICROS
        stored = spark.read.schema(FIRSTS_SCHEMA).parquet(f"{base}/firsts").filter(F.col("batch_id") <= batch_id)
        at = F.unix_micros("arrived")
        due = at <= latest - wait
        if before is not None:
            # A late record can have moved a post's arrival forward by the lateness at most.
            stored = stored.filter(F.col("date") >= utc_date(F.timestamp_micros(F.lit(before - wait - lateness_s * MICROS))))
            due &= at > before - wait
        first = F.min(F.struct("arrived", "topic", "partition", "offset", "retweet_of", "reply_to"))
        firsts = stored.groupBy("post_id").agg(first.alias("first")).select("post_id", "first.*")
        return count_reactions(firsts, firsts.filter(due), span_s)

    return (first_deliveries(records).writeStream.outputMode("update").foreachBatch(report)
            .option("checkpointLocation", f"{base}/checkpoint").trigger(**(trigger or {"availableNow": True})).start())
