"""Continuous ingest: topic stream to a term table partitioned by kind and date, and republishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtrends.functions.messages import with_messages
from feedtrends.functions.time import utc_date
from feedtrends.operators.topics import republish_rows, target_partition
from feedtrends.operators.trends import all_terms
from feedtrends.sources.topic import RECORD_ID
from feedtrends.streaming.sinks import write_batch

TERM_COLUMNS = ["kind", "key", "ts", "topic", "partition", "offset"]


def start_term_ingest(records: DataFrame, stop: DataFrame, watch: DataFrame, table_path: str,
                      reject_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the ingest of every hashtag, word, author and keyword occurrence.

    Each micro-batch writes its terms under ``kind=/date=/batch_id=`` and its
    malformed records under ``batch_id=``; empty batches write nothing.
    Progress is kept in ``checkpoint``: after a stop the query resumes with
    the first batch not committed, and a batch run again replaces its own
    output, so the table ends up with the terms of one uninterrupted run.
    Record ids are kept beside the table (``<table_path>-records``): a copy of
    a record counts once however late it arrives, and no record is too late.
    """
    stop_words = stop.cache()
    watch_terms = watch.cache()

    def ingest(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = _new_records(batch, f"{table_path}-records", batch_id)
        # Decode once; the terms and the rejects both read the decoded batch.
        dec = with_messages(batch.select(*RECORD_ID, "timestamp", "value")).drop("value").persist()
        terms = all_terms(dec, stop_words, watch_terms).withColumn("date", utc_date(F.col("ts")))
        write_batch(terms, table_path, batch_id, ["kind", "date"])
        write_batch(dec.filter(F.col("msg").isNull()).select(*RECORD_ID), reject_path, batch_id, [])
        dec.unpersist()

    writer = (records.writeStream.foreachBatch(ingest)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def earlier_records(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Ids that earlier batches had on the batch's days; the batch's own ids are added to ``path``."""
    ids = batch.select(*RECORD_ID, utc_date(F.col("timestamp")).alias("date")).distinct()
    write_batch(ids, path, batch_id, ["date"])
    # Copies of a record have one timestamp, so only the batch's own days are read.
    days = [r["date"] for r in ids.select("date").distinct().collect()]
    return (batch.sparkSession.read.parquet(path).filter(F.col("date").isin(days) & (F.col("batch_id") < batch_id))
            .select(*RECORD_ID))


def _new_records(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """The batch's records that no earlier batch had; their ids are added to ``path``."""
    return batch.dropDuplicates(RECORD_ID).join(earlier_records(batch, path, batch_id), RECORD_ID, "left_anti")


def read_terms(spark, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*TERM_COLUMNS)


# Views over the term table, one per kind, under names of their own.
KIND_VIEWS = {"hashtag": "term_hashtags", "word": "term_words", "author": "term_authors",
              "keyword": "term_keywords"}


def register_term_views(spark, table_path: str, name: str = "terms") -> None:
    """Expose the stored term table to SQL as ``name`` and one view per kind.

    The views read the table itself, so SQL over them sees every stored
    occurrence, never only the latest batch.
    """
    spark.read.parquet(table_path).createOrReplaceTempView(name)
    for kind, view in KIND_VIEWS.items():
        spark.sql(f"SELECT key, ts, topic, `partition`, `offset`, date FROM {name} WHERE kind = '{kind}'"
                  ).createOrReplaceTempView(view)


def start_republish(records: DataFrame, target_topic: str, out_path: str, reject_path: str,
                    checkpoint: str, fmt: str = "parquet", options: dict[str, str] | None = None,
                    trigger: dict | None = None, partitions: int = 64) -> StreamingQuery:
    """Continuously re-encode a feed stream and publish it keyed by author.

    All records of an author go to one of the target topic's ``partitions``
    and keep their source position and timestamp: as columns of a captured
    topic, as headers on Kafka, whose sink sets times of its own.

    Oversize and malformed records go to ``reject_path`` with their reason.
    With ``fmt="kafka"`` the options name the brokers; otherwise the target
    topic is a captured-topic dataset under ``out_path``. A retried batch
    replaces its own output. Record ids are kept in ``<out_path>-records``, so
    a record that arrives again in a later batch is not published again. Kafka
    takes what a failed batch had sent before its retry a second time.
    """
    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        rows = republish_rows(_new_records(batch, f"{out_path}-records", batch_id)).persist()
        good = rows.filter(F.col("reason").isNull())
        source = ["src_topic", "src_partition", "src_offset", "timestamp"]
        out = good.select(F.col("msg_key").alias("key"), "value", F.lit(target_topic).alias("topic"),
                          target_partition(partitions).alias("partition"), *source)
        if fmt == "kafka":
            headers = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for c in source])
            out.withColumn("headers", headers).drop(*source).write.format("kafka").options(**(options or {})).save()
        else:
            write_batch(out, out_path, batch_id, ["topic"], fmt)
        write_batch(rows.filter(F.col("reason").isNotNull()).select(
            "src_topic", "src_partition", "src_offset", "reason", F.col("raw_value").alias("value")),
            reject_path, batch_id, [])
        rows.unpersist()

    return (records.writeStream.foreachBatch(publish_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
