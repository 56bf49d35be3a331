"""Topic envelopes: subscription, de-duplication, replay and sampling.

An envelope row carries ``key``, ``value``, ``topic``, ``partition``,
``offset``, ``timestamp`` and ``timestampType``, the schema of Spark's Kafka
source. The same functions work on a live Kafka stream or on a captured
topic stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedtrends.session import scratch_path

RECORD_ID = ["topic", "partition", "offset"]
ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record id ``(topic, partition, offset)``.

    Rows sharing an id are whole-row copies, so de-duplicating whole rows is
    the same as de-duplicating ids; it is planned as a hash aggregation on
    all columns with a map-side partial step. Call this after projecting to
    the columns a job needs, so that the shuffle moves narrow rows.
    """
    return records.distinct()


def subscribe(records: DataFrame, topics: list[str] | None = None,
              pattern: str | None = None) -> DataFrame:
    """Records of the topics named in ``topics`` or fully matching the regular expression ``pattern``."""
    if (topics is None) == (pattern is None):
        raise ValueError("give either topics or pattern")
    if topics is not None:
        cond = F.col("topic").isin(list(topics)) if topics else F.lit(False)
    else:
        cond = F.col("topic").rlike(f"^(?:{pattern})$")
    return distinct_records(records.filter(cond))


def read_topic_stream(spark: SparkSession, fmt: str, options: dict[str, str],
                      path: str | None = None) -> DataFrame:
    """Open a topic as a stream.

    With ``fmt="kafka"`` the options are the Kafka source's (``subscribe`` or
    ``subscribePattern``, ``startingOffsets``, ...). With a file format the
    captured envelopes under ``path`` are replayed in file order.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if fmt != "kafka":
        reader = reader.schema(ENVELOPE_SCHEMA)
        return reader.load(path)
    return reader.load()


def committed_positions(commits: DataFrame, group_id: str | None = None) -> DataFrame:
    """Each group's latest commit per partition: largest ``committed_at``, then largest offset.

    A commit of -1 (a reset) counts as no commit and yields null.
    """
    if group_id is not None:
        commits = commits.filter(F.col("group_id") == group_id)
    latest = (commits.groupBy("group_id", "topic", "partition")
              .agg(F.max_by(F.col("offset"), F.struct("committed_at", "offset")).alias("offset")))
    return latest.withColumn("committed", F.when(F.col("offset") != -1, F.col("offset"))).drop("offset")


def partition_bounds(records: DataFrame) -> DataFrame:
    """Per partition: earliest offset, next offset to read and number of distinct offsets."""
    return (records.groupBy("topic", "partition")
            .agg(F.min("offset").alias("first_offset"),
                 (F.max("offset") + 1).alias("next_offset"),
                 F.count_distinct("offset").alias("records")))


def replay(records: DataFrame, commits: DataFrame | None = None, whence: str = "committed",
           group_id: str | None = None, delta: int = 0) -> DataFrame:
    """Records at or after a start position chosen per partition.

    ``whence`` is ``earliest`` or ``latest`` (base: first offset or next
    offset), ``committed`` (the group's committed position, or the earliest
    offset when there is none) or ``absolute`` (``delta`` is the offset).
    """
    bounds = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("_first"), (F.max("offset") + 1).alias("_next"))
    if whence == "earliest":
        start = F.col("_first") + delta
    elif whence == "latest":
        start = F.col("_next") + delta
    elif whence == "absolute":
        start = F.lit(delta).cast("bigint")
    elif whence == "committed":
        if commits is None or group_id is None:
            raise ValueError("whence='committed' needs commits and group_id")
        pos = committed_positions(commits, group_id).select("topic", "partition", "committed")
        bounds = bounds.join(pos, ["topic", "partition"], "left")
        start = F.coalesce(F.col("committed"), F.col("_first")) + delta
    else:
        raise ValueError(f"unknown whence {whence!r}")
    # One row per partition. Read back from files, it has a known size, so
    # Spark sends it to the records and does not shuffle their values.
    path = scratch_path(records.sparkSession, "replay-starts")
    bounds.select("topic", "partition", start.alias("_start")).write.parquet(path)
    starts = records.sparkSession.read.parquet(path)
    joined = records.join(starts, ["topic", "partition"])
    return distinct_records(joined.filter(F.col("offset") >= F.col("_start")).drop("_start"))


def sample_records(records: DataFrame, rate: float, seed: int = 0, max_rows: int | None = None) -> DataFrame:
    """A repeatable Bernoulli sample of distinct records.

    Whether a record is kept depends only on its id and the seed (a 64-bit
    hash mapped to [0, 1)), so the same rows come back however the input is
    split or ordered, and copies of a record share one decision.
    """
    h = F.xxhash64(F.col("topic"), F.col("partition"), F.col("offset"), F.lit(seed))
    # Keep the low 53 bits as a uniform fraction.
    u = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    sample = distinct_records(records.filter(u < F.lit(rate)))
    if max_rows is not None:
        # A capped sample keeps the records with the smallest hash draws, so it stays repeatable.
        sample = sample.withColumn("_u", u).orderBy("_u", *RECORD_ID).limit(max_rows).drop("_u")
    return sample


def record_size(key: Column | None = None, value: Column | None = None) -> Column:
    """Byte length of key plus value, a null counting 0."""
    key = F.col("key") if key is None else key
    value = F.col("value") if value is None else value
    return F.coalesce(F.octet_length(key), F.lit(0)) + F.coalesce(F.octet_length(value), F.lit(0))
