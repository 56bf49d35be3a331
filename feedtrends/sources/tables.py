"""Access to the Parquet tables of a feed capture.

A capture folder holds one Parquet dataset per table (``<name>.parquet``).
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_TABLES = (
    "feed_records", "accounts", "follow_pages", "favorites", "archive_lines",
    "redirects", "offset_commits", "sensor_readings", "board_log",
    "quota_bounds", "stop_lexicon", "watch_terms",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a capture folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured topic envelopes, spread over the cluster's cores when the files give fewer splits.

    JSON decoding dominates every feed job. A large capture already has a
    split per file block; a capture of a few small files would otherwise be
    decoded by a handful of tasks, so it is redistributed round-robin first.
    """
    df = read_table(spark, data_dir, "feed_records")
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df


def weekly_loads(spark: SparkSession, data_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """The capture in parts of one UTC week each, named by the week's first day, oldest first."""
    feed = read_feed(spark, data_dir)
    # Day 0 of the epoch was a Thursday.
    week = F.date_from_unix_date((F.floor((F.unix_micros("timestamp") / 86_400_000_000 + 3) / 7) * 7 - 3).cast("int")).cast("string")
    weeks = read_table(spark, data_dir, "feed_records").select(week).distinct().collect()
    return ((name, feed.filter(week == name)) for name in sorted(r[0] for r in weeks))
