"""The screen names of each account over time, kept up to date load by load.

The store holds sightings: an account, a name and a time. A late sighting can
split a period that seemed closed, so periods are worked out from all
sightings when the history is read, and loads can come in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtrends.functions.time import utc_date
from feedtrends.operators.posts import post_columns
from feedtrends.sources.topic import RECORD_ID

SIGHTINGS_SCHEMA = "user_id bigint, screen_name string, seen timestamp, topic string, partition int, offset bigint, load string"


def add_sightings(records: DataFrame, path: str, load: str) -> None:
    """Store the names seen in ``records``; the same ``load`` stored again replaces itself."""
    seen = post_columns(records, {"user_id": F.col("msg.user.id"), "screen_name": F.col("msg.user.screen_name")})
    (seen.filter("user_id is not null and screen_name != ''")
     .select("user_id", "screen_name", F.col("timestamp").alias("seen"), *RECORD_ID, F.lit(load).alias("load"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(path))


def name_history(spark: SparkSession, path: str) -> DataFrame:
    """Periods in which an account kept one name: ``user_id, screen_name, valid_from, valid_to`` (null: still valid).

    Names are first compared within each day of an account, then across days
    by the days' last names, so no task sorts all posts of a busy account.
    """
    sightings = spark.read.schema(SIGHTINGS_SCHEMA).parquet(path)
    # Of several records at one time the last counts; copies in other loads are the same record.
    names = (sightings.groupBy("user_id", "seen").agg(F.max_by("screen_name", F.struct(*RECORD_ID)).alias("screen_name"))
             .withColumn("day", utc_date(F.col("seen"))))
    within = Window.partitionBy("user_id", "day").orderBy("seen")
    across = Window.partitionBy("user_id").orderBy("day")
    steps = names.withColumn("before", F.lag("screen_name").over(within))
    days = (names.groupBy("user_id", "day").agg(F.max_by("screen_name", "seen").alias("last"), F.min_by("screen_name", "seen").alias("screen_name"),
                                                F.min("seen").alias("seen"))
            .withColumn("before", F.lag("last").over(across)))
    changes = (steps.filter("before != screen_name").select("user_id", "screen_name", "seen")
               .unionByName(days.filter("before is null or before != screen_name").select("user_id", "screen_name", "seen")))
    following = F.lead("seen").over(Window.partitionBy("user_id").orderBy("seen"))
    return changes.select("user_id", "screen_name", F.col("seen").alias("valid_from"), following.alias("valid_to"))
