"""A post table keyed by id that absorbs new records and delete notices batch after batch.

Each fold writes a new version of the table (``posts/`` and ``deleted/``
under ``version=<n>``, then a row in ``versions/``) from the previous version
and the new records, so a fold that fails before its version row leaves the
previous version current, and folding the same records again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrends.operators.feed_reports import merge_live_posts

POSTS_SCHEMA = ("post_id bigint, user_id bigint, screen_name string, text string, arrived timestamp, "
                "topic string, partition int, offset bigint, version bigint")
DELETED_SCHEMA = "post_id bigint, version bigint"


VERSIONS_SCHEMA = "version bigint"


def _versions(spark: SparkSession, path: str) -> list[int]:
    listed = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{path}/versions").distinct()
    return sorted(r["version"] for r in listed.collect())


def current(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, int]:
    """The latest version's posts and deleted ids, and its number (0 when the table is empty)."""
    for sub, schema in (("posts", POSTS_SCHEMA), ("deleted", DELETED_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("append").partitionBy("version").parquet(f"{path}/{sub}")
    spark.createDataFrame([], VERSIONS_SCHEMA).write.mode("append").parquet(f"{path}/versions")
    versions = _versions(spark, path)
    latest = versions[-1] if versions else 0
    posts = spark.read.schema(POSTS_SCHEMA).parquet(f"{path}/posts").filter(F.col("version") == latest)
    deleted = spark.read.schema(DELETED_SCHEMA).parquet(f"{path}/deleted").filter(F.col("version") == latest)
    return posts.drop("version"), deleted.drop("version"), latest


def _replace_version(df: DataFrame, path: str, version: int) -> None:
    """Write one version partition, replacing what a failed earlier attempt left there."""
    (df.withColumn("version", F.lit(version).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(path))


def fold(spark: SparkSession, path: str, records: DataFrame) -> DataFrame:
    """Merge ``records`` into the table at ``path`` and return the new live posts."""
    posts, deleted, latest = current(spark, path)
    new_posts, new_deleted = merge_live_posts(posts, deleted, records)
    version = latest + 1
    # The version row is written last: a version counts once its row exists.
    _replace_version(new_posts, f"{path}/posts", version)
    _replace_version(new_deleted, f"{path}/deleted", version)
    spark.createDataFrame([(version,)], VERSIONS_SCHEMA).write.mode("append").parquet(f"{path}/versions")
    return current(spark, path)[0]
