"""A term table of many small loads, whose closed days can be merged into few files.

Terms lie in ``kind=/date=/load=`` folders. A merge writes a day's terms once
more as a load of its own and then publishes, in one new file of the list
``merged``, which loads it replaces. Until then readers use the old loads, from
then on the new one; a merge that stops half way is never seen. Replaced files
stay for readers that have begun, and can be removed once these are done.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILE_BYTES = 128 << 20
TERMS_SCHEMA = "key string, ts timestamp, topic string, partition int, offset bigint, kind string, date date, load string"
MERGED_SCHEMA = "kind string, date date, load string, merge string"
_MERGE = "merge-"


def append_loads(terms: DataFrame, path: str) -> None:
    """Add rows of ``TERMS_SCHEMA``, one file for each kind, date and load."""
    (terms.repartition("kind", "date", "load").write.mode("append").partitionBy("kind", "date", "load").parquet(f"{path}/terms"))
    terms.sparkSession.createDataFrame([], MERGED_SCHEMA).write.mode("append").parquet(f"{path}/merged")


def live_files(spark: SparkSession, path: str) -> DataFrame:
    """The data files that readers see now: ``kind, date, load, folder, length``. No file is opened."""
    def field(name: str):
        return F.regexp_extract("path", f"/{name}=([^/]+)/", 1)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(f"{path}/terms")
    files = files.select(field("kind").alias("kind"), field("date").cast("date").alias("date"), field("load").alias("load"),
                         F.regexp_replace("path", "/[^/]+$", "").alias("folder"), "length")
    merged = spark.read.schema(MERGED_SCHEMA).parquet(f"{path}/merged").checkpoint()
    published = merged.select("kind", "date", F.col("merge").alias("load"))
    is_merge = F.col("load").startswith(_MERGE)
    seen = files.filter(~is_merge).unionByName(files.filter(is_merge).join(published, ["kind", "date", "load"], "left_semi"))
    return seen.join(merged, ["kind", "date", "load"], "left_anti")


def read_terms(spark: SparkSession, path: str, files: DataFrame | None = None) -> DataFrame:
    """The table's terms, or those in some of its ``live_files``."""
    # One path for each load that is not merged yet: less than Spark's own list of files.
    folders = [r[0] for r in (live_files(spark, path) if files is None else files).select("folder").distinct().collect()]
    if not folders:
        return spark.createDataFrame([], TERMS_SCHEMA)
    return spark.read.schema(TERMS_SCHEMA).option("basePath", f"{path}/terms").parquet(*folders)


def merge_closed_days(spark: SparkSession, path: str, open_from: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of days before ``open_from`` into files of about ``file_bytes``.

    Returns ``kind, day, terms, files_before, files_after`` for each of these
    days. Days that are merged or have no more files than they need are left alone, so a
    second run writes nothing. Loads that come late are merged by the next run.
    """
    closed = F.col("date") < F.lit(open_from).cast("date")
    files = live_files(spark, path).filter(closed).checkpoint()
    size = F.sum("length")
    # Terms take many times their file's room while they are moved, so a large day gets smaller files.
    parts = F.when(size <= file_bytes, 1).otherwise(F.ceil(size * 4 / file_bytes)).cast("int")
    whole = (F.min("load") == F.max("load")) & F.min("load").startswith(_MERGE)
    days = files.groupBy("kind", "date").agg(F.count("*").alias("files_before"), parts.alias("parts"), whole.alias("whole")).checkpoint()
    # One row for each kind and day, with the number of its first new file.
    crowded = days.filter("files_before > parts AND NOT whole").drop("files_before", "whole").withColumn(
        "first", F.sum("parts").over(Window.orderBy("kind", "date")) - F.col("parts"))
    if not crowded.isEmpty():
        old = files.join(crowded, ["kind", "date"], "left_semi")
        merge = f"{_MERGE}{uuid.uuid4().hex[:12]}"
        part = (F.col("first") + F.pmod(F.xxhash64("topic", "partition", "offset"), "parts")).cast("int")
        new_files = crowded.agg(F.sum("parts")).first()[0]
        # Each new file has a task of its own.
        (read_terms(spark, path, old).drop("load").join(F.broadcast(crowded), ["kind", "date"]).withColumn("part", part)
         .repartitionById(new_files, "part").drop("part", "parts", "first").withColumn("load", F.lit(merge))
         .write.mode("append").partitionBy("kind", "date", "load").parquet(f"{path}/terms"))
        # One file, which appears as a whole: the moment at which readers change over.
        (old.select("kind", "date", "load").distinct().withColumn("merge", F.lit(merge))
         .coalesce(1).write.mode("append").parquet(f"{path}/merged"))
    now = live_files(spark, path).filter(closed).checkpoint()
    after = now.groupBy("kind", "date").agg(F.count("*").alias("files_after"))
    terms = read_terms(spark, path, now).groupBy("kind", "date").agg(F.count("*").alias("terms"))
    return (terms.join(days, ["kind", "date"]).join(after, ["kind", "date"])
            .select("kind", F.col("date").alias("day"), "terms", "files_before", "files_after"))
