"""Removal of deleted posts from everything that is stored about them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def purge(stores: dict[str, DataFrame], deleted: DataFrame, path: str) -> DataFrame:
    """Write each store without the deleted posts and report what that removed.

    Stores are tables with ``post_id``, ``deleted`` lists ids in ``post_id``.
    What stays of a store goes to ``path/<name>``, the ids to
    ``path/deleted``, where later loads can look them up. The report has one
    row for each deleted id with the number of rows removed from each store.
    """
    spark = deleted.sparkSession
    deleted.select("post_id").distinct().write.mode("overwrite").parquet(f"{path}/deleted")
    ids = spark.read.parquet(f"{path}/deleted")
    removed = [ids.select("post_id", *[F.lit(0).cast("long").alias(name) for name in stores])]
    for name, rows in stores.items():
        rows.join(ids, "post_id", "left_anti").write.mode("overwrite").parquet(f"{path}/{name}")
        counts = rows.join(ids, "post_id", "left_semi").groupBy("post_id").agg(F.count("*").alias(name))
        removed.append(counts.select("post_id", *[F.col(name) if n == name else F.lit(0).cast("long").alias(n) for n in stores]))
    return reduce(DataFrame.unionByName, removed).groupBy("post_id").agg(*[F.sum(n).alias(n) for n in stores])
