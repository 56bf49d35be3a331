"""Order-dependent scans (running max, running sum, row numbers) that stay parallel.

A scan over one long sequence (all records of a topic partition, all
readings of a sensor) would put the whole sequence in one task. Instead the
sequence is cut into chunks by an ordering column; each chunk is summarised,
the summaries (a few rows per chunk) are scanned, and every chunk then scans
its own rows starting from its carried-in value. Tasks are bounded by the
chunk size, not by the size of the hottest key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def chunked_running(df: DataFrame, keys: list[str], chunk: Column, order: list[Column],
                    value: Column, kind: str, out: str, exclusive: bool = False) -> DataFrame:
    """Add ``out``: the running ``sum``, ``max`` or ``count`` of ``value`` per ``keys`` along ``order``.

    ``chunk`` must be non-decreasing along ``order`` within each key (a time
    bucket or an offset range). With ``exclusive`` the current row is left
    out (the value over all earlier rows).
    """
    agg = {"sum": F.sum, "max": F.max, "count": F.count}[kind]
    staged = df.withColumn("_chunk", chunk).withColumn("_v", value)
    per_chunk = staged.groupBy(*keys, "_chunk").agg(agg("_v").alias("_chunk_v"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry_agg = F.max if kind == "max" else F.sum
    carries = per_chunk.select(*keys, "_chunk", carry_agg("_chunk_v").over(before).alias("_carry"))
    frame_end = -1 if exclusive else 0
    within = (Window.partitionBy(*keys, "_chunk").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, frame_end))
    scanned = staged.withColumn("_local", agg("_v").over(within))
    joined = scanned.join(carries, [*keys, "_chunk"], "left")
    if kind in ("sum", "count"):
        result = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    else:
        result = F.greatest(F.col("_carry"), F.col("_local"))
    return joined.withColumn(out, result).drop("_chunk", "_v", "_local", "_carry")
