"""Silent sensors, reported by a stream when their timeout has passed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtrends.functions.time import MICROS


def expired_spells(readings: DataFrame, timeout_s: int = 300, lateness_s: int = 900) -> DataFrame:
    """Spells of activity of each sensor, given out once ``timeout_s`` has passed without a reading.

    Columns: ``sensor, active_from, last_ts, readings, expired_at``. A reading
    also counts for the sensor's parent. Spells are session windows, so they
    end by the clock of all readings and need none of the same sensor. The
    clock runs ``lateness_s`` behind the latest reading. Copies of a reading
    share their time, so the state forgets its id when the clock passes it.
    """
    times = readings.withWatermark("ts", f"{lateness_s} seconds").dropDuplicates(["reading_id", "ts"])
    sensors = F.array_distinct(F.array_compact(F.array("sensor", "parent")))
    each = times.select("ts", F.explode(sensors).alias("sensor"))
    # A reading exactly one timeout after the last still continues a session window.
    spells = each.groupBy("sensor", F.session_window("ts", f"{timeout_s} seconds").alias("spell")).agg(
        F.min("ts").alias("active_from"), F.max("ts").alias("last_ts"), F.count("*").alias("readings"))
    return spells.select("sensor", "active_from", "last_ts", "readings",
                         F.timestamp_micros(F.unix_micros("last_ts") + timeout_s * MICROS).alias("expired_at"))
