"""Statistics over client metric readings ``(reading_id, sensor, parent, ts, value)``.

Readings repeating a ``reading_id`` are copies and count once. A reading is
usable when its value is neither null nor NaN; infinities and negative values
are usable. Sliding windows are built from per-sample partial aggregates
(one row per sensor and sample), so no reading is copied once per window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtrends.functions.time import MICROS, floor_to
from feedtrends.operators.scans import chunked_running

# Time bucket for splitting one sensor's ordered scan into bounded tasks.
SENSOR_CHUNK_S = 3600


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per ``reading_id``; rows sharing an id are whole-row copies."""
    return readings.distinct()


def usable_value() -> Column:
    """The reading's value, null if it is not a number."""
    return F.when(~F.isnan("value"), F.col("value"))


def usable(readings: DataFrame) -> DataFrame:
    """Distinct readings with a usable value."""
    return distinct_readings(readings).filter(F.col("value").isNotNull() & ~F.isnan("value"))


def _samples(rows: DataFrame, key: str, sample_s: int) -> DataFrame:
    return rows.groupBy(F.col(key), floor_to(F.col("ts"), sample_s).alias("sample_start")).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("value").alias("total"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def _spread(samples: DataFrame, key: str, samples_per_window: int, sample_s: int) -> DataFrame:
    """Each sample joins the windows starting at it and at the ``n - 1`` samples before it."""
    spread = samples.select("*", F.explode(F.sequence(F.lit(0), F.lit(samples_per_window - 1))).alias("_i"))
    start = F.timestamp_micros(F.unix_micros("sample_start") - F.col("_i").cast("bigint") * (sample_s * MICROS))
    return spread.withColumn("window_start", start).drop("_i")


def window_stats(readings: DataFrame, sample_s: int = 30, samples: int = 2) -> DataFrame:
    """Count, sum, mean, min and max per sensor over windows of ``samples`` samples, one every sample."""
    return windowed(usable(readings), "sensor", sample_s, samples)


def windowed(rows: DataFrame, key: str, sample_s: int, samples: int) -> DataFrame:
    """Window statistics of usable ``(key, ts, value)`` rows."""
    parts = _spread(_samples(rows, key, sample_s), key, samples, sample_s)
    agg = parts.groupBy(key, "window_start").agg(
        F.sum("cnt").alias("cnt"), F.sum("total").alias("total"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))
    window_s = sample_s * samples
    return agg.select(
        key, "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + window_s * MICROS).alias("window_end"),
        "cnt", "total", (F.col("total") / F.col("cnt")).alias("mean"), "min_value", "max_value")


def window_rate(readings: DataFrame, sample_s: int = 30, samples: int = 2, unit_s: float = 1.0) -> DataFrame:
    """Sum of values and count of readings per ``unit_s`` over the full window length."""
    stats = window_stats(readings, sample_s, samples)
    length = sample_s * samples / unit_s
    return stats.select("sensor", "window_start",
                        (F.col("total") / length).alias("value_per_sec"),
                        (F.col("cnt") / length).alias("readings_per_sec"))


def equal_bin(x: Column, bins: int, lo: float, hi: float) -> Column:
    """Bin 0 below ``lo``, ``bins - 1`` at or above ``hi``, else ``bins - 2`` equal bins."""
    width = (hi - lo) / (bins - 2)
    inner = (F.floor((x - lo) / width) + 1).cast("int")
    return (F.when(x < lo, F.lit(0)).when(x >= hi, F.lit(bins - 1))
            .otherwise(F.least(inner, F.lit(bins - 2))))


def equal_bin_edge(b: Column, bins: int, lo: float, hi: float) -> Column:
    width = (hi - lo) / (bins - 2)
    return (F.when(b == 0, F.lit(float("-inf"))).when(b == bins - 1, F.lit(float("inf")))
            .otherwise(lo + (b - 1).cast("double") * width))


def linear_bin(x: Column, bins: int, hi: float) -> Column:
    """Bins whose width grows linearly up to ``hi``; values above ``hi`` overflow."""
    scale = hi / (bins * (bins - 1) / 2)
    inner = F.floor(F.sqrt(2.0 * x / scale + 0.25) - 0.5).cast("int")
    return F.when(x > hi, F.lit(bins - 1)).otherwise(F.least(inner, F.lit(bins - 1)))


def linear_bin_edge(b: Column, bins: int, hi: float) -> Column:
    scale = hi / (bins * (bins - 1) / 2)
    return F.when(b == bins - 1, F.lit(float("inf"))).otherwise(
        (b * (b + 1) / 2).cast("double") * scale)


def histogram(rows: DataFrame, bin_col: Column, edge: Callable[[Column], Column]) -> DataFrame:
    """``sensor, bin, lower_edge, cnt`` for non-empty bins."""
    counts = rows.groupBy("sensor", bin_col.alias("bin")).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select("sensor", "bin", edge(F.col("bin")).alias("lower_edge"), "cnt")


def histogram_percentiles(hist: DataFrame, bins: int, quantiles: tuple[float, ...]) -> DataFrame:
    """Lower edge of the first bin (overflow excluded) where the cumulative share passes ``q``."""
    w = Window.partitionBy("sensor").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select("sensor", "bin", "lower_edge",
                      F.sum("cnt").over(w).alias("running"),
                      F.sum("cnt").over(Window.partitionBy("sensor")).alias("n"))
    qs = cum.select("*", F.explode(F.array(*[F.lit(float(q)) for q in quantiles])).alias("q"))
    passing = F.when((F.col("bin") <= bins - 2) & (F.col("running") / F.col("n") > F.col("q")), F.col("bin"))
    first = qs.groupBy("sensor", "q").agg(F.min(passing).alias("bin"))
    edges = hist.select("sensor", "bin", "lower_edge")
    return (first.join(edges, ["sensor", "bin"], "left")
            .select("sensor", "q", F.coalesce(F.col("lower_edge"), F.lit(float("inf"))).alias("value")))


def metric_rollup(readings: DataFrame) -> DataFrame:
    """Count, sum and max per (parent, sensor), per non-null parent, and overall."""
    rows = usable(readings)
    rolled = rows.rollup("parent", "sensor").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("value").alias("total"), F.max("value").alias("max_value"),
        F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "sensor").when(F.col("_g") == 1, "parent").otherwise("all")
    out = rolled.withColumn("level", level).filter(~((F.col("_g") == 1) & F.col("parent").isNull()))
    return out.select("level", "parent", "sensor", "cnt", "total", "max_value")


def quota_violations(readings: DataFrame, bounds: DataFrame, sample_s: int = 30,
                     samples: int = 2) -> DataFrame:
    """Windows whose mean breaks a bound; a bound may name a sensor or a parent group."""
    rows = usable(readings)
    by_name = (rows.select(F.col("sensor").alias("name"), "ts", "value")
               .unionByName(rows.filter(F.col("parent").isNotNull())
                            .select(F.col("parent").alias("name"), "ts", "value")))
    names = bounds.select(F.col("sensor").alias("name")).distinct()
    wanted = by_name.join(names, "name", "left_semi")
    stats = windowed(wanted, "name", sample_s, samples)
    joined = stats.join(bounds, stats["name"] == bounds["sensor"])
    broken = F.when(F.col("is_upper"), F.col("mean") > F.col("bound")).otherwise(F.col("mean") < F.col("bound"))
    return joined.filter(broken).select("sensor", "is_upper", "bound", "window_start",
                                        F.col("mean").alias("value"))


def running_total(readings: DataFrame, initial: float = 0.0, chunk_s: int = SENSOR_CHUNK_S) -> DataFrame:
    """Cumulative sum of usable values per sensor in (ts, reading_id) order, from ``initial``."""
    rows = distinct_readings(readings)
    scanned = chunked_running(rows, ["sensor"], floor_to(F.col("ts"), chunk_s),
                              [F.col("ts"), F.col("reading_id")], usable_value(), "sum", "_sum")
    return scanned.select("reading_id", "sensor", "ts", (F.lit(initial) + F.col("_sum")).alias("running_total"))


def count_windows(readings: DataFrame, n: int = 100, chunk_s: int = SENSOR_CHUNK_S) -> DataFrame:
    """Statistics per consecutive group of ``n`` usable readings of each sensor."""
    rows = usable(readings)
    numbered = chunked_running(rows, ["sensor"], floor_to(F.col("ts"), chunk_s),
                               [F.col("ts"), F.col("reading_id")], F.lit(1), "count", "_n", exclusive=True)
    grouped = numbered.withColumn("grp", F.floor(F.col("_n") / n).cast("bigint"))
    return grouped.groupBy("sensor", "grp").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("value").alias("total"), F.avg("value").alias("mean"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


@dataclass(frozen=True)
class WindowStat:
    """A user statistic over sliding windows made of samples.

    ``update`` maps a sample's values to partial aggregate columns (a dict
    of name to aggregate expression over ``value``); ``combine`` maps the
    window's partials to aggregates over the samples; ``finish`` turns the
    combined columns into the reported value.
    """

    update: Callable[[Column], dict[str, Column]]
    combine: Callable[[], dict[str, Column]]
    finish: Callable[[], Column]


def custom_window_stat(readings: DataFrame, stat: WindowStat, sample_s: int = 30,
                       samples: int = 2) -> DataFrame:
    """Apply ``stat`` per sensor over windows of ``samples`` samples, one every sample."""
    rows = usable(readings)
    partial = rows.groupBy("sensor", floor_to(F.col("ts"), sample_s).alias("sample_start")).agg(
        *[expr.alias(name) for name, expr in stat.update(F.col("value")).items()])
    spread = _spread(partial, "sensor", samples, sample_s)
    combined = spread.groupBy("sensor", "window_start").agg(
        *[expr.alias(name) for name, expr in stat.combine().items()])
    return combined.select("sensor", "window_start", stat.finish().alias("value"))


# Root mean square, as an example of a two-level user statistic.
ROOT_MEAN_SQUARE = WindowStat(
    update=lambda v: {"sq": F.sum(v * v), "n": F.count(v)},
    combine=lambda: {"sq": F.sum("sq"), "n": F.sum("n")},
    finish=lambda: F.sqrt(F.col("sq") / F.col("n")),
)


def approx_quantiles(readings: DataFrame, quantiles: tuple[float, ...], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per sensor and UTC hour (rank error about ``1 / accuracy`` of n)."""
    rows = usable(readings)
    qs = rows.groupBy("sensor", floor_to(F.col("ts"), 3600).alias("hour_start")).agg(
        F.percentile_approx("value", list(quantiles), accuracy).alias("values"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("values").alias("value"))
    return qs.select("sensor", "hour_start", F.inline(pairs))
