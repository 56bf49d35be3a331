"""Jobs over the client metric readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrends.operators import metrics as mt
from feedtrends.sources.tables import read_table

LATENCY_PARENT = "fetch-latency-ms"
SIZE_PARENTS = ("bytes-consumed", "request-size")
QUANTILES = (0.5, 0.9, 0.99)


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor statistics over one-minute windows of two 30-second samples."""
    return mt.window_stats(_readings(spark, data_dir), 30, 2)


def window_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor value and reading rates per second over the same windows."""
    return mt.window_rate(_readings(spark, data_dir), 30, 2)


def _latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.usable(_readings(spark, data_dir).filter(F.col("parent") == LATENCY_PARENT))


def histogram_equal_bins(spark: SparkSession, data_dir: str, bins: int = 12,
                         lo: float = 0.0, hi: float = 500.0) -> DataFrame:
    """Latency readings per equal-width bin, with underflow and overflow bins."""
    return mt.histogram(_latency(spark, data_dir), mt.equal_bin(F.col("value"), bins, lo, hi),
                        lambda b: mt.equal_bin_edge(b, bins, lo, hi))


def histogram_linear_bins(spark: SparkSession, data_dir: str, bins: int = 20,
                          hi: float = 10_000_000.0) -> DataFrame:
    """Byte-size readings per linearly widening bin, with an overflow bin."""
    rows = mt.usable(_readings(spark, data_dir).filter(F.col("parent").isin(list(SIZE_PARENTS))))
    rows = rows.filter(F.col("value") >= 0)
    return mt.histogram(rows, mt.linear_bin(F.col("value"), bins, hi),
                        lambda b: mt.linear_bin_edge(b, bins, hi))


def histogram_percentiles(spark: SparkSession, data_dir: str, bins: int = 12) -> DataFrame:
    """Latency percentiles read off the equal-width histogram."""
    return mt.histogram_percentiles(histogram_equal_bins(spark, data_dir, bins), bins, QUANTILES)


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.metric_rollup(_readings(spark, data_dir))


def quota_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.quota_violations(_readings(spark, data_dir), read_table(spark, data_dir, "quota_bounds"))


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.running_total(_readings(spark, data_dir), 0.0)


def count_windows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return mt.count_windows(_readings(spark, data_dir), n)


def custom_window_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean square of each sensor's readings over the one-minute windows."""
    return mt.custom_window_stat(_readings(spark, data_dir), mt.ROOT_MEAN_SQUARE, 30, 2)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile latency per node and hour."""
    return mt.approx_quantiles(_latency(spark, data_dir), QUANTILES)
