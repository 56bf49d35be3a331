"""Dataset I/O jobs: Avro export and delimited text records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtrends.session import scratch_path
from feedtrends.sources import datasets as ds
from feedtrends.sources.tables import read_table

# What the round trips must return: the account directory unchanged, and
# one record per archive line.
ACCOUNTS_ROUND_TRIP_SQL = "SELECT * FROM accounts"
ARCHIVE_LINE_RECORDS_SQL = "SELECT line AS value FROM archive_lines"

# ASCII record separator, a delimiter that never occurs inside archive lines.
RECORD_SEPARATOR = "\u001e"


def avro_export(spark: SparkSession, data_dir: str, codec: str = "deflate",
                target: str | None = None) -> DataFrame:
    """Write the account directory as Avro with ``codec`` and read it back."""
    path = target or scratch_path(spark, "accounts-avro")
    accounts = read_table(spark, data_dir, "accounts")
    ds.write_avro(accounts, path, codec)
    rows, _ = ds.read_avro(spark, path)
    return rows


def delimited_records(spark: SparkSession, data_dir: str, delimiter: str = RECORD_SEPARATOR,
                      encoding: str = "utf-8", target: str | None = None) -> DataFrame:
    """Write archive lines as delimited records (create, then append) and read them back."""
    path = target or scratch_path(spark, "delimited")
    lines = read_table(spark, data_dir, "archive_lines").select("line")
    ds.write_delimited(lines, path, delimiter, mode="create", column="line")
    return ds.read_delimited(spark, path, delimiter, encoding)
