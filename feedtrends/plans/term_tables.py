"""Named catalog tables of feed terms, filled load by load and open to SQL.

A database holds one table for each kind of term, with the term and its time
in the first two columns, so a query needs no knowledge of the feed. Tables
are partitioned by ``load``: a load that runs again replaces what it wrote. A
fifth table, ``loaded_records``, lists the records of every load, so a record
that arrives again with another load adds nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrends.functions.time import utc_date
from feedtrends.operators.trends import all_terms
from feedtrends.sources.topic import RECORD_ID

# Table and column for each kind of term.
TERM_TABLES = {"hashtag": ("hashtags", "hashtag"), "word": ("text", "text"), "author": ("screennames", "sn"),
               "keyword": ("keywords", "keyword")}
RECORDS_TABLE = "loaded_records"
# Paths that can stand in a quoted SQL string as they are.
_PATH = r"[^'\\]+"


def create_term_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database and its tables where they are absent; ``location`` defaults to the warehouse."""
    place = f" LOCATION '{_checked(location, _PATH)}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_name(database)}{place}")
    for table, column in TERM_TABLES.values():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_name(database)}.{table} ({column} STRING, timestamp TIMESTAMP, load STRING) "
                  "USING parquet PARTITIONED BY (load)")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_name(database)}.{RECORDS_TABLE} (topic STRING, `partition` INT, `offset` BIGINT, "
              "date DATE, load STRING) USING parquet PARTITIONED BY (load)")


def load_terms(database: str, load: str, records: DataFrame, stop: DataFrame, watch: DataFrame) -> bool:
    """Append the terms of ``records`` under the name ``load``; false if there was nothing to load.

    Records that other loads hold are left out. The same name loaded again
    replaces its own rows, also after a failure half way.
    """
    spark = records.sparkSession
    if records.isEmpty():
        return False
    known = spark.table(f"{_name(database)}.{RECORDS_TABLE}").filter(F.col("load") != load)
    # Copies of a record have one time, so only ids of the load's own days can match.
    span = records.agg(F.min(utc_date(F.col("timestamp"))), F.max(utc_date(F.col("timestamp")))).first()
    known = known.filter(F.col("date").between(*span)).select(*RECORD_ID)
    new = records.join(known, RECORD_ID, "left_anti")
    ids = new.select(*RECORD_ID, utc_date(F.col("timestamp")).alias("date")).distinct().checkpoint()
    # The list comes first: should the rest fail, no other load takes these records.
    _replace(ids, database, RECORDS_TABLE, load)
    terms = all_terms(new, stop, watch).select("kind", "key", "ts").checkpoint()
    for kind, (table, _) in TERM_TABLES.items():
        _replace(terms.filter(F.col("kind") == kind).select("key", "ts"), database, table, load)
    return True


def _replace(rows: DataFrame, database: str, table: str, load: str) -> None:
    """Make ``rows`` the whole content of a load in a table."""
    spark = rows.sparkSession
    view = f"rows_of_{table}"
    rows.createOrReplaceTempView(view)
    spark.sql(f"INSERT OVERWRITE TABLE {_name(database)}.{table} PARTITION (load = '{_checked(load)}') SELECT * FROM {view}")
    spark.catalog.dropTempView(view)


def daily_counts(spark: SparkSession, database: str) -> DataFrame:
    """Occurrences of each term on each UTC day: ``table_name, day, term, cnt``, read from the tables by name."""
    day = "date_from_unix_date(CAST(floor(unix_micros(timestamp) / 86400000000) AS INT))"
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{table}' AS table_name, {day} AS day, {column} AS term, count(*) AS cnt FROM {_name(database)}.{table} GROUP BY ALL"
        for table, column in TERM_TABLES.values()))


def _checked(text: str, form: str = r"[\w.:-]+") -> str:
    if not re.fullmatch(form, text):
        raise ValueError(f"unusable name {text!r}")
    return text


def _name(database: str) -> str:
    return f"`{_checked(database, r'[A-Za-z0-9_]+')}`"
