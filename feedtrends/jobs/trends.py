"""The standing trend reports over a captured feed.

Each function reads the tables it needs from ``data_dir`` and applies the
report's fixed parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrends.functions.time import utc_instant
from feedtrends.operators import trends as tr
from feedtrends.plans import term_tables
from feedtrends.session import scratch_path
from feedtrends.sources.lexicon import trend_stop_words
from feedtrends.sources.tables import read_feed, read_table, weekly_loads

HOUR = 3600
TEN_MINUTES = 600


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir)


def _stop(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_stop_words(read_table(spark, data_dir, "stop_lexicon"))


def _watch(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.watch_list(read_table(spark, data_dir, "watch_terms"), "default")


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 first hashtags of the last 60 minutes, a board every 10 minutes."""
    board = tr.trend_board(tr.hashtag_terms(_feed(spark, data_dir)), HOUR, TEN_MINUTES, 10)
    return board.withColumnRenamed("key", "hashtag")


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 non-stop words of the last 60 minutes, a board every 10 minutes."""
    words = tr.word_terms(_feed(spark, data_dir), _stop(spark, data_dir))
    return tr.trend_board(words, HOUR, TEN_MINUTES, 10).withColumnRenamed("key", "word")


def top_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 posting accounts of the last 12 hours, a board every hour."""
    board = tr.trend_board(tr.author_terms(_feed(spark, data_dir)), 12 * HOUR, HOUR, 10)
    return board.withColumnRenamed("key", "screen_name")


def trending_words_as_of(spark: SparkSession, data_dir: str, as_of: str = "2026-03-09 12:00:00",
                         lookback_s: int = HOUR, k: int = 10) -> DataFrame:
    """One word board for the hour before ``as_of`` (UTC)."""
    at = utc_instant(as_of)
    lo = F.timestamp_micros(F.unix_micros(at) - lookback_s * 1_000_000)
    # Only records of the interval are decoded; the bound reaches the Parquet scan.
    feed = _feed(spark, data_dir).filter((F.col("timestamp") > lo) & (F.col("timestamp") <= at))
    words = tr.word_terms(feed, _stop(spark, data_dir))
    return tr.board_as_of(words, at, lookback_s, k).withColumnRenamed("key", "word")


def keyword_daily_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch-list keyword counts of the hour before each midnight."""
    return tr.keyword_daily_sample(tr.keyword_terms(_feed(spark, data_dir), _watch(spark, data_dir)))


def keyword_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch-list keyword occurrences per clock hour."""
    return tr.keyword_hourly(tr.keyword_terms(_feed(spark, data_dir), _watch(spark, data_dir)))


def feed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag, word, author and keyword occurrence of the feed."""
    return tr.all_terms(_feed(spark, data_dir), _stop(spark, data_dir), _watch(spark, data_dir))


def term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time occurrence counts of every term."""
    return tr.term_totals(feed_terms(spark, data_dir))


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a hashtag is used over three times as often as in the day before."""
    feed = _feed(spark, data_dir)
    first = read_table(spark, data_dir, "feed_records").agg(F.unix_micros(F.min("timestamp"))).first()[0]
    return tr.hashtag_bursts(tr.hashtag_terms(feed), F.timestamp_micros(F.lit(first).cast("long")))


def keyword_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 words most strongly tied to each watch-list keyword."""
    return tr.keyword_companions(_feed(spark, data_dir), _stop(spark, data_dir), _watch(spark, data_dir))


def term_table_sql(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load the feed week by week into named tables and count each day's terms by SQL over them.

    Without ``database`` the run gets one of its own below the checkpoint root.
    """
    own = scratch_path(spark, "terms").rsplit("/", 1)
    database, location = (database, None) if database else (own[1].replace("-", "_"), "/".join(own))
    term_tables.create_term_tables(spark, database, location)
    for week, records in weekly_loads(spark, data_dir):
        term_tables.load_terms(database, week, records, _stop(spark, data_dir), _watch(spark, data_dir))
    return term_tables.daily_counts(spark, database)


def standing_boards(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four standing boards by kind, all from one pass over the feed."""
    terms = tr.all_terms(_feed(spark, data_dir), _stop(spark, data_dir), _watch(spark, data_dir)).select("kind", "key", "ts").checkpoint()

    def of(kind: str) -> DataFrame:
        return terms.filter(F.col("kind") == kind).select("ts", "key")

    return {"hashtags": tr.trend_board(of("hashtag"), HOUR, TEN_MINUTES, 10), "words": tr.trend_board(of("word"), HOUR, TEN_MINUTES, 10),
            "participants": tr.trend_board(of("author"), 12 * HOUR, HOUR, 10),
            "keywords": tr.keyword_daily_sample(of("keyword")).withColumnRenamed("keyword", "key")}
