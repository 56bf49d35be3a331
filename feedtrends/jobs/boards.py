"""Board history jobs, lexicon jobs and approximate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrends.functions.time import floor_to, utc_date
from feedtrends.jobs import trends as tj
from feedtrends.operators import trends as tr
from feedtrends.operators.posts import post_columns
from feedtrends.plans import boards as bp
from feedtrends.session import scratch_path
from feedtrends.sources import lexicon as lx
from feedtrends.sources.tables import read_feed, read_table


def board_log_import(spark: SparkSession, data_dir: str, reject_path: str | None = None) -> DataFrame:
    """Old board history lines parsed into entries; unparsable lines reported."""
    rows, bad = bp.parse_board_log(read_table(spark, data_dir, "board_log"))
    bad.write.mode("overwrite").parquet(reject_path or scratch_path(spark, "board-log-rejects"))
    return rows


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board history regrouped into one time series per kind and key."""
    rows, _ = bp.parse_board_log(read_table(spark, data_dir, "board_log"))
    return bp.trend_series(rows)


def trend_snapshot_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """All four standing boards written to one history table and read back."""
    target = path or scratch_path(spark, "board-history")
    bp.write_history(bp.snapshot_history(tj.standing_boards(spark, data_dir)), target)
    return bp.read_history(spark, target)


def stop_word_lexicon(spark: SparkSession, data_dir: str, languages: tuple[str, ...] = ("en", "spanish"),
                      safe: bool = False) -> DataFrame:
    """Clean stop words of the requested languages, by code or name."""
    return lx.stop_words(read_table(spark, data_dir, "stop_lexicon"), list(languages), safe)


def _drop_apostrophes(words: DataFrame) -> DataFrame:
    return words.filter(~F.col("word").contains("'"))


def _drop_single_letters(words: DataFrame) -> DataFrame:
    return words.filter(F.length("word") > 1)


def _drop_phrases(words: DataFrame) -> DataFrame:
    return words.filter(~F.col("word").contains(" "))


def lexicon_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """English and Spanish stop words after user filters.

    English words with apostrophes are dropped first (a per-language
    filter), then single letters everywhere (a global filter). A phrase
    filter is added and removed again to show that filters are removable.
    """
    filters = lx.LexiconFilters()
    filters.add(_drop_apostrophes, "en")
    filters.add(_drop_single_letters)
    filters.add(_drop_phrases)
    filters.remove(_drop_phrases)
    return lx.stop_words(read_table(spark, data_dir, "stop_lexicon"), ["en", "es"], filters=filters)


def approx_distinct_authors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct posting accounts per UTC hour (HyperLogLog++, relative error ``rsd``)."""
    posts = post_columns(read_feed(spark, data_dir), {"user_id": F.col("msg.user.id")},
                         distinct=False)
    posts = posts.filter(F.col("user_id").isNotNull())
    return posts.groupBy(floor_to(F.col("timestamp"), 3600).alias("hour_start")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("authors"))


def approx_trending_words(spark: SparkSession, data_dir: str, support: float = 0.005) -> DataFrame:
    """Words of each UTC day with at least ``support`` of the day's words.

    Counts come from a partial-then-final aggregation that spills instead of
    holding the vocabulary in memory, so they are exact; only words above
    the support threshold are reported.
    """
    words = tr.word_terms(read_feed(spark, data_dir),
                          lx.trend_stop_words(read_table(spark, data_dir, "stop_lexicon")))
    # Word counts are read twice (day totals, then the filter): checkpoint them once.
    per_word = words.groupBy(utc_date(F.col("ts")).alias("day"), F.col("key").alias("word")).agg(
        F.count(F.lit(1)).alias("cnt")).checkpoint()
    totals = per_word.groupBy("day").agg(F.sum("cnt").alias("_w"))
    return (per_word.join(totals, "day")
            .filter(F.col("cnt") >= F.col("_w") * support)
            .select("day", "word", F.col("cnt").cast("double").alias("cnt")))
