"""Trend boards and term counts against their SQL statements."""

from __future__ import annotations

import pytest

from feedtrends.jobs import trends, trends_sql
from tests.oracle import assert_same_rows

CASES = [
    (trends.trending_hashtags, trends_sql.TRENDING_HASHTAGS_SQL),
    (trends.trending_words, trends_sql.TRENDING_WORDS_SQL),
    (trends.top_participants, trends_sql.TOP_PARTICIPANTS_SQL),
    (trends.trending_words_as_of, trends_sql.TRENDING_WORDS_AS_OF_SQL),
    (trends.keyword_hourly, trends_sql.KEYWORD_HOURLY_SQL),
    (trends.keyword_daily_sample, trends_sql.KEYWORD_DAILY_SAMPLE_SQL),
    (trends.feed_terms, trends_sql.FEED_INGEST_TERMS_SQL),
    (trends.term_totals, trends_sql.TERM_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
