"""Jobs compared with SQL statements of their results, on the small and the odd-rows captures."""

from __future__ import annotations

import pytest

from feedtrends.jobs import (boards, datasets, metrics, metrics_sql, posts, posts_sql, social, social_sql, streams,
                             topics, topics_sql, trends, trends_sql)
from tests.oracle import assert_same_rows

CASES = [
    (posts.classify_messages, posts_sql.CLASSIFY_MESSAGES_SQL),
    (posts.decode_posts, posts_sql.DECODE_POSTS_SQL),
    (posts.canonical_text, posts_sql.CANONICAL_TEXT_SQL),
    (posts.extract_urls, posts_sql.EXTRACT_URLS_SQL),
    (posts.search_posts, posts_sql.SEARCH_POSTS_SQL),
    (posts.batch_stamp, posts_sql.BATCH_STAMP_SQL),
    (posts.duplicate_deliveries, posts_sql.DUPLICATE_DELIVERIES_SQL),
    (posts.live_posts_after_deletes, posts_sql.LIVE_POSTS_AFTER_DELETES_SQL),
    (posts.mention_trends, posts_sql.MENTION_TRENDS_SQL),
    (posts.top_retweeted_posts, posts_sql.TOP_RETWEETED_POSTS_SQL),
    (topics.offset_high_water, topics_sql.OFFSET_HIGH_WATER_SQL),
    (topics.consumer_lag, topics_sql.CONSUMER_LAG_SQL),
    (topics.idle_feeds, topics_sql.IDLE_FEEDS_SQL),
    (topics.topic_throughput, topics_sql.TOPIC_THROUGHPUT_SQL),
    (topics.topic_subscribe, topics_sql.TOPIC_SUBSCRIBE_SQL),
    (topics.topic_replay, topics_sql.TOPIC_REPLAY_SQL),
    (metrics.window_stats, metrics_sql.WINDOW_STATS_SQL),
    (metrics.window_rate, metrics_sql.WINDOW_RATE_SQL),
    (metrics.histogram_equal_bins, metrics_sql.HISTOGRAM_EQUAL_BINS_SQL),
    (metrics.histogram_linear_bins, metrics_sql.HISTOGRAM_LINEAR_BINS_SQL),
    (metrics.metric_rollup, metrics_sql.METRIC_ROLLUP_SQL),
    (metrics.quota_violations, metrics_sql.QUOTA_VIOLATIONS_SQL),
    (metrics.running_total, metrics_sql.RUNNING_TOTAL_SQL),
    (metrics.count_windows, metrics_sql.COUNT_WINDOWS_SQL),
    (social.follow_totals, social_sql.FOLLOW_TOTALS_SQL),
    (social.merge_follow_pages, social_sql.MERGE_FOLLOW_PAGES_SQL),
    (social.list_followers, social_sql.LIST_FOLLOWERS_SQL),
    (social.archive_import, social_sql.ARCHIVE_IMPORT_SQL),
    (posts.parse_created_at, posts_sql.PARSE_CREATED_AT_SQL),
    (posts.format_local_time, posts_sql.FORMAT_LOCAL_TIME_SQL),
    (posts.extract_tags_mentions, posts_sql.EXTRACT_TAGS_MENTIONS_SQL),
    (posts.feed_quality_report, posts_sql.FEED_QUALITY_REPORT_SQL),
    (posts.new_since_cursor, posts_sql.NEW_SINCE_CURSOR_SQL),
    (topics.custom_serde, posts_sql.CUSTOM_SERDE_SQL),
    (social.resolve_screen_names, social_sql.RESOLVE_SCREEN_NAMES_SQL),
    (social.timeline_page, social_sql.TIMELINE_PAGE_SQL),
    (social.select_timeline, social_sql.SELECT_TIMELINE_SQL),
    (social.expand_links, social_sql.EXPAND_LINKS_SQL),
    (social.link_host_trends, social_sql.LINK_HOST_TRENDS_SQL),
    (social.archive_upsert, social_sql.ARCHIVE_UPSERT_SQL),
    (social.archive_totals, social_sql.ARCHIVE_TOTALS_SQL),
    (social.archive_refresh, social_sql.ARCHIVE_REFRESH_SQL),
    (metrics.histogram_percentiles, metrics_sql.HISTOGRAM_PERCENTILES_SQL),
    (metrics.custom_window_stat, metrics_sql.CUSTOM_WINDOW_STAT_SQL),
    (streams.stream_window_stats, metrics_sql.STREAM_WINDOW_STATS_SQL),
    (boards.stop_word_lexicon, trends_sql.STOP_WORD_LEXICON_SQL),
    (boards.lexicon_filters, trends_sql.LEXICON_FILTERS_SQL),
    (boards.approx_trending_words, trends_sql.APPROX_TRENDING_WORDS_SQL),
    (boards.trend_snapshot_history, trends_sql.TREND_SNAPSHOT_HISTORY_SQL),
    (streams.stream_trend_boards, trends_sql.STREAM_TREND_BOARDS_SQL),
    (streams.stream_keyword_hourly, trends_sql.STREAM_KEYWORD_HOURLY_SQL),
    (streams.stream_new_since_cursor, posts_sql.NEW_SINCE_CURSOR_SQL),
    (streams.stream_idle_feeds, topics_sql.IDLE_FEEDS_SQL),
    (streams.stream_running_total, metrics_sql.RUNNING_TOTAL_SQL),
    (streams.stream_resolve_screen_names, social_sql.RESOLVE_SCREEN_NAMES_SQL),
    (streams.feed_ingest_terms, trends_sql.FEED_INGEST_TERMS_SQL),
    (streams.stream_first_day_reactions, social_sql.FIRST_DAY_REACTIONS_SQL),
    (streams.stream_sensor_expiry, metrics_sql.SENSOR_EXPIRY_SQL),
    (trends.term_table_sql, trends_sql.TERM_TABLES_SQL),
    (trends.hashtag_bursts, trends_sql.HASHTAG_BURSTS_SQL),
    (trends.keyword_companions, trends_sql.KEYWORD_COMPANIONS_SQL),
    (social.account_engagement, social_sql.ACCOUNT_ENGAGEMENT_SQL),
    (social.reply_threads, social_sql.REPLY_THREADS_SQL),
    (social.coordinated_accounts, social_sql.COORDINATED_ACCOUNTS_SQL),
    (social.account_name_history, social_sql.ACCOUNT_NAME_HISTORY_SQL),
    (social.purge_deleted_posts, social_sql.PURGE_DELETED_POSTS_SQL),
    (datasets.avro_export, datasets.ACCOUNTS_ROUND_TRIP_SQL),
    (datasets.delimited_records, datasets.ARCHIVE_LINE_RECORDS_SQL),
]
IDS = [f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_small_capture(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
