"""Plan shape of the core jobs: no Python in the hot path, pushed-down filters, group limits, one decode."""

from __future__ import annotations

import pytest

from feedtrends.jobs import posts, trends


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE = [trends.trending_hashtags, trends.trending_words, trends.top_participants, trends.keyword_hourly,
        trends.keyword_daily_sample, trends.term_totals, posts.classify_messages, posts.feed_quality_report]


@pytest.mark.parametrize("job", CORE, ids=[j.__name__ for j in CORE])
def test_core_plans_stay_in_the_jvm_and_decode_once(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for node in ("ArrowEvalPython", "BatchEvalPython", "PythonUDF", "ExistingRDD"):
        assert node not in plan
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize("job", [trends.trending_hashtags, trends.trending_words, trends.top_participants])
def test_top_k_uses_group_limit(spark, small_dir, job):
    df = job(spark, small_dir)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_time_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(trends.trending_words_as_of(spark, small_dir))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp" in plan
