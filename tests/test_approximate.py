"""Approximate reports against exact brute-force answers on the small capture."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from feedtrends.functions.time import floor_to
from feedtrends.jobs import boards, metrics
from feedtrends.operators.metrics import usable
from feedtrends.operators.posts import post_columns
from feedtrends.sources.tables import read_table


def test_distinct_authors_within_five_percent(spark, small_dir):
    got = {r["hour_start"]: r["authors"] for r in boards.approx_distinct_authors(spark, small_dir).collect()}
    posts = post_columns(read_table(spark, small_dir, "feed_records"), {"user_id": F.col("msg.user.id")})
    exact = {r[0]: r[1] for r in posts.filter(F.col("user_id").isNotNull()).groupBy(
        floor_to(F.col("timestamp"), 3600)).agg(F.count_distinct("user_id")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_latency_quantiles_within_one_percent_of_rank(spark, small_dir):
    got = metrics.approx_latency_quantiles(spark, small_dir).collect()
    rows = usable(read_table(spark, small_dir, "sensor_readings").filter(F.col("parent") == "fetch-latency-ms"))
    groups = {}
    for r in rows.select("sensor", floor_to(F.col("ts"), 3600).alias("h"), "value").collect():
        groups.setdefault((r["sensor"], r["h"]), []).append(r["value"])
    assert len(got) == 3 * len(groups)
    for r in got:
        values = sorted(groups[(r["sensor"], r["hour_start"])])
        n = len(values)
        target = r["q"] * n
        # Ranks (1-based) holding the reported value.
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1.0), (r, n)


def test_trending_word_support(spark, small_dir):
    got = {(r["day"], r["word"]): r["cnt"] for r in boards.approx_trending_words(spark, small_dir).collect()}
    from feedtrends.operators import trends as tr
    from feedtrends.sources.lexicon import trend_stop_words
    from feedtrends.functions.time import utc_date
    words = tr.word_terms(read_table(spark, small_dir, "feed_records"),
                          trend_stop_words(read_table(spark, small_dir, "stop_lexicon")))
    counts = {(r[0], r[1]): r[2] for r in words.groupBy(utc_date(F.col("ts")), "key").count().collect()}
    totals = {}
    for (day, _), c in counts.items():
        totals[day] = totals.get(day, 0) + c
    for (day, word), c in counts.items():
        if c >= 0.005 * totals[day]:
            assert math.isclose(got[(day, word)], c, rel_tol=0.01)
        if c < 0.0025 * totals[day]:
            assert (day, word) not in got
