"""Properties checked on generated inputs (Hypothesis); all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedtrends.functions.text import lower_tokens
from feedtrends.operators.trends import sliding_counts

# Python's str.split() separators, mixed with ordinary letters and punctuation.
SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"
ALPHABET = SPACES + "aBcÉñ#@:,.-⠀​😀"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=8))
def test_tokens_equal_python_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(lower_tokens(F.col("s"))).collect()]
    assert got == [t.lower().split() for t in texts]


EPOCH = dt.datetime(2026, 3, 2)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6 * 3600), st.sampled_from(["a", "b", "c"])), min_size=1, max_size=40))
def test_pane_counts_equal_direct_counts(spark, events):
    rows = [(EPOCH + dt.timedelta(seconds=s), k) for s, k in events]
    df = spark.createDataFrame(rows, "ts timestamp, key string")
    got = {(r["window_end"], r["key"]): r["cnt"] for r in sliding_counts(df, 3600, 600).collect()}
    want = Counter()
    for ts, key in rows:
        # Windows (end - 1 h, end] on the 10-minute grid that hold ts.
        first_end = EPOCH + dt.timedelta(seconds=-(-int((ts - EPOCH).total_seconds()) // 600) * 600)
        for i in range(6):
            want[(first_end + dt.timedelta(minutes=10 * i), key)] += 1
    assert got == dict(want)


def test_boards_do_not_depend_on_partition_count(spark, small_dir):
    from feedtrends.jobs import trends
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, trends.trending_words(spark, small_dir).collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
