"""Column functions on small rows built here; each case is made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedtrends.functions import text as tx
from feedtrends.functions import time as tm
from feedtrends.functions.messages import message_type, with_messages
from feedtrends.operators.metrics import equal_bin, histogram_percentiles, linear_bin


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_tokens_follow_python_split(spark):
    text = "A\u00a0b\u3000C\td\ne  \u2800 -  trump, \u0085x\u200bY"
    assert _one(spark, tx.lower_tokens(F.col("s")), text) == text.lower().split()


def test_decode_entities_single_pass(spark):
    got = _one(spark, tx.decode_entities(F.col("s")), "&amp;lt; &copy; &nope; &#8217; &#x1F600; &#99999999; &amp")
    assert got == "&lt; \u00a9 &nope; \u2019 \U0001F600 &#99999999; &amp"


def test_named_entities_only(spark):
    got = _one(spark, tx.decode_entities(F.col("s"), numeric=False), "a &amp;lt; &#8217; &lt;3")
    assert got == "a &lt; &#8217; <3"


def test_urls_and_spans(spark):
    text = "see (http://a.example/x) and https://b.example/y?z=1 a#b#c @x: @"
    assert _one(spark, tx.urls_display(F.col("s")), text) == ["http://a.example/x)", "https://b.example/y?z=1"]
    assert _one(spark, tx.urls_expand(F.col("s")), text) == ["http://a.example/x", "https://b.example/y?z=1"]
    assert _one(spark, tx.spans_starting_with(F.col("s"), "#"), text) == ["#b#c"]
    assert _one(spark, tx.spans_starting_with(F.col("s"), "@"), text) == ["@x:"]


def test_leading_addressees(spark):
    assert _one(spark, tx.leading_addressees(F.col("s")), "@ann,@bob_2 hi @carl") == ["@ann", "@bob_2"]
    assert _one(spark, tx.leading_addressees(F.col("s")), "hi @ann") == []


def test_split_parts_keeps_prefix_and_limit(spark):
    text = "@ann @bob " + " ".join(["word"] * 60) + " " + "x" * 300
    parts = _one(spark, tx.split_parts(F.col("s")), text)
    assert all(len(p) <= 140 for p in parts)
    assert all(p.startswith("@ann @bob ") for p in parts)
    body = " ".join(p[len("@ann @bob "):] for p in parts)
    assert body.replace(" ", "") == ("word" * 60 + "x" * 300)


def test_split_parts_never_loses_text_to_a_long_prefix(spark):
    for length in (137, 138, 139, 140, 200):
        prefix = "@" + "n" * (length - 1)
        parts = _one(spark, tx.split_parts(F.col("s")), prefix + " some words  follow")
        assert all(len(p) <= 140 for p in parts)
        lead = prefix + " " if length < 139 else ""
        assert all(p.startswith(lead) for p in parts)
        body = "".join(p[len(lead):] for p in parts).replace(" ", "")
        assert body == ("" if lead else prefix) + "somewordsfollow"
    assert _one(spark, tx.split_parts(F.col("s")), "@ann") == []


def test_values_that_are_not_one_json_object_with_a_string_text(spark):
    # Made up for the test: quotes of the wrong kind, two objects, a brace too many, a number as text.
    values = ["{'text': 'a'}", '{"text":"a"}{"text":"b"}', '{"text":"x"} }', '{"text":"x"}}', '{"text":5}',
              '{"text":"5"}', '{"a":{"b":1},"text":"[x"} ']
    df = spark.createDataFrame([(v,) for v in values], "value string").select(F.col("value").cast("binary"))
    got = [r[0] for r in with_messages(df).select(message_type()).collect()]
    assert got == ["malformed"] * 4 + ["other", "post", "post"]


def test_parse_created_at_layouts(spark):
    want = dt.datetime(2026, 3, 2, 13, 1, 8)
    for text in ["Mon Mar 02 14:01:08 +0100 2026", "Mon, 02 MAR 2026 14:01:08 +0100"]:
        got = _one(spark, tm.parse_created_at(F.col("s")), text)
        assert got == want, text
    assert _one(spark, tm.parse_created_at(F.col("s")), "2026-03-02 14:01:08") is None


def test_local_time_independent_of_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        outs = []
        for zone in ["UTC", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            parts = tm.local_time_parts(tm.parse_created_at(F.col("s")), "Europe/Madrid")
            df = spark.createDataFrame([("Mon Mar 02 14:01:08 +0000 2026",), ("Mon Jul 06 23:30:00 +0000 2026",)], "s string")
            outs.append([tuple(r) for r in df.select(*[v.alias(k) for k, v in parts.items()]).collect()])
        assert outs[0] == outs[1]
        assert outs[0][0] == ("2026-03-02T15:01:08+01:00", "2026-03-02", "15:01:08")
        assert outs[0][1] == ("2026-07-07T01:30:00+02:00", "2026-07-07", "01:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_message_types(spark):
    values = ['{"text": "hi"}', '{"delete": {"status": {"id": 1}}}', '{"limit": {"track": 3}}',
              '{"hangup": true}', '{"timeout": true}', '{"hangup": false}', '[1, 2]', '', None,
              '{"text": "cut', '<html>', '{"Text": "case"}', '{"text": "x", "id": "not a number"}',
              '{"text": "x"} trailing', ' \n{"text": "spaced"}\r\n ']
    df = spark.createDataFrame([(v.encode() if v is not None else None,) for v in values], "value binary")
    got = [r["t"] for r in with_messages(df).select(message_type().alias("t")).collect()]
    assert got == ["post", "delete", "limit", "hangup", "timeout", "other", "malformed", "malformed",
                   "malformed", "malformed", "malformed", "other", "post", "malformed", "post"]


def test_bins(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (9.9,), (10.0,), (float("inf"),)], "x double")
    assert [r[0] for r in df.select(equal_bin(F.col("x"), 7, 0.0, 10.0)).collect()] == [0, 1, 5, 6, 6]
    df = spark.createDataFrame([(0.0,), (1.0,), (3.0,), (6.0,), (10.0,)], "x double")
    assert [r[0] for r in df.select(linear_bin(F.col("x"), 5, 10.0)).collect()] == [0, 1, 2, 3, 4]


def test_histogram_percentile_example(spark):
    # 7 bins on 0..10 (width 2): values 1, 3, 5, 7 fall in bins 1, 2, 3, 4.
    hist = spark.createDataFrame([("s", b, float((b - 1) * 2), 1) for b in (1, 2, 3, 4)],
                                 "sensor string, bin int, lower_edge double, cnt long")
    got = histogram_percentiles(hist, 7, (0.5,)).first()
    assert got["value"] == 4.0


def test_a_filter_on_messages_does_not_repeat_their_check(spark):
    from feedtrends.functions.messages import with_messages
    records = spark.createDataFrame([(b'{"text": "a"}',)], "value binary")
    plan = with_messages(records).filter("msg.text is not null").select("msg.text")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("lengthOfJsonArray") == 1
