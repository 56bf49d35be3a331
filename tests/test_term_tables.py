"""Named term tables: repeated, overlapping and empty loads of made-up records."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from feedtrends.plans import term_tables
from feedtrends.session import scratch_path


def _records(spark, offsets, text="Glow rt #tag"):
    post = json.dumps({"id": 1, "text": text, "user": {"screen_name": "Ann"}, "entities": {"hashtags": [{"text": "Tag"}]}}).encode()
    rows = [("feed", 0, i, datetime(2026, 3, 1 + i), post) for i in offsets]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")


def test_loads_add_up_and_repeat_without_effect(spark):
    path = scratch_path(spark, "terms_test")
    database = path.rsplit("/", 1)[1].replace("-", "_")
    stop, watch = spark.createDataFrame([("rt",)], "word string"), spark.createDataFrame([("glow",)], "term string")
    for _ in range(2):
        term_tables.create_term_tables(spark, database, path)

    def load(name, offsets):
        return term_tables.load_terms(database, name, _records(spark, offsets), stop, watch)

    def counts():
        return {(r["table_name"], r["term"]): n for r, n in
                ((r, r["n"]) for r in term_tables.daily_counts(spark, database).groupBy("table_name", "term").sum("cnt")
                 .withColumnRenamed("sum(cnt)", "n").collect())}

    assert load("a", [0, 1, 2]) and not load("none", [])
    three = {("hashtags", "tag"): 3, ("text", "glow"): 3, ("text", "#tag"): 3, ("screennames", "Ann"): 3, ("keywords", "glow"): 3}
    assert counts() == three
    # Record 2 comes again with the second load, then both loads run again.
    load("b", [2, 3])
    for again in ("a", "b"):
        load(again, [0, 1, 2] if again == "a" else [2, 3])
    assert counts() == {k: 4 for k in three}
    assert spark.sql(f"SELECT hashtag, timestamp FROM {database}.hashtags").count() == 4


def test_names_are_checked(spark):
    with pytest.raises(ValueError):
        term_tables.create_term_tables(spark, "x; DROP TABLE y")
