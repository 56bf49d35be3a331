"""Name histories and purges of made-up posts: order of loads, repeats, and what stays."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from feedtrends.plans import name_history, purge
from feedtrends.session import scratch_path


def _at(hours: float) -> datetime:
    return datetime(2026, 3, 1) + timedelta(hours=hours)


def test_loads_in_any_order_give_one_history(spark):
    names = [(0, "ann"), (1, "ann"), (30, "Ann"), (31, "bea"), (31, "cat"), (55, "cat"), (80, "ann"), (81, ""), (82, None)]
    posts = [("feed", 0, i, _at(h), json.dumps({"text": "x", "user": {"id": 7, "screen_name": n}}).encode()) for i, (h, n) in enumerate(names)]
    schema = "topic string, partition int, offset long, timestamp timestamp, value binary"
    want = {(7, "ann", _at(0), _at(30)), (7, "Ann", _at(30), _at(31)), (7, "cat", _at(31), _at(80)), (7, "ann", _at(80), None)}
    for order in ([[0, 1, 2, 3, 4, 5, 6, 7, 8]], [[6, 8], [0, 5], [1, 2, 3, 4, 7], [0, 5]]):
        path = scratch_path(spark, "names-test")
        for part in order:
            name_history.add_sightings(spark.createDataFrame([posts[i] for i in part], schema), path, "-".join(map(str, part)))
        got = name_history.name_history(spark, path).collect()
        assert len(got) == 4 and set(map(tuple, got)) == want


def test_a_second_purge_removes_nothing(spark):
    path = scratch_path(spark, "purge-test")
    stores = {"terms": spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "post_id long, key string"),
              "favorites": spark.createDataFrame([(2, 5), (3, 5)], "post_id long, user_id long")}
    deleted = spark.createDataFrame([(1,), (1,), (3,), (9,)], "post_id long")
    assert set(map(tuple, purge.purge(stores, deleted, f"{path}/1").collect())) == {(1, 2, 0), (3, 0, 1), (9, 0, 0)}
    kept = {name: spark.read.parquet(f"{path}/1/{name}") for name in stores}
    assert {name: rows.count() for name, rows in kept.items()} == {"terms": 2, "favorites": 1}
    assert set(map(tuple, purge.purge(kept, deleted, f"{path}/2").collect())) == {(1, 0, 0), (3, 0, 0), (9, 0, 0)}
