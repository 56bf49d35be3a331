"""Threads and influence on small made-up graphs with known answers."""

from __future__ import annotations

import random

import numpy as np

from feedtrends.operators import graphs


def _threads(spark, parents: dict[int, int | None]) -> dict[int, tuple]:
    rows = spark.createDataFrame(list(parents.items()), "post_id long, reply_to long")
    got = graphs.reply_threads(rows).collect()
    assert len(got) == len(parents)
    return {r["post_id"]: tuple(r)[1:] for r in got}


def test_long_chains_circles_and_absent_parents(spark):
    chain = {i: i - 1 if i else None for i in range(10_000)}
    # 20,001 to 20,005 answer each other in a circle that two chains run into; 30,000 answers a post nobody captured.
    circle = {20_001: 20_005, 20_002: 20_001, 20_003: 20_002, 20_004: 20_003, 20_005: 20_004, 20_100: 20_003, 20_101: 20_100, 5_000_000: 20_001}
    other = {30_000: 29_999, 30_001: 30_000, 40_000: 40_000, 40_001: 40_000, 50_000: 9_999}
    got = _threads(spark, chain | circle | other)
    assert all(got[i] == (0, i, 10_001) for i in range(10_000)) and got[50_000] == (0, 10_000, 10_001)
    assert {i: got[i] for i in circle} == {20_001: (20_001, 0, 8), 20_002: (20_001, 1, 8), 20_003: (20_001, 2, 8), 20_004: (20_001, 3, 8),
                                           20_005: (20_001, 4, 8), 20_100: (20_001, 3, 8), 20_101: (20_001, 4, 8), 5_000_000: (20_001, 1, 8)}
    assert {i: got[i] for i in other if i < 50_000} == {30_000: (29_999, 1, 2), 30_001: (29_999, 2, 2), 40_000: (40_000, 0, 2), 40_001: (40_000, 1, 2)}


def test_no_posts_have_no_threads(spark):
    assert _threads(spark, {}) == {}


def test_influence_equals_a_direct_solution(spark):
    pick, n = random.Random(2), 40
    weights = np.zeros((n, n))
    for _ in range(90):
        u, v = pick.randrange(25), pick.randrange(n)
        if u != v:
            weights[u, v] += pick.randint(1, 4)
    weights[30, 31] = weights[31, 30] = 2  # two who only retweet each other
    given = weights.sum(1)
    passed = np.divide(weights, given[:, None], out=np.full((n, n), 1 / n), where=given[:, None] > 0)
    want = np.linalg.solve(np.eye(n) - 0.85 * passed.T, np.full(n, 0.15 / n))
    links = [(int(u), int(v), int(weights[u, v])) for u, v in zip(*weights.nonzero(), strict=True)]
    got = graphs.influence(spark.range(n).withColumnRenamed("id", "user_id"),
                           spark.createDataFrame(links, "source long, target long, weight long")).collect()
    scores = np.array([s for _, s in sorted(map(tuple, got))])
    assert np.abs(scores / want - 1).max() < 1e-3 and abs(scores.sum() - 1) < 1e-9


def test_influence_without_retweets(spark):
    none = spark.createDataFrame([], "source long, target long, weight long")
    got = graphs.influence(spark.range(4).withColumnRenamed("id", "user_id"), none).collect()
    assert [r["score"] for r in got] == [0.25] * 4


def test_retweets_count_once_per_post(spark):
    # Post 1 was delivered twice; 2 retweets its own author; 4 has no id.
    rows = [(1, 10, 20), (1, 10, 20), (2, 10, 10), (3, 10, 20), (None, 10, 20), (5, None, 30), (6, 40, None)]
    accounts, links = graphs.retweet_links(spark.createDataFrame(rows, "post_id long, user_id long, rt_user_id long"))
    assert sorted(r["user_id"] for r in accounts.collect()) == [10, 20, 30, 40]
    assert [tuple(r) for r in links.collect()] == [(10, 20, 2)]
