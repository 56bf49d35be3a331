"""Pairs of coordinated accounts on small made-up tables, compared with a plain count."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from feedtrends.operators.coordination import coordinated_accounts


def test_pairs_equal_a_plain_count(spark):
    pick = random.Random(5)
    # Everybody spread "viral"; groups of five share most of what they spread.
    own = {u: {"viral"} | {f"g{u // 5}-{pick.randrange(6)}" for _ in range(4)} | {f"x{pick.randrange(60)}" for _ in range(3)} for u in range(60)}
    own |= {100: {"viral"}, 101: {"alone"}, 102: {"viral", "x1"}}
    rows = spark.createDataFrame([(u, i) for u, items in own.items() for i in items], "user_id long, item string")
    got = {(r[0], r[1]): (r[2], pytest.approx(r[3])) for r in coordinated_accounts(rows).collect()}
    want = {(a, b): (len(own[a] & own[b]), len(own[a] & own[b]) / len(own[a] | own[b]))
            for a, b in combinations(own, 2) if len(own[a] & own[b]) > 1}
    assert got == want and len(want) > 100


def test_no_items_make_no_pairs(spark):
    assert coordinated_accounts(spark.createDataFrame([], "user_id long, item string")).count() == 0
