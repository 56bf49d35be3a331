"""Shared prefixes against a plain trie of Python dicts, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from feedtrends.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, shard int"


def _plain(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(convs.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return {(own[0], members[node[:-1]][0] if node else None, len(node), len(own), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, own in members.items()}


def _conversations(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up chats with long common beginnings, many copies, and a very long one."""
    pick = random.Random(seed)
    convs = {i: [(pick.choice(["user", "assistant"]), pick.choice(["a", "bé", "", "漢字"]))
                 for _ in range(pick.randint(1, 7))] for i in range(300)}
    convs |= {10_000 + 7 * i: [("user", "hello"), ("assistant", "copy")] for i in range(900)}
    convs |= {-3: [("user", "hello"), ("assistant", "copy"), ("user", "more")], 5000: [("user", f"{i % 3}") for i in range(700)],
              5001: [("user", f"{i % 3}") for i in range(650)]}
    return convs


@pytest.mark.parametrize("shard_turns", [1, 40, 1_000_000])
def test_trie_equals_a_plain_one(spark, shard_turns):
    convs = _conversations(shard_turns)
    rows = [(c, t, r or None, x or None, "clash", 1) for c, turns in convs.items() for t, (r, x) in enumerate(turns)]
    rows += [(None, 0, "user", "no conversation", "clash", 1)]
    ids = spark.createDataFrame([(7_000_000,), (None,), (5000,)], "conv_id long")
    convs[7_000_000] = []
    random.Random(1).shuffle(rows)
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids, shard_turns).collect()
    want = _plain(convs)
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_and_unnumbered_turns(spark):
    rows = [(1, 1, "user", "b"), (1, None, "user", "a"), (1, 1, "user", "b"), (2, None, "user", "a")]
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert set(map(tuple, got.collect())) == _plain({1: [("user", x) for x in "abb"], 2: [("user", "a")]})


def test_closing_parentheses_across_blocks():
    pick = np.random.default_rng(0)
    for size in (1, 5, 300, 5000):
        # A random walk that never falls below one open pair, closed at the end.
        steps, level = [True], 1
        for up in pick.random(size) < 0.52:
            up = up or level == 1
            steps.append(bool(up))
            level += 1 if up else -1
        is_open = np.array(steps + [False] * level)
        stack, want = [], {}
        for at, up in enumerate(is_open):
            if up:
                stack.append(at)
            else:
                want[stack.pop()] = at
        opens = np.flatnonzero(is_open)
        assert prefix_trie.Excess(is_open).find_close(opens).tolist() == [want[o] for o in opens]
