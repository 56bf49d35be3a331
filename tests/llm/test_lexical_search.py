"""Ranked search against scoring every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from feedtrends.llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, item_id string, bound int"


def _terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def _plain(docs: list[tuple], queries: list[tuple], k: int = 10) -> set[tuple]:
    counts = [(d, Counter(_terms(t))) for d, t, *_ in docs]
    n_docs, n_terms = sum(c.total() > 0 for _, c in counts), sum(c.total() for _, c in counts)
    out = set()
    for item, text in queries:
        scores = []
        for doc, c in counts:
            m = 100 - 90 + 90 * c.total() * n_docs // max(n_terms, 1)
            score = 0
            for t in set(_terms(text)) & set(c):
                df = sum(t in other for _, other in counts)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score:
                scores.append((-score, doc is None, doc))
        out |= {(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_results_equal_scoring_everything(spark):
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdé漢", k=pick.randint(1, 4))) for _ in range(900)]
    common = words[:12]

    def text(n: int) -> str:
        return " ".join(pick.choice(common if pick.random() < 0.4 else words).capitalize() + pick.choice(["", ",", "-x", "."]) for _ in range(n))

    docs = [(i, text(pick.choice([1, 5, 40, 200])), "clash", 1) for i in range(700)]
    docs += [(1000 + i, docs[3][1], None, 1) for i in range(40)]  # copies that tie
    docs += [(900, text(9000), None, 1), (901, None, None, 1), (902, "", None, 1), (903, " ,.- ", None, 1), (None, docs[5][1], None, 1),
             (5, docs[5][1], None, 1)]
    queries = [(i, text(pick.choice([1, 8, 30]))) for i in range(25)]
    queries += [(50, docs[3][1]), (51, docs[5][1]), (52, None), (53, "zzzz"), (None, text(6)), (54, "A a! a")]
    got = lexical_search.search(spark.createDataFrame(docs, DOCS).repartition(4), spark.createDataFrame(queries, "item_id long, text string"))
    assert set(map(tuple, got.collect())) == _plain(docs, queries)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]


def test_queries_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 8)
    docs, queries = [(1, "one two", "", 1), (2, "two three", "", 1), (3, "four", "", 1)], [(1, "one two"), (2, "three"), (3, "two")]
    got = lexical_search.search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, "item_id long, text string"), k=1)
    assert set(map(tuple, got.collect())) == _plain(docs, queries, 1)


def test_empty_tables(spark):
    queries = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.search(spark.createDataFrame([], DOCS), queries).count() == 0
    assert lexical_search.search(spark.createDataFrame([(1, "one", "", 1)], DOCS), queries.limit(0)).count() == 0


def test_bounds_are_never_below_the_score():
    queries = lexical_search.Queries([0], [[b"a", b"b", b"c"]], {b"a": 700, b"b": 900, b"c": 20}, 50, 4000)
    pick = np.random.default_rng(1)
    texts = [" ".join(pick.choice(["a", "b", "c", "d", "e"], pick.integers(1, 60), p=[.1, .1, .3, .3, .2])) for _ in range(400)]
    docs = pa.RecordBatch.from_pydict({"doc_id": list(range(400)), "text": texts, "items": [[0]] * 400})
    scores = {r["doc_id"]: r["score"] for b in lexical_search._scores(queries, iter([docs])) for r in b.to_pylist()}
    bounds = {d: x for ids, _, bound in lexical_search._bounds(lexical_search._signatures(iter([docs])), queries)
              for d, x in zip(ids, bound, strict=True)}
    assert all(bounds[d] >= s for d, s in scores.items()) and len(bounds) == 400
