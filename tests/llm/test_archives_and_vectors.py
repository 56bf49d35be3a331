"""Damaged archives and vector search, on rows that the tests make up."""

from __future__ import annotations

import gzip
import math
from datetime import datetime

import numpy as np

from feedtrends.llm import vector_search, web_archives
from feedtrends.session import scratch_path


def _record(number: int, body: bytes) -> bytes:
    return (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{number}>\r\n"
            f"Content-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"


def test_salvage_goes_on_behind_damage():
    # Deliberately corrupted: the second record claims a wrong length, the fourth is a broken gzip member.
    good = [_record(i, b"text with WARC/1.0\r\n inside") for i in range(5)]
    bad = good[1].replace(b"Content-Length: 27", b"Content-Length: 25")
    member = gzip.compress(good[3])
    data = good[0] + bad + good[2] + member[:20] + b"\x00\x00" + member[22:] + gzip.compress(good[4])
    found = [(f if isinstance(f, str) else f["warc-record-id"]) for _, _, f, _ in web_archives.salvage(data)]
    assert [f for f in found if f.startswith("<urn")] == [f"<urn:page:{i}>" for i in (0, 2, 4)]
    assert len(found) == 5
    spans = [(s, e) for s, e, _, _ in web_archives.salvage(data)]
    assert spans[0][0] == 0 and spans[-1][1] == len(data) and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_pages_survive_the_round_trip(spark):
    rows = [(3, "http://a.example/\r\nx", "<p>same</p>"), (1, None, "<p>same</p>"), (2, "u", None), (5, "u", ""),
            (6, "u", "WARC/1.0\r\nWARC-Type: response\r\n\r\n"), (7, "u", "é" * 5000), (None, "u", "<p>same</p>")]
    path = scratch_path(spark, "archive-test")
    web_archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {(r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"]) for r in
           web_archives.read_archives(spark, path).collect()}
    assert got == {(1, "response", None, 11), (3, "revisit", 1, 11), (None, "revisit", 1, 11), (2, "response", None, 0),
                   (5, "revisit", 2, 0), (6, "response", None, 33), (7, "response", None, 10000)}
    for file in spark.read.format("binaryFile").load(path).collect():
        for _, _, fields, _ in web_archives.salvage(file["content"]):
            assert datetime.strptime(fields["warc-date"], "%Y-%m-%dT%H:%M:%SZ")
            assert ("warc-profile" in fields) == (fields["warc-type"] == "revisit")


def test_no_pages_give_no_records(spark):
    path = scratch_path(spark, "archive-test")
    web_archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert web_archives.read_archives(spark, path).count() == 0


def test_nearest_vectors_find_what_brute_force_finds(spark):
    pick = np.random.default_rng(0)
    x = pick.normal(size=(3000, 16))
    x[100:200] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(3000, None), (3020, [0.0] * 16), (3040, [math.nan] * 16),
                                                         (None, x[0].tolist()), (3060, [1.0]), (7, x[7].tolist())]
    got = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    hits = 0
    for query, own in got.groupby("query_id"):
        scores = (x * x[query]).sum(1)
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        assert own.sort_values("rank")["rank"].tolist() == list(range(1, 21))
        hits += len(set(order) & set(own["id"]))
    assert got.query_id.nunique() == 150 and hits >= 0.9 * 150 * 20
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert vector_search.nearest_vectors(empty).count() == 0
