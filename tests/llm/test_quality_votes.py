"""Quality votes: held-out accuracy on labelled documents, and odd rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from feedtrends.llm import jobs, quality_votes
from feedtrends.sources.tables import read_table


def test_held_out_documents_are_judged_right(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = jobs.voted_quality(spark, data_dir)
    rows = scores.filter("held_out").join(read_table(spark, data_dir, "labels"), "doc_id").select("quality", "score", "predicted").collect()
    right = np.mean([r["predicted"] == r["quality"] for r in rows])
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    order = np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad])
    assert len(rows) > 50 and right >= 0.95 and order >= 0.95


def test_votes_equal_all_similarities(spark):
    texts = [f"{'plain words here ' * (i % 7 + 1)}{i}" if i % 2 else f"NOISE ## {i} | | !! {i}" for i in range(60)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("label")).filter("doc_id < 40")
    voters = quality_votes.fit(docs, labels)
    assert len(voters.labels) == 40
    got = {r["doc_id"]: r["score"] for r in quality_votes.quality_scores(docs, voters, votes=5).collect()}
    for i, text in enumerate(texts):
        own = (quality_votes.term_shares(text.encode()) - voters.mean) @ voters.axes
        likeness = voters.vectors @ own / np.linalg.norm(own)
        best = np.argsort(-likeness)[:5]
        weight = np.maximum(likeness[best], 0).astype(float) ** quality_votes.SHARPNESS
        assert abs(got[i] - (weight @ voters.labels[best]) / weight.sum()) < 1e-3
        assert (got[i] >= 0.5) == bool(i % 2)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "a b"), (3, "same text"), (3, "same text"), (4, "x " * 300_000), (5, "é漢\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(3, 1), (3, None), (None, 0), (5, 0), (99, 1)], "doc_id long, label int")
    for voters in (quality_votes.fit(docs, labels), quality_votes.fit(docs, labels.limit(0))):
        got = quality_votes.quality_scores(docs, voters).collect()
        assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    assert quality_votes.quality_scores(docs.limit(0), None).count() == 0
