"""Stages of the corpus pipeline on rows whose ids are null or repeated."""

from __future__ import annotations

import random

import corpus_pipeline
from feedtrends.session import scratch_path

SCHEMA = "doc_id long, text string, n_chars long"


def _text(seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeiourstln", k=5)) for _ in range(60))


def _prose(seed: int) -> str:
    """Texts of one language: the same words in about the same shares."""
    return " ".join(random.Random(seed).choices(["the", "rain", "fell", "on", "a", "quiet", "town", "and", "river", "boats", "slept", "there"], k=150))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d, e = map(_text, range(5))
    rows = [(None, a), (None, a), (None, a + " more"),  # no ids at all
            (1, b), (1, b), (2, b),  # a repeated row and a copy
            (3, c), (4, d), (4, c),  # two texts with one id, of which one is a copy
            (None, e), (5, e), (6, ""), (6, "")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], SCHEMA).repartition(3)
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    nameless = [t for i, t in kept if i is None]
    assert len(nameless) == 1 and nameless[0].startswith(a)
    assert sorted(r for r in kept if r[0] is not None) == sorted([(1, b), (3, c), (4, d), (5, e), (6, ""), (6, "")])


def test_personal_data_is_masked_without_an_id(spark):
    # Made-up addresses.
    rows = [(None, "write to ann@mail.example today"), (None, "or to bob@mail.example"), (1, "call cat@mail.example")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], SCHEMA)
    masked = {r["text"] for r in corpus_pipeline.mask_personal_data(spark, docs, "").collect()}
    assert masked == {"write to <email> today", "or to <email>", "call <email>"}


CLASHING = "lang string, source string, id string, version int, spans string, _version int, row int"


def _table(spark, rows) -> str:
    folder = scratch_path(spark, "pipeline-test")
    spark.createDataFrame(rows, f"{SCHEMA}, {CLASHING}").write.parquet(f"{folder}/documents.parquet")
    return folder


def test_stages_leave_all_other_columns_alone(spark):
    # Made-up address; the last two documents are near copies, two more have no words.
    texts = [_text(20) + " write to ann@mail.example", _text(21), _text(22), _text(22) + " more", None, ""]
    rows = [(i, t, len(t or ""), "en", "a", f"id{i}", i, f"s{i}", -i, 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, {CLASHING}")
    assert corpus_pipeline.keep_good(spark, docs, "").columns == docs.columns
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, "")
    got = sorted(docs.collect())
    assert docs.columns == [c.split()[0] for c in f"{SCHEMA}, {CLASHING}".split(", ")]
    assert [r["doc_id"] for r in got] == [0, 1, 2, 4, 5]
    assert all(tuple(r)[3:] == rows[r["doc_id"]][3:] for r in got)
    assert got[0]["text"].endswith("write to <email>") and got[0]["n_chars"] == len(got[0]["text"])


def test_a_run_packs_what_the_stages_keep(spark):
    rows = [(i, _prose(i // 2), 0, "en", "a", "", 0, "", 0, 0) for i in range(8)]
    got = corpus_pipeline.run(spark, _table(spark, rows)).collect()
    assert sorted(r["doc_id"] for r in got) == [0, 2, 4, 6] and len({r["sequence_id"] for r in got}) == 1
    assert corpus_pipeline.run(spark, _table(spark, [])).count() == 0
