"""Merging a made-up term table: repeated and interrupted runs, and loads that come late."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from feedtrends.plans import compaction
from feedtrends.session import scratch_path


def _load(spark, path, name, days, kind="word"):
    rows = [(f"t{i}", datetime(2026, 3, d, 5), "feed", 0, i, kind, date(2026, 3, d), name) for d in days for i in (1, 1, 2)]
    compaction.append_loads(spark.createDataFrame(rows, compaction.TERMS_SCHEMA), path)


def _terms(spark, path):
    return sorted(tuple(r) for r in compaction.read_terms(spark, path).drop("load").collect())


def _merge(spark, path):
    return sorted(tuple(r) for r in compaction.merge_closed_days(spark, path, "2026-03-03").collect())


def test_merges_change_no_term(spark, monkeypatch):
    path = scratch_path(spark, "compaction-test")
    for name in ("a", "b", "c"):
        _load(spark, path, name, [1, 2, 3])
    _load(spark, path, "a", [1], "hashtag")
    before = _terms(spark, path)
    assert len(before) == 30

    # A merge that stops after writing, before it is published.
    write = DataFrameWriter.parquet

    def stops(self, target, *args, **options):
        if target.endswith("/merged"):
            raise RuntimeError("stopped")
        return write(self, target, *args, **options)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", stops)
        with pytest.raises(RuntimeError):
            _merge(spark, path)
    assert _terms(spark, path) == before

    first, second = date(2026, 3, 1), date(2026, 3, 2)
    assert _merge(spark, path) == [("hashtag", first, 3, 1, 1), ("word", first, 9, 3, 1), ("word", second, 9, 3, 1)]
    assert _terms(spark, path) == before
    files = compaction.live_files(spark, path).count()
    assert _merge(spark, path) == [("hashtag", first, 3, 1, 1), ("word", first, 9, 1, 1), ("word", second, 9, 1, 1)]
    assert compaction.live_files(spark, path).count() == files == 6

    _load(spark, path, "late", [2])
    assert _merge(spark, path)[-1] == ("word", second, 12, 2, 1)
    assert len(_terms(spark, path)) == 33
