"""Avro and delimited text round trips and part-file selection on folders written by the test."""

from __future__ import annotations

import os

import pytest

from feedtrends.jobs import datasets as dj
from feedtrends.session import scratch_path
from feedtrends.sources import datasets as ds
from feedtrends.sources.tables import read_table


@pytest.mark.parametrize("codec", ["null", "deflate", "snappy"])
def test_avro_export_round_trip(spark, small_dir, codec):
    got = dj.avro_export(spark, small_dir, codec)
    want = read_table(spark, small_dir, "accounts")
    assert got.schema == want.schema
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_delimited_modes(spark, small_dir):
    path = scratch_path(spark, "delimited-test")
    df = spark.createDataFrame([("a\nb",), ("",), ("é",)], "value string")  # made-up records
    ds.write_delimited(df, path, "\u001e", mode="create")
    with pytest.raises(Exception):
        ds.write_delimited(df, path, "\u001e", mode="create")
    ds.write_delimited(df, path, "\u001e", mode="append")
    assert sorted(r[0] for r in ds.read_delimited(spark, path, "\u001e").collect()) == sorted(["a\nb", "", "é"] * 2)
    latin = scratch_path(spark, "delimited-latin")
    local = latin[len("file:"):] if latin.startswith("file:") else latin
    os.makedirs(local)
    with open(os.path.join(local, "part-0.txt"), "wb") as fh:
        fh.write("a\nb\u001e\u001e\u00e9".encode("ISO-8859-1"))
    assert sorted(r[0] for r in ds.read_delimited(spark, latin, "\u001e", "ISO-8859-1").collect()) == sorted(
        ["a\nb", "", "\u00e9"])


def test_part_files(spark, small_dir):
    path = scratch_path(spark, "parts-test")
    read_table(spark, small_dir, "feed_records").repartition(3).write.parquet(path)
    assert len(ds.part_files(spark, path, parts=[0, 1])) == 2
    assert len(ds.part_files(spark, path, random_n=2, seed=1)) == 2
    with pytest.raises(FileNotFoundError):
        ds.part_files(spark, path, parts=[7])


def test_latest_child_ties_go_to_smaller_name(spark, small_dir):
    root = scratch_path(spark, "latest-test")
    df = spark.createDataFrame([(1,)], "x int")
    for name in ("b", "a", "c"):
        df.write.parquet(f"{root}/{name}")
    local = root[len("file:"):] if root.startswith("file:") else root
    for name in ("a", "b", "c"):
        for dirpath, _, files in os.walk(os.path.join(local, name)):
            for f in files:
                os.utime(os.path.join(dirpath, f), (1_700_000_000, 1_700_000_000 if name != "c" else 1_600_000_000))
    assert ds.latest_child(spark, root).endswith("/a")


def test_json_lines_to_avro_and_back_keep_bytes(spark):
    base = scratch_path(spark, "convert-test")
    every_byte = bytes(range(256))
    rows = spark.createDataFrame([(1, every_byte), (2, b""), (3, None)], "id long, raw binary")
    ds.write_avro(rows, f"{base}/avro", "null")
    ds.avro_to_jsonl(spark, f"{base}/avro", f"{base}/lines")
    lines = {r["id"]: r["raw"] for r in spark.read.schema("id long, raw string").json(f"{base}/lines").collect()}
    assert lines == {1: every_byte.decode("latin-1"), 2: "", 3: None}
    ds.jsonl_to_avro(spark, f"{base}/lines", f"{base}/again")
    again, _ = ds.read_avro(spark, f"{base}/again")
    assert {r["id"]: r["raw"] for r in again.collect()} == lines


def test_inventory_checksums_follow_content(spark):
    def inventory(changed: str) -> dict:
        root = scratch_path(spark, "inventory-test")
        local = root.removeprefix("file:")
        for name, text in {"a/x.txt": "one", "a/y.txt": changed, "b/x.txt": "one"}.items():
            os.makedirs(os.path.dirname(f"{local}/{name}"), exist_ok=True)
            with open(f"{local}/{name}", "w") as fh:
                fh.write(text)
        rows = ds.file_inventory(spark, root, depth=1, checksums=True).collect()
        return {r["directory"]: (r["files"], r["bytes"], r["checksum"]) for r in rows}

    first, same, other = inventory("two"), inventory("two"), inventory("tow")
    assert first == same
    assert {k: v[:2] for k, v in first.items()} == {".": (3, 9), "a": (2, 6), "b": (1, 3)}
    assert [k for k in sorted(first) if first[k] != other[k]] == [".", "a"]
