"""Remove passages that an earlier document already holds, by recompression.

Recompression rewrites every text in rounds: runs of equal symbols and chosen
pairs of neighbours become one symbol. A symbol's name is the hash of its
parts, so equal substrings get equal names in every task and no shared
dictionary is needed. Whether two neighbours merge depends on those two alone;
hence the inside of a repeated passage is rewritten alike wherever it stands.

1. Each window of words picks the highest symbol that its own words determine.
   Consecutive windows mostly pick the same one, which gives one *anchor* row
   per dozen words: the symbol with its surroundings, and the windows it
   stands for.
2. Anchors found in several documents reveal repeats. If all their occurrences
   agree on every word of the windows they stand for, the repeat is verified.
3. At the ends of repeats the occurrences differ: there, each window's words
   are compared by a 128-bit hash.

Spark groups and joins thin rows only; texts are shuffled once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedtrends.llm.texts import SpanHashes, hashed_words, mixed, stored, text_slices

ROUNDS = 6
# Text handled at once: each byte of it takes some 15 bytes of words, hashes and ranks.
_AT_ONCE = 1_000_000
_BASES = (6364136223846793005, 3935559000370003845)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                      text_col: str = "text", with_text: bool = True) -> DataFrame:
    """Cut every word covered by ``window`` consecutive words that also start in a document with a smaller id.

    Returns one row per row of ``docs``: ``row`` (its columns; with
    ``with_text`` the text without the removed words, other white space as it
    was), ``n_words``, ``n_removed`` and ``kept_sha256`` (hash of the kept
    words joined by one space).

    A null text has no words. A row without id neither loses words nor makes
    others lose them. Rows that share an id never remove each other's words.
    Texts shorter than the window stay whole. Other columns may have any name.
    """
    base = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"),
                       F.xxhash64(F.col(text_col)).alias("version"))
    anchors = stored(
        base.filter(F.col("id").isNotNull()).select("id", "version", F.col(f"row.`{text_col}`").alias("text"))
        .mapInArrow(partial(_anchors, window=window),
                    "key long, whole long, id long, version long, first int, n int"), "anchors")
    shared = (anchors.groupBy("key")
              .agg(F.min("id").alias("least"), F.max("id").alias("most"),
                   (F.min("whole") == F.max("whole")).alias("alike"))
              .filter("least < most").drop("most"))
    repeats = stored(anchors.join(shared, "key")
                     .filter("not alike or id > least")
                     .select("id", "version", "alike", F.struct("first", "n").alias("span")), "repeats")

    base = base.repartition("id", "version")
    unsure = (repeats.filter("not alike").groupBy("id", "version")
              .agg(F.collect_list("span").alias("spans")))
    windows = base.join(unsure, ["id", "version"], "left").mapInArrow(
        partial(_windows, window=window, text_col=text_col),
        "id long, version long, first int, n int, h1 long, h2 long")
    earliest = (windows.groupBy("h1", "h2").agg(F.min("id").alias("least"), F.max("id").alias("most"))
                .filter("least < most").drop("most"))
    found = (windows.join(earliest, ["h1", "h2"]).filter("id > least")
             .select("id", "version", F.struct("first", "n").alias("span")))
    spans = (repeats.filter("alike").select("id", "version", "span").unionByName(found)
             .groupBy("id", "version").agg(F.collect_list("span").alias("spans")))
    out = T.StructType([T.StructField("row", base.schema["row"].dataType)])
    for name, kind in (("n_words", "long"), ("n_removed", "long"), ("kept_sha256", "string")):
        out = out.add(name, kind)
    return base.join(spans, ["id", "version"], "left").mapInArrow(
        partial(_cut, window=window, text_col=text_col, with_text=with_text), out)


def symbol_ranks(x: np.ndarray, doc: np.ndarray, reach: int) -> np.ndarray:
    """Rank each word position by the highest symbol whose determining words start there.

    ``x`` holds word hashes, ``doc`` the text each belongs to. Only symbols
    determined by at most ``reach`` words count, so equal stretches of
    ``reach`` words give their first word equal ranks.
    """
    name, start = mixed(x), np.arange(len(x))
    low, high = start, start + 1
    ranks = name >> np.uint64(4)
    for level in range(1, ROUNDS + 1):
        side = (name >> np.uint64(level)) & np.uint64(1)
        merge = (name[:-1] == name[1:]) | ((side[:-1] == 0) & (side[1:] == 1))
        merge &= doc[start[:-1]] == doc[start[1:]]
        heads = np.flatnonzero(np.r_[True, ~merge])
        sizes = np.diff(np.r_[heads, len(name)])
        place = (np.arange(len(name)) - np.repeat(heads, sizes)).astype(np.uint64)
        name = mixed(np.add.reduceat(mixed(name + place), heads) + np.uint64(level))
        # A merged symbol stands as it is because of the symbols on both sides of it.
        low = np.where(heads > 0, low[heads - 1], -1)
        high = np.r_[high[heads[1:]], len(x) + 1]
        start = start[heads]
        known = (high - low <= reach) & (low >= 0)
        ranks[low[known]] = (np.uint64(level) << np.uint64(60)) | (name[known] >> np.uint64(4))
    return ranks


def anchor_windows(x: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """The anchor position of each group of consecutive windows: text, anchor, first window, number of windows."""
    ends = np.cumsum(counts)
    doc = np.repeat(np.arange(len(counts)), counts)
    half = window // 2
    best = np.arange(len(x))
    ranks = symbol_ranks(x, doc, window - half + 1)
    width = 1
    while width < half:  # the highest rank of ``half`` positions, the leftmost of equal ones
        step = min(width, half - width)
        left, right = best[:-step], best[step:]
        best = np.where(ranks[left] >= ranks[right], left, right)
        width += step
    first = np.arange(len(best))
    inside = first + window <= ends[doc[first]]
    first, best = first[inside], best[inside]
    heads = np.flatnonzero(np.r_[True, (best[1:] != best[:-1]) | (np.diff(first) != 1)]) if len(first) else first
    sizes = np.diff(np.r_[heads, len(first)])
    return doc[first[heads]], best[heads], first[heads], sizes


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch, batch.column("text"), _AT_ONCE):
            x, counts = hashed_words(texts)
            if counts.max() < window:
                continue
            doc, anchor, first, n = anchor_windows(x, counts, window)
            spans = SpanHashes(x, _BASES[0])
            keys = spans.of(anchor, anchor + window - window // 2 + 1)
            # Occurrences agree if anchor, extent and every word of their windows do.
            whole = mixed(spans.of(first, first + n + window - 1) + mixed((anchor - first).astype(np.uint64)))
            begins = np.cumsum(counts) - counts
            yield pa.RecordBatch.from_arrays([
                pa.array(keys.view(np.int64)), pa.array(whole.view(np.int64)),
                rows.column("id").take(pa.array(doc)), rows.column("version").take(pa.array(doc)),
                pa.array((first - begins[doc]).astype(np.int32)), pa.array(n.astype(np.int32)),
            ], names=["key", "whole", "id", "version", "first", "n"])


def _flat_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = column.flatten()
    return (np.repeat(np.arange(len(column)), sizes), flat.field("first").to_numpy(zero_copy_only=False),
            flat.field("n").to_numpy(zero_copy_only=False))


def _windows(batches: Iterator[pa.RecordBatch], window: int, text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(batch.column("spans").is_valid())
        for rows, texts in text_slices(batch, batch.column("row").field(text_col), _AT_ONCE):
            x, counts = hashed_words(texts)
            doc, first, n = _flat_spans(rows.column("spans"))
            doc = np.repeat(doc, n)
            first = np.repeat(first, n) + np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            at = first + (np.cumsum(counts) - counts)[doc]
            h1, h2 = (SpanHashes(y, b).of(at, at + window) for y, b in zip((x, mixed(x)), _BASES, strict=True))
            # Equal windows in a row, as a repeated word gives them, are one row.
            heads = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])][:len(at)])
            runs = np.diff(np.r_[heads, len(at)])
            doc, first, h1, h2 = doc[heads], first[heads], h1[heads], h2[heads]
            yield pa.RecordBatch.from_arrays([
                rows.column("id").take(pa.array(doc)), rows.column("version").take(pa.array(doc)),
                pa.array(first.astype(np.int32)), pa.array(runs.astype(np.int32)), pa.array(h1.view(np.int64)),
                pa.array(h2.view(np.int64))], names=["id", "version", "first", "n", "h1", "h2"])


def _without(text: bytes, covered: np.ndarray) -> bytes:
    """``text`` without its covered words and the white space after each."""
    words = list(_WORD.finditer(text))
    kept, at = [], 0
    for i in np.flatnonzero(covered):
        kept.append(text[at:words[i].start()])
        at = words[i + 1].start() if i + 1 < len(words) else len(text)
    return b"".join([*kept, text[at:]])


def _cut(batches: Iterator[pa.RecordBatch], window: int, text_col: str, with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch, batch.column("row").field(text_col), _AT_ONCE):
            doc, first, n = _flat_spans(rows.column("spans"))
            bounds = np.searchsorted(doc, np.arange(len(texts) + 1))
            total, removed, digests, left = [], [], [], {}
            for i, text in enumerate(texts):
                words = text.split()
                total.append(len(words))
                own = slice(bounds[i], bounds[i + 1])
                if bounds[i] == bounds[i + 1]:
                    removed.append(0)
                else:
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, first[own], 1)
                    np.add.at(edge, first[own] + n[own] + window - 1, -1)
                    covered = np.cumsum(edge[:-1]) > 0
                    removed.append(int(covered.sum()))
                    words = [w for w, gone in zip(words, covered, strict=True) if not gone]
                    if with_text:
                        left[i] = _without(text, covered)
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
            row = rows.column("row")
            if left:
                old = row.field(text_col).to_pylist()
                new = [left[i].decode() if i in left else t for i, t in enumerate(old)]
                fields = [pa.array(new, f.type) if f.name == text_col else row.field(k) for k, f in enumerate(row.type)]
                row = pa.StructArray.from_arrays(fields, fields=list(row.type))
            yield pa.RecordBatch.from_arrays([row, pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(digests)], names=["row", "n_words", "n_removed", "kept_sha256"])
