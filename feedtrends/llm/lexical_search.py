"""Ranked lexical search over bit-sliced signatures.

The index holds a Bloom signature of each document's terms, stored sideways: a
block of documents of similar size has one bitmap for each signature bit, with
one bit a document. A term's bitmaps, combined, mark every document that may
hold it; further entries mark terms that occur twice, four and eight times or
more. Adding up the weights of a query's terms by these marks bounds the score
of each document from above. Documents with the highest bounds are scored
first. The scores found give each query a threshold, and every document whose
bound reaches it is scored from its text. So the results are exact, although
most texts are never read for a query.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtrends.llm.texts import mixed, result_of, stored, text_slices

# Signature bits for each entry (8 to 16, as widths are powers of two) and bitmaps that an entry sets.
ENTRY_BITS, ENTRY_MAPS = 8, 3
# Occurrences from which a term has a further entry.
LEVELS = (1, 2, 4, 8)
# Cells of a block (documents times signature bits) and its most documents.
BLOCK_CELLS, BLOCK_DOCS = 1 << 23, 2048
# Bytes of query text that are searched together; more queries are searched block by block.
QUERY_BYTES = 4_000_000
# Documents scored first for each result wanted.
FIRST_SCORED = 5

INDEX = "docs array<long>, lengths array<long>, most array<long>, width long, maps binary"
HITS = "item int, doc_id long, bound double"

# Terms are runs of ASCII letters and digits and of all other characters above them; letters A-Z are folded.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class Queries(NamedTuple):
    """A block of queries with the corpus statistics that their scores need."""

    ids: list[int | None]
    terms: list[list[bytes]]
    weights: dict[bytes, int]
    n_docs: int
    n_terms: int


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def search(docs: DataFrame, queries: DataFrame, k: int = 10, index: DataFrame | None = None) -> DataFrame:
    """The ``k`` documents that score highest for each query: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``; other columns are ignored. Only scores above 0 count, equal ones
    go by ``doc_id``, null last. A null text has no terms. Rows that repeat an
    id are documents or queries of their own. ``index`` is the stored result
    of ``signature_index`` over the same documents; without it one is built.
    Queries are taken to the driver in blocks of ``QUERY_BYTES``.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return result_of(spark, "ranked-documents", lambda: _search(docs, queries, k, index))


def _search(docs: DataFrame, queries: DataFrame, k: int, index: DataFrame | None) -> DataFrame:
    spark = docs.sparkSession
    if index is None:
        index = stored(signature_index(docs), "signatures")
    lengths = index.select(F.explode("lengths").alias("n")).filter("n > 0")
    n_docs, n_terms = lengths.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for ids, terms in _query_blocks(queries):
        frequencies = document_frequencies(docs, {t for own in terms for t in own})
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in frequencies.items()}
        known = [[t for t in own if weights.get(t, 0) > 0] for own in terms]
        block = Queries(ids, known, weights, n_docs, n_terms)
        # The k-th best score among the most promising documents is one that every result must reach.
        promising = _ranked(index.mapInArrow(partial(_highest_bounds, block, k * FIRST_SCORED), HITS), "bound", k * FIRST_SCORED)
        reached = _ranked(_scored(docs, stored(promising, "promising"), block), "score", k).filter(F.col("rank") == k)
        least = {r["item"]: r["score"] for r in reached.select("item", "score").collect()}
        candidates = stored(index.mapInArrow(partial(_reaching, block, least), HITS), "candidates")
        best = _ranked(_scored(docs, candidates, block), "score", k)
        found = found.unionByName(best.select("item_id", "rank", "doc_id", "score"))
    return found


def _query_blocks(queries: DataFrame) -> Iterator[tuple[list[int | None], list[list[bytes]]]]:
    ids, terms, size = [], [], 0
    for item, text in queries.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        text = (text or "").encode()
        if ids and size + len(text) > QUERY_BYTES:
            yield ids, terms
            ids, terms, size = [], [], 0
        ids.append(item)
        terms.append(list(dict.fromkeys(terms_of(text))))
        size += len(text)
    if ids:
        yield ids, terms


def _ranked(rows: DataFrame, by: str, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.col(by).desc(), F.col("doc_id").asc_nulls_last())
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def document_frequencies(docs: DataFrame, terms: set[bytes]) -> dict[bytes, int]:
    """How many documents hold each of the given terms; terms that none holds are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for _, texts in text_slices(batch, batch.column("text")):
                for text in texts:
                    seen.update(terms.intersection(terms_of(text)))
        yield pa.RecordBatch.from_pydict({"term": pa.array(list(seen), pa.binary()), "df": pa.array(list(seen.values()), pa.int64())})

    rows = docs.select("text").mapInArrow(count, "term binary, df long").groupBy("term").agg(F.sum("df"))
    return {bytes(term): df for term, df in rows.collect()}


def signature_index(docs: DataFrame) -> DataFrame:
    """Signatures of all documents in blocks of similar size, each with ids, lengths and highest term counts."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_signatures, INDEX)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting = defaultdict(list)
    for batch in batches:
        for part, texts in text_slices(batch, batch.column("text")):
            for doc, text in zip(part.column("doc_id").to_pylist(), texts, strict=True):
                words = terms_of(text)
                counts = Counter(words)
                keys = np.fromiter(map(xxhash.xxh3_64_intdigest, counts), np.uint64, len(counts))
                times = np.fromiter(counts.values(), np.int64, len(counts))
                entries = np.concatenate([_level_keys(keys[times >= least], i) for i, least in enumerate(LEVELS)])
                width = ENTRY_BITS << max(5, (len(entries) - 1).bit_length())
                waiting[width].append((doc, len(words), int(times.max(initial=0)), entries))
                if len(waiting[width]) >= max(1, min(BLOCK_DOCS, BLOCK_CELLS // width)):
                    yield _block(width, waiting.pop(width))
    for width, rows in waiting.items():
        yield _block(width, rows)


def _level_keys(keys: np.ndarray, level: int) -> np.ndarray:
    return mixed(keys + np.uint64(level))


def _places(entries: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The signature bits that each entry sets."""
    step = (entries >> np.uint64(32)) | np.uint64(1)
    for i in range(ENTRY_MAPS):
        yield ((entries + np.uint64(i) * step) % np.uint64(width)).astype(np.int64)


def _block(width: int, rows: list[tuple]) -> pa.RecordBatch:
    docs, lengths, most, entries = zip(*rows, strict=True)
    cells = np.zeros((width, len(rows)), bool)
    column = np.repeat(np.arange(len(rows)), [len(e) for e in entries])
    for place in _places(np.concatenate(entries), width):
        cells[place, column] = True
    values = [[list(docs)], [list(lengths)], [list(most)], [width], [np.packbits(cells, axis=1).tobytes()]]
    types = [*[pa.list_(pa.int64())] * 3, pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)],
                                      ["docs", "lengths", "most", "width", "maps"])


def _bounds(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[tuple[list, int, np.ndarray]]:
    """For each block and query: the block's document ids, the query's place, and an upper bound of each score."""
    terms = sorted({t for own in queries.terms for t in own})
    row = {t: i for i, t in enumerate(terms)}
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))
    entries = [_level_keys(keys, i) for i in range(len(LEVELS))]
    own = [(i, np.array([row[t] for t in q]), np.array([queries.weights[t] for t in q], np.float32))
           for i, q in enumerate(queries.terms) if q]
    for batch in batches:
        for block in batch.to_pylist():
            docs, width = block["docs"], block["width"]
            maps = np.frombuffer(block["maps"], np.uint8).reshape(width, -1)
            marks = []
            for level in entries:
                first, *others = _places(level, width)
                both = maps[first]
                for place in others:
                    both &= maps[place]
                marks.append(both)
            gains = _gains(np.array(block["lengths"]), np.array(block["most"]), queries)
            for i, rows, weights in own:
                total = np.zeros(len(docs))
                for mark, gain in zip(marks, gains, strict=True):
                    held = np.unpackbits(mark[rows], axis=1, count=len(docs))
                    total += (weights @ held) * gain
                yield docs, i, total * (1 + 1e-5)  # more than the rounding of 32-bit sums


def _gains(lengths: np.ndarray, most: np.ndarray, queries: Queries) -> list[np.ndarray]:
    """What a term of weight 1 adds to a document's score at most, by each level of its count that is marked."""
    size = 10 + np.floor(90.0 * lengths * queries.n_docs / max(queries.n_terms, 1) * (1 - 1e-12))

    def factor(times):
        return 1e9 * times / (1000 * times + 8 * size)

    # A term marked up to one level occurs less often than the next level says.
    upper = [factor(np.minimum(most, above - 1)) for above in LEVELS[1:]] + [factor(most)]
    return [upper[0], *(np.maximum(b - a, 0) for a, b in zip(upper, upper[1:], strict=False))]


def _hits(item: np.ndarray, docs: list, bound: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(docs, pa.int64()), pa.array(bound, pa.float64())],
                                      ["item", "doc_id", "bound"])


def _highest_bounds(queries: Queries, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``k`` documents of a partition with the highest bounds for each query."""
    best: dict[int, tuple[list, np.ndarray]] = {}
    for docs, item, bound in _bounds(batches, queries):
        top = np.argpartition(-bound, k)[:k] if len(bound) > k else np.arange(len(bound))
        top = top[bound[top] > 0]
        old_docs, old = best.get(item, ([], np.zeros(0)))
        docs, bound = old_docs + [docs[i] for i in top], np.r_[old, bound[top]]
        if len(bound) > k:
            top = np.argpartition(-bound, k)[:k]
            docs, bound = [docs[i] for i in top], bound[top]
        best[item] = docs, bound
    for item, (docs, bound) in best.items():
        yield _hits(np.full(len(docs), item), docs, bound)


def _reaching(queries: Queries, least: dict[int, int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All documents whose bound reaches the query's threshold."""
    for docs, item, bound in _bounds(batches, queries):
        rows = np.flatnonzero((bound > 0) & (bound >= least.get(item, 0)))
        if len(rows):
            yield _hits(np.full(len(rows), item), [docs[i] for i in rows], bound[rows])


def _scored(docs: DataFrame, hits: DataFrame, queries: Queries) -> DataFrame:
    """Exact scores of the given documents for the given queries, from their whole texts."""
    wanted = hits.groupBy(F.col("doc_id").alias("wanted")).agg(F.collect_set("item").alias("items"))
    rows = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted"))).select("doc_id", "text", "items")
    return rows.mapInArrow(partial(_scores, queries), "item int, item_id long, doc_id long, score long").filter("score > 0")


def _scores(queries: Queries, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in text_slices(batch, batch.column("text")):
            out = []
            for doc, items, text in zip(part.column("doc_id").to_pylist(), part.column("items").to_pylist(), texts, strict=True):
                words = terms_of(text)
                counts = Counter(words)
                size = 10 + 90 * len(words) * queries.n_docs // max(queries.n_terms, 1)
                for item in items:
                    score = sum(queries.weights[t] * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * size))
                                for t in queries.terms[item] if t in counts)
                    out.append((item, queries.ids[item], doc, score))
            columns = list(zip(*out, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), *[pa.int64()] * 3), strict=True)],
                                             ["item", "item_id", "doc_id", "score"])
