"""Helpers shared by the text operators: bounded slices, word hashes and stored intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from feedtrends.session import scratch_path

# Text handled at once inside a task. One longer document is handled alone.
SLICE_BYTES = 4_000_000


_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def result_of(spark: SparkSession, purpose: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Store what ``build`` returns, then empty the tables that it stored on the way."""
    token = _temporary.set([])
    try:
        result = build()
        paths = _temporary.get()
    finally:
        _temporary.reset(token)
    result = stored(result, purpose)
    for path in paths:
        spark.range(0).write.mode("overwrite").parquet(path)
    return result


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Cuts the lineage at a copy that survives lost executors; the files stay
    until the checkpoint folder is cleared.
    """
    path = scratch_path(df.sparkSession, purpose)
    if (temporary := _temporary.get()) is not None:
        temporary.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, texts: pa.Array,
                most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut a batch into slices of about ``most`` bytes of text, with the texts as UTF-8 bytes (null: empty)."""
    if len(texts) == 0:
        return
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = (np.cumsum(sizes) - sizes) // most
    cuts = np.r_[0, np.flatnonzero(np.diff(group)) + 1, len(sizes)]
    for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
        part = texts.slice(start, stop - start).cast(pa.binary()).to_pylist()
        yield batch.slice(start, stop - start), [t or b"" for t in part]


def hashed_words(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text: one flat array, and the number of words of each text.

    Words are runs of bytes other than ASCII white space; ``lower`` folds A-Z.
    """
    words: list[bytes] = []
    counts = np.empty(len(texts), np.int64)
    for i, text in enumerate(texts):
        own = (text.lower() if lower else text).split()
        counts[i] = len(own)
        words += own
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), counts


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHashes:
    """Hashes of any span of a sequence of word hashes in constant time (a polynomial modulo 2**64)."""

    def __init__(self, x: np.ndarray, base: int):
        n = len(x) + 1
        self.inverse = _powers(pow(base, -1, 1 << 64), n)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(x * _powers(base, n)[:-1], dtype=np.uint64)])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.inverse[start])


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)
