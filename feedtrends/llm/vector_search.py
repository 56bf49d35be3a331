"""Find the nearest vectors by inner product with a permutation index.

A vector is represented by the order of its nearest pivots. Blocks of vectors
post their members in an inverted file per pivot. A query reads the files of
its own nearest pivots and adds up how far each vector's places differ from
its own (the footrule distance). The best of each block are ranked again by
their exact inner products.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtrends.llm.texts import stored

# The pivots are the vectors with the smallest hashes.
PIVOTS = 256
PLACES = 64
BLOCK = 16_384
QUERY_BLOCK = 4_096


def nearest_vectors(vectors: DataFrame, every: int = 20, k: int = 20, candidates: int = 1600, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of each one whose id is divisible by ``every``.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``, the inner
    product in double precision; equal scores go by id. ``candidates`` vectors
    of each block of at most about ``BLOCK`` are ranked exactly.

    Rows without id take no part, nor do vectors that are null, empty, zero,
    of another length than most pivots, or hold null or non-finite components.
    A repeated id counts once, with its smallest vector. Only the id and
    vector columns are read.
    """
    usable = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
              .filter(F.col("id").isNotNull() & F.forall("vector", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
                      & F.exists("vector", lambda v: v != 0))
              .groupBy("id").agg(F.min("vector").alias("vector")))
    pivots = [r[0] for r in usable.groupBy("vector").agg(F.min("id").alias("id"))
              .orderBy(F.xxhash64("vector"), "id").limit(PIVOTS).select("vector").collect()]
    width = Counter(map(len, pivots)).most_common(1)[0][0] if pivots else 1
    pivots = np.array([p for p in pivots if len(p) == width]).reshape(-1, width)
    number = len(pivots)
    index = stored(usable.filter(F.size("vector") == width)
                   .mapInArrow(partial(_orders, pivots=pivots), "id long, vector array<double>, pivots array<int>"), "pivot-order")
    asked = index.filter(F.col("id") % every == 0)
    blocks = max(1, -(-index.count() // BLOCK))
    parts = max(1, -(-asked.count() // QUERY_BLOCK))

    def dealt(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        """Rows in ``own_count`` blocks, each sent to meet every block of the other side."""
        return (rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long")))))

    found = (dealt(index, "block", blocks, "part", parts).groupBy("block", "part")
             .cogroup(dealt(asked, "part", parts, "block", blocks).groupBy("block", "part"))
             .applyInArrow(lambda near, own: _search(near, own, k, candidates, number),
                           "query_id long, id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :PLACES].astype(np.int32)


class InvertedFiles:
    """For each pivot the vectors of a block that have it among their nearest, with its place."""

    def __init__(self, orders: np.ndarray, pivots: int):
        self.count, self.places = orders.shape
        flat = orders.ravel()
        by_pivot = np.argsort(flat, kind="stable")
        self.member, self.place = by_pivot // self.places, by_pivot % self.places
        self.bounds = np.searchsorted(flat[by_pivot], np.arange(pivots + 1))

    def nearest(self, order: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` members with the smallest footrule distance from ``order``.

        Against a vector that shares no pivot, a shared one at places a and b
        shortens the distance by twice what the larger place lacks to the end.
        """
        files = [slice(self.bounds[p], self.bounds[p + 1]) for p in order]
        gains = [self.places - np.maximum(self.place[f], i) for i, f in enumerate(files)]
        gain = np.bincount(np.concatenate([self.member[f] for f in files]), np.concatenate(gains), minlength=self.count)
        # Equally near members go by their order in the block.
        far = np.arange(self.count) - gain * self.count
        return np.argpartition(far, n)[:n] if n < self.count else np.arange(self.count)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _orders(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            orders = pivot_orders(_matrix(batch.column("vector")), pivots)
            yield batch.append_column("pivots", pa.array(list(orders), pa.list_(pa.int32())))


def _search(vectors: pa.Table, queries: pa.Table, k: int, candidates: int, pivots: int) -> pa.Table:
    out: list[pa.Table] = []
    schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])
    if len(vectors) and len(queries):
        vectors = vectors.sort_by("id")
        ids, x = vectors["id"].to_numpy(), _matrix(vectors["vector"])
        files = InvertedFiles(_matrix(vectors["pivots"]), pivots)
        for query, own, order in zip(queries["id"].to_pylist(), _matrix(queries["vector"]), _matrix(queries["pivots"]),
                                     strict=True):
            near = files.nearest(order, candidates)
            near = near[ids[near] != query]
            score = (x[near] * own).sum(1)
            best = np.lexsort((ids[near], -score))[:k]
            out.append(pa.table([np.full(len(best), query), ids[near][best], score[best]], schema=schema))
    return pa.concat_tables(out) if out else schema.empty_table()
