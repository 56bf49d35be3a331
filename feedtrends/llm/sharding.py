"""Assign documents to shards by descending a weighted tree of regions, racks and shards.

At each level a row draws a waiting time for every child from the hash of its
key and the child's place, shorter on average the heavier the child's whole
subtree is, and descends to the child that comes first. A change of weights
therefore moves rows only into subtrees that gained weight or out of those
that lost some; within a subtree whose weights stay, no row changes its place.
A shard that starts a region of its own takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtrends.llm.texts import stored

# Blocks of rows that are numbered side by side within each shard.
NUMBERED_BLOCKS = 4096

Tree = list[list[dict[int, float]]]


def even_tree(shards: int, per_rack: int = 4, racks: int = 2) -> Tree:
    """Regions of racks of shards 0 to ``shards - 1``, all of weight 1."""
    numbers = list(range(shards))
    full = [dict.fromkeys(numbers[i:i + per_rack], 1.0) for i in range(0, shards, per_rack)]
    return [full[i:i + racks] for i in range(0, len(full), racks)]


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own, so that only this shard gains rows."""
    return [*tree, [{shard: weight}]]


def chosen_shard(key: Column, tree: Tree) -> Column:
    """The shard at which ``key`` arrives. Children without weight get no rows."""
    def first(path: tuple[int, ...], weights: list[float], below: list[Column]) -> Column:
        def time(child: int, weight: float) -> Column:
            draw = F.xxhash64(key, *map(F.lit, (*path, child)))
            return -F.log((F.shiftrightunsigned(draw, 11) + 1) / F.lit(float(1 << 53))) / weight

        draws = [F.struct(time(i, w).alias("time"), b.alias("shard"))
                 for i, (w, b) in enumerate(zip(weights, below, strict=True)) if w > 0]
        return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"] if draws else F.lit(None).cast("int")

    def in_rack(path: tuple[int, ...], rack: dict[int, float]) -> Column:
        # A shard is known by its number, wherever in the rack it is listed.
        weights = [rack.get(i, 0.0) for i in range(max(rack, default=-1) + 1)]
        return first(path, weights, [F.lit(i) for i in range(len(weights))])

    def in_region(path: tuple[int, ...], region: list[dict[int, float]]) -> Column:
        return first(path, [sum(rack.values()) for rack in region], [in_rack((*path, i), rack) for i, rack in enumerate(region)])

    weights = [sum(sum(rack.values()) for rack in region) for region in tree]
    return first((), weights, [in_region((i,), region) for i, region in enumerate(tree)])


def sharded(docs: DataFrame, tree: Tree, grown: Tree, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every row: ``id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    The id and the tree decide; ``grown_shard`` is the place under the tree
    ``grown``. ``slot`` numbers a shard's rows without gaps from 0. ``size``
    is the text's UTF-8 bytes (null: none) plus 1.

    Rows that share an id share a shard but not a slot; a null id is a key
    like any other. Only the id and text columns are read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                    F.crc32(text.cast("binary")).alias("text_crc32"), F.monotonically_increasing_id().alias("_row"))
        .withColumns({"shard": chosen_shard(F.col("id"), tree), "grown_shard": chosen_shard(F.col("id"), grown),
                      "_block": F.pmod(F.xxhash64("_row"), F.lit(NUMBERED_BLOCKS))}), "shards")
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # At most NUMBERED_BLOCKS rows for each shard.
    starts = (rows.groupBy("shard", "_block").agg(F.count("*").alias("n"))
              .select("shard", "_block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_row"))
    return (rows.withColumn("_place", place).join(F.broadcast(starts), ["shard", "_block"])
            .select("id", "size", "text_crc32", "shard", (F.col("_start") + F.col("_place") - 1).alias("slot"),
                    "grown_shard"))
