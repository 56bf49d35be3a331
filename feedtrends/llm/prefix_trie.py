"""Prefixes that conversations share, and what storing or computing each prefix once would save.

Conversations that begin with the same turns share the nodes of a trie. They
are sorted by their turns and cut into shards of consecutive ones. A task
writes the trie of a shard as balanced parentheses, one pair a node, and reads
everything off this string: the closing parenthesis of a node delimits its
subtree, adjacent pairs ``()`` are its leaves, and differences of running sums
give its members and savings. Only nodes on the way to the first or the last
conversation of a shard can go on in another shard. These spines are merged
with window functions over far fewer rows than there are nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtrends.llm.texts import result_of, stored

# A shard ends with the conversation that reaches this many turns.
SHARD_TURNS = 1_000_000
# Conversation ids that go through one group at a time where many conversations are equal: 2 to this power.
ID_BITS = 12
# Places of the parentheses that one minimum covers.
BLOCK = 32
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE = ("conv_id long, parent_conv_id long, depth long, n_convs long, n_children long, n_leaves long, "
        "saved_bytes long, ends_sha256 string")
FOUND = f"{NODE}, shard long, side int, parent_side int, fork long, node binary, text_bytes long"


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct sequence of turns that starts a conversation, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns follow by number, null first, then by role and text
    digest; repeated rows are turns of their own. A null role or text equals
    an empty one. Rows without ``conv_id`` belong to no conversation.
    ``conversations`` may name, in ``conv_id``, conversations without turns.
    No conversation at all gives no row.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that start
    with the prefix, ``parent_conv_id`` that of the prefix one turn shorter.
    ``saved_bytes`` adds, over all prefixes that begin with this one, the UTF-8
    bytes of their last text for every member but one. ``ends_sha256`` is the
    digest of the ids, ascending and joined by commas, of the conversations
    that end here. A conversation's turns meet in one task as 24 bytes each.
    """
    return result_of(turns.sparkSession, "prefix-trie", lambda: _trie(turns, conversations, shard_turns))


def _trie(turns: DataFrame, conversations: DataFrame | None, shard_turns: int) -> DataFrame:
    found = (_distinct_conversations(turns, conversations)
             .repartitionByRange("path").sortWithinPartitions("path", "part")
             .mapInArrow(partial(_shard_tries, shard_turns), FOUND))
    found = stored(found, "shard-tries")
    spines = stored(_merged_spines(found.filter("side is not null")), "trie-spines")
    merged = spines.filter("owned").select(*[f.name for f in found.schema][:8], "shard", "parent_side")
    inner = found.filter("side is null").select(merged.columns)
    # A parent on a spine has its smallest member from all shards.
    above = spines.select("shard", F.col("side").alias("parent_side"), (F.col("depth") + 1).alias("depth"),
                          F.col("conv_id").alias("spine_conv_id"))
    below = (inner.filter("parent_side is not null").unionByName(merged.filter("parent_side is not null"))
             .join(above, ["shard", "parent_side", "depth"]).withColumn("parent_conv_id", F.col("spine_conv_id")))
    rest = inner.filter("parent_side is null").unionByName(merged.filter("parent_side is null"))
    names = [part.split()[0] for part in NODE.split(", ")]
    return below.select(names).unionByName(rest.select(names))


def _distinct_conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each different sequence of turns as ``path``, with the ids that have it in one row for each range of ids."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    # A turn is 24 bytes: a digest of role and text, and the length of the text.
    turn = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)),
                    F.lpad(F.hex(F.octet_length(text).cast("long")), 16, "0"))
    rows = turns.filter("conv_id is not null").select(
        "conv_id", F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"), turn.alias("hex")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.filter("conv_id is not null").select("conv_id").distinct(), allowMissingColumns=True)
    ordered = F.transform(F.array_sort(F.collect_list("t")), lambda t: t["hex"])
    paths = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.unhex(F.array_join(ordered, "")).alias("path"))
    ids = F.array_sort(F.collect_list("conv_id"))
    return (paths.groupBy("path", F.shiftright("conv_id", ID_BITS).alias("part")).agg(ids.alias("ids"))
            .select("path", "part", F.size("ids").cast("long").alias("n"), F.get("ids", F.lit(0)).alias("first"),
                    F.array_join(F.col("ids").cast("array<string>"), ",").alias("listed")))


def _shard_tries(shard_turns: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tries of consecutive shards of a sorted partition."""
    shard = TaskContext.get().partitionId() << 32
    paths, sizes, firsts, digests, turns = [], [], [], [], 0
    for batch in batches:
        for path, n, first, listed in zip(*(batch.column(c).to_pylist() for c in ("path", "n", "first", "listed")), strict=True):
            if paths and paths[-1] == path:  # more ids of the same sequence
                sizes[-1] += n
                digests[-1].update(b"," + listed.encode())
                continue
            if turns >= shard_turns:
                yield from _shard_rows(shard, paths, sizes, firsts, digests)
                paths, sizes, firsts, digests, turns, shard = [], [], [], [], 0, shard + 1
            paths.append(path)
            sizes.append(n)
            firsts.append(first)
            digests.append(hashlib.sha256(listed.encode()))
            turns += len(path) // 24 + 1
    if paths:
        yield from _shard_rows(shard, paths, sizes, firsts, digests)


def _shard_rows(shard: int, paths: list[bytes], sizes: list[int], firsts: list[int], digests: list) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard; sums of spine nodes leave out the spines themselves."""
    flat = np.frombuffer(b"".join(paths), ">u8").reshape(-1, 3)
    lengths = np.fromiter(map(len, paths), np.int64, len(paths)) // 24
    known = _shared_nodes(flat, lengths)
    new = lengths + 1 - known
    last = np.cumsum(new) - 1  # the node at which each sequence ends
    depth = _ranges(known, new)
    count = len(depth)
    place = np.repeat(np.cumsum(lengths) - lengths, new) + depth - 1
    text_bytes = np.where(depth > 0, flat[np.maximum(place, 0), 2], 0).astype(np.int64) if len(flat) else np.zeros(count, np.int64)

    closed = np.r_[0, lengths[:-1] + 1 - known[1:], lengths[-1] + 1]
    runs = np.empty(2 * len(paths) + 1, np.int64)
    runs[0::2], runs[1::2] = closed, new
    is_open = np.repeat(np.arange(len(runs)) % 2 == 1, runs)
    opens = np.flatnonzero(is_open)
    close = Excess(is_open).find_close(opens)
    start = np.arange(count)
    stop = np.cumsum(is_open)[close]  # nodes opened before the subtree ends
    leaf = ~is_open[opens + 1]

    members = np.zeros(count, np.int64)
    members[last] = sizes
    n_convs = _between(members, start, stop)
    smallest = np.full(count, np.iinfo(np.int64).max)
    smallest[last] = firsts
    conv_id = range_minimum(smallest, start, stop)
    parent = _parents(depth)

    left = start <= lengths[0]
    side = np.where(left, 0, np.where(stop == count, 1, -1))
    spine = side >= 0
    child = ~spine & (parent >= 0)
    n_children = np.bincount(parent[child], minlength=count)
    n_leaves = _between(leaf & ~spine, start, stop)
    saved = _between(np.where(spine, 0, (n_convs - 1) * text_bytes), start, stop)
    ends = np.full(count, None, object)
    ends[last] = [d.hexdigest() for d in digests]
    ends[~spine & (members == 0)] = NO_ENDS
    above = np.maximum(parent, 0)
    on_spine = (parent >= 0) & spine[above]
    nodes = np.full(count, None, object)
    for which, path in ((0, paths[0]), (1, paths[-1])):
        rows = np.flatnonzero(side == which)
        if len(rows):
            nodes[rows] = _prefix_digests(path)[depth[rows]]
    fork = int(depth[side == 1].min()) if (side == 1).any() else None

    columns = [pa.array(conv_id), pa.array(conv_id[above], mask=on_spine | (parent < 0)), pa.array(depth), pa.array(n_convs),
               pa.array(n_children), pa.array(n_leaves), pa.array(saved), pa.array(ends, pa.string()),
               pa.array(np.full(count, shard, np.int64)), pa.array(side.astype(np.int32), mask=~spine),
               pa.array(side[above].astype(np.int32), mask=~on_spine),
               pa.array([fork] * count, pa.int64()), pa.array(nodes, pa.binary()), pa.array(text_bytes)]
    table = pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in FOUND.split(", ")])
    for at in range(0, count, 50_000):
        yield table.slice(at, 50_000)


def _merged_spines(spines: DataFrame) -> DataFrame:
    """Spine nodes with the sums of all shards; ``owned`` marks one row for each node."""
    node, shard = Window.partitionBy("node"), Window.partitionBy("shard")
    path = Window.partitionBy("shard", "side").orderBy("depth")
    down = Window.partitionBy("shard", "side").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    right = F.col("side") == 1
    rows = spines.withColumns({
        "owned": F.col("shard") == F.min("shard").over(node), "n_convs": F.sum("n_convs").over(node),
        "conv_id": F.min("conv_id").over(node),
        "ends_sha256": F.coalesce(F.max("ends_sha256").over(node), F.lit(NO_ENDS))})
    # Spine nodes count as children, leaves and savings in the one shard that owns them.
    mine = F.col("owned").cast("long")
    beside = F.max(F.when(right & (F.col("depth") == F.col("fork")), mine)).over(shard)
    rows = rows.withColumn("n_children", F.col("n_children") + F.coalesce(F.lead(mine).over(path), F.lit(0))
                           + F.when(~right & (F.col("depth") + 1 == F.col("fork")), beside).otherwise(0))
    rows = rows.withColumn("n_children", F.sum("n_children").over(node))

    def below(own):
        return F.sum(own).over(down) + F.when(~right & (F.col("depth") < F.col("fork")),
                                              F.sum(F.when(right, own)).over(shard)).otherwise(0)

    rows = rows.withColumns({
        "n_leaves": F.col("n_leaves") + below(mine * (F.col("n_children") == 0).cast("long")),
        "saved_bytes": F.col("saved_bytes") + below(mine * (F.col("n_convs") - 1) * F.col("text_bytes"))})
    return rows.withColumns({"n_leaves": F.sum("n_leaves").over(node), "saved_bytes": F.sum("saved_bytes").over(node)})


class Excess:
    """Balanced parentheses as running excess of open ones, with a tree of block minima above it."""

    def __init__(self, is_open: np.ndarray):
        far = np.int64(len(is_open) + 1)
        self.excess = np.cumsum(np.where(is_open, 1, -1))
        padded = np.r_[self.excess, np.full(-len(is_open) % BLOCK, far)]
        self.minima = [padded.reshape(-1, BLOCK).min(1)]
        while len(self.minima[-1]) > 1:
            level = self.minima[-1]
            self.minima.append(np.r_[level, np.full(len(level) % 2, far)].reshape(-1, 2).min(1))

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """The place of the closing parenthesis of each open one."""
        target = self.excess[opens] - 1
        close = np.full(len(opens), -1)
        self._scan(close, np.arange(len(opens)), opens + 1, target)
        # What does not close in its own block: up to the first subtree on the right that goes low enough, then down.
        todo = np.flatnonzero(close < 0)
        block, level = opens[todo] // BLOCK, np.full(len(todo), -1)
        for height, minima in enumerate(self.minima):
            up = np.flatnonzero(level < 0)
            beside = np.minimum(block[up] + 1, len(minima) - 1)
            hit = (block[up] % 2 == 0) & (beside > block[up]) & (minima[beside] <= target[todo[up]])
            block[up] = np.where(hit, block[up] + 1, block[up] // 2)
            level[up[hit]] = height
        for height in range(len(self.minima) - 1, 0, -1):
            down = np.flatnonzero(level == height)
            low = self.minima[height - 1][2 * block[down]] <= target[todo[down]]
            block[down] = 2 * block[down] + ~low
            level[down] = height - 1
        self._scan(close, todo, block * BLOCK, target)
        return close

    def _scan(self, close: np.ndarray, which: np.ndarray, at: np.ndarray, target: np.ndarray) -> None:
        """Look from each place to the end of its block."""
        end = np.minimum((at // BLOCK + 1) * BLOCK, len(self.excess)) if len(at) else at
        while len(which):
            inside = at < end
            which, at, end = which[inside], at[inside], end[inside]
            hit = self.excess[at] == target[which]
            close[which[hit]] = at[hit]
            which, at, end = which[~hit], at[~hit] + 1, end[~hit]


def range_minimum(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The smallest of ``values[start:stop]`` for each pair, from minima over spans of doubling length."""
    out = np.empty(len(start), values.dtype)
    power = np.frexp((stop - start).astype(float))[1] - 1
    for level in range(int(power.max()) + 1):
        rows = np.flatnonzero(power == level)
        out[rows] = np.minimum(values[start[rows]], values[stop[rows] - (1 << level)])
        values = np.minimum(values[:-(1 << level)], values[1 << level:])
    return out


def _shared_nodes(flat: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many nodes, the root included, each sequence shares with the one before it."""
    known = np.zeros(len(lengths), np.int64)
    if len(lengths) < 2:
        return known
    begin = np.cumsum(lengths) - lengths
    rest, first = lengths[1:], begin[1]
    step = _ranges(np.zeros(len(rest), np.int64), rest)
    limit = np.repeat(np.minimum(lengths[:-1], rest), rest)
    before = np.minimum(np.repeat(begin[:-1], rest) + step, len(flat) - 1)
    differs = (step >= limit) | (flat[first:] != flat[before]).any(1)
    at = np.where(differs, step, np.repeat(rest, rest))
    known[1:] = 1 + np.minimum.reduceat(at, begin[1:] - first)
    return known


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + size - 1`` of each pair, one range after the other."""
    return np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)


def _between(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(values, dtype=np.int64)]
    return total[stop] - total[start]


def _parents(depth: np.ndarray) -> np.ndarray:
    """For nodes in the order of opening: the last one before that is one level higher, -1 for the root."""
    key = depth * len(depth) + np.arange(len(depth))
    order = np.sort(key)
    return np.where(depth > 0, order[np.searchsorted(order, key - len(depth)) - 1] % len(depth), -1)


def _prefix_digests(path: bytes) -> np.ndarray:
    """A digest of the first 0, 1, 2, ... turns of a path."""
    running, out = hashlib.md5(), np.empty(len(path) // 24 + 1, object)
    out[0] = running.digest()
    for i in range(1, len(out)):
        running.update(path[24 * i - 24:24 * i])
        out[i] = running.digest()
    return out
