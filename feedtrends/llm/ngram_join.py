"""Group near-duplicate documents by an exact Jaccard join on word shingles.

The join is a prefix join with adaptive, multi-match prefixes. All shingles
are put in one order, frequent ones last. Two sets that overlap enough must
share a shingle among the first of each, and must share *l* of them if both
prefixes are *l - 1* longer. Documents whose prefix meets many others (the
estimated cost of checking them all) get a longer prefix and must share
correspondingly more of it before their sets are compared. The sizes of a pair
raise its number further: sets of one size must share more than a tenth.

Groups of many near copies would still give a pair for every two members.
Hence members are first compared with one centre per shared shingle; after
that, only pairs whose members are not yet connected matter. Of those, documents
that have much in common are joined on their whole sets, with the shingles that
few of them hold first: copies that were changed a bit too much differ there, so
they hardly meet. No pair between different components that can be similar
enough is left out, so the components are those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtrends.llm.graph import components
from feedtrends.llm.texts import hashed_words, mixed, result_of, stored, text_slices

# Shingles that are ordered by frequency; the others follow their hash. The
# order decides only how many candidates there are, never which links exist.
FREQUENT_KEPT = 200_000
_SEEN_OFTEN = 4
# An additional prefix token (and match) for each of these numbers of expected candidates.
COST_STEPS = (0, 16, 256)
# Members of a large group that its first centre did not link are compared with so many others.
MORE_CENTRES = 8
# Documents are close to others if one in so many of their shingles stands in a prefix and is shared with another component.
CLOSE = 10
# Up to so many wanted documents are sent to all tasks; more are joined by a shuffle.
BROADCAST_ROWS = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


def near_duplicates(docs: DataFrame, percent: int = 75, words: int = 5, id_col: str = "doc_id",
                    text_col: str = "text", with_first: bool = False) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: ``id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links (its own included).

    A-Z count as lower case. A text with fewer words than a shingle is one
    shingle; without words (or null) its set is empty and it has no links.
    Rows without id take part and can get the id of their group. Rows may
    repeat an id or a text. Only the id and text columns are read.

    ``with_first`` adds ``version``, the hash of id and text, and ``first``:
    whether they are those of the group's first row (smallest id, null last).
    """
    return result_of(docs.sparkSession, "near-duplicates",
                     lambda: _grouped(docs, percent, words, id_col, text_col, with_first))


def _grouped(docs: DataFrame, percent: int, words: int, id_col: str, text_col: str, with_first: bool) -> DataFrame:
    base = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"),
                       F.col(text_col).alias("text"))
    often = (base.mapInArrow(partial(_often, words=words), "token long, n long")
             .groupBy("token").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "token").limit(FREQUENT_KEPT).select("token").toPandas())
    order = base.sparkSession.sparkContext.broadcast(often["token"].to_numpy(np.int64).view(np.uint64))
    sets = stored(base.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        partial(_prefixes, words=words, percent=percent, order=order),
        "row long, id long, key long, n int, same long, base int, tokens array<long>"), "prefixes")

    # Documents with equal sets are one node: the smallest row among them.
    nodes = (sets.filter("n > 0").groupBy("same", "n").agg(F.min("row").alias("node"), F.count("*").alias("copies")))
    members = stored(sets.select("row", "id", "key", "n", "same").join(nodes, ["same", "n"], "left")
                     .select("row", "id", "key", "n", F.coalesce("node", "row").alias("node")), "members")
    tokens = sets.select("row", "base", F.posexplode("tokens").alias("pos", "token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("c")).filter("c > 1").select("token")
    lists = (tokens.join(shared, "token")
             .join(members.filter("row = node").select("row", "n"), "row")
             .select("token", F.col("row").alias("node"), "n",
                     F.greatest(F.lit(0), F.col("pos") - F.col("base") + 1).alias("extra")))
    lists = stored(lists, "postings")
    lengths = lists.groupBy("token").agg(F.count("*").alias("length")).filter("length > 1")
    lists = stored(lists.join(lengths, "token"), "shared-postings")

    centres = lists.filter("extra = 0").groupBy("token").agg(F.min(F.struct("node", "n")).alias("centre"))
    pairs = stored(lists.filter("extra = 0").join(centres, "token").filter("node != centre.node")
                   .groupBy(F.col("node").alias("a"), F.col("n").alias("n_a"),
                            F.col("centre.node").alias("b"), F.col("centre.n").alias("n_b"))
                   .agg(F.count("*").alias("c")).withColumns({"l_a": F.lit(1), "l_b": F.lit(1)})
                   # A centre of half the tokens that a link needs is worth a comparison; the others come later.
                   .filter(_sizes_fit(percent)).filter(2 * F.col("c") >= _least_shared(percent)).select("a", "b"), "centre-pairs")
    links = stored(_linked(pairs, base, members, words, percent), "centre-links")
    groups = components(links)

    pairs = stored(_centre_pairs(_open_rows(lists, groups, percent), percent), "more-centre-pairs")
    links = links.unionByName(stored(_linked(pairs, base, members, words, percent), "more-centre-links"))
    groups = components(links)

    rest = stored(_open_pairs(_open_rows(lists, groups, percent), base, members, words, percent), "other-pairs")
    links = links.unionByName(stored(_linked(rest, base, members, words, percent), "other-links"))
    groups = components(links)

    joined = (members.join(groups.withColumnRenamed("root", "r"), "node", "left")
              .select("id", "key", "n", F.coalesce("r", "node").alias("root")))
    least = joined.groupBy("root").agg(F.min("id").alias("component_id"),
                                       F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("least"))
    first = [F.col("key").alias("version"), (F.col("key") == F.col("least.key")).alias("first")] if with_first else []
    return joined.join(least, "root").select("id", F.col("n").cast("long").alias("n_shingles"), "component_id", *first)


def _sizes_fit(percent: int) -> str:
    return f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"


def _overlap(percent: int) -> Column:
    """Shingles that sets of sizes n_a and n_b share at least if they are similar enough."""
    return F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent))


def _least_shared(percent: int) -> Column:
    """Prefix tokens that sets of sizes n_a and n_b share at least if they are similar enough.

    Of the overlap they need, what may lie behind the prefix of either is not counted.
    """
    return F.least(*(_overlap(percent) - F.ceil(percent * F.col(f"n_{x}") / 100) + F.col(f"l_{x}") for x in "ab"))


def _linked(pairs: DataFrame, base: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs whose whole sets are similar enough."""
    shingles = _shingles(pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct(), base, members, words)
    left = shingles.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = shingles.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", common.alias("common"), (F.size("x") + F.size("y") - common).alias("all"))
            .filter(f"100 * common >= {percent} * all").select("a", "b"))


def _shingles(nodes: DataFrame, base: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """The whole sets of the given rows."""
    repeats = members.groupBy("key").agg(F.count("*").alias("repeats"))
    wanted = stored(nodes.join(members.select("row", "key"), "row").groupBy("key").agg(F.min("row").alias("row"))
                    .join(repeats, "key"), "wanted")
    few = wanted.count() <= BROADCAST_ROWS
    found = base.select("key", "text").join(F.broadcast(wanted) if few else wanted, "key")

    def sets(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(partial(_sets, words=words), "node long, shingles array<long>")

    # Rows that repeat both id and text would give their set several times.
    return stored(sets(found.filter("repeats = 1"))
                  .unionByName(sets(found.filter("repeats > 1")).dropDuplicates(["node"])), "shingles")


def _open_rows(lists: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Prefix tokens that documents of different components share, with each token's largest component."""
    cost = F.sum(F.when(F.col("extra") == 0, F.col("length") - 1))
    steps = sum((F.col("cost") > s).cast("int") for s in COST_STEPS)
    need = F.ceil(F.col("n") * percent / 100)
    levels = (lists.groupBy("node", "n").agg(cost.alias("cost"))
              .select("node", F.least(steps + 1, need).cast("int").alias("level")))
    rows = (lists.join(levels, "node").filter("extra < level")
            .join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
            .select("token", "node", "n", "level", "root"))
    return stored(_between(rows), "open-postings")


def _between(rows: DataFrame) -> DataFrame:
    """Tokens that different components share: how often they occur, and each one's largest component."""
    roots = rows.groupBy("token", "root").agg(F.count("*").alias("c"))
    main = (roots.groupBy("token").agg(F.max_by("root", F.struct("c", "root")).alias("main"), F.sum("c").alias("often"),
                                       F.count("*").alias("k")).filter("k > 1").drop("k"))
    return rows.join(main, "token")


def _centre_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents outside a token's largest component with some of its members, the same for most tokens."""
    picks = [F.min(F.struct(F.xxhash64("node", F.lit(i)).alias("hash"), "node", "n", "level")) for i in range(MORE_CENTRES)]
    centres = (rows.filter("root = main").groupBy("token").agg(*(p.alias(f"c{i}") for i, p in enumerate(picks)))
               .select("token", F.explode(F.array_distinct(F.array(*(f"c{i}" for i in range(MORE_CENTRES))))).alias("c")))
    return (rows.filter("root != main").join(centres, "token")
            .groupBy(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("level").alias("l_a"),
                     F.col("c.node").alias("b"), F.col("c.n").alias("n_b"), F.col("c.level").alias("l_b"))
            .agg(F.count("*").alias("c")).filter(_sizes_fit(percent))
            .filter(2 * F.col("c") >= _least_shared(percent)).select("a", "b"))


def _open_pairs(rows: DataFrame, base: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Candidate pairs between different components: close documents by their whole sets, others by their prefixes."""
    close = stored(rows.groupBy("node", "n", "root").agg(F.count("*").alias("c")).filter(f"{CLOSE} * c >= n").drop("c"), "close")
    sets = (_shingles(close.select(F.col("node").alias("row")), base, members, words).join(close, "node")
            .select("node", "n", "root", F.lit(0).alias("level"), F.lit(False).alias("close"), F.explode("shingles").alias("token")))
    whole = _meetings(_between(sets), _overlap(percent), F.ceil(percent * F.col("n") / 100), percent)
    rows = (rows.join(close.select("node", F.lit(True).alias("close")), "node", "left")
            .withColumn("close", F.coalesce("close", F.lit(False))))
    return whole.unionByName(_meetings(rows, _least_shared(percent), F.lit(1), percent)).distinct()


def _meetings(rows: DataFrame, need: Column, least: Column, percent: int) -> DataFrame:
    """Pairs of different components that can share ``need`` of the given tokens (``least`` with any partner).

    The tokens have one order, frequent ones last. All that a pair shares
    stands behind the first token it shares, so only tokens with enough
    others behind them in both can be that one.
    """
    behind = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("often"), "token"))
    rows = rows.withColumn("behind", behind).filter(F.col("behind") >= least)

    def side(x: str) -> list[Column]:
        names = {"node": x, "n": f"n_{x}", "level": f"l_{x}", "root": f"r_{x}", "close": f"close_{x}", "behind": f"behind_{x}"}
        return [F.col(name).alias(new) for name, new in names.items()]

    # Each pair between components has a member outside the token's main component.
    a = rows.filter("root != main").select("token", *side("a"))
    b = rows.select("token", *side("b"), (F.col("root") == F.col("main")).alias("in_main"))
    return (a.join(b, "token").filter("r_a != r_b and (in_main or a < b) and not (close_a and close_b)").filter(_sizes_fit(percent))
            .filter(F.least("behind_a", "behind_b") >= need).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every text in rising order, one text after the other, and their numbers."""
    x, counts = hashed_words(texts, lower=True)
    doc = np.repeat(np.arange(len(texts)), counts)
    hashes = np.zeros(len(x), np.uint64)
    for i in range(words):  # only texts shorter than a shingle use what stands past their end
        inside = np.full(len(x), i, np.uint64)
        inside[:len(x[i:])] = np.where(doc[i:] == doc[:len(x[i:])], x[i:], np.uint64(i))
        hashes = hashes * _BASE + inside
    hashes = mixed(hashes)
    sets = []
    for start, n in zip(np.cumsum(counts) - counts, counts, strict=True):
        own = np.sort(hashes[start:start + (min(n, 1) if n < words else n - words + 1)])
        sets.append(own[np.r_[True, own[1:] != own[:-1]]] if len(own) > 1 else own)
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.array([len(s) for s in sets], np.int64)


def _often(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in text_slices(batch, batch.column("text")):
            tokens, n = np.unique(shingle_sets(texts, words)[0], return_counts=True)
            use = n >= _SEEN_OFTEN
            yield pa.RecordBatch.from_arrays([pa.array(tokens[use].view(np.int64)), pa.array(n[use])],
                                             names=["token", "n"])


def _prefixes(batches: Iterator[pa.RecordBatch], words: int, percent: int, order) -> Iterator[pa.RecordBatch]:
    by_value = np.argsort(order.value)
    values = order.value[by_value]
    for batch in batches:
        for rows, texts in text_slices(batch, batch.column("text")):
            tokens, n = shingle_sets(texts, words)
            doc, starts = np.repeat(np.arange(len(n)), n), np.cumsum(n) - n
            same = np.zeros(len(texts), np.uint64)
            np.add.at(same, doc, mixed(tokens))
            tokens = _frequent_last(tokens, doc, starts, values, by_value)
            base = n + (-n * percent // 100) + 1  # n less the shingles that a similar set shares at least, and 1
            length = np.minimum(n, base + len(COST_STEPS)) * (n > 0)
            use = np.arange(len(tokens)) - starts[doc] < length[doc]
            yield pa.RecordBatch.from_arrays([
                rows.column("row"), rows.column("id"), rows.column("key"), pa.array(n.astype(np.int32)),
                pa.array(same.view(np.int64)), pa.array(base.astype(np.int32)), _lists(tokens[use], length),
            ], names=["row", "id", "key", "n", "same", "base", "tokens"])


def _frequent_last(tokens: np.ndarray, doc: np.ndarray, starts: np.ndarray, values: np.ndarray,
                   by_value: np.ndarray) -> np.ndarray:
    """Each text's tokens by hash, then its frequent ones from the rarest to the most frequent."""
    if not len(values) or not len(tokens):
        return tokens
    at = np.minimum(np.searchsorted(values, tokens), len(values) - 1)
    late = values[at] == tokens
    early_doc = doc[~late]
    early = np.bincount(early_doc, minlength=len(starts))
    place = np.empty(len(tokens), np.int64)
    place[~late] = starts[early_doc] + np.arange(len(early_doc)) - (np.cumsum(early) - early)[early_doc]
    where = np.flatnonzero(late)
    where = where[np.lexsort((-by_value[at[where]], doc[where]))]
    count = np.bincount(doc[where], minlength=len(starts))
    place[where] = (starts + early)[doc[where]] + np.arange(len(where)) - (np.cumsum(count) - count)[doc[where]]
    out = np.empty_like(tokens)
    out[place] = tokens
    return out


def _lists(flat: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(flat.view(np.int64)))


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch, batch.column("text")):
            yield pa.RecordBatch.from_arrays([rows.column("row"), _lists(*shingle_sets(texts, words))],
                                             names=["node", "shingles"])
