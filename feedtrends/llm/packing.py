"""Pack tokenised documents into sequences of fixed length, with a certificate of how few suffice.

Best-fit decreasing packs groups of documents side by side. Dual-feasible
functions give each group a lower bound on its number of sequences. Groups
that reach it are done but for sequences with room left; what those hold is
exchanged between groups and packed again, until one group holds the rest or
the bound over all of it is met.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedtrends.llm.texts import stored, text_slices

SEPARATOR = 0
# Pieces that one task packs.
GROUP_SIZE = 50_000
# Words whose ids a worker remembers.
REMEMBERED = 2_000_000
# New words encoded in one call, and how the vocabulary writes a space.
_TOGETHER = 1000
_SPACE = "\u0120"
# A space after other white space, and before more of it or the end, may be inside a token.
_INNER_SPACE = re.compile(r" (?:(?=\s)|\Z)(?<=\s )")


def packed_sequences(docs: DataFrame, length: int = 2048, tokenizer: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Tokenise every document and place it in sequences of at most ``length`` tokens.

    A document is its token ids and a separator. Longer ones are cut into
    pieces of ``length``, of which the first may be shorter. Returns one row
    per piece: ``id``, ``piece``, ``start`` (ids before it), ``length``,
    ``ids_crc32`` (of its little-endian 32-bit ids), ``sequence_id`` and
    ``offset``. Sequences have no gaps.

    ``tokenizer`` is the path of a byte-level BPE in the ``tokenizers`` format
    (default: ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``). A null text is
    empty: a separator alone. Repeated rows are packed each for itself. Only
    the id and text columns are read.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = (T.StructType().add("id", docs.schema[id_col].dataType).add("piece", "integer").add("start", "long")
              .add("length", "long").add("ids_crc32", "long"))
    pieces = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                    .mapInArrow(partial(_pieces, model=model, length=length), schema), "pieces")
    # A full piece is a sequence of its own.
    full = (pieces.filter(F.col("length") == length)
            .withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))
    return full.unionByName(best_fit(pieces.filter(F.col("length") < length), length))


def best_fit(items: DataFrame, capacity: int) -> DataFrame:
    """Place rows with a ``length`` into bins of ``capacity``: adds ``sequence_id`` and ``offset``.

    Groups of rows are packed side by side and exchange what lies in sequences
    with room, until the lower bound is met or an exchange saves nothing.
    """
    schema = T.StructType(items.schema.fields).add("sequence_id", "long").add("offset", "long").add("room", "long")
    done, opened, open_bins, turn = [], None, None, 0
    while True:
        count, total = items.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        groups = max(1, -(-count // GROUP_SIZE))
        placed = stored(
            items.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(turn)), F.lit(groups)))
            .groupBy("_group").applyInArrow(_packer(capacity, turn), schema), "packed")
        bins = placed.filter("offset = 0").count()
        if opened is not None and bins >= open_bins:
            # The exchange saved nothing: the sequences stay as they were before it.
            return _all([*done, opened])
        if groups == 1 or bins == -(-total // capacity):
            return _all([*done, placed])
        # Full sequences stay; the others are opened for an exchange.
        done.append(placed.filter("room = 0"))
        opened = placed.filter("room > 0")
        open_bins = opened.filter("offset = 0").count()
        items = opened.drop("sequence_id", "offset", "room")
        turn += 1


def _all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.drop("room")


def bins_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the number of bins, by dual-feasible functions.

    For each threshold, items that leave less room than it count as a whole
    bin and items shorter than it count nothing.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    mass = np.cumsum(counts * np.arange(capacity + 1))
    number = np.cumsum(counts)
    low = np.arange(1, capacity // 2 + 1)
    high = capacity - low
    total = (number[-1] - number[high]) * capacity + mass[high] - mass[low - 1]
    return int(-(-max(total.max(initial=0), mass[-1]) // capacity))


def fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and offset of each item, and the room left in each bin."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set if a bin with room r exists
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        fits = open_rooms >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            at = by_room[free].pop()
            if not by_room[free]:
                open_rooms &= ~(1 << free)
        else:
            free, at = capacity, len(room)
            room.append(capacity)
        bins[i], offsets[i] = at, capacity - free
        room[at] = free - size
        by_room[free - size].append(at)
        open_rooms |= 1 << (free - size)
    return bins, offsets, np.array(room, np.int64)


def _packer(capacity: int, turn: int):
    def pack(key, items):
        lengths = items["length"].to_numpy()
        bins, offsets, room = fit_decreasing(lengths, capacity)
        left = room[bins]
        if len(room) == bins_needed(lengths, capacity):
            # Certified: only the emptiest sequence can still save one elsewhere.
            left = np.where(bins == np.argmax(room), left, 0)
        ids = (1 << 62) + (turn << 50) + (key[0].as_py() << 18) + bins
        return (items.drop(["_group"]).append_column("sequence_id", pa.array(ids))
                .append_column("offset", pa.array(offsets)).append_column("room", pa.array(left)))
    return pack


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers; each distinct word is encoded once.

    The tokenizer never joins characters across a space that follows a word,
    so texts are cut there.
    """

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(model)
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)  # the token starts with a space
        self.begins[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words, each with the space before it but for those marked as first ones."""
        # Words without white space at their ends can be encoded together: each begins with a space's token.
        plain = [w for w in words if w and w[0] != "\0" and not w[0].isspace() and not w[-1].isspace()]
        for start in range(0, len(plain), _TOGETHER):
            some = plain[start:start + _TOGETHER]
            ids = self._ids([" " + " ".join(some)])[0]
            at = (4 * np.flatnonzero(self.begins[np.frombuffer(ids, "<u4")])).tolist()
            if len(at) == len(some):
                self.known.update(zip(some, map(ids.__getitem__, map(slice, at, [*at[1:], len(ids)])), strict=True))
        rest = [w for w in words if w not in self.known]
        self.known.update(zip(rest, self._ids([w[1:] if w[:1] == "\0" else " " + w for w in rest]), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        cut = [None if "\0" in t or _INNER_SPACE.search(t) else ("\0" + t).split(" ") for t in texts]
        # The first word of a text, marked by a zero character, has no space before it.
        self._learn(set().union(*filter(None, cut)) - self.known.keys())
        known = self.known
        return [b"".join([known[w] for w in words]) if words else self._ids([text])[0]
                for words, text in zip(cut, texts, strict=True)]


_encoders: dict[int, WordEncoder] = {}


def _pieces(batches: Iterator[pa.RecordBatch], model, length: int) -> Iterator[pa.RecordBatch]:
    key = hash(model.value)
    if key not in _encoders:
        _encoders[key] = WordEncoder(model.value)
    encoder = _encoders[key]
    end = np.array([SEPARATOR], "<u4").tobytes()
    for batch in batches:
        for rows, texts in text_slices(batch, batch.column("text")):
            out: list[tuple[int, int, int, int, int]] = []
            for i, ids in enumerate(encoder.encode([t.decode() for t in texts])):
                ids += end
                n = len(ids) // 4
                first = n % length or length
                for piece, stop in enumerate(range(first, n + 1, length)):
                    start = max(0, stop - length)
                    out.append((i, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
            row, piece, start, size, crc = (np.array(c) for c in zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays([rows.column("id").take(pa.array(row)), pa.array(piece.astype(np.int32)),
                                              pa.array(start), pa.array(size), pa.array(crc)],
                                             names=["id", "piece", "start", "length", "ids_crc32"])
