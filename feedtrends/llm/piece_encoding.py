"""Encode texts with a SentencePiece BPE model by vectorised merge rounds, and decode them.

Pieces never continue past the end of a word, so each distinct word is encoded
once. The symbols of all new words lie in one flat array. Each round finds the
best-ranked pair of neighbours of every word and merges it from the left; words
without a pair are finished and leave the array.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedtrends.llm.texts import text_slices

SPACE = "▁"
# Words whose ids a worker remembers.
REMEMBERED = 500_000
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_NONE = np.iinfo(np.int64).max


def encoded_texts(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                  with_ids: bool = True) -> DataFrame:
    """Encode and decode every text: ``id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``ids``.

    The ids are those of the ``sentencepiece`` library without begin and end
    marks. The hashes are of the decimal ids joined by commas and of the
    decoded text. ``model`` is the path of a BPE model (default:
    ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``). Without ``with_ids`` the
    last column is null.

    One row per row of ``docs``; a null text is empty and has no ids. Only the
    id and text columns are read.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = (T.StructType().add("id", docs.schema[id_col].dataType).add("n_tokens", "long").add("ids_sha256", "string")
              .add("decoded_sha256", "string").add("ids", T.ArrayType(T.IntegerType())))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(partial(_encode, model=shared, with_ids=with_ids), schema))


class MergeRounds:
    """The merges of a BPE model as sorted arrays."""

    def __init__(self, model: bytes):
        import sentencepiece
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        of = self.library
        pieces = {of.id_to_piece(i): i for i in range(size)
                  if not (of.is_byte(i) or of.is_control(i) or of.is_unknown(i) or of.is_unused(i))}
        self.bytes = [of.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Characters that only occur inside pieces get symbols of their own.
        symbols = dict(pieces)
        for char in sorted(set("".join(pieces))):
            symbols.setdefault(char, size + len(symbols))
        self.size = size
        self.symbols = symbols
        merges = sorted((symbols[p[:i]] << 32 | symbols[p[i:]], -of.get_score(m), m) for p, m in pieces.items()
                        for i in range(1, len(p)) if p[:i] in symbols and p[i:] in symbols)
        self.pairs = np.array([k for k, _, _ in merges] + [_NONE], np.int64)
        ranks = np.unique([r for _, r, _ in merges], return_inverse=True)[1] if merges else []
        self.ranks = np.append(ranks, _NONE).astype(np.int64)
        self.merged = np.array([m for _, _, m in merges] + [0], np.int64)
        # All equal pairs of a word may merge at once unless the new symbol continues a better-ranked merge.
        best = np.full(size + len(symbols) + 1, _NONE)
        for side in (self.pairs[:-1] >> 32, self.pairs[:-1] & 0xFFFFFFFF):
            np.minimum.at(best, side, self.ranks[:-1])
        self.at_once = np.append(best[self.merged[:-1]] > self.ranks[:-1], False)
        self.known: dict[str, list[int]] = {}

    def words(self, texts: list[str]) -> list[list[str]]:
        """Each text's words with the space marks before them."""
        out = []
        for text in self.library.normalize(texts) if texts else []:
            text = text.replace(" ", SPACE)
            out.append(_WORD.findall(text) if SPACE * 2 in text else
                       [w for w in text.replace(SPACE, "\0" + SPACE).split("\0") if w] if "\0" not in text else
                       _WORD.findall(text))
        return out

    def encode(self, texts: list[str]) -> list[list[int]]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        words = self.words(texts)
        new = list(set().union(*words) - self.known.keys())
        self.known.update(zip(new, self.merge(new), strict=True))
        known = self.known
        return [list(chain.from_iterable([known[w] for w in own])) for own in words]

    def merge(self, words: list[str]) -> list[list[int]]:
        out: list[list[int]] = [[] for _ in words]
        sizes = np.array([len(w) for w in words], np.int64)
        other = self.size + len(self.symbols)  # a character of no piece
        text = "".join(words)
        symbol = np.array([self.symbols.get(c, other) for c in text], np.int64)
        char = np.arange(len(text))
        word = np.repeat(np.arange(len(words)), sizes)
        while len(word):
            pair = np.where(word[:-1] == word[1:], symbol[:-1] << 32 | symbol[1:], _NONE - 1)
            at = np.append(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            at[:-1][self.pairs[at[:-1]] != pair] = len(self.pairs) - 1
            rank = self.ranks[at]
            heads = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(rank, heads)
            lengths = np.diff(np.r_[heads, len(word)])
            finished = np.repeat(best == _NONE, lengths)
            self._finish(out, word[finished], symbol[finished], char[finished], text)
            chosen = (rank == np.repeat(best, lengths)) & ~finished
            # Of touching equal pairs every second one merges; where only one may merge, the leftmost does.
            place = np.flatnonzero(chosen)
            begins = np.r_[True, (np.diff(place) != 1) | (word[place[1:]] != word[place[:-1]])][:len(place)]
            run = np.maximum.accumulate(np.where(begins, np.arange(len(place)), 0))
            first = np.r_[True, word[place[1:]] != word[place[:-1]]][:len(place)]
            place = place[first | (self.at_once[at[place]] & ((np.arange(len(place)) - run) % 2 == 0))]
            symbol[place] = self.merged[at[place]]
            keep = ~finished
            keep[place + 1] = False
            symbol, char, word = symbol[keep], char[keep], word[keep]
        return out

    def _finish(self, out: list[list[int]], word: np.ndarray, symbol: np.ndarray, char: np.ndarray, text: str) -> None:
        for w, s, c in zip(word.tolist(), symbol.tolist(), char.tolist(), strict=True):
            if s < self.size:
                out[w].append(s)
            else:  # not a piece: its UTF-8 bytes
                out[w] += [self.bytes[b] for b in text[c].encode()]


_encoders: dict[int, MergeRounds] = {}


def _encode(batches: Iterator[pa.RecordBatch], model, with_ids: bool) -> Iterator[pa.RecordBatch]:
    key = hash(model.value)
    if key not in _encoders:
        _encoders[key] = MergeRounds(model.value)
    encoder = _encoders[key]
    names = [str(i) for i in range(encoder.size)]
    for batch in batches:
        for rows, texts in text_slices(batch, batch.column("text")):
            ids = encoder.encode([t.decode() for t in texts])
            digests = [hashlib.sha256(",".join([names[i] for i in own]).encode()).hexdigest() for own in ids]
            decoded = [hashlib.sha256(t.encode()).hexdigest() for t in encoder.library.decode(ids, num_threads=1)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array([len(own) for own in ids], pa.int64()), pa.array(digests), pa.array(decoded),
                 pa.array(ids if with_ids else [None] * len(ids), pa.list_(pa.int32()))],
                names=["id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"])
