"""Reject texts that are too short, repeat themselves, or do not look like any language of the corpus.

Each language's reference is gathered from all of its documents: how often
each class of characters occurs, and how often each common word. A document is
compared with its language by the Jensen-Shannon divergence (0: equal, 1:
nothing in common). One that is too far away is compared with all others, and
the nearest counts, so a wrong or missing label does no harm. A document's own
counts are taken out of its language's reference first, so none vouches for
itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedtrends.llm.texts import hashed_words, mixed, text_slices

# Documents of fewer words have no steady distribution and are not compared.
MIN_WORDS = 50
COMMON_WORDS = 64

_SYMBOLS = b"#*$%&|<>"
_CLASSES = ("white space", "lower case", "upper case", "digits", "end and pause marks", "symbols", "other marks",
            "beyond ASCII")


def _class_table() -> np.ndarray:
    table = np.full(256, 6, np.uint8)
    table[128:] = 7
    for group, members in ((0, b" \t\n\v\f\r"), (1, b"abcdefghijklmnopqrstuvwxyz"), (2, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                           (3, b"0123456789"), (4, b".,;:?!'\"-()"), (5, _SYMBOLS)):
        table[list(members)] = group
    return table


_CLASS_OF = _class_table()


def quality_verdicts(docs: DataFrame, max_characters: float = 0.09, max_words: float = 0.22, id_col: str = "doc_id",
                     text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Judge every document: ``row`` (its columns), its counts, divergences, ``base_failed`` and ``kept``.

    Counts: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that repeat an earlier line) and
    ``n_repeat_words`` (words in three-word sequences that occur twice).
    ``base_failed``: fewer than 50 words, or more than half of them repeated.
    ``kept`` is false then, and if the distance of characters or common words
    from every language exceeds its limit.

    A null text is empty. Rows without language count towards a reference of
    their own. The only document of a language has no words to be compared
    with, so its characters alone decide, by the nearest other language; if
    there is none, its distances are 0. With an empty corpus the result is empty. Rows are judged
    singly, so repeated rows get the same verdict.
    """
    references = language_references(docs, text_col, lang_col)
    shared = docs.sparkSession.sparkContext.broadcast(references)
    schema = T.StructType([T.StructField("row", docs.schema)])
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"):
        schema = schema.add(name, "long")
    schema = (schema.add("character_distance", "double").add("word_distance", "double")
              .add("base_failed", "boolean").add("kept", "boolean"))
    return docs.select(F.struct("*").alias("row")).mapInArrow(
        partial(_judge, text_col=text_col, lang_col=lang_col, references=shared, limits=(max_characters, max_words)), schema)


def language_references(docs: DataFrame, text_col: str, lang_col: str) -> dict[str, tuple[np.ndarray, ...]]:
    """For each language the counts of its character classes, its common words (sorted hashes) and their counts.

    The last count is that of all other words.
    """
    counts = (docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"), F.col(text_col).alias("text"))
              .mapInArrow(_histograms, "lang string, kind int, item long, n long")
              .groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")))
    # The other kinds have fewer items than there are common words.
    place = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "item"))
    rows = counts.withColumn("place", place).filter(F.col("place") <= COMMON_WORDS).toPandas()
    references = {}
    for lang, own in rows.groupby("lang"):
        total = own[own.kind == 2]["n"].iloc[0]
        classes = np.zeros(len(_CLASSES), np.int64)
        part = own[own.kind == 0]
        classes[part["item"].to_numpy()] = part["n"]
        part = own[own.kind == 1]
        words = part["item"].to_numpy(np.int64).view(np.uint64)
        by = np.argsort(words)
        n = part["n"].to_numpy(np.int64)[by]
        references[lang] = (classes, words[by], np.append(n, total - n.sum()))
    return references


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language of each slice: counts of character classes (kind 0), of each word (1) and of all words (2)."""
    for batch in batches:
        for rows, texts in text_slices(batch, batch.column("text")):
            own: dict[str, list[bytes]] = {}
            for lang, text in zip(rows.column("lang").to_pylist(), texts, strict=True):
                own.setdefault(lang, []).append(text)
            for lang, part in own.items():
                classes = np.bincount(_CLASS_OF[np.frombuffer(b"".join(part), np.uint8)], minlength=len(_CLASSES))
                x, _ = hashed_words(part)
                items, n = np.unique(x, return_counts=True)
                kinds = np.repeat(np.array([0, 1, 2], np.int32), [len(classes), len(items), 1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(kinds), pa.string()), pa.array(kinds),
                     pa.array(np.r_[np.arange(len(classes)), items.view(np.int64), 0]), pa.array(np.r_[classes, n, len(x)])],
                    names=["lang", "kind", "item", "n"])


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon divergence in bits along the last axis."""
    middle = (p + q) / 2
    def part(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), 0).sum(-1)
    return (part(p) + part(q)) / 2


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(-1, keepdims=True), 1)


def _distances(texts: np.ndarray, classes: np.ndarray, x: np.ndarray, doc: np.ndarray, counts: np.ndarray,
               reference: tuple[np.ndarray, ...], members: bool) -> np.ndarray:
    """Divergences of characters and common words (all others as one) of some texts from one language.

    ``members`` count towards the reference and are taken out of it; where nothing is left, the result is infinite.
    """
    characters, common, known = reference
    width = len(common) + 1
    place = np.full(len(counts), -1)
    place[texts] = np.arange(len(texts))
    place = place[doc]
    words, place = x[place >= 0], place[place >= 0]
    at = np.searchsorted(common, words)
    at = np.where(np.append(common, np.uint64(0))[at] == words, at, len(common))
    own = np.bincount(place * width + at, minlength=len(texts) * width).reshape(-1, width)
    characters, known = characters - members * classes[texts], known - members * own
    far = np.array([divergence(_shares(classes[texts]), _shares(characters)), divergence(_shares(own), _shares(known))])
    return np.where(known.sum(-1) > 0, far, np.inf)


def repeated_words(x: np.ndarray, doc: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text, its words within three-word sequences that occur at least twice in it."""
    if len(x) < 3:
        return np.zeros(len(counts), np.int64)
    inside = doc[2:] == doc[:-2]
    keys = mixed(mixed(mixed(x[:-2]) + x[1:-1]) + x[2:] + mixed(doc[:-2].astype(np.uint64)))
    keys = np.where(inside, keys, np.arange(len(keys), dtype=np.uint64))
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    twice = np.zeros(len(keys), bool)
    twice[order] = np.r_[False, same] | np.r_[same, False]
    twice &= inside
    covered = np.zeros(len(x), bool)
    for i in range(3):
        covered[i:i + len(twice)] |= twice
    return np.bincount(doc[covered], minlength=len(counts))


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _judge(batches: Iterator[pa.RecordBatch], text_col: str, lang_col: str, references,
           limits: tuple[float, float]) -> Iterator[pa.RecordBatch]:
    known = references.value
    width, limit = len(_CLASSES), np.array(limits)[:, None]
    for batch in batches:
        for rows, texts in text_slices(batch, batch.column("row").field(text_col)):
            x, counts = hashed_words(texts)
            doc = np.repeat(np.arange(len(texts)), counts)
            raw = np.frombuffer(b"".join(texts), np.uint8)
            sizes = np.array([len(t) for t in texts], np.int64)
            classes = np.bincount(np.repeat(np.arange(len(texts)), sizes) * width + _CLASS_OF[raw],
                                  minlength=len(texts) * width).reshape(-1, width)
            length = np.array([len(t.decode()) for t in texts], np.int64)
            repeated = repeated_words(x, doc, counts)
            far = _nearest(rows.column("row").field(lang_col), known, limit,
                           (classes, x, doc, counts))
            failed = (counts < 50) | (100 * repeated > 50 * counts)
            odd = (counts >= MIN_WORDS) & (far > limit).any(0)
            values = [counts, length - classes[:, 0], classes[:, 5], [_repeated_lines(t) for t in texts], repeated,
                      *far, failed, ~(failed | odd)]
            kinds = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()] * 2
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), *(pa.array(v, k) for v, k in zip(values, kinds, strict=True))],
                names=["row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "character_distance", "word_distance", "base_failed", "kept"])


def _nearest(langs: pa.Array, known: dict[str, tuple[np.ndarray, ...]], limit: np.ndarray, texts: tuple) -> np.ndarray:
    """Distances from the labelled language, or from the nearest one where those exceed their limits."""
    langs = np.array([lang or "" for lang in langs.cast(pa.string()).to_pylist()], object)
    far = np.full((2, len(langs)), np.inf)
    for lang in set(langs.tolist()) & known.keys():
        own = np.flatnonzero(langs == lang)
        far[:, own] = _distances(own, *texts, known[lang], members=True)
    alone = np.isinf(far[1])
    # From here on only the texts in doubt are read, however many languages there are.
    unsure = np.flatnonzero((texts[-1] >= MIN_WORDS) & (far > limit).any(0))
    classes, x, doc, counts = texts
    texts = (classes[unsure], x[np.isin(doc, unsure)], np.repeat(np.arange(len(unsure)), counts[unsure]), counts[unsure])
    nearest = far[:, unsure]
    for lang, reference in known.items():
        doubted = np.flatnonzero((nearest > limit).any(0) & (langs[unsure] != lang))
        if not len(doubted):
            continue
        other = _distances(doubted, *texts, reference, members=False)
        # Words of another language say nothing about a text that is the only one in its own.
        other[1, alone[unsure][doubted]] = 0
        nearer = (other / limit).max(0) < (nearest[:, doubted] / limit).max(0)
        nearest[:, doubted[nearer]] = other[:, nearer]
    far[:, unsure] = nearest
    # Nothing to compare with: no other text has words.
    return np.where(np.isinf(far), 0, far)
