"""Text quality by the votes of the nearest labelled documents.

A text is described by how often it uses each of a fixed set of terms: triples
of character classes (which show tables, symbol noise and capitals), words in
hashed buckets, and repetitions. The strongest directions of these counts over
a sample of labelled documents span a small latent space. The sample's vectors
go to every task, which compares each document with all of them, block by
block. The nearest ones vote with their labels, weighted by cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtrends.llm.texts import text_slices

# Labelled documents that vote, size of the latent space, votes for each document.
SAMPLE, DIMENSIONS, VOTES = 4096, 64, 20
# Votes count by this power of their similarity.
SHARPNESS = 4
# Buckets of hashed words, and their weight against the other terms.
WORD_BUCKETS, WORD_WEIGHT = 1024, 0.3
# Documents compared at once.
BLOCK_DOCS = 1024

# Classes of characters: blanks, line ends, small letters (and all that is not ASCII), capitals, digits, then marks by use.
_GROUPS = [" \t\r\x0b\x0c", "\n", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", "!?",
           "'\"()-", "|/\\_=+~^`", "#$%&*@", "<>{}[]"]
_OTHER = len(_GROUPS)
_CLASSES = np.array([next((i for i, g in enumerate(_GROUPS) if chr(c) in g), 2 if c >= 128 else _OTHER) for c in range(256)], np.int16)
_TRIPLES = (_OTHER + 1) ** 3
_FORM = _TRIPLES + 3


class Voters(NamedTuple):
    """The labelled vectors and the way into their space."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_shares(text: bytes) -> np.ndarray:
    """Square roots of the shares of character triples, repetitions and word buckets in a text."""
    kinds = _CLASSES[np.frombuffer(text, np.uint8)]
    size = _OTHER + 1
    triples = np.bincount(kinds[:-2] * size * size + kinds[1:-1] * size + kinds[2:], minlength=_TRIPLES)
    words = text.split()
    repeats = [sum(map(eq, words, words[1:])), sum(map(eq, words, words[2:])), len(words) - len(set(words))]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    buckets = np.bincount((hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=WORD_BUCKETS)
    shares = np.concatenate([np.r_[triples, repeats] / max(len(kinds), 1), WORD_WEIGHT ** 2 * buckets / max(len(words), 1)])
    return np.sqrt(shares).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Voters | None:
    """Learn from the texts in ``docs`` that ``labels`` (``doc_id``, ``label`` 0 or 1) marks.

    At most ``sample`` labelled rows are used, chosen by a hash of their id;
    only they reach the driver. Rows without id, label or text are left out.
    Without any labelled text there is no model (None).
    """
    chosen = (labels.filter("doc_id is not null and label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, batch.column("text")):
                for at in range(0, len(texts), BLOCK_DOCS):
                    shares = [term_shares(t).tobytes() for t in texts[at:at + BLOCK_DOCS]]
                    yield pa.RecordBatch.from_arrays([part.column("doc_id").slice(at, BLOCK_DOCS), part.column("label").slice(at, BLOCK_DOCS),
                                                      pa.array(shares, pa.binary())], ["doc_id", "label", "shares"])

    # The sample has a bounded size, so it goes to the documents.
    texts = docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    kind = texts.schema["doc_id"].dataType.simpleString()
    rows = texts.select("doc_id", "label", "text").mapInArrow(describe, f"doc_id {kind}, label int, shares binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["doc_id"], r["label"], r["shares"]))
    shares = np.frombuffer(b"".join(r["shares"] for r in rows), np.float32).reshape(len(rows), -1)
    mean = shares.mean(0)
    centred = shares - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, -DIMENSIONS:].astype(np.float32)
    return Voters(mean, axes, _unit(centred @ axes), np.array([r["label"] for r in rows], np.float32))


def quality_scores(docs: DataFrame, voters: Voters | None, votes: int = VOTES) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1: higher where similar labelled documents are marked 1.

    Only ``text`` decides. A null text counts as empty, which is a text like
    any other. Rows that repeat an id are scored on their own. Documents that
    resemble no labelled one, and all without a model, score 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, batch.column("text")):
                for at in range(0, len(texts), BLOCK_DOCS):
                    scores = vote(shared.value, texts[at:at + BLOCK_DOCS], votes)
                    yield pa.RecordBatch.from_arrays([part.column("doc_id").slice(at, BLOCK_DOCS), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def vote(voters: Voters | None, texts: list[bytes], votes: int) -> np.ndarray:
    if voters is None:
        return np.full(len(texts), 0.5)
    own = _unit((np.array([term_shares(t) for t in texts]) - voters.mean) @ voters.axes)
    likeness = own @ voters.vectors.T
    if votes < likeness.shape[1]:
        nearest = np.argpartition(-likeness, votes, axis=1)[:, :votes]
        likeness, labels = np.take_along_axis(likeness, nearest, 1), voters.labels[nearest]
    else:
        labels = np.broadcast_to(voters.labels, likeness.shape)
    weight = np.maximum(likeness, 0).astype(np.float64) ** SHARPNESS
    total = weight.sum(1)
    return np.where(total > 0, np.clip((weight * labels).sum(1) / np.maximum(total, 1e-300), 0, 1), 0.5)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
