"""Find personal data in texts: known forms, and identifiers that stand where such data usually stands.

Known forms (addresses, card and phone numbers) are the seeds of a
bootstrapped extraction. The words around a seed form a lexical pattern.
Spark scores patterns and the instances that they hold in turns: a pattern is
as reliable as its instances, an instance as its patterns. Identifiers within
reliable patterns are reported although they have no known form, and are
seeds for further patterns until no more become reliable.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedtrends.llm.secret_scan import ARROW_SPANS, SPANS
from feedtrends.llm.texts import stored, text_slices

KINDS = ("email", "ip", "card", "phone", "context")
ITERATIONS = 3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# A token that is an identifier if it has four digits or more, and the words before it.
_TOKEN = re.compile(r"(?<![^\x20\x09-\x0D(\"'<])[^\x20\x09-\x0D,;)\"'<>]{6,}")
_BEFORE = re.compile(r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]+([^\x20\x09-\x0D]+)[\x20\x09-\x0D(\"'<]*\Z")

_CANDIDATES = T.ArrayType(T.StructType([
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("pattern", T.StringType()),
    T.StructField("instance", T.StringType()), T.StructField("seed", T.BooleanType())]))
_ARROW_CANDIDATES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.string()),
                                        ("instance", pa.string()), ("seed", pa.bool_())]))


def personal_spans(docs: DataFrame, confidence: float = 0.8, support: int = 5, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The personal data in each text: ``id``, ``version`` and ``spans`` (kind, start, end; code points, end exclusive).

    Kinds: ``email``, ``ip``, ``card`` (13 to 19 digits with a right check
    digit), ``phone`` and ``context``: identifiers after two words that
    precede known data with ``confidence`` or more, in ``support`` or more
    different instances. Identifiers found so count as known data elsewhere.

    One row per row of ``docs``, repeated rows included; a null or empty text
    has no spans. ``version`` is the hash of the text, which tells rows with
    one id apart. Only the id and text columns are read.
    """
    schema = T.StructType([
        T.StructField("row", T.LongType()), T.StructField("id", docs.schema[id_col].dataType),
        T.StructField("version", T.LongType()), T.StructField("spans", SPANS), T.StructField("candidates", _CANDIDATES)])
    scanned = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                                 F.xxhash64(F.col(text_col)).alias("version"), F.col(text_col).alias("text"))
                     .mapInArrow(_scan, schema), "personal-data")
    candidates = scanned.select("row", F.explode("candidates").alias("c")).select("row", "c.*")
    patterns = _reliable(candidates, confidence, support)
    found = (candidates.filter("not seed").join(patterns, "pattern")
             .groupBy("row").agg(F.collect_list(F.struct(F.lit("context").alias("kind"), "start", "end")).alias("more")))
    return (scanned.join(found, "row", "left")
            .select("id", "version", F.when(F.col("more").isNull(), F.col("spans"))
                    .otherwise(F.concat("spans", "more")).alias("spans")))


def _reliable(candidates: DataFrame, confidence: float, support: int) -> DataFrame:
    """Patterns whose instances are mostly known or found by other reliable patterns.

    What reliable patterns hold is known to all others, as long as this makes more of them reliable.
    """
    edges = stored(candidates.groupBy("pattern", "instance").agg(F.max(F.col("seed").cast("double")).alias("seed")),
                   "patterns")
    reliable = []
    while True:
        reliable.append(stored(_scored(edges, confidence, support), "reliable-patterns"))
        found = edges.join(reliable[-1], "pattern").select("instance", F.lit(True).alias("found")).distinct()
        edges = stored(edges.join(reliable[-1], "pattern", "left_anti").join(found, "instance", "left")
                       .select("pattern", "instance", F.when(F.col("found"), 1.0).otherwise(F.col("seed")).alias("seed"),
                               (F.col("found").isNotNull() & (F.col("seed") == 0)).alias("new")), "patterns")
        if edges.filter("new").isEmpty():
            return reduce(DataFrame.unionByName, reliable)


def _scored(edges: DataFrame, confidence: float, support: int) -> DataFrame:
    """Patterns that the present seeds make reliable."""
    # Only patterns with enough different seeds can become reliable.
    seeded = edges.groupBy("pattern").agg(F.sum("seed").alias("seeds")).filter(F.col("seeds") >= support)
    edges = edges.join(seeded.select("pattern"), "pattern")
    scores = edges.groupBy("instance").agg(F.max("seed").alias("score"))
    for _ in range(ITERATIONS):
        patterns = (edges.join(scores, "instance").groupBy("pattern")
                    .agg((F.sum("score") / (F.count("*") + 1)).alias("trust")))
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-9)))))
        scores = stored(edges.join(patterns, "pattern").groupBy("instance")
                        .agg(F.greatest(F.max("seed"), F.max("trust") * (1 - doubt)).alias("score")), "instances")
    return patterns.filter(F.col("trust") >= confidence).select("pattern")


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """Spans of the known forms, by kind and start."""
    found = _emails(text) if "@" in text else []
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return found


def _emails(text: str) -> list[tuple[str, int, int]]:
    """Addresses around each ``@``; walking back from it visits every character once."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            found.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    return found


def _luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def _pattern(text: str, start: int) -> str | None:
    """The two words before a position, in lower case."""
    words = _BEFORE.search(text, max(0, start - 80), start)
    return " ".join(words.groups()).lower() if words else None


def _candidates(text: str, known: list[tuple[str, int, int]]) -> list[dict]:
    taken = sorted((s, e) for _, s, e in known)
    rest = [m.span() for m in _TOKEN.finditer(text) if len(_DIGIT.findall(m[0])) >= 4] if _DIGIT.search(text) else []
    free, i = [], 0
    for start, end in rest:
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if i == len(taken) or taken[i][0] >= end:
            free.append((start, end))
    return [{"start": s, "end": e, "pattern": p, "instance": xxhash.xxh3_128_hexdigest(text[s:e]), "seed": seed}
            for spans, seed in ((taken, True), (free, False)) for s, e in spans if (p := _pattern(text, s))]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch, batch.column("text")):
            spans, candidates = [], []
            for raw in texts:
                text = raw.decode()
                known = known_forms(text)
                spans.append([{"kind": k, "start": s, "end": e} for k, s, e in known])
                candidates.append(_candidates(text, known))
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), rows.column("id"), rows.column("version"), pa.array(spans, ARROW_SPANS),
                 pa.array(candidates, _ARROW_CANDIDATES)], names=["row", "id", "version", "spans", "candidates"])
