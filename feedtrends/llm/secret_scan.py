"""Find credentials in texts: known forms, and strings that compress badly where a credential is expected.

Besides the known forms, every long token shortly after a word such as
*password* is a candidate. Its novelty is what it adds to the zstandard size
of the text around it, with a dictionary of identifiers primed: names and
words cost few bytes there, random keys cost nearly all of theirs.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedtrends.llm.texts import text_slices

KINDS = ("assign", "access", "hex", "novel")
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")

# Words that announce a credential, and the characters after them in which it may begin.
SENSITIVE = ("password", "passwd", "pwd", "passphrase", "secret", "token", "api_key", "apikey", "credential", "bearer",
             "private_key", "access_key")
_SENSITIVE = re.compile("|".join(SENSITIVE), re.ASCII | re.IGNORECASE)
_SENSITIVE_BYTES = tuple(w.encode() for w in SENSITIVE)
_REACH = 48
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{12,}")
# The rest of a name, "=", and the value written directly after it.
_VALUE = re.compile(r"[A-Za-z0-9+/_.-]{0,%d}=+([A-Za-z0-9+/_.-][A-Za-z0-9+/_.=-]{11,})" % _REACH)
_AROUND = 256

# Identifiers that are common in source code and configuration.
IDENTIFIERS = (
    "password username user_name account_id access_token refresh_token client_secret client_id api_key api_version "
    "authorization authentication configuration environment production development application connection_string "
    "database_url localhost example.com documentation description parameters undefined function return import export "
    "default public private protected static const string integer boolean container service_account repository "
    "session_id request response timestamp created_at updated_at content-type application/json https://www. .properties "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ")
# Long words of prose and their usual parts: letters alone are no sign of a key.
LONG_WORDS = (
    "infrastructure responsibility characteristics recommendation administrator organization international "
    "communication understanding particularly requirements approximately nevertheless relationship established "
    "opportunities professional immediately significant performance independent circumstances user-friendly "
    "Zusammenarbeit Geschwindigkeit Verantwortung Einstellungen Benutzerverwaltung Wiederherstellung "
    "Sicherheitseinstellungen selbstverständlich unterschiedlich Straßenverkehr wissenschaftlichen "
    "fonctionnement développement établissement renseignements particulièrement gouvernement utilisateurs "
    "funcionamiento establecimiento responsabilidad administración conocimiento aproximadamente características ")


def secret_spans(docs: DataFrame, novelty: float = 0.45, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The credentials in each text, as ``id`` and ``spans`` (kind, start, end; code points, end exclusive).

    Kinds: ``assign`` (a credential word, ``:`` or ``=`` and a value of 12 or
    more characters), ``access`` (access key ids), ``hex`` (16 or more hex
    digits) and ``novel``: a token of 12 or more characters after a
    sensitive word and outside the other spans that adds ``novelty`` or more
    compressed bytes per character. A value directly after its name and ``=``
    is measured without the name.

    One row per row of ``docs``, repeated rows included; a null or empty text
    has no spans. Only the id and text columns are read.
    """
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(partial(_scan, novelty=novelty),
                        T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("spans", SPANS)])))


def known_forms(text: str, raw: bytes) -> list[tuple[str, int, int]]:
    """Spans of the known forms, by kind and start; ``raw`` is the text in lower-case UTF-8."""
    found = []
    if any(word in raw for word in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if b"akia" in raw:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


class Novelty:
    """Compressed bytes per character that a part of a text adds to its surroundings."""

    def __init__(self) -> None:
        primed = zstandard.ZstdCompressionDict((LONG_WORDS + IDENTIFIERS).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.pack = zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False).compress

    def of(self, text: str, start: int, end: int) -> float:
        before, after = text[max(0, start - _AROUND):start].encode(), text[end:end + _AROUND].encode()
        own = text[start:end].encode()
        return (len(self.pack(before + own + after)) - len(self.pack(before + after))) / len(own)


def _novel(text: str, known: list[tuple[str, int, int]], least: float, novelty: Novelty) -> list[tuple[str, int, int]]:
    found, done = [], 0
    taken = sorted((s, e) for _, s, e in known)
    starts, furthest = [s for s, _ in taken], list(accumulate((e for _, e in taken), max))
    candidates, at = [m.span() for m in _CANDIDATE.finditer(text)], 0

    def measure(*spans: tuple[int, int]) -> None:
        for start, end in spans:
            before = bisect_left(starts, end)
            if not (before and furthest[before - 1] > start) and novelty.of(text, start, end) >= least:
                found.append(("novel", start, end))
                break

    for word in _SENSITIVE.finditer(text):
        value = _VALUE.match(text, word.end()) if word.end() >= done else None
        if value:
            done = value.end()
            measure(value.span(1))
        while at < len(candidates) and candidates[at][0] < max(done, word.end()):
            at += 1
        # A sensitive name with its own value gets its turn as the next word.
        while at < len(candidates) and candidates[at][0] <= word.end() + _REACH and not any(
                _VALUE.match(text, w.end(), candidates[at][1]) for w in _SENSITIVE.finditer(text, *candidates[at])):
            done = candidates[at][1]
            value = _VALUE.match(text, *candidates[at])
            measure(candidates[at], *([value.span(1)] if value else []))
            at += 1
    return found


def _scan(batches: Iterator[pa.RecordBatch], novelty: float) -> Iterator[pa.RecordBatch]:
    measure = Novelty()
    for batch in batches:
        for rows, texts in text_slices(batch, batch.column("text")):
            spans = []
            for raw in texts:
                text, raw = raw.decode(), raw.lower()
                known = known_forms(text, raw)
                if any(word in raw for word in _SENSITIVE_BYTES):
                    known += _novel(text, known, novelty, measure)
                spans.append([{"kind": k, "start": s, "end": e} for k, s, e in known])
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(spans, ARROW_SPANS)], names=["id", "spans"])
