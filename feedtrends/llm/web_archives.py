"""Write web pages to WARC archives, and read archives even where they are damaged.

The writer stores equal payloads once; later pages refer to the first. The
salvage reader checks every record. After a failed check it looks for the next
valid gzip member or version line, goes on from there, and reports the bytes
between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrends.llm.texts import stored

END = "\r\n\r\n"
# About the size of an archive; one is read by one task as a whole.
ARCHIVE_BYTES = 32_000_000

# Declares that a revisit's payload has the digest of the page it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

_START = re.compile(rb"\x1f\x8b\x08|^WARC/1\.[01]\r\n", re.MULTILINE)
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_CHUNK = 1 << 16


def payload_digest(payload: Column) -> Column:
    """The base32 SHA-1 of a text or binary column."""
    code = F.sha1(payload.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(code, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> None:
    """Write one record per row of ``pages`` to archives in the new folder ``path``.

    Of pages with equal payloads, the one with the smallest id is a
    ``response``, the others are ``revisit`` records that refer to it. Rows
    that repeat this id are responses too, as is a page without id whose
    payload no other has. A null payload is empty; a null address is left
    out, and line ends in one are escaped. Records are dated by the time of
    writing.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html"),
                        F.octet_length(html).alias("size"), payload_digest(html).alias("digest"))
    # Only payloads of several pages: stored, so that Spark knows whether the table is small enough to broadcast.
    first = stored(rows.groupBy("digest", "size").agg(F.min("id").alias("first"), F.count("*").alias("pages"))
                   .filter("pages > 1").drop("pages"), "shared-payloads")
    revisit = F.coalesce(F.col("id") != F.col("first"), F.col("first").isNotNull())
    body = F.when(revisit, "").otherwise(F.col("html"))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def page(number: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), number.cast("string"), F.lit(">"))

    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page(F.col("id"))), line("WARC-Date", now), line("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        line("WARC-Refers-To", F.when(revisit, page(F.col("first")))),
        line("WARC-Target-URI", F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), line("X-Payload-Length", F.col("size").cast("string")),
        F.lit("Content-Type: text/html\r\n"), line("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"), body)
    mean = rows.agg(F.avg(F.col("size") + 512)).first()[0] or ARCHIVE_BYTES
    (rows.join(first, ["digest", "size"], "left").select(record.alias("value"))
     .write.option("lineSep", END).option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES / mean))).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record and gap of the archives below ``path`` (plain or with a gzip member per record).

    Records have their type, ids, address, payload length and digest and the
    ``payload``. Rows of the type ``gap`` have only ``file``, ``start``,
    ``end`` and the ``reason``. An empty folder gives no rows.
    """
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(
        _records, "file string, start long, end long, reason string, record_type string, page_id long, refers_to long, "
                  "url string, payload_bytes long, payload_digest string, payload binary")


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | str, bytes]]:
    """The records of an archive as start, end, fields and payload; for a gap the reason instead of fields."""
    at, lost, why = 0, None, ""
    while at < len(data):
        try:
            end, fields, payload = _record(data, at)
        except (ValueError, zlib.error) as error:
            if lost is None:
                lost, why = at, str(error)
            begin = _START.search(data, at + 1)
            at = begin.start() if begin else len(data)
            continue
        if lost is not None:
            yield lost, at, why, b""
            lost = None
        yield at, end, fields, payload
        at = end
    if lost is not None:
        yield lost, len(data), why, b""


def _record(data: bytes, at: int) -> tuple[int, dict[str, str], bytes]:
    if data[at:at + 3] == b"\x1f\x8b\x08":
        member, unpacked, end = zlib.decompressobj(31), [], at
        while not member.eof:
            if end >= len(data):
                raise ValueError("gzip member is cut off")
            unpacked.append(member.decompress(data[end:end + _CHUNK]))
            end += _CHUNK
        end = min(end, len(data)) - len(member.unused_data)
        _, fields, payload = _record_at(b"".join(unpacked), 0)
        return end, fields, payload
    return _record_at(data, at)


def _record_at(data: bytes, at: int) -> tuple[int, dict[str, str], bytes]:
    version = _VERSION.match(data, at)
    if not version:
        raise ValueError("no version line")
    head = data.find(b"\r\n\r\n", version.end() - 2)
    if head < 0:
        raise ValueError("header has no end")
    fields = {}
    for line in data[version.end():head].decode("utf-8", "replace").split("\r\n"):
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    start = head + 4
    stop = start + int(fields["content-length"])
    if data[stop:stop + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    payload = data[start:stop]
    kind, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if fields.get("warc-type") == "response" and fields.get("content-type") == "text/html" and kind == "sha1" \
            and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise ValueError("payload does not match its digest")
    return stop + 4, fields, payload


def _page(value: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?[0-9]+)>", value or "")
    return int(found[1]) if found else None


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("reason", pa.string()),
                        ("record_type", pa.string()), ("page_id", pa.int64()), ("refers_to", pa.int64()),
                        ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])
    for batch in batches:
        for file, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            rows = []
            for start, end, fields, payload in salvage(content.as_py()):
                row = {"file": file, "start": start, "end": end}
                if isinstance(fields, str):
                    row |= {"record_type": "gap", "reason": fields}
                else:
                    size = fields.get("x-payload-length", fields["content-length"])
                    row |= {"record_type": fields.get("warc-type"), "page_id": _page(fields.get("warc-record-id")),
                            "refers_to": _page(fields.get("warc-refers-to")), "url": fields.get("warc-target-uri"),
                            "payload_bytes": int(size), "payload": payload,
                            "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2]}
                rows.append(row)
                if len(rows) == 1000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)
