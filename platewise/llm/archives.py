"""Web archives (WARC): pages written as captures, and captures put together again.

A capture is three records: the request, the response and metadata of the crawl. They
are joined through the identifiers of records made at the same time. Where several pages
have the same content, one keeps it and the others are revisits that refer to it.

Spark writes the archives as gzip-compressed text whose "lines" are whole records, so a
lost task leaves no half archive. They are read by the lengths that records state, so a
page may contain anything, other records included.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.store import store

IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Types of records that stand for a capture; others belong to one.
CAPTURES = ("response", "revisit", "resource")
RECORD = pa.schema([
    ("record_id", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("date", pa.string()),
    ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()), ("fields", pa.map_(pa.string(), pa.string())),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
_RECORD_DDL = ("record_id string, type string, uri string, date string, concurrent_to array<string>, refers_to string, "
               "fields map<string, string>, payload_bytes bigint, payload_digest string, payload binary")
_BATCH_BYTES = 1 << 22


def _base32(sha1: Column) -> Column:
    """A hexadecimal SHA-1 in the base 32 that archives use, from 20 bits at a time."""
    part = lambda i: F.lpad(F.conv(F.substring(sha1, 1 + 5 * i, 5), 16, 32), 4, "0")
    return F.translate(F.concat(*map(part, range(8))), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, key: Column) -> Column:
    parts = F.regexp_replace(F.md5(F.concat(F.lit(kind), key)), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    return F.concat(F.lit("<urn:uuid:"), parts, F.lit(">"))


def _lines(values: dict[str, Column | str]) -> Column:
    """``name: value`` lines; those without a value are left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n")), F.lit(""))
                      for name, value in values.items()])


def _record(headers: dict[str, Column | str], block: Column, payload: Column | None = None) -> Column:
    """One record; ``payload`` follows the block."""
    length = F.octet_length(block) + (F.octet_length(payload) if payload is not None else 0)
    head = _lines(headers | {"Content-Length": length.cast("string")})
    return F.concat(F.lit("WARC/1.1\r\n"), head, F.lit("\r\n"), block, *([payload] if payload is not None else []))


def write_pages(pages: DataFrame, path: str, id: str = "page_id", url: str = "url", html: str = "html",
                least_bytes: int = 0, date: str | None = None) -> None:
    """Write the captures of ``pages`` as archives below ``path``, a new folder.

    Of pages with equal content of ``least_bytes`` or more, the one with the largest id (and
    of these the largest address) is the response, the others revisit it. A null content is
    empty; a null id is less than any other. Rows equal in id, address and content are one
    capture. Other columns are left out. ``date`` is that of the crawl, as in
    2026-01-31T12:00:00Z, or now.
    """
    date = date or f"{dt.datetime.now(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"
    content = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(id).alias("id"), F.regexp_replace(url, r"[\r\n]", "%0A").alias("url"), content.alias("html"),
                        F.octet_length(content).alias("bytes"), F.sha1(content).alias("sha1"), F.xxhash64(content).alias("hash"))
    # Two hashes tell contents apart, as pairs with equal SHA-1 can be made.
    rows = rows.withColumn("key", F.md5(F.concat_ws("/", F.to_json(F.struct("id", "url")), "sha1", "hash")))
    same, small = ["sha1", "hash"], F.col("bytes") < least_bytes
    first = (rows.where(~small).groupBy(*same).agg(F.max(F.struct("id", "url", "key")).alias("first"))
             .select(*same, "first.key", _record_id("response", F.col("first.key")).alias("refers_to")))
    # Contents are shuffled once, by capture, so that copies of a page spread over all tasks.
    kept = rows.dropDuplicates(["key"])
    responses = kept.join(first.select("key", F.lit(True).alias("_first")), "key", "left").where(small | F.col("_first"))
    revisits = (rows.drop("html").where(~small).dropDuplicates(["key"]).join(first.select("key"), "key", "left_anti")
                .join(first.drop("key"), same))

    common = {"WARC-Date": date, "WARC-Target-URI": F.col("url")}
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines({"Content-Type": "text/html; charset=utf-8", "Content-Length": F.col("bytes").cast("string")}), F.lit("\r\n"))
    place = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*))?([^#]*)", 2)
    host = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    request = F.concat(F.lit("GET "), F.when(place.startswith("/"), place).otherwise(F.concat(F.lit("/"), place)),
                       F.lit(" HTTP/1.1\r\n"), _lines({"Host": host}), F.lit("\r\n"))

    def records(capture: str, more: dict[str, Column | str], *payload: Column) -> Column:
        own = _record_id("response", F.col("key"))
        other = lambda kind: {"WARC-Type": kind, "WARC-Record-ID": _record_id(kind, F.col("key")), "WARC-Concurrent-To": own} | common
        return F.explode(F.array(
            _record(other("request") | {"Content-Type": "application/http;msgtype=request"}, request),
            _record({"WARC-Type": capture, "WARC-Record-ID": own} | common | more | {
                "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32(F.col("sha1"))), "Content-Type": "application/http;msgtype=response"}, http, *payload),
            _record(other("metadata") | {"Content-Type": "application/warc-fields"}, _lines({"page-id": F.col("id").cast("string")}))))

    written = (responses.select(records("response", {}, F.col("html")).alias("record"))
               .unionByName(revisits.select(records("revisit", {"WARC-Refers-To": F.col("refers_to"), "WARC-Profile": IDENTICAL}).alias("record"))))
    (written.write.options(compression="gzip", lineSep="\r\n\r\n").option("zlib.compress.level", "BEST_SPEED").text(path))


def _headers(file: BinaryIO) -> dict[str, list[str]]:
    """Header lines up to an empty one, by name in lower case."""
    found, last = {}, None
    while (line := file.readline()).strip():
        if line[:1] in b" \t" and last:
            last[-1] += " " + line.strip().decode(errors="replace")
        else:
            name, _, value = line.decode(errors="replace").partition(":")
            last = found.setdefault(name.strip().lower(), [])
            last.append(value.strip())
    return found


def parse(file: BinaryIO, payload: bool = True) -> Iterator[dict]:
    """The records of one archive, in order. A broken one raises ``ValueError``."""
    while version := file.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no record begins with {version[:40]!r}")
        headers = _headers(file)
        one = lambda name: headers.get(name, [None])[0]
        length = int(one("content-length") or 0)
        block, kind, size = file.read(length), one("content-type") or "", None
        if len(block) < length:
            raise ValueError(f"record {one('warc-record-id')} is cut off")
        fields, body = {}, io.BytesIO(block)
        if kind.startswith("application/warc-fields"):
            fields = {name: values[0] for name, values in _headers(body).items()}
        elif kind.startswith("application/http"):
            body.readline()
            size = _headers(body).get("content-length", [None])[0]
        content, digest = memoryview(block)[body.tell():], (one("warc-payload-digest") or "").removeprefix("sha1:") or None
        if one("warc-type") == "revisit":  # the content is elsewhere, its length in the headers that came with it
            size = int(size) if size else None
        else:
            size, digest = len(content), b32encode(hashlib.sha1(content).digest()).decode()
        yield {"record_id": one("warc-record-id"), "type": one("warc-type"), "uri": one("warc-target-uri"), "date": one("warc-date"),
               "concurrent_to": headers.get("warc-concurrent-to", []), "refers_to": one("warc-refers-to"), "fields": list(fields.items()),
               "payload_bytes": size, "payload_digest": digest, "payload": bytes(content) if payload else None}


def read_records(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """All records of the archives in ``path``, compressed or not, with their payloads if wanted.

    An archive is read whole by one task, so it should have no more than some hundred MB.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for content in batch.column("content"):
                file = pa.BufferReader(content.as_buffer())
                packed = content.as_buffer()[:2].to_pybytes() == b"\x1f\x8b"
                for row in parse(io.BufferedReader(gzip.GzipFile(fileobj=file)) if packed else io.BufferedReader(file), payload):
                    rows.append(row)
                    size += 1000 + len(row["payload"] or b"")
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, _RECORD_DDL)


def assemble(records: DataFrame) -> DataFrame:
    """One row for each capture in ``records``: its own columns, ``request`` and ``metadata``.

    Other records belong to the capture that they name as made at the same time, or that names
    them, or that such a record belongs to. Those without a capture are left out; a record
    that is there more than once counts once.
    """
    is_capture = F.col("type").isin(*CAPTURES)
    captures = records.where(is_capture).dropDuplicates(["record_id"])
    others = records.where(~is_capture & F.col("record_id").isNotNull())
    named = records.select("record_id", is_capture.alias("own"), F.explode("concurrent_to").alias("other"))
    links = (named.where("not own").select("record_id", "other")
             .unionByName(named.where("own").select(F.col("other").alias("record_id"), F.col("record_id").alias("other"))))
    near = links.join(captures.select(F.col("record_id").alias("other")), "other").select("record_id", F.col("other").alias("capture"), F.lit(1).alias("steps"))
    far = (links.join(near.select(F.col("record_id").alias("other"), "capture"), "other")
           .select("record_id", "capture", F.lit(2).alias("steps")))
    owner = near.unionByName(far).groupBy("record_id").agg(F.min(F.struct("steps", "capture"))["capture"].alias("capture"))
    part = F.struct("record_id", "type", "uri", "date", "fields", "payload")
    parts = (others.dropDuplicates(["record_id"]).join(owner, "record_id").groupBy(F.col("capture").alias("record_id")).agg(
        F.min_by(F.when(F.col("type") == "request", part), F.when(F.col("type") == "request", F.col("record_id"))).alias("request"),
        F.collect_list(F.when(F.col("type") == "metadata", part)).alias("metadata")))
    return captures.drop("concurrent_to", "fields").join(parts, "record_id", "left")


def read_pages(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The pages that ``write_pages`` wrote to ``path``: the captures, with ``id`` (as text), and
    for revisits ``refers_to_id``, that of the page with the content."""
    captures = store(assemble(store(read_records(spark, path, payload), "records"))
                     .withColumn("id", F.get("metadata", F.lit(0))["fields"]["page-id"]), "captures")
    target = captures.where("type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("id").alias("refers_to_id"))
    again = F.col("type") == "revisit"
    return (captures.where(~again).withColumn("refers_to_id", F.lit(None).cast("string"))
            .unionByName(captures.where(again).join(target, "refers_to", "left")))
