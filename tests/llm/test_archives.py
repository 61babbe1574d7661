"""Web archives: round trips of pages made up for the tests, and records of other writers."""

import base64
import gzip
import hashlib
import io
import uuid

import pytest

from platewise.llm import archives
from platewise.session import storage_root

INNER = "WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\nWARC/1.1\r\n"
PAGES = [(1, "http://a.test/x?q=1", "<p>same</p>", "z"), (2, "http://b.test", "<p>same</p>", "z"), (3, None, None, "z"),
         (4, "no address\r\nX: y", "", "z"), (5, "http://c.test/ü", INNER, "z"), (6, "http://d.test", "ä" * 70_000, "z"),
         (7, "http://d.test", "<p>same</p>", "z"), (7, "http://d.test", "<p>same</p>", "z"), (None, "http://e.test", "<p>only here</p>", "z")]


def written(spark, pages, **options):
    path = f"{storage_root(spark)}/archives-{uuid.uuid4().hex}"
    archives.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string, type string"), path, **options)
    return path


def test_round_trip(spark):
    got = {r.id: r for r in archives.read_pages(spark, written(spark, PAGES)).collect()}
    assert len(got) == 8  # repeated rows are one capture
    for i, url, html, _ in PAGES:
        body, row = (html or "").encode(), got[None if i is None else str(i)]
        same = [j for j, _, h, _ in PAGES if (h or "") == (html or "")]
        last = max(same, key=lambda j: -1 if j is None else j)
        assert row.payload_bytes == len(body)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (row.type, row.refers_to_id) == (("response", None) if i == last else ("revisit", str(last)))
        assert i != last or bytes(row.payload) == body
        assert row.request.type == "request" and len(row.metadata) == 1


def test_short_pages_can_stay_responses(spark):
    rows = archives.read_pages(spark, written(spark, PAGES, least_bytes=12)).collect()
    assert {r.type for r in rows} == {"response"}


def test_no_pages(spark):
    assert archives.read_pages(spark, written(spark, [])).count() == 0


def record(kind, name, block=b"", **more):
    # Made-up records, as another program might write them.
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "Content-Length": len(block)} | {k.replace("_", "-"): v for k, v in more.items()}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def test_records_joined_in_any_direction(spark, scratch):
    records = [record("warcinfo", "i"), record("response", "r1", b"one", WARC_Concurrent_To="<q1>"), record("request", "q1"),
               record("metadata", "m1", WARC_Concurrent_To="<q1>"), record("request", "q2", WARC_Concurrent_To="<r2>"),
               record("resource", "r2", b"two"), record("metadata", "lost", WARC_Concurrent_To="<gone>")]
    with open(f"{scratch}/a.warc.gz", "wb") as file:
        file.write(b"".join(map(gzip.compress, records)))
    got = {r.record_id: r for r in archives.assemble(archives.read_records(spark, scratch)).collect()}
    assert set(got) == {"<r1>", "<r2>"}
    assert got["<r1>"].request.record_id == "<q1>" and [m.record_id for m in got["<r1>"].metadata] == ["<m1>"]
    assert got["<r2>"].request.record_id == "<q2>" and not got["<r2>"].metadata


def test_broken_archives_are_errors():
    for broken in (b"no archive", record("response", "r", b"long")[:-6]):
        with pytest.raises(ValueError):
            list(archives.parse(io.BytesIO(broken)))
