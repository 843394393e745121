"""ARC to WARC: hand-written archives of both versions and an exact round trip."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from tallyhawk.llm.arc_to_warc import archived_payloads, convert, iso_date, parse_arc, read_warc


def http(body: bytes, name="x") -> bytes:
    return f"HTTP/1.1 200 OK\r\nX-Name: {name}\r\n\r\n".encode() + body


def archive(version: int, records: list[tuple[str, str, bytes]]) -> bytes:
    """A made-up archive of ``(url, date, block)`` records."""
    told = f"{version} 0 Test\nURL IP-address Archive-date Content-type Archive-length\n".encode()
    out = b"filedesc://t.arc 0.0.0.0 20010203040506 text/plain " + (b"200 - - 0 t.arc " if version == 2 else b"") + \
        f"{len(told)}\n".encode() + told + b"\n"
    for url, date, block in records:
        middle = "200 c - 17 t.arc " if version == 2 else ""
        out += f"{url} 10.0.0.1 {date} text/html {middle}{len(block)}\n".encode() + block + b"\n"
    return out


@pytest.mark.parametrize("version", [1, 2])
def test_both_versions(version):
    blocks = [("http://a/ b", "19990101000000", http(b"one\n\nhttp://x 1.1.1.1 1 t 3\n")), ("dns:a", "2001", b"")]
    got = list(parse_arc(archive(version, blocks)))
    assert [(r.url, r.date, r.block) for r in got[1:]] == blocks and got[0].url == "filedesc://t.arc"
    assert list(parse_arc(gzip.compress(archive(version, blocks)))) == got
    damaged = archive(version, blocks[:1]) + b"rubbish\n" + archive(version, blocks).split(b"\n", 4)[4]
    assert [r.url for r in parse_arc(damaged)].count("dns:a") == 1
    assert list(parse_arc(None)) == list(parse_arc(b"")) == []


def test_dates():
    assert iso_date("19990102030405") == "1999-01-02T03:04:05Z" and iso_date("19990102") == "1999-01-02T00:00:00Z"
    assert iso_date("-") == "1970-01-01T00:00:00Z"


def test_round_trip_with_revisits(spark, tmp_path):
    same, odd = b"s" * 150, bytes(range(256)) * 40 + b"\r\n\r\nWARC/1.0\r\n\r\n"
    bodies = [same, b"small", odd, same, b"small", b"", same, odd, "naïve ".encode() * 50_000]
    files = [(f"f{v}", archive(v, [(f"http://h/{v}{i}", f"200001010000{i:02}", http(b, f"{v}{i}")) for i, b in enumerate(bodies)]))
             for v in (1, 2)] + [("none", None)]
    folder = str(tmp_path / "warc")
    convert(spark.createDataFrame(files, "path string, content binary"), folder, F.col("url"))
    got = {r.url: r for r in read_warc(spark, folder).collect() if r.type != "warcinfo"}
    assert len(got) == 2 * len(bodies)
    ids = {r.record_id: r.url for r in got.values()}
    for v in (1, 2):
        for i, body in enumerate(bodies):
            r, first = got[f"http://h/{v}{i}"], f"http://h/1{bodies.index(body)}"
            assert r.payload_digest == hashlib.sha256(body).hexdigest() and f"X-Name: {v}{i}".encode() in r.head
            if len(body) < 100 or r.url == first:
                assert (r.type, r.refers_to, r.payload_bytes) == ("response", None, len(body))
            else:
                assert (r.type, ids[r.refers_to], r.payload_bytes) == ("revisit", first, None)


def test_payloads_by_page(spark, tmp_path):
    """Pages 7 and 3 and one without a number share a payload; small and empty ones are never revisits."""
    same, other = b"s" * 100, b"o" * 99
    pages = [("7", same), ("x", same), ("3", same), ("4", other), ("5", other), ("6", b""), ("8", b"u" * 200), ("y", b"v" * 200), ("z", b"v" * 200)]
    files = [("a", archive(1, [(f"http://h/{n}", "2000", http(b, n)) for n, b in pages])), ("b", b""), ("c", None)]
    key = F.regexp_extract(F.col("head").cast("string"), r"X-Name: ([0-9]+)", 1).try_cast("bigint")
    got = archived_payloads(spark.createDataFrame(files, "path string, content binary"), str(tmp_path / "warc"), key).collect()
    first = {(r.key, r.record_type, r.refers_to) for r in got}
    assert first == {(3, "response", None), (7, "revisit", 3), (None, "revisit", 3), (4, "response", None), (5, "response", None),
                     (6, "response", None), (8, "response", None), (None, "response", None), (None, "revisit", None)}
    assert sorted((r.payload_bytes, r.payload_digest) for r in got) == sorted((len(b), hashlib.sha256(b).hexdigest()) for _, b in pages)
