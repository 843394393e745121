"""Converts legacy ARC web archives to WARC.

An ARC file opens with a version block that names its version.  Each record is one
header line -- five fields in version 1, ten in version 2 -- and then exactly as
many bytes as the line declares.  The converter synthesises what a WARC record
needs beyond that: an identifier derived from the record's content, an ISO date,
the record type and SHA-256 digests.  Of records with equal payloads only one is
kept whole; the others become revisits that refer to it.

Archives are rows of ``path, content`` as Spark's ``binaryFile`` reader gives them, so
input and output can lie in any store that Spark reaches.  WARC files are written
by Spark's text writer with the record separator as line separator: one gzip file for
each task, sized by the session's advisory partition size.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.session import run_folder

REVISIT_BYTES = 100         # smaller payloads are always written whole
_FIELDS = {1: 5, 2: 10}     # of a header line, by version; the URL is first, the length last
_CRLF = "\r\n"
_EMPTY_DIGEST = hashlib.sha256(b"").hexdigest()

RECORDS = ("record_id string, type string, url string, ip string, date string, content_type string, "
           "head binary, payload binary, payload_digest string, block_digest string")
ARCHIVED = ("record_id string, type string, url string, date string, refers_to string, head binary, "
            "payload_bytes bigint, payload_digest string")


class ArcRecord(NamedTuple):
    url: str
    ip: str
    date: str
    content_type: str
    block: bytes


def _unzipped(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def parse_arc(content: bytes | None) -> Iterator[ArcRecord]:
    """The records of one ARC file, version block first.

    Lines that are no header are skipped, so reading goes on after a damaged
    record; a block cut off by the end of the file is returned as far as it goes.
    """
    data = _unzipped(content or b"")
    version, at = None, 0
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        line = data[at:end].decode("utf-8", "replace").rstrip("\r")
        at = end + 1
        if version is None:
            told = re.match(rb"\s*([12]) ", data[at:at + 16])
            version = int(told[1]) if told else 1
            fields = line.rsplit(" ", _FIELDS[version] - 1)
            if len(fields) < _FIELDS[version]:          # version blocks often keep the short form
                fields = line.rsplit(" ", _FIELDS[1] - 1)
        else:
            fields = line.rsplit(" ", _FIELDS[version] - 1)
        if len(fields) < 5 or not re.fullmatch(r"[0-9]+", fields[-1]):
            continue
        length = int(fields[-1])
        yield ArcRecord(*fields[:4], data[at:at + length])
        at += length


def iso_date(arc_date: str) -> str:
    """``YYYYMMDDhhmmss``, shorter forms padded, as an ISO instant; the epoch if unreadable."""
    if re.fullmatch(r"[0-9]{8,14}", arc_date):
        d = arc_date.ljust(14, "0")
        return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
    return "1970-01-01T00:00:00Z"


def _converted(record: ArcRecord) -> tuple:
    head, payload = b"", record.block
    kind, content_type = "resource", record.content_type
    if record.url.startswith("filedesc:"):
        kind = "warcinfo"
    elif record.block.startswith(b"HTTP/"):
        cut = record.block.find(b"\r\n\r\n")
        cut = len(record.block) if cut < 0 else cut + 4
        head, payload = record.block[:cut], record.block[cut:]
        kind, content_type = "response", "application/http; msgtype=response"
    block = hashlib.sha256(record.block)
    name = hashlib.sha256(f"{record.url} {record.date} {record.ip} ".encode("utf-8", "replace") + block.digest())
    return (f"<urn:uuid:{uuid.UUID(bytes=name.digest()[:16], version=5)}>", kind, record.url, record.ip,
            iso_date(record.date), content_type, head, payload, hashlib.sha256(payload).hexdigest(), block.hexdigest())


def _batches(rows: Iterator[tuple], schema: str, limit: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``limit`` bytes of binary values."""
    kinds = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(len(v) for v in row if isinstance(v, bytes)) + 500
        if size > limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*batch), types)], names=names)
            batch, size = [], 0
    if batch:
        yield pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*batch), types)], names=names)


def arc_records(archives: DataFrame) -> DataFrame:
    """The records of all ``archives`` (``path, content``) with their WARC fields (``RECORDS``).

    A NULL or empty file has no records.
    """
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (c.as_py() for b in batches for c in b.column(0))
        return _batches((_converted(r) for content in files for r in parse_arc(content)), RECORDS)
    return archives.select("content").mapInArrow(parsed, RECORDS)


def find_revisits(records: DataFrame, order: Column) -> DataFrame:
    """``record_id`` of every revisit and, as ``first_id, first_url, first_date``, what it refers to.

    Of responses with equal payloads of at least ``REVISIT_BYTES`` the first by
    ``order``, then by identifier, stays whole.  Payloads are not shuffled.
    """
    large = records.where((F.col("type") == "response") & (F.octet_length("payload") >= REVISIT_BYTES)) \
        .select("record_id", "url", "date", "payload_digest", order.alias("__order"))
    # Stored, so that both uses below share one pass over the archives.
    spark, stored = records.sparkSession, run_folder(records.sparkSession, "payload-digests")
    large.write.parquet(stored)
    large = spark.read.schema(large.schema).parquet(stored)
    first = large.groupBy("payload_digest").agg(
        F.min(F.struct("__order", "record_id", "url", "date")).alias("__first"), F.count(F.lit(1)).alias("__n")) \
        .where(F.col("__n") > 1)
    return large.join(first, "payload_digest").where(F.col("record_id") != F.col("__first.record_id")) \
        .groupBy("record_id").agg(F.first("__first.record_id").alias("first_id"), F.first("__first.url").alias("first_url"),
                                  F.first("__first.date").alias("first_date"))


def _line(name: str, value: Column | str) -> Column:
    """One header line, or nothing where the value is NULL."""
    value = F.lit(value) if isinstance(value, str) else value
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_CRLF)), F.lit(""))


def write_warc(records: DataFrame, revisits: DataFrame, folder: str) -> None:
    """Writes ``records`` as WARC files to ``folder``; revisits go without their payload."""
    revisit = F.col("first_id").isNotNull()
    block = F.concat("head", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    header = F.concat(
        F.lit("WARC/1.0" + _CRLF), _line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.col("type"))),
        _line("WARC-Record-ID", F.col("record_id")), _line("WARC-Date", F.col("date")),
        _line("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("url"))),
        _line("WARC-IP-Address", F.when(F.col("ip").rlike(r"^[0-9a-fA-F.:]+$") & (F.col("type") != "warcinfo"), F.col("ip"))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        _line("WARC-Block-Digest", F.when(~revisit, F.concat(F.lit("sha256:"), "block_digest"))),
        _line("WARC-Refers-To", F.col("first_id")), _line("WARC-Refers-To-Target-URI", F.col("first_url")),
        _line("WARC-Refers-To-Date", F.col("first_date")),
        _line("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))),
        _line("Content-Type", F.col("content_type")), _line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(_CRLF))
    records.join(revisits, "record_id", "left") \
        .select(F.concat(header.cast("binary"), block).cast("string").alias("value")) \
        .write.option("lineSep", _CRLF * 2).option("compression", "gzip").text(folder)


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record of one WARC file."""
    data, at = _unzipped(content), 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split(_CRLF)[1:]
        headers = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
        at = end + 4 + int(headers["content-length"])
        yield headers, data[end + 4:at]


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC files in ``folder`` (``ARCHIVED``).

    ``payload_bytes`` and ``payload_digest`` are taken from the stored payload; of a
    revisit they are NULL and the digest that its header states.
    """
    def row(headers: dict[str, str], block: bytes) -> tuple:
        cut = block.find(b"\r\n\r\n") + 4 if headers.get("content-type", "").startswith("application/http") else 0
        whole = headers["warc-type"] != "revisit"
        digest = hashlib.sha256(block[cut:]).hexdigest() if whole else headers["warc-payload-digest"].removeprefix("sha256:")
        return (headers["warc-record-id"], headers["warc-type"], headers.get("warc-target-uri"), headers["warc-date"],
                headers.get("warc-refers-to"), block[:cut], len(block) - cut if whole else None, digest)

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (c.as_py() for b in batches for c in b.column(0))
        return _batches((row(*r) for content in files for r in parse_warc(content)), ARCHIVED)
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parsed, ARCHIVED)


def convert(archives: DataFrame, folder: str, order: Column | None = None) -> None:
    """Converts ARC ``archives`` to WARC files in the new folder ``folder``.

    ``order`` is a column over ``RECORDS``; of equal payloads the smallest stays whole.
    By default that is the one with the earliest date.
    """
    records = arc_records(archives)
    write_warc(records, find_revisits(records, F.col("date") if order is None else order), folder)


def archived_payloads(archives: DataFrame, folder: str, key: Column) -> DataFrame:
    """Converts ``archives`` to the new folder ``folder`` and reads back one row per response.

    ``key, payload_bytes, payload_digest, record_type, refers_to``.  ``key`` is a column
    over the stored HTTP header (``head``) that names a page.  Of equal payloads the one
    with the smallest key stays whole, a NULL key coming last; revisits state its size and, in
    ``refers_to``, its key.
    """
    convert(archives, folder, F.struct(key.isNull().alias("unnamed"), key.alias("key")))
    records = read_warc(archives.sparkSession, folder).where(F.col("type").isin("response", "revisit")).select(
        "record_id", key.alias("key"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.col("refers_to").alias("first_id"))
    wanted = records.where("first_id IS NOT NULL").select(F.col("first_id").alias("record_id")).distinct()
    first = records.join(wanted, "record_id", "left_semi").groupBy(F.col("record_id").alias("first_id")).agg(
        F.min("key").alias("refers_to"), F.max("payload_bytes").alias("first_bytes"))
    return records.join(first, "first_id", "left").select(
        "key", F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
