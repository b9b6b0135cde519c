"""Conversion of legacy ARC web archives to WARC, and reading of both.

An ARC file starts with a ``filedesc`` record whose body gives the format version
and the field names of all later header lines; each header line ends with the
declared length of the record's content.  The converter synthesises what WARC
wants and ARC lacks: record ids, ISO timestamps, record types and digests.
Equal payloads are stored once; later captures become revisit records.

Spark reads and writes all files, so they may lie in any store it supports.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
#: Bytes of parsed records handed to Spark at once.
BATCH_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

CAPTURES = (
    "record_id string, kind string, url string, ip string, date string, mime string, "
    "http_head binary, payload binary, payload_bytes long, payload_digest string, truncated boolean"
)
RECORDS = (
    "record_id string, record_type string, url string, date string, refers_to_id string, "
    "http_head string, payload binary, payload_bytes long, payload_digest string"
)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _stream(path: str, content: bytes):
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw


def _iso(date: str) -> str:
    """A 14-digit ARC date (or a shorter one, padded) as a WARC date."""
    digits = (re.sub(r"\D", "", date) + "00000101000000"[len(re.sub(r"\D", "", date)) :])[:14]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"


def parse_arc(path: str, content: bytes) -> Iterator[dict]:
    """The captures of one ARC file, version 1 or 2.

    A record cut off by the end of the file is kept and marked as truncated.
    From a header line without a valid length on, the rest of the file comes
    out as one record of kind ``metadata``, so nothing is lost unseen.
    """
    stream = _stream(path, content)
    fields = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
    count = 0
    while line := stream.readline():
        if not line.strip(b"\r\n"):
            continue
        values = line.rstrip(b"\r\n").decode("utf-8", "surrogateescape").rsplit(" ", len(fields) - 1)
        opening = values[0].startswith("filedesc://") or count == 0 and line.startswith(b"filedesc://")
        if opening:
            values = line.rstrip(b"\r\n").decode("utf-8", "replace").rsplit(" ", 4)
            names = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
        else:
            names = fields
        head = dict(zip(names, values))
        valid = len(values) == len(names) and re.fullmatch(r"\d+", head.get("Archive-length", ""))
        body = stream.read(int(head["Archive-length"])) if valid else line + stream.read()
        if opening and valid:
            lines = body.decode("utf-8", "replace").splitlines()
            if len(lines) > 1 and lines[1].startswith("URL "):
                fields = lines[1].split()
        web = valid and body.startswith(b"HTTP/")
        cut = body.find(b"\r\n\r\n") + 4 if web else 0
        http_head, payload = (body[:cut], body[cut:]) if cut > 3 else (b"", body)
        url = head.get("URL", "") if valid else ""
        name = f"{path.rpartition('/')[2]}#{count}|{url}|{head.get('Archive-date', '')}"
        yield {
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name.encode('utf-8', 'replace').decode())}>",
            "kind": "warcinfo" if opening and valid else "metadata" if not valid else "response" if web else "resource",
            "url": url.encode("utf-8", "replace").decode(),
            "ip": head.get("IP-address", "") if valid else "",
            "date": _iso(head.get("Archive-date", "") if valid else ""),
            "mime": head.get("Content-type", "") if valid else "application/octet-stream",
            "http_head": http_head,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": sha1_base32(payload),
            "truncated": bool(valid) and len(body) < int(head["Archive-length"]),
        }
        count += 1


def parse_warc(path: str, content: bytes) -> Iterator[dict]:
    """The records of one WARC file."""
    stream = _stream(path, content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
        body = stream.read(int(head["content-length"]))
        cut = body.find(b"\r\n\r\n") + 4 if head.get("content-type", "").startswith("application/http") else 0
        yield {
            "record_id": head.get("warc-record-id"),
            "record_type": head.get("warc-type"),
            "url": head.get("warc-target-uri"),
            "date": head.get("warc-date"),
            "refers_to_id": head.get("warc-refers-to"),
            "http_head": body[:cut].decode("utf-8", "replace"),
            "payload": body[cut:],
            "payload_bytes": int(head.get("warc-payload-length", len(body) - cut)),
            "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        }


def _parsed(parse, names: list[str], schema: pa.Schema):
    """Arrow batches of the records of whole files; only the named fields are handed on."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                for record in parse(path.as_py(), content.as_py()):
                    held.append({k: record[k] for k in names})
                    size += 512 + record["payload_bytes"]
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    return rows


def _read(spark: SparkSession, path: str, parse, ddl: str, columns: list[str] | None) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema

    kinds = spark.createDataFrame([], ddl).select(*(columns or ["*"])).schema
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_parsed(parse, kinds.names, to_arrow_schema(kinds)), kinds)


def read_arc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Captures of all ARC files under ``path``, plain or gzipped."""
    return _read(spark, path, parse_arc, CAPTURES, columns)


def read_warc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Records of all WARC files under ``path``; a revisit's payload is empty, its length and digest are those of the full one."""
    return _read(spark, path, parse_warc, RECORDS, columns)


def _member(record: bytes) -> bytes:
    """A record as a gzip member of its own, without its last byte, which is zero.

    A member ends with its length, whose highest byte is zero below 16 MB; after
    longer ones an empty member follows.  Spark's text sink needs a line
    separator, and puts the zero back as one.
    """
    packed = gzip.compress(record, 6, mtime=0)
    return (packed if packed.endswith(b"\0") else packed + gzip.compress(b"", mtime=0))[:-1]


def _warc_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            again = r["first_id"] is not None and r["first_id"] != r["record_id"]
            block = r["http_head"] + (b"" if again else r["payload"])
            web = r["kind"] == "response"
            head = {
                "WARC-Type": "revisit" if again else r["kind"],
                "WARC-Record-ID": r["record_id"],
                "WARC-Date": r["date"],
                "WARC-Target-URI": r["url"] if r["kind"] in ("response", "resource") else "",
                "WARC-IP-Address": r["ip"] if web else "",
                "WARC-Refers-To": r["first_id"] if again else "",
                "WARC-Profile": REVISIT_PROFILE if again else "",
                "WARC-Truncated": "length" if r["truncated"] else "",
                "WARC-Payload-Digest": f"sha1:{r['payload_digest']}",
                "WARC-Payload-Length": str(r["payload_bytes"]),
                "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
                "Content-Type": "application/http; msgtype=response" if web else r["mime"] or "application/octet-stream",
                "Content-Length": str(len(block)),
            }
            lines = "".join(f"{k}: {v}{CRLF}" for k, v in head.items() if v)
            out.append(_member(f"WARC/1.0{CRLF}{lines}{CRLF}".encode() + block + 2 * CRLF.encode()))
        yield pa.RecordBatch.from_pydict({"record": pa.array(out, pa.binary())})


def convert_arc(spark: SparkSession, source: str, target: str, revisit_bytes: int = 0) -> None:
    """Write every record of the ARC files under ``source`` as WARC files to the new folder ``target``.

    Each record is compressed on its own, so readers can start at any of them.

    Of web captures with equal payloads of at least ``revisit_bytes`` bytes, the
    earliest (equal dates: the least record id) is a response; the others
    revisit it and keep only their HTTP header.  Repeated captures stay, as
    revisits; a folder of empty files gives no records.
    """
    slim = read_arc(spark, source, ["record_id", "kind", "date", "payload_bytes", "payload_digest"])
    first = (
        slim.where((F.col("kind") == "response") & (F.col("payload_bytes") >= revisit_bytes))
        .groupBy("payload_digest")
        .agg(F.min(F.struct("date", "record_id")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("payload_digest", F.lit("response").alias("kind"), F.col("first.record_id").alias("first_id"))
    )
    records = read_arc(spark, source).join(first, ["payload_digest", "kind"], "left").mapInArrow(_warc_rows, "record binary")
    records.select(F.col("record").cast("string").alias("value")).write.option("lineSep", "\0").mode("error").text(target)
